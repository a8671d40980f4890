"""Cleaning takes more tasks for more lines, and keeps the same rows."""

from __future__ import annotations

import pytest

from pitwall.operators import conform
from pitwall.plans import load
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import RESULTS, bronze_schema


def test_more_lines_take_more_tasks(spark, monkeypatch):
    # Made-up lines: 60 drivers, each delivered by two batches.
    lines = [{"season": 2024, "round": 1, "constructorId": "c", "driverId": f"d{i}", "points": float(i), "batch_id": b} for i in range(60) for b in ("1", "2")]
    bronze = spark.createDataFrame(lines, bronze_schema(RESULTS))
    usual = {r.driver_id: (r.points, r.batch_id) for r in conform.latest_per_key(bronze, RESULTS).collect()}
    monkeypatch.setattr(conform, "LINES_PER_TASK", 5)
    many = conform.latest_per_key(bronze, RESULTS)
    assert many.rdd.getNumPartitions() == 24
    assert {r.driver_id: (r.points, r.batch_id) for r in many.collect()} == usual == {f"d{i}": (float(i), "2") for i in range(60)}


@pytest.mark.parametrize("choose, key", [(conform.clean_batches, ("batch_id", *RESULTS.key_landing)), (conform.latest_per_key, RESULTS.key_landing)])
def test_only_lines_of_repeated_keys_are_shuffled(spark, tmp_path, monkeypatch, choose, key):
    # Made-up lines: 60 drivers, of whom three come twice in a batch, two in both batches and one without an id.
    drivers = [(f"d{i}", "1") for i in range(60)] + [("d1", "1"), ("d2", "1"), ("d3", "1"), ("d4", "2"), ("d5", "2"), (None, "2")]
    lines = [
        {"season": 2024, "round": 1, "raceName": "monaco grand prix", "constructorId": "c", "driverId": d, "points": float(i), "batch_id": b}
        for i, (d, b) in enumerate(drivers)
    ]
    bronze = spark.createDataFrame(lines, bronze_schema(RESULTS))
    usual = sorted(map(str, choose(bronze, RESULTS).collect()))
    monkeypatch.setattr(conform, "LINES_PER_TASK", 5)
    kept = load.kept_rows(Warehouse(spark, str(tmp_path)), RESULTS, bronze, choose, key)
    assert sorted(map(str, kept.collect())) == usual
    # The first branch of the union holds the lines that need no comparing.
    once, compared = kept._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[0].split("Window", 1)
    assert "LeftAnti" in once and "LeftAnti" not in compared
    monkeypatch.setattr(load, "REPEATED_KEYS", 1)
    assert sorted(map(str, load.kept_rows(Warehouse(spark, str(tmp_path)), RESULTS, bronze, choose, key).collect())) == usual
