"""Ledger operators and the orchestrated step on the hand-made landing store."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import ledger as ops
from pitwall.plans import orchestrate
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import landing_listing
from tests import golden as g

T = dt.datetime(2025, 1, 2, 3, 0)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, ops.LEDGER_SCHEMA)


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, size_bytes bigint")


def test_landing_batches_ignore_root_files_and_empty_folders(spark):
    listing = _listing(spark, [
        ("files/.keep", 0), ("files/_manifest.txt", 10), ("files/2025-01-01/a.json", 5),
        ("files/2025-01-01/b.json", 0), ("files/2026-01-01/results_00000.json", 0),
    ])
    rows = ops.landing_batches(listing).collect()
    assert [(r["batch_id"], r["files"], r["total_bytes"]) for r in rows] == [("2025-01-01", 2, 5)]


def test_next_batch_cases(spark):
    listing = _listing(spark, [(f"files/{g.B1}/x.json", 1), (f"files/{g.B2}/x.json", 1)])

    def pick(rows, statuses=ops.TRACKED):
        led = _ledger(spark, rows) if rows is not None else None
        r = ops.next_batch(listing, led, statuses).collect()
        assert len(r) == 1
        return r[0]["batch_id"], r[0]["has_batch"]

    assert pick(None) == (g.B1, True)
    assert pick([]) == (g.B1, True)
    assert pick([(g.B1, "in_progress", T, T)]) == (g.B2, True)
    assert pick([(g.B1, "completed", T, T)]) == (g.B2, True)
    assert pick([(g.B1, "completed", T, T), (g.B2, "in_progress", T, T)]) == (None, False)
    assert pick([(g.B1, "in_progress", T, T), (g.B2, "completed", T, T)], ("completed",)) == (g.B1, True)
    assert pick([("2099-01-01", "completed", T, T)]) == (g.B1, True)


def test_status_and_stuck(spark):
    later = T + dt.timedelta(hours=1)
    led = _ledger(spark, [
        ("a", "in_progress", T, T), ("a", "completed", T, later), ("b", "in_progress", T, T),
        ("c", "completed", T, later), ("d", "in_progress", T, T),
    ])
    status = {r["batch_id"]: r for r in ops.ledger_status(led).collect()}
    assert status["a"]["status"] == "completed" and status["a"]["ledger_rows"] == 2
    assert status["a"]["run_seconds"] == 3600.0
    stuck = [(r["batch_id"], r["overtaken_by"]) for r in ops.stuck_batches(led).collect()]
    assert stuck == [("b", "c")]


def test_complete_changes_only_in_progress_rows(spark):
    led = _ledger(spark, [("a", "in_progress", T, T), ("a", "completed", T, T), ("b", "in_progress", T, T)])
    now = dt.datetime(2025, 5, 5)
    out = sorted(tuple(r) for r in ops.completed(led, "a", now).collect())
    assert out == sorted([("a", "completed", T, now), ("a", "completed", T, T), ("b", "in_progress", T, T)])
    assert sorted(tuple(r) for r in ops.completed(led, "zzz", now).collect()) == sorted(tuple(r) for r in led.collect())
    with pytest.raises(ops.EmptyBatchId):
        ops.completed(led, "", now)
    with pytest.raises(ops.EmptyBatchId):
        ops.begin_rows(spark, None)


def test_drain_loads_each_pending_batch_once(spark, tmp_path):
    root = g.write_golden_landing(str(tmp_path / "land"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    listed = {r["path"] for r in landing_listing(spark, root).collect()}
    assert f"files/{g.B1}/drivers.json" in listed
    batches = [r["batch_id"] for r in ops.landing_batches(landing_listing(spark, root)).collect()]
    assert sorted(batches) == [g.B1, g.B2]
    done = orchestrate.drain_pending_batches(wh, root)
    assert done == [(g.B1, True), (g.B2, True)]
    rows = sorted((r["batch_id"], r["status"]) for r in orchestrate.read_ledger(wh).collect())
    assert rows == [(g.B1, "completed"), (g.B2, "completed")]
    assert orchestrate.drain_pending_batches(wh, root) == []
    orchestrate.reset_ledger(wh)
    assert orchestrate.read_ledger(wh).count() == 0
    assert orchestrate.choose_next(wh, root) == g.B1
