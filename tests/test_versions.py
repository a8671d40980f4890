"""A large table is read without shuffling the rows whose key only one batch holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import conform
from pitwall.plans import load, warehouse
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import RESULTS, bronze_schema


def test_only_rows_of_repeated_keys_are_compared(spark, tmp_path, monkeypatch):
    # Made-up results: 300 drivers in the first batch; the second one brings four of them again and a new one.
    wh = Warehouse(spark, str(tmp_path))
    given = {"1": range(300), "2": [7, 8, 9, 299, 300]}
    for batch, drivers in given.items():
        lines = [{"season": 2024, "round": 1, "constructorId": "c", "driverId": f"d{i}", "points": float(i), "batch_id": batch} for i in drivers]
        kept = conform.clean_batches(spark.createDataFrame(lines, bronze_schema(RESULTS)), RESULTS)
        load.store_batches(wh, "silver", "results", kept, [batch], F.current_timestamp())
    usual = wh.current("silver", "results")
    assert {r.driver_id: r.batch_id for r in usual.collect()} == {f"d{i}": "2" if i in given["2"] else "1" for i in range(301)}
    monkeypatch.setattr(warehouse, "LARGE_TABLE", 0)
    found = wh.current("silver", "results")
    rows = [sorted(map(str, df.select(*wh.columns("silver", "results")).collect())) for df in (usual, found)]
    assert rows[0] == rows[1] and len(rows[0]) == 301
    # The second branch of the union, with most rows, aggregates nothing but hashes of keys.
    branches = found._jdf.queryExecution().optimizedPlan().children()
    assert ["max_by" in branches.apply(i).toString() for i in range(branches.size())] == [True, False]
