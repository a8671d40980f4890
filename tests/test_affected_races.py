"""A load compares only the races that it can give another pair."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import model
from pitwall.plans.load import LoadReport, affected_races, build_gold
from pitwall.plans.warehouse import Warehouse

# Made up for the test: (batch, round, circuit) and (batch, circuit).
RACES = [("1", 1, "a"), ("1", 2, "b"), ("1", 3, "c"), ("1", 5, "b"), ("2", 3, "lost"), ("2", 4, "a"), ("3", 5, "c")]
CIRCUITS = [("1", "a"), ("1", "b"), ("1", "c"), ("3", "b")]


def _store(wh, name, rows, columns):
    df = wh.spark.createDataFrame(rows, columns)
    types = {f.name: f.dataType for f in wh.schema("silver", name)}
    given = {"season": F.lit(2020), "circuit_name": F.concat("circuit_id", "batch_id")}
    wh.replace_partitions("silver", name, df.select(*[(F.col(c) if c in df.columns else given.get(c, F.lit(None))).cast(t).alias(c) for c, t in types.items()]))


def test_only_affected_races_are_compared(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for batch, affected in (("1", {1, 2, 3, 5}), ("2", {3, 4}), ("3", {2, 5})):
        for name, rows, columns in (("races", RACES, "batch_id string, round int, circuit_id string"), ("circuits", CIRCUITS, "batch_id string, circuit_id string")):
            if own := [r for r in rows if r[0] == batch]:
                _store(wh, name, own, columns)
        assert {r["round"] for r in affected_races(wh, [batch]).collect()} == affected
        report = LoadReport(batches=[batch])
        build_gold(wh, report, {"races": [batch], "circuits": [batch]}, F.current_timestamp(), "affected", ("dim_races",))
        assert report.ok
        columns = ("season", "round", "circuit_name")
        expected = model.dim_races_current(wh.read("silver", "races"), wh.read("silver", "circuits")).select(*columns)
        assert sorted(wh.read("gold", "dim_races").select(*columns).collect()) == sorted(expected.collect())
    assert {r["round"] for r in wh.read("gold", "dim_races").collect()} == {1, 2, 4, 5}
