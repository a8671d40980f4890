"""Physical-plan checks: partition pruning, the broadcast lookup, no Python evaluation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall.functions.lookup import nationality_region
from pitwall.jobs import quality, standings
from pitwall.operators import model
from pitwall.plans import load
from pitwall.plans.warehouse import Warehouse
from tests import golden as g


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_batch_read_prunes_partitions(spark, tmp_path):
    root = g.write_golden_landing(str(tmp_path / "land"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.ingest(wh, root, [g.B1, g.B2], load.LoadReport(batches=[]), entities=("results",))
    one = wh.read("bronze", "results").where(F.col("batch_id") == g.B2)
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(batch_id" in plan and g.B2 in plan
    assert one.count() == 2
    silver = wh.read("bronze", "results").where(F.col("season").isin([2024]))
    assert "PushedFilters" in _plan(silver)


def test_lookup_join_is_broadcast(spark):
    drivers = spark.createDataFrame([("a", "x", None, "British")],
                                    "driver_id string, driver_name string, date_of_birth date, nationality string")
    plan = _plan(model.dim_drivers(drivers, nationality_region(spark)))
    assert "BroadcastHashJoin" in plan


def test_queries_stay_in_the_jvm(spark, sf001):
    for df in (standings.driver_standings(spark, sf001), standings.dominant_drivers(spark, sf001),
               quality.batch_quality_report(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = standings.driver_standings(spark, sf001)
    schemas = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
               if "ReadSchema" in line]
    assert schemas
    # Rankings read neither url nor the race name of the session lines.
    for line in schemas:
        assert "url:" not in line
        if "constructorId" in line:
            assert "raceName" not in line and "status" not in line


def test_layers_register_in_the_catalog(spark, tmp_path):
    from pitwall.plans.publish import create_layers, publish_standings_views
    root = g.write_golden_landing(str(tmp_path / "land"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert load.load_batches(wh, root, [g.B1, g.B2]).ok
    names = create_layers(wh, "golden")
    assert "golden_bronze.results" in names and "golden_gold.fact_session_results" in names
    assert spark.table("golden_bronze.results").where(F.col("batch_id") == g.B2).count() == 2
    assert spark.table("golden_silver.results").count() == 8
    counts = {r["view_name"]: r["row_count"] for r in publish_standings_views(wh, "golden_views").collect()}
    assert counts == {"vw_driver_standings": 7, "vw_constructor_standings": 4}
    again = {r["view_name"]: r["row_count"] for r in publish_standings_views(wh, "golden_views").collect()}
    assert again == counts


def _files(root: str) -> dict[str, int]:
    return {
        path: os.stat(path).st_mtime_ns
        for layer in ("silver", "gold") for folder, _, names in os.walk(f"{root}/{layer}")
        for path in (os.path.join(folder, n) for n in names if n.startswith("part-"))
        if "ref_nationality_region" not in path
    }


def test_a_load_leaves_other_batches_files_untouched(spark, tmp_path):
    root = g.write_golden_landing(str(tmp_path / "land"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert load.incremental_refresh(wh, root, g.B1).ok
    before = _files(wh.root)
    assert load.incremental_refresh(wh, root, g.B2).ok
    after = _files(wh.root)
    assert before and before.items() <= after.items() and len(after) > len(before)
    fact = wh.read("gold", "fact_session_results")
    # A key counts as created by its first batch and as updated by its last.
    assert fact.where("created_timestamp < updated_timestamp").count() > 0
    keys = fact.count()
    assert wh.stored("gold", "fact_session_results").count() > keys
    load.full_refresh(wh)
    assert wh.stored("gold", "fact_session_results").count() == keys
