"""Laws the reports must obey on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.jobs import quality
from pitwall.jobs.common import warehouse_from_tables


def test_quality_report_reconciles(spark, sf001):
    rep = quality.batch_quality_report(spark, sf001)
    bad = rep.where(F.col("input_rows") != F.col("null_key_rows") + F.col("duplicate_rows") + F.col("kept_rows"))
    assert bad.count() == 0
    assert rep.select("entity").distinct().count() == 6


def test_inserted_keys_add_up_to_silver(spark, sf001):
    summary = quality.batch_change_summary(spark, sf001)
    wh = warehouse_from_tables(spark, sf001)
    inserted = {r["entity"]: r["n"] for r in summary.groupBy("entity").agg(F.sum("inserted_keys").alias("n")).collect()}
    for name, df in wh.silver.items():
        assert inserted[name] == df.count(), name


def test_rejected_plus_kept_equal_bronze(spark, sf001):
    rejected = quality.rejected_session_rows(spark, sf001)
    rep = quality.batch_quality_report(spark, sf001).where(F.col("entity").isin("results", "sprints"))
    per = {(r["session_type"], r["batch_id"]): r["n"]
           for r in rejected.groupBy("session_type", "batch_id").agg(F.count("*").alias("n")).collect()}
    for r in rep.collect():
        st = "RACE" if r["entity"] == "results" else "SPRINT"
        assert per.get((st, r["batch_id"]), 0) + r["kept_rows"] == r["input_rows"]


def test_silver_keys_are_unique(spark, sf001):
    wh = warehouse_from_tables(spark, sf001)
    from pitwall.sources.entities import ENTITIES
    for name, e in ENTITIES.items():
        df = wh.silver[name]
        assert df.groupBy(*e.key).count().where("count > 1").count() == 0, name
