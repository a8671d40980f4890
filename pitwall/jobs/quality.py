"""Data-quality reports over the landed batches and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.jobs.common import warehouse_from_tables
from pitwall.operators import conform, quality
from pitwall.sources.tables import bronze_tables, read_lines


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and batch, landed lines split into kept, NULL-key and duplicate lines."""
    return quality.batch_quality(bronze_tables(spark, tables_dir))


def null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and batch, landed lines dropped because a key column is NULL."""
    return batch_quality_report(spark, tables_dir).select("entity", "batch_id", "null_key_rows")


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and batch, valid lines dropped by deduplication on the business key."""
    return batch_quality_report(spark, tables_dir).select("entity", "batch_id", "duplicate_rows")


def rows_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result lines per season across all batches, in season order."""
    return quality.rows_per_season(bronze_tables(spark, tables_dir)["results"])


def cross_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and sprint keys delivered by more than one batch."""
    return quality.cross_batch_keys(bronze_tables(spark, tables_dir))


def late_season_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, kept result rows of seasons older than the batch's newest season."""
    return quality.late_season_rows(conform.batch_keys(bronze_tables(spark, tables_dir)["results"], "results"))


def batch_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and batch, keys an ordered load inserts and keys it updates."""
    return quality.batch_change_summary(bronze_tables(spark, tables_dir))


def rejected_session_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and sprint lines that cleaning drops, with their reason."""
    bronze = bronze_tables(spark, tables_dir)
    return quality.rejected_session_lines(bronze["results"], "results").unionByName(
        quality.rejected_session_lines(bronze["sprints"], "sprints")
    )


def race_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race-file lines a strict typed read rejects."""
    return quality.race_file_validation(read_lines(spark, tables_dir, "races"))


def circuit_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, circuit lines with unparsable coordinates or no circuit id."""
    return quality.circuit_parse_report(read_lines(spark, tables_dir, "circuits"))


def unmapped_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension nationalities the region lookup does not map."""
    wh = warehouse_from_tables(spark, tables_dir)
    return quality.unmapped_nationalities(wh.gold["dim_drivers"], wh.gold["dim_constructors"])


def orphan_session_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose driver is missing from the driver dimension."""
    wh = warehouse_from_tables(spark, tables_dir)
    return quality.orphan_session_results(wh.scoring_fact(), wh.gold["dim_drivers"])


def races_missing_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver races the batch-scoped race dimension lacks, and why."""
    wh = warehouse_from_tables(spark, tables_dir)
    return quality.races_missing_circuit(
        wh.silver["races"], wh.silver["circuits"], wh.gold["dim_races"]
    )


def audit_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose loaded classification contradicts itself, by broken rule."""
    return quality.audit_classifications(warehouse_from_tables(spark, tables_dir).scoring_fact())
