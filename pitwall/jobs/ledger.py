"""Queries over the batch ledger and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import ledger as ops


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/batch_ledger.parquet")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/landing_files.parquet")


def ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: current status, ledger rows, first start and last update."""
    return ops.ledger_status(_ledger(spark, tables_dir))


def stuck_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches left in_progress that later completed batches overtook."""
    return ops.stuck_batches(_ledger(spark, tables_dir))


def landing_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing folders that hold data."""
    return ops.landing_batches(_listing(spark, tables_dir))


def batch_session_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's race and sprint result files, picked by name prefix."""
    return ops.batch_session_files(_listing(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest landed batch the ledger does not track yet."""
    return ops.next_batch(_listing(spark, tables_dir), _ledger(spark, tables_dir))
