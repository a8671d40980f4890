"""Shared entry points of the query functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitwall.plans.rebuild import WarehouseState, bronze_up_to, rebuild
from pitwall.sources.tables import bronze_tables


def warehouse_from_tables(
    spark: SparkSession, tables_dir: str, races_scope: str = "batch", as_of_batch: str | None = None
) -> WarehouseState:
    """The warehouse after an ordered load of every landed batch (or those up to a batch)."""
    bronze = bronze_tables(spark, tables_dir)
    if as_of_batch is not None:
        bronze = bronze_up_to(bronze, as_of_batch)
    return rebuild(spark, bronze, races_scope=races_scope)
