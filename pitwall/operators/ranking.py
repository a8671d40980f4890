"""Ranks and positions without sorting a whole group in one task.

Rows are first counted per value of the sort columns.  Running totals over these few
counts tell how many rows come before each value, and every row takes its number from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted_by(order: dict[str, bool]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if falling else F.col(c).asc_nulls_last() for c, falling in order.items()]


def with_rows_before(entries: DataFrame, group: list[str], order: dict[str, bool]) -> DataFrame:
    """Different rows with ``before``: how many rows of their ``group`` sort before them.

    ``order`` maps sort columns to whether they fall; nulls come last, and rows with equal values get the same number.
    No row may have a null ``group``.
    """
    columns, by = entries.columns, [*group, *order]
    # Both uses of the entries need every column and the count, so Spark computes them once.
    entries = entries.groupBy(*columns).agg(F.count("*").alias("_same")).where("_same > 0")
    counts = entries.groupBy(*by).agg(F.count("*").alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*group).orderBy(*_sorted_by(order)))
    before = counts.select(*[F.col(c).alias(f"_{c}") for c in by], (so_far - F.col("_n")).alias("before"))
    # A plain comparison of the group lets Spark use a filter on it for both sides.
    same = [F.col(c) == F.col(f"_{c}") for c in group] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order]
    return entries.join(before, reduce(lambda a, b: a & b, same)).select(*columns, "before")


def with_position(entries: DataFrame, group: str, measure: str, name: str, *ties: str) -> DataFrame:
    """Different rows with ``sort_position`` from 1: ``measure`` falling, then ``name`` and ``ties`` rising, nulls last.

    Only rows that agree on the measure and on the first letters of the name are sorted together.
    """
    started = entries.withColumn("_start", F.substring(name, 1, 3))
    counted = with_rows_before(started, [group], {measure: True, "_start": False})
    alike = Window.partitionBy(group, measure, "_start").orderBy(*[F.col(c).asc_nulls_last() for c in (name, *ties)])
    position = (F.col("before") + F.row_number().over(alike)).cast("int")
    return counted.withColumn("sort_position", position).drop("_start", "before")
