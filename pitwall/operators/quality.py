"""Data-quality reports over bronze and the cleaned batches.

Counts are computed with pre-aggregation: rows are first reduced to one row
per (batch, key) or (batch, season) with map-side combining, and only those
counts shuffle, so a hot constructor or a back-filling first batch never
lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import is_decimal_text, is_integer_text, is_iso_date_text
from pitwall.operators import conform
from pitwall.sources.entities import ENTITIES, Entity


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_quality(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per entity and batch: input, NULL-key, duplicate and kept lines.

    input_rows = null_key_rows + duplicate_rows + kept_rows on every row.
    """
    return _union([conform.quality_counts(bronze[n], e) for n, e in ENTITIES.items()])


def rows_per_season(bronze_results: DataFrame) -> DataFrame:
    """Raw result lines per season value, NULL as its own row, in season order."""
    counts = bronze_results.groupBy("season").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    w = Window.orderBy(F.col("season").asc_nulls_last())
    return counts.withColumn("sort_position", F.row_number().over(w).cast("int"))


def cross_batch_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Session keys kept by more than one batch, with their first and last batch."""
    frames = []
    for name in ("results", "sprints"):
        e = ENTITIES[name]
        s = conform.require_keys(conform.to_silver_columns(bronze[name], e), e)
        per_batch = s.groupBy(*e.key, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_batch.groupBy(*e.key)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("batches"),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            )
            .where(F.col("batches") >= 2)
            .select(F.lit(e.session_type).alias("session_type"), *e.key, "batches",
                    "first_batch", "last_batch")
        )
    return _union(frames)


def late_season_rows(result_keys: DataFrame) -> DataFrame:
    """Per batch, kept keys of a season older than the newest season it delivers."""
    per_season = result_keys.groupBy("batch_id", "season").agg(F.count(F.lit(1)).alias("_n"))
    newest = per_season.groupBy("batch_id").agg(F.max("season").alias("_newest"))
    late = per_season.join(newest, "batch_id").where(F.col("season") < F.col("_newest"))
    return late.groupBy("batch_id").agg(
        F.sum("_n").cast("bigint").alias("late_rows"),
        F.count(F.lit(1)).cast("bigint").alias("older_seasons"),
    )


def change_summary(keys: DataFrame, entity: Entity | str) -> DataFrame:
    """Per batch: kept keys an ordered load inserts (first batch of the key) or updates."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    first = keys.groupBy(*e.key).agg(F.min("batch_id").alias("batch_id"))
    both = keys.select("batch_id", F.lit(0).alias("_first")).unionByName(
        first.select("batch_id", F.lit(1).alias("_first"))
    )
    return both.groupBy("batch_id").agg(
        F.sum("_first").cast("bigint").alias("inserted_keys"),
        F.count_if(F.col("_first") == 0).alias("_keys"),
    ).select(
        F.lit(e.name).alias("entity"), "batch_id", "inserted_keys",
        (F.col("_keys") - F.col("inserted_keys")).alias("updated_keys"),
    )


def batch_change_summary(bronze: dict[str, DataFrame]) -> DataFrame:
    return _union([change_summary(conform.batch_keys(bronze[n], e), e) for n, e in ENTITIES.items()])


def rejected_session_lines(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """Result or sprint lines that cleaning drops, each with its reason.

    A line is ``null_key`` when a key column is NULL, else ``duplicate`` when
    it is not the line the batch keeps for its key (same order as cleaning).
    Equal lines are counted first, so a much repeated one travels as a single row.  The
    kept line is told by its values, and all copies but one of it are duplicates.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    s = conform.to_silver_columns(bronze, e).select(*e.output_columns).withColumn("_ok", conform.key_present(e))
    lines = (
        s.where("_ok").groupBy(*e.output_columns).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_rank", conform.dedup_rank_key(e))
    )
    kept = lines.groupBy("batch_id", *e.key).agg(F.min("_rank").alias("_kept"))
    dropped = lines.join(kept, ["batch_id", *e.key]).withColumn(
        "_copies", F.col("_copies") - (F.col("_rank") == F.col("_kept")).cast("int")
    ).where("_copies > 0")
    # One row per copy again, in two steps: no array holds more than the root of the count.
    width = F.ceil(F.sqrt("_copies"))
    duplicates = (
        dropped.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"), width)))
        .withColumn("_copy", F.explode(F.sequence("_start", F.least(F.col("_start") + width - 1, F.col("_copies")))))
        .select(*s.columns[:-1], F.lit(True).alias("_ok"), F.lit("duplicate").alias("reason"))
    )
    null_keys = s.where(~F.col("_ok")).withColumn("reason", F.lit("null_key"))
    return null_keys.unionByName(duplicates).select(
        F.lit(e.session_type).alias("session_type"), "batch_id",
        F.element_at(F.split("source_file", "/"), -1).alias("file_name"),
        "season", "round", F.col("constructor_id").alias("constructorId"),
        F.col("driver_id").alias("driverId"), "points",
        F.col("finish_position").alias("position"), "status", "reason",
    )


def race_file_validation(race_lines: DataFrame) -> DataFrame:
    """Race-file lines a strict typed read rejects, with the first failing column."""
    season_bad = F.col("season").isNotNull() & ~F.coalesce(is_integer_text("season"), F.lit(False))
    round_bad = F.col("round").isNotNull() & ~F.coalesce(is_integer_text("round"), F.lit(False))
    date_bad = F.col("date").isNotNull() & ~F.coalesce(is_iso_date_text("date"), F.lit(False))
    failed = (
        F.when(season_bad, F.lit("season")).when(round_bad, F.lit("round"))
        .when(date_bad, F.lit("date"))
    )
    return (
        race_lines.withColumn("failed_column", failed)
        .where(F.col("failed_column").isNotNull())
        .select("batch_id", "file_name", "season", "round", "date", "failed_column")
    )


def circuit_parse_report(circuit_lines: DataFrame) -> DataFrame:
    """Per batch: lines, coordinates a permissive read turns NULL, and NULL ids."""
    lat_bad = F.col("lat").isNotNull() & ~F.coalesce(is_decimal_text("lat"), F.lit(False))
    long_bad = F.col("long").isNotNull() & ~F.coalesce(is_decimal_text("long"), F.lit(False))
    return circuit_lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(lat_bad).cast("bigint").alias("lat_unparsed"),
        F.count_if(long_bad).cast("bigint").alias("long_unparsed"),
        F.count_if(F.col("circuitId").isNull()).cast("bigint").alias("null_id"),
    )


def unmapped_nationalities(dim_drivers: DataFrame, dim_constructors: DataFrame) -> DataFrame:
    """Nationalities the region lookup does not map, per entity, with their row counts."""
    def one(dim: DataFrame, entity: str) -> DataFrame:
        return (
            dim.where(F.col("nationality_region").isNull())
            .groupBy("nationality").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(entity).alias("entity"), "nationality", "rows")
        )
    return one(dim_drivers, "driver").unionByName(one(dim_constructors, "constructor"))


def orphan_session_results(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Fact rows whose driver has no dimension row (they vanish from driver standings)."""
    return fact.join(dim_drivers.select("driver_id"), "driver_id", "left_anti").select(
        "season", "round", "constructor_id", "driver_id", "session_type", "points"
    )


def races_missing_circuit(
    silver_races: DataFrame, silver_circuits: DataFrame, dim_races: DataFrame
) -> DataFrame:
    """Silver races absent from the race dimension, and why."""
    missing = silver_races.join(dim_races.select("season", "round"), ["season", "round"], "left_anti")
    known = silver_circuits.select(F.col("circuit_id").alias("_cid"), F.lit(True).alias("_known"))
    return (
        missing.join(known, missing["circuit_id"] == known["_cid"], "left")
        .select(
            "season", "round", "circuit_id",
            F.when(F.col("_known").isNull(), F.lit("unknown_circuit"))
            .otherwise(F.lit("not_paired")).alias("reason"),
        )
    )


def audit_classifications(fact: DataFrame) -> DataFrame:
    """Sessions whose classification contradicts itself: one row per session and broken rule, with the number of findings.

    ``missing_position``: numbers from 1 to the last position that nobody holds.  ``shared_position``: positions
    that several rows hold.  ``repeated_driver``: drivers with several rows.  ``points_order``: rows with more
    points than one placed better.  Rows without a position count for repeated drivers only.
    """
    session = ["season", "round", "session_type"]
    placed, position = F.col("finish_position").isNotNull(), Window.partitionBy(*session, "finish_position")
    driver = Window.partitionBy(*session, "driver_id")
    better = Window.partitionBy(*session).orderBy("finish_position").rangeBetween(Window.unboundedPreceding, -1)
    # All windows share the session's shuffle; the first row of a position or driver speaks for it.
    rows = fact.select(*session, "finish_position", "driver_id", "points").select(
        *session, "finish_position",
        (placed & (F.row_number().over(position.orderBy("driver_id")) == 1)).alias("held"), F.count("*").over(position).alias("holders"),
        (F.row_number().over(driver.orderBy("finish_position")) == 1).alias("first"), F.count("*").over(driver).alias("starts"),
        (placed & (F.col("points") > F.min(F.when(placed, F.col("points"))).over(better))).alias("above"),
    )
    found = rows.groupBy(*session).agg(
        (F.greatest(F.max("finish_position"), F.lit(0)) - F.count_if(F.col("held") & (F.col("finish_position") >= 1))).alias("missing_position"),
        F.count_if(F.col("held") & (F.col("holders") > 1)).alias("shared_position"),
        F.count_if(F.col("first") & (F.col("starts") > 1)).alias("repeated_driver"), F.count_if("above").alias("points_order"),
    )
    rules = ("missing_position", "shared_position", "repeated_driver", "points_order")
    broken = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("findings")) for r in rules]))
    return found.select(*session, broken.alias("b")).select(*session, "b.rule", "b.findings").where("findings > 0")
