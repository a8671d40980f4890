"""Conformance: project and rename, validate keys, deduplicate, standardise text.

The steps run in the order the silver layer needs them:

1. ``to_silver_columns``  rename landing columns, drop ``url`` and the name
   struct, derive ``driver_name``;
2. ``require_keys``       drop rows with a NULL required column;
3. ``clean_batches``      keep one row per key *and batch* (deterministic:
   the entity's priority, then every other column ascending, NULLs last,
   values as landed), then title-case;
4. ``latest_per_key``     one row per key from the greatest batch_id, which
   is what any sequence of guarded upserts converges to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import join_names, title_case
from pitwall.sources.entities import ENTITIES, LINEAGE, Entity


#: Lines of which one task chooses the rows to keep; more lines take more tasks, not larger ones.
LINES_PER_TASK = 400_000


def _entity(entity: Entity | str) -> Entity:
    return ENTITIES[entity] if isinstance(entity, str) else entity


def to_silver_columns(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """Rename into silver names and drop url; drivers get driver_name as landed."""
    e = _entity(entity)
    back = {v: k for k, v in e.renames.items()}
    cols = [F.col(back.get(c, c)).alias(c) for c in e.silver_columns]
    cols += [F.col(c) for c in LINEAGE]
    if e.name == "drivers":
        cols.append(join_names(" ", "name.givenName", "name.familyName").alias("driver_name"))
    return bronze.select(*cols)


def key_present(entity: Entity | str) -> Column:
    """True when every required silver column is non-NULL (empty strings pass)."""
    e = _entity(entity)
    cond = F.lit(True)
    for c in e.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_keys(df: DataFrame, entity: Entity | str) -> DataFrame:
    return df.where(key_present(entity))


def dedup_order(entity: Entity | str) -> list[Column]:
    """Which duplicate of a key survives in a batch: the first by this order."""
    e = _entity(entity)
    order: list[Column] = []
    for c, desc in e.priority:
        order.append(F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last())
    others = [c for c in e.output_columns if c not in e.key and c != "batch_id"]
    order += [F.col(c).asc_nulls_last() for c in others]
    return order


def dedup_rank_key(entity: Entity | str) -> Column:
    """The dedup order as one struct whose minimum is the surviving row.

    Each column becomes (is NULL, value) so NULLs sort last; descending
    numeric columns are negated.  Used with ``min_by`` so the survivor of a
    (batch, key) group is found by partial (map-side) aggregation.
    """
    e = _entity(entity)
    fields: list[Column] = []
    i = 0
    for c, desc in e.priority:
        v = -F.col(c) if desc else F.col(c)
        fields += [F.col(c).isNull().alias(f"n{i}"), v.alias(f"v{i}")]
        i += 1
    for c in [c for c in e.output_columns if c not in e.key and c != "batch_id"]:
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
        i += 1
    return F.struct(*fields)


def by_key(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """Valid rows under their silver names, a key's rows together in one task.

    Spark's usual number of tasks serves until each would sort more than :data:`LINES_PER_TASK` lines.
    Only session lines come in such numbers, so no others are counted.
    """
    e = _entity(entity)
    rows = require_keys(to_silver_columns(bronze, e), e)
    if e.session_type is None:
        return rows
    tasks = -(-bronze.count() // LINES_PER_TASK)
    usual = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *e.key) if tasks > usual else rows


def standardise(df: DataFrame, entity: Entity | str) -> DataFrame:
    e = _entity(entity)
    return df.withColumns({c: title_case(c) for c in e.title_cased})


def clean_batches(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """One standardised row per business key and batch (the rows a batch keeps)."""
    e = _entity(entity)
    s = by_key(bronze, e)
    w = Window.partitionBy("batch_id", *e.key).orderBy(*dedup_order(e))
    kept = s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return standardise(kept, e).select(*e.output_columns)


def clean_lines(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """Every valid line, standardised; for lines that share their key with no other."""
    e = _entity(entity)
    return standardise(require_keys(to_silver_columns(bronze, e), e), e).select(*e.output_columns)


def batch_keys(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """The (batch, key) pairs that cleaning keeps, without choosing the row of each."""
    e = _entity(entity)
    return require_keys(to_silver_columns(bronze, e), e).select("batch_id", *e.key).distinct()


def latest_per_key(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """One row per key: the batch's kept row from the greatest batch_id holding it.

    This is the silver table an ordered load (or any order, thanks to the
    batch_id guard) converges to, computed with one shuffle on the key.
    """
    e = _entity(entity)
    s = by_key(bronze, e)
    w = Window.partitionBy(*e.key).orderBy(F.col("batch_id").desc(), *dedup_order(e))
    kept = s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return standardise(kept, e).select(*e.output_columns)


def with_audit(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Stamp created_timestamp and updated_timestamp with the load time."""
    t = now if now is not None else F.current_timestamp()
    return df.withColumns({"created_timestamp": t, "updated_timestamp": t})


def quality_counts(bronze: DataFrame, entity: Entity | str) -> DataFrame:
    """Per batch: input, NULL-key, duplicate and kept line counts, in one aggregate.

    Duplicates are counted with a pre-aggregation on (batch, key), so a hot
    key never gathers its rows in one task; only the per-key counts shuffle.
    """
    e = _entity(entity)
    land = list(e.required_landing)
    keyl = list(e.key_landing)
    ok = F.lit(True)
    for c in land:
        ok = ok & F.col(c).isNotNull()
    per_key = (
        bronze.select("batch_id", *keyl, ok.alias("_ok"))
        .groupBy("batch_id", "_ok", *keyl)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_key.groupBy("batch_id")
        .agg(
            F.sum("_n").alias("input_rows"),
            F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
            F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n") - 1)), F.lit(0)).alias("duplicate_rows"),
            F.count_if(F.col("_ok")).alias("kept_rows"),
        )
        .select(
            F.lit(e.name).alias("entity"), "batch_id",
            F.col("input_rows").cast("bigint"), F.col("null_key_rows").cast("bigint"),
            F.col("duplicate_rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
        )
    )
