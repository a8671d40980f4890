"""Keyed upserts without a transactional table format.

=================  ==========================================================
Case               Output row
=================  ==========================================================
target only        unchanged
source only        inserted, created and updated timestamps = now
both, guard true   source values and updated_timestamp; created kept
both, guard false  unchanged (a NULL guard counts as false)
=================  ==========================================================

With ``guarded=True`` the guard is ``source.batch_id >= target.batch_id``
compared as text, so a replay of the same batch is accepted again and an
older batch never overwrites a newer one.  The source must hold one row per
key, or the join would multiply target rows.

No join carries a hint: Spark compares the source's bytes with its broadcast
threshold, so a small batch leaves the target unshuffled and a large one is
merged by a shuffle, with the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.sources.entities import AUDIT


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: tuple[str, ...] | list[str],
    guarded: bool,
    now: Column,
) -> DataFrame:
    """The target after merging ``source`` (same value columns, audit excluded).

    A left join decides each target row; the source rows whose key the target
    lacks are the inserts.  Both read the source, so it should be stored.
    """
    value_cols = [c for c in source.columns if c not in AUDIT]
    stamped = {"created_timestamp": now, "updated_timestamp": now}
    if target is None:
        return source.select(*value_cols).withColumns(stamped)
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in value_cols], F.lit(True).alias("_s"))
    same_key = reduce(lambda a, b: a & b, [target[k] == s[f"s_{k}"] for k in key])
    guard = (F.col("s_batch_id") >= F.col("batch_id")) if guarded else F.lit(True)
    take = F.col("_s").isNotNull() & F.coalesce(guard, F.lit(False))
    kept = target.join(s, same_key, "left").select(
        *[F.when(take, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
        F.col("created_timestamp"),
        F.when(take, now).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"),
    )
    present = target.select(*key).join(source.select(*key), list(key), "left_semi")
    inserted = source.join(present, list(key), "left_anti").select(*value_cols).withColumns(stamped)
    return kept.unionByName(inserted)
