"""The warehouse an ordered load produces, computed lazily in one pass.

Loading batches one by one with the batch_id guard converges, in any order,
to "per key, the row kept by the greatest batch holding it".  That state can
be computed straight from all bronze rows with one shuffle per entity on its
business key, with no intermediate writes, so queries over the warehouse can
run as a single Catalyst-optimised plan from the raw lines.

The race dimension is the one table that depends on the per-batch history:
in batch scope each batch pairs only its own race and circuit rows, so it is
built from the rows each batch keeps rather than from the final silver rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.lookup import nationality_region
from pitwall.operators import analytics, conform, model
from pitwall.sources.entities import ENTITIES


@dataclass
class WarehouseState:
    """Silver and gold tables as DataFrames (lazy plans, nothing materialised)."""

    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    gold: dict[str, DataFrame]

    @property
    def fact(self) -> DataFrame:
        return self.gold["fact_session_results"]

    def scoring_fact(self) -> DataFrame:
        """The fact's key, points and flags only, as the rankings need them.

        Rows of a key that tie on (points, finish_position) give the same
        points and flags whichever of them the full tie-break keeps, so this
        fact orders only by batch and those two columns and shuffles a
        narrow row instead of the whole session line.
        """
        if self.bronze is None:
            return self.fact
        return scoring_rows(self.bronze)

    def driver_standings(self) -> DataFrame:
        return analytics.driver_standings(self.scoring_fact(), self.gold["dim_drivers"])

    def constructor_standings(self) -> DataFrame:
        return analytics.constructor_standings(self.scoring_fact(), self.gold["dim_constructors"])


def rebuild(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    races_scope: str = "batch",
    now: Column | None = None,
) -> WarehouseState:
    """Silver and gold of an ordered load over every batch present in ``bronze``.

    ``races_scope`` is ``"batch"`` (a race pairs with its circuit only inside
    one batch) or ``"current"`` (every race joins its current circuit).
    """
    t = now if now is not None else F.current_timestamp()
    silver = {
        name: conform.with_audit(conform.latest_per_key(bronze[name], e), t)
        for name, e in ENTITIES.items()
    }
    lookup = nationality_region(spark)
    if races_scope == "batch":
        races = model.dim_races_batch_scope(
            conform.clean_batches(bronze["races"], "races"),
            conform.clean_batches(bronze["circuits"], "circuits"),
        )
    elif races_scope == "current":
        races = model.dim_races_current(silver["races"], silver["circuits"])
    else:
        raise ValueError(f"unknown races_scope {races_scope!r}")
    gold = {
        "ref_nationality_region": lookup,
        "dim_races": conform.with_audit(races, t),
        "dim_constructors": conform.with_audit(model.dim_constructors(silver["constructors"], lookup), t),
        "dim_drivers": conform.with_audit(model.dim_drivers(silver["drivers"], lookup), t),
        "fact_session_results": conform.with_audit(
            model.fact_session_results(silver["results"], silver["sprints"]), t
        ),
    }
    return WarehouseState(bronze=bronze, silver=silver, gold=gold)


def scoring_rows(bronze: dict[str, DataFrame], per_batch: bool = False) -> DataFrame:
    """Key, points and flags of each session result: its latest row, or with ``per_batch`` that of every batch."""
    frames = []
    for name in ("results", "sprints"):
        e = ENTITIES[name]
        lines = conform.require_keys(conform.to_silver_columns(bronze[name], e), e).select(*e.key, "batch_id", "points", "finish_position")
        best = [F.col("points").desc_nulls_last(), F.col("finish_position").asc_nulls_last()]
        w = Window.partitionBy("batch_id", *e.key).orderBy(*best) if per_batch else Window.partitionBy(*e.key).orderBy(F.col("batch_id").desc(), *best)
        # A key's rows of all batches together, so that comparing them later needs no second shuffle.
        lines = lines.repartition(*e.key) if per_batch else lines
        kept = lines.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        columns = [*e.key, "points", "finish_position", *(["batch_id"] if per_batch else [])]
        frames.append(kept.select(*columns, F.lit(e.session_type).alias("session_type")))
    return model.session_flags(frames[0].unionByName(frames[1]))


def bronze_up_to(bronze: dict[str, DataFrame], as_of_batch: str) -> dict[str, DataFrame]:
    """Bronze restricted to batches with batch_id <= ``as_of_batch`` (as text)."""
    return {k: v.where(F.col("batch_id") <= F.lit(as_of_batch)) for k, v in bronze.items()}


def bronze_before(bronze: dict[str, DataFrame], batch_id: str) -> dict[str, DataFrame]:
    """Bronze restricted to batches strictly below ``batch_id`` (as text)."""
    return {k: v.where(F.col("batch_id") < F.lit(batch_id)) for k, v in bronze.items()}
