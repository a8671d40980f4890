"""Star-schema modelling: dimensions, the session-results fact and lookups.

All joins are equi-joins.  The nationality lookup has a fixed size and is
broadcast; every other join is left to Spark's size estimates and adaptive
execution, because dimensions grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.entities import LINEAGE

DIM_DRIVERS = ("driver_id", "driver_name", "date_of_birth", "nationality", "nationality_region")
DIM_CONSTRUCTORS = ("constructor_id", "constructor_name", "nationality", "nationality_region")
DIM_RACES = ("season", "round", "race_name", "race_date", "circuit_name", "locality", "country")
FACT = (
    "season", "round", "constructor_id", "driver_id", "grid_position", "completed_laps",
    "car_number", "points", "finish_position", "finish_position_text", "status",
    "session_type", "is_win", "is_podium", "has_points",
)
FACT_KEY = ("season", "round", "constructor_id", "driver_id", "session_type")


def with_region(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the nationality lookup; an unmapped nationality gives NULL."""
    ref = lookup.select(
        F.col("nationality").alias("_nat"), F.col("region").alias("nationality_region")
    )
    return df.join(F.broadcast(ref), df["nationality"] == ref["_nat"], "left").drop("_nat")


def dim_drivers(silver_drivers: DataFrame, lookup: DataFrame, *extra: str) -> DataFrame:
    """The driver dimension; ``extra`` names silver columns to keep beside it."""
    return with_region(silver_drivers, lookup).select(*DIM_DRIVERS, *extra)


def dim_constructors(silver_constructors: DataFrame, lookup: DataFrame, *extra: str) -> DataFrame:
    """The constructor dimension; ``extra`` names silver columns to keep beside it."""
    return with_region(silver_constructors, lookup).select(*DIM_CONSTRUCTORS, *extra)


def race_circuit_pairs(
    races: DataFrame, circuits: DataFrame, same_batch: bool, touched_by: list[str] | None = None
) -> DataFrame:
    """Races joined to their circuit; unmatched races are dropped (inner join).

    With ``same_batch`` the circuit row must carry the race row's batch_id,
    which is how a load limited to one batch pairs them.  A pair's ``batch_id`` is
    the greater one of its two rows, so it never falls when either is replaced.
    ``touched_by`` keeps the pairs of which one of these batches gave a row.
    """
    c = circuits.select(
        F.col("circuit_id").alias("_cid"), F.col("batch_id").alias("_cbatch"),
        "circuit_name", "locality", "country",
    )
    cond = races["circuit_id"] == c["_cid"]
    if same_batch:
        cond = cond & (races["batch_id"] == c["_cbatch"])
    pairs = races.join(c, cond, "inner")
    if touched_by is not None:
        pairs = pairs.where(F.col("batch_id").isin(touched_by) | F.col("_cbatch").isin(touched_by))
    return pairs.withColumn("batch_id", F.greatest("batch_id", "_cbatch")).select(*DIM_RACES, "batch_id")


def dim_races_batch_scope(kept_races: DataFrame, kept_circuits: DataFrame) -> DataFrame:
    """Race dimension of an ordered load in which each batch pairs only its own rows.

    ``kept_races``/``kept_circuits`` are the rows each batch keeps; the final
    dimension row of a race comes from the greatest batch that paired it.
    """
    pairs = race_circuit_pairs(kept_races, kept_circuits, same_batch=True)
    w = Window.partitionBy("season", "round").orderBy(F.col("batch_id").desc())
    return pairs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*DIM_RACES)


def dim_races_current(silver_races: DataFrame, silver_circuits: DataFrame, *extra: str) -> DataFrame:
    """Race dimension joining every race to its current circuit."""
    return race_circuit_pairs(silver_races, silver_circuits, same_batch=False).select(*DIM_RACES, *extra)


def dim_races_touched(silver_races: DataFrame, silver_circuits: DataFrame,
                      batches: list[str]) -> DataFrame:
    """Race dimension rows whose race or circuit was stamped by one of ``batches``.

    Refreshing exactly these pairs from the full silver tables after every
    load keeps the dimension equal to the join of the current silver tables.
    """
    return race_circuit_pairs(silver_races, silver_circuits, same_batch=False, touched_by=batches)


def session_flags(df: DataFrame) -> DataFrame:
    """is_win, is_podium and has_points; each NULL when its input is NULL."""
    return df.withColumns({
        "is_win": F.col("finish_position") == 1,
        "is_podium": F.col("finish_position").between(1, 3),
        "has_points": F.col("points") > 0,
    })


def fact_session_results(silver_results: DataFrame, silver_sprints: DataFrame, *extra: str) -> DataFrame:
    """Race and sprint results tagged by session type, with the three flags."""
    tagged = silver_results.withColumn("session_type", F.lit("RACE")).unionByName(
        silver_sprints.withColumn("session_type", F.lit("SPRINT"))
    )
    return session_flags(tagged).select(*FACT, *extra)


def landed_sessions(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Every landed result and sprint line as it came, with its session type and where its file lay in the landing store."""
    lines = results.withColumn("session_type", F.lit("RACE")).unionByName(sprints.withColumn("session_type", F.lit("SPRINT")))
    below = F.split_part("source_file", F.concat(F.lit("/"), "batch_id", F.lit("/")), F.lit(-1))
    landed = [c for c in results.columns if c not in LINEAGE]
    return lines.select("session_type", "batch_id", F.concat_ws("/", "batch_id", below).alias("landing_path"), *landed)
