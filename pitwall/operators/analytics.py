"""Standings, career totals, leaderboards and the dashboard's queries.

Aggregation always happens before any join with a dimension: the fact is
reduced to one row per (season, entity id) with partial (map-side)
aggregation, so the shuffle carries pre-aggregated rows and a hot id never
collects its raw rows in one task.  Ranks and positions come from counts per
score (``ranking``), so no task sorts a whole season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import with_position, with_rows_before

STANDINGS_MEASURES = ("race_starts", "total_points", "number_of_wins", "number_of_podiums")


def _season_totals(fact: DataFrame, id_col: str) -> DataFrame:
    return fact.groupBy("season", id_col).agg(
        F.count(F.lit(1)).alias("race_starts"),
        F.sum("points").alias("total_points"),
        F.count_if(F.col("is_win")).alias("number_of_wins"),
        F.count_if(F.col("is_podium")).alias("number_of_podiums"),
    )


def rank_seasons(df: DataFrame, *within: str) -> DataFrame:
    """Rank a season's entries by points, then wins; ties share a rank, and unknown points come last."""
    counted = with_rows_before(df, ["season", *within], {"total_points": True, "number_of_wins": True})
    return counted.withColumn("standing", F.col("before") + 1)


def driver_standings(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Per season and driver: starts, points, wins, podiums and standing.

    Facts whose driver is not in the dimension vanish (inner join); both
    session types count.  Ties on (points, wins) share a rank.
    """
    totals = _season_totals(fact, "driver_id")
    dims = dim_drivers.select("driver_id", "driver_name", "nationality")
    joined = totals.join(dims, "driver_id", "inner")
    return rank_seasons(joined).select(
        F.col("season"), "driver_id", "driver_name", "nationality",
        F.col("race_starts").cast("bigint"), F.col("total_points").cast("double"),
        F.col("number_of_wins").cast("bigint"), F.col("number_of_podiums").cast("bigint"),
        F.col("standing").cast("int"),
    )


def constructor_standings(fact: DataFrame, dim_constructors: DataFrame) -> DataFrame:
    """Per season and constructor, counting every car entry in races and sprints."""
    totals = _season_totals(fact, "constructor_id")
    dims = dim_constructors.select("constructor_id", "constructor_name", "nationality")
    joined = totals.join(dims, "constructor_id", "inner")
    return rank_seasons(joined).select(
        F.col("season"), "constructor_id", "constructor_name", "nationality",
        F.col("race_starts").cast("bigint"), F.col("total_points").cast("double"),
        F.col("number_of_wins").cast("bigint"), F.col("number_of_podiums").cast("bigint"),
        F.col("standing").cast("int"),
    )


def champions(standings: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Every entry ranked first in its season, ties included."""
    return standings.where(F.col("standing") == 1).select(
        "season", id_col, name_col, "nationality", "total_points", "number_of_wins"
    )


def career_totals(standings: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Career totals per id over its standings rows, titles counted as rank-1 seasons.

    Name and nationality come from the dimension and so are the same on every
    row of an id; ``max`` picks that value deterministically.
    """
    return standings.groupBy(id_col).agg(
        F.max(name_col).alias(name_col),
        F.max("nationality").alias("nationality"),
        F.count(F.lit(1)).cast("bigint").alias("seasons"),
        F.sum("race_starts").cast("bigint").alias("race_starts"),
        F.sum("total_points").alias("total_points"),
        F.sum("number_of_wins").cast("bigint").alias("wins"),
        F.sum("number_of_podiums").cast("bigint").alias("podiums"),
        F.count_if(F.col("standing") == 1).cast("bigint").alias("championships"),
    )


def greatness_score(titles: Column, wins: Column, podiums: Column) -> Column:
    """100 per title, 10 per win and 3 per podium."""
    return (titles * 100 + wins * 10 + podiums * 3).cast("bigint")


def dominant_drivers(driver_standings_df: DataFrame, k: int = 10) -> DataFrame:
    """Top-k all-time drivers with at least one title, grouped by name and nationality.

    The limit is the feature: this is a top-k report.  Ties are broken by
    name then nationality so the cut is deterministic.
    """
    careers = (
        driver_standings_df.groupBy("driver_name", "nationality")
        .agg(
            F.sum("race_starts").cast("bigint").alias("race_starts"),
            F.sum("number_of_wins").cast("bigint").alias("total_wins"),
            F.sum("number_of_podiums").cast("bigint").alias("total_podiums"),
            F.sum("total_points").alias("total_points"),
            F.count_if(F.col("standing") == 1).cast("bigint").alias("total_championships"),
        )
        .where(F.col("total_championships") >= 1)
        .withColumn(
            "greatness_score",
            greatness_score(F.col("total_championships"), F.col("total_wins"), F.col("total_podiums")),
        )
    )
    return careers.orderBy(
        F.col("greatness_score").desc(), F.col("driver_name").asc_nulls_last(),
        F.col("nationality").asc_nulls_last(),
    ).limit(k)


def wins_by_region(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Starts, points, wins and podiums per season and driver nationality region."""
    totals = _season_totals(fact, "driver_id")
    regions = dim_drivers.select("driver_id", "nationality_region")
    return (
        totals.join(regions, "driver_id", "inner")
        .groupBy("season", "nationality_region")
        .agg(
            F.sum("race_starts").cast("bigint").alias("race_starts"),
            F.sum("total_points").alias("total_points"),
            F.sum("number_of_wins").cast("bigint").alias("wins"),
            F.sum("number_of_podiums").cast("bigint").alias("podiums"),
        )
    )


def session_counts_by_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("season", "session_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("is_win")).cast("bigint").alias("wins"),
    )


def teammate_duels(fact: DataFrame) -> DataFrame:
    """How often each of two teammates finished ahead, per season and constructor.

    Teammates share a session and a constructor; ``driver_a`` is the id that sorts
    first.  Sessions without two different positions count in ``sessions`` only.
    """
    session = ["season", "round", "session_type", "constructor_id"]
    cars = fact.select(*session, F.col("driver_id").alias("driver_a"), F.col("finish_position").alias("_a"))
    others = fact.select(*session, F.col("driver_id").alias("driver_b"), F.col("finish_position").alias("_b"))
    return cars.join(others, session).where("driver_a < driver_b").groupBy(
        "season", "constructor_id", "driver_a", "driver_b"
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_a") < F.col("_b")).alias("a_ahead"),
        F.count_if(F.col("_b") < F.col("_a")).alias("b_ahead"),
    )


def circuit_record_winners(
    fact: DataFrame, races: DataFrame, circuits: DataFrame, dim_drivers: DataFrame
) -> DataFrame:
    """The drivers with the most race wins at each circuit, ties included.

    Wins whose race, circuit or driver is unknown do not count.  Wins are counted
    per circuit and driver before names join them.
    """
    won = fact.where((F.col("session_type") == "RACE") & F.col("is_win")).select("season", "round", "driver_id")
    wins = (
        won.join(races.select("season", "round", "circuit_id"), ["season", "round"])
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"), F.min("season").alias("first_win"), F.max("season").alias("last_win"))
        .join(dim_drivers.select("driver_id", "driver_name"), "driver_id")
        .join(circuits.select("circuit_id", "circuit_name", "country"), "circuit_id")
    )
    most = wins.groupBy("circuit_id").agg(F.max("wins").alias("wins"))
    return wins.join(most, ["circuit_id", "wins"]).select(
        "circuit_id", "driver_id", "circuit_name", "country", "driver_name", "wins", "first_win", "last_win"
    )


def constructor_reliability(fact: DataFrame) -> DataFrame:
    """How often each constructor's cars retired in a season, and the status that stopped them most.

    A blank or unknown status is a retirement without a cause; equally frequent causes give the first by text.
    """
    retired = F.coalesce(F.col("finish_position_text") == "R", F.lit(False))
    cause = F.when(retired, F.nullif(F.trim(F.lower("status")), F.lit("")))
    counts = fact.groupBy("season", "constructor_id", retired.alias("retired"), cause.alias("cause")).agg(F.count("*").alias("n"))
    main = F.min(F.when(F.col("cause").isNotNull(), F.struct((-F.col("n")).alias("n"), "cause")))
    found = counts.groupBy("season", "constructor_id").agg(
        F.sum("n").alias("entries"), F.sum(F.when(F.col("retired"), F.col("n")).otherwise(0)).alias("retirements"), main.alias("main"))
    return found.select(
        "season", "constructor_id", "entries", "retirements", (F.col("retirements") / F.col("entries")).alias("retirement_share"),
        F.col("main.cause").alias("main_cause"), F.coalesce(-F.col("main.n"), F.lit(0)).cast("bigint").alias("main_cause_retirements"),
    )


# Dashboard queries -----------------------------------------------------------

DEFAULT_SEASON = 2025


def season_table(standings: DataFrame, name_col: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """One season's table: position, name, nationality, points, wins, season.

    The filter sits above the rank, on the window's partition column, so
    Spark pushes it below the window without changing any rank.
    """
    return standings.where(F.col("season") == season).select(
        F.col("standing").alias("position"), name_col, "nationality", "total_points",
        "number_of_wins", "season",
    )


def season_options(standings: DataFrame, default: int = DEFAULT_SEASON) -> DataFrame:
    """Distinct seasons, newest first, flagging the default choice."""
    seasons = standings.select("season").distinct()
    w = Window.orderBy(F.col("season").desc())
    return seasons.select(
        "season",
        F.row_number().over(w).cast("int").alias("sort_position"),
        (F.col("season") == default).alias("is_default"),
    )


def points_by_driver(standings: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    rows = standings.where(F.col("season") == season).select("season", "driver_id", "driver_name", "total_points")
    return with_position(rows, "season", "total_points", "driver_name", "driver_id").drop("season")


def points_by_name(
    standings: DataFrame, name_col: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    grouped = (
        standings.where(F.col("season") == season)
        .groupBy("season", name_col).agg(F.sum("total_points").alias("total_points"))
    )
    return with_position(grouped, "season", "total_points", name_col).drop("season")


def wins_share(standings: DataFrame, name_col: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Each name's share of one season's wins; NULL when the season has none."""
    grouped = (
        standings.where(F.col("season") == season)
        .groupBy("season", name_col).agg(F.sum("number_of_wins").cast("bigint").alias("wins"))
        .distinct()
    )
    total = grouped.groupBy("season").agg(F.sum("wins").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("wins") / F.col("_total")).cast("double")
    return grouped.join(total, "season").select(name_col, "wins", share.alias("share"))


def championships_by_driver(dominant: DataFrame) -> DataFrame:
    return dominant.groupBy("driver_name").agg(
        F.sum("total_championships").cast("bigint").alias("total_championships")
    )


def greatness_by_driver(dominant: DataFrame) -> DataFrame:
    grouped = dominant.groupBy("driver_name").agg(
        F.sum("greatness_score").cast("bigint").alias("greatness_score")
    )
    w = Window.orderBy(F.col("greatness_score").desc_nulls_last(), F.col("driver_name").asc_nulls_last())
    return grouped.withColumn("sort_position", F.row_number().over(w).cast("int"))
