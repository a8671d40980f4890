"""Standings, champions, careers and leaderboards after the ordered load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.common import warehouse_from_tables
from pitwall.operators import analytics, conform, history
from pitwall.operators.title_race import title_race as leaders_by_round
from pitwall.plans.rebuild import bronze_before, bronze_up_to, rebuild, scoring_rows
from pitwall.sources.entities import ENTITIES
from pitwall.sources.tables import bronze_tables


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked per season by points then wins, over races and sprints."""
    return warehouse_from_tables(spark, tables_dir).driver_standings()


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructors ranked per season by points then wins, counting every car entry."""
    return warehouse_from_tables(spark, tables_dir).constructor_standings()


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver ranked first in a season, ties included."""
    return analytics.champions(driver_standings(spark, tables_dir), "driver_id", "driver_name")


def constructor_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constructor ranked first in a season, ties included."""
    return analytics.champions(
        constructor_standings(spark, tables_dir), "constructor_id", "constructor_name"
    )


def driver_career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons, starts, points, wins, podiums and titles of every driver id."""
    return analytics.career_totals(driver_standings(spark, tables_dir), "driver_id", "driver_name")


def constructor_career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons, entries, points, wins, podiums and titles of every constructor id."""
    return analytics.career_totals(
        constructor_standings(spark, tables_dir), "constructor_id", "constructor_name"
    )


def wins_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, points, wins and podiums per season and driver nationality region."""
    wh = warehouse_from_tables(spark, tables_dir)
    return analytics.wins_by_region(wh.scoring_fact(), wh.gold["dim_drivers"])


def session_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and wins per season and session type."""
    return analytics.session_counts_by_type(warehouse_from_tables(spark, tables_dir).scoring_fact())


def dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten all-time drivers with a title, by 100 per title, 10 per win, 3 per podium."""
    return analytics.dominant_drivers(driver_standings(spark, tables_dir))


def season_driver_table(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """One season's driver table as the dashboard shows it."""
    return analytics.season_table(driver_standings(spark, tables_dir), "driver_name", season)


def season_constructor_table(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """One season's constructor table as the dashboard shows it."""
    return analytics.season_table(constructor_standings(spark, tables_dir), "constructor_name", season)


def season_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons offered by the season picker, newest first, 2025 the default."""
    return analytics.season_options(driver_standings(spark, tables_dir))


def points_by_driver(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Points of each driver in one season, highest first."""
    return analytics.points_by_driver(driver_standings(spark, tables_dir), season)


def points_by_constructor(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Points per constructor name in one season, highest first."""
    return analytics.points_by_name(constructor_standings(spark, tables_dir), "constructor_name", season)


def wins_share_by_driver(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Each driver name's share of one season's wins."""
    return analytics.wins_share(driver_standings(spark, tables_dir), "driver_name", season)


def wins_share_by_constructor(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Each constructor name's share of one season's wins."""
    return analytics.wins_share(constructor_standings(spark, tables_dir), "constructor_name", season)


def championships_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per driver name among the ten dominant drivers."""
    return analytics.championships_by_driver(dominant_drivers(spark, tables_dir))


def greatness_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatness score per driver name among the ten dominant drivers, highest first."""
    return analytics.greatness_by_driver(dominant_drivers(spark, tables_dir))


def standings_as_of_batch(spark: SparkSession, tables_dir: str, as_of_batch: str = "2024-12-01") -> DataFrame:
    """Driver standings as they stood after ``as_of_batch``, as if loading had stopped there."""
    wh = warehouse_from_tables(spark, tables_dir, as_of_batch=as_of_batch)
    return wh.driver_standings().withColumn("as_of_batch", F.lit(as_of_batch))


def standings_diff(spark: SparkSession, tables_dir: str, batch_id: str = "2025-06-01") -> DataFrame:
    """Driver standings entries that loading ``batch_id`` added, removed or changed.

    "Before" is the state after the greatest batch below ``batch_id``, which is
    the ordered load of every batch strictly below it.
    """
    bronze = bronze_tables(spark, tables_dir)
    before = rebuild(spark, bronze_before(bronze, batch_id)).driver_standings()
    after = rebuild(spark, bronze_up_to(bronze, batch_id)).driver_standings()
    return history.standings_changes(before, after)


def constructor_standings_diff(spark: SparkSession, tables_dir: str, batch_id: str = "2025-06-01") -> DataFrame:
    """Constructor standings entries that loading ``batch_id`` added, removed or changed."""
    bronze = bronze_tables(spark, tables_dir)
    before = rebuild(spark, bronze_before(bronze, batch_id)).constructor_standings()
    after = rebuild(spark, bronze_up_to(bronze, batch_id)).constructor_standings()
    return history.standings_changes(before, after, "constructor")


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each session result and the batches between which it held."""
    bronze = bronze_tables(spark, tables_dir)
    # Each kind of session apart: its rows already lie by key, and need no second shuffle.
    results, sprints = (
        history.result_versions(conform.clean_batches(bronze[n], n).withColumn("session_type", F.lit(ENTITIES[n].session_type)))
        for n in ("results", "sprints")
    )
    return results.unionByName(sprints)


def teammate_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each driver finished ahead of a teammate, per season and constructor."""
    return analytics.teammate_duels(warehouse_from_tables(spark, tables_dir).scoring_fact())


def circuit_record_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers with the most race wins at each circuit, ties included."""
    wh = warehouse_from_tables(spark, tables_dir)
    return analytics.circuit_record_winners(
        wh.scoring_fact(), wh.silver["races"], wh.silver["circuits"], wh.gold["dim_drivers"])


def title_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The championship's leaders after every round of each season, and their lead in points."""
    wh = warehouse_from_tables(spark, tables_dir)
    return leaders_by_round(wh.scoring_fact(), wh.gold["dim_drivers"])


def standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings as they stood after every landed batch."""
    bronze = bronze_tables(spark, tables_dir)
    batches = [bronze[n].select("batch_id") for n in ("results", "sprints", "drivers")]
    return history.standings_history(
        scoring_rows(bronze, per_batch=True), conform.clean_batches(bronze["drivers"], "drivers"),
        batches[0].unionByName(batches[1]).unionByName(batches[2]))


def constructor_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retirements of each constructor per season, and what stopped its cars most."""
    return analytics.constructor_reliability(warehouse_from_tables(spark, tables_dir).fact)
