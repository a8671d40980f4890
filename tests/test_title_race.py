"""The title race and the history of standings on hand-worked seasons."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.jobs import standings
from pitwall.operators.model import FACT_KEY, session_flags
from pitwall.plans.rebuild import scoring_rows
from pitwall.sources.entities import ENTITIES, bronze_schema


def sessions(spark, rows):
    schema = "season int, round int, constructor_id string, driver_id string, points double, finish_position int, session_type string, batch_id string"
    return session_flags(spark.createDataFrame(rows, schema))


def test_last_leaders_are_the_champions(spark, sf0001):
    race, champions = standings.title_race(spark, sf0001), standings.season_champions(spark, sf0001)
    last = race.groupBy("season").agg({"round": "max"}).withColumnRenamed("max(round)", "round")
    leaders = race.join(last, ["season", "round"]).select("season", "driver_id", "total_points", "number_of_wins")
    assert sorted(map(str, leaders.collect())) == sorted(map(str, champions.select(*leaders.columns).collect()))


def test_history_equals_the_standings_after_each_batch(spark, sf0001):
    history = standings.standings_history(spark, sf0001).collect()
    for batch in ("2024-01-01", "2025-06-01"):
        state = standings.standings_as_of_batch(spark, sf0001, batch).select(*history[0].__fields__)
        assert sorted(map(str, state.collect())) == sorted(str(r) for r in history if r.as_of_batch == batch)


def test_retirements_and_contradictions_of_a_small_season(spark):
    from pitwall.operators.analytics import constructor_reliability
    from pitwall.operators.quality import audit_classifications
    rows = [
        ("x", "a", 1, 25.0, "1", "Finished"), ("x", "b", 1, 18.0, "1", None), ("x", "b", 4, 19.0, "R", " Gearbox "), ("x", "c", None, 99.0, "R", "engine"),
        ("x", "d", None, None, "R", " "), ("y", "e", 6, None, "r", "Engine"),
    ]
    fact = spark.createDataFrame([(2024, 1, "RACE", *r) for r in rows], "season int, round int, session_type string, constructor_id string, driver_id string, finish_position int, points double, finish_position_text string, status string")
    found = {tuple(r)[1:] for r in constructor_reliability(fact).collect()}
    assert found == {("x", 5, 3, 0.6, "engine", 1), ("y", 1, 0, 0.0, None, 0)}
    # Positions 2, 3 and 5 are free, two rows hold position 1, b has two rows, and b's 19 points at 4 exceed 18 at 1.
    assert {(r.rule, r.findings) for r in audit_classifications(fact).collect()} == {
        ("missing_position", 3), ("shared_position", 1), ("repeated_driver", 1), ("points_order", 1)}


def test_results_of_all_batches_are_shuffled_once(spark):
    # Made-up lines: one result and one sprint.
    line = {"season": 2024, "round": 1, "constructorId": "c", "driverId": "d", "points": 1.0, "batch_id": "1"}
    lines = {name: spark.createDataFrame([line], bronze_schema(ENTITIES[name])) for name in ("results", "sprints")}
    versions = Window.partitionBy(*FACT_KEY).orderBy("batch_id")
    before = scoring_rows(lines, per_batch=True).withColumn("before", F.lag("points").over(versions))
    assert before._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
