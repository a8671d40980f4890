"""Ratings of drivers apart from their cars, from who finished ahead of whom.

The share of rivals that a driver beats is taken as a common level plus an effect of the
driver plus one of the car (a constructor's season), by least squares with a penalty on both effects.
Results count only through sums per driver and car.  Given the drivers' effects those of
the cars follow at once, so conjugate gradients run over the drivers alone; each step is two
joins and two aggregations of these sums.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weight of the squared effects beside the squared errors of the scores.
PENALTY = 5.0
#: The search ends once its error, squared and relative to the first, is below this.
TOLERANCE = 1e-22
CAR = ["season", "constructor_id"]
#: Two systems are solved at once: for the scores, and for a level of one that all of them share.
SIDES = ("score", "level")


def race_scores(fact: DataFrame) -> DataFrame:
    """Each classified race entry's share of the race's other entries that it beats; an equal position counts half.

    Races with one such entry are left out.
    """
    entries = fact.where("session_type = 'RACE' and finish_position is not null")
    race = Window.partitionBy("season", "round")
    places = entries.groupBy("season", "round", "finish_position").agg(F.count("*").alias("same")).select(
        "*", F.sum("same").over(race).alias("all"), F.sum("same").over(race.orderBy("finish_position")).alias("up_to")
    )
    score = (F.col("all") - F.col("up_to") + (F.col("same") - 1) / 2) / (F.col("all") - 1)
    scored = places.where("all > 1").select("season", "round", "finish_position", score.alias("score"))
    return entries.join(scored, ["season", "round", "finish_position"]).select("driver_id", *CAR, "score")


def _folder(spark: SparkSession) -> str:
    """A new folder for stored steps, below the session's checkpoint folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/ratings-{uuid.uuid4().hex}"


def _drop(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def driver_car_ratings(fact: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per driver: counted starts, the mean score, and the score expected in an average car.

    Needs season, round, constructor_id, driver_id, session_type and finish_position.  No counted race gives no row.
    """
    spark = fact.sparkSession
    folder = _folder(spark)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    shared = race_scores(fact).groupBy("driver_id", *CAR).agg(F.count("*").alias("level"), F.sum("score").alias("score"))
    shared = stored(shared, "shared")
    cars = shared.groupBy(*CAR).agg(*[F.sum(s).alias(f"car_{s}") for s in SIDES])
    shared = stored(shared.join(cars, CAR), "sums")
    weight = F.col("car_level") + penalty

    def through_cars(drivers: DataFrame, prefix: str) -> DataFrame:
        """What the cars take up of a value per driver, summed per driver again."""
        taken = shared.join(drivers, "driver_id").groupBy(*CAR).agg(
            *[(F.sum(F.col("level") * F.col(f"{prefix}_{s}")) / F.first(weight)).alias(f"car_{prefix}_{s}") for s in SIDES])
        return shared.join(taken, CAR).groupBy("driver_id").agg(*[F.sum(F.col("level") * F.col(f"car_{prefix}_{s}")).alias(f"back_{s}") for s in SIDES])

    own = F.col("starts") + penalty
    state = shared.groupBy("driver_id").agg(
        F.sum("level").alias("starts"), F.sum("score").alias("total_score"),
        *[F.sum(F.col(s) - F.col("level") * F.col(f"car_{s}") / weight).alias(f"rest_{s}") for s in SIDES],
    ).select("*", *[F.lit(0.0).alias(f"effect_{s}") for s in SIDES], *[(F.col(f"rest_{s}") / own).alias(f"step_{s}") for s in SIDES])
    state, number, first = stored(state, "state-0"), 0, None

    def product(a: str, b: str, side: str) -> Column:
        scale = own if "step" not in (a, b) else F.lit(1.0)
        return F.coalesce(F.sum(F.col(f"{a}_{side}") * F.col(f"{b}_{side}") / scale), F.lit(0.0)).alias(f"{a}_{b}_{side}")

    while True:
        number += 1
        back = through_cars(state.select("driver_id", *[f"step_{s}" for s in SIDES]), "step")
        pushed = state.join(back, "driver_id").select(*state.columns, *[(own * F.col(f"step_{s}") - F.col(f"back_{s}")).alias(f"push_{s}") for s in SIDES])
        pushed = stored(pushed, f"state-{number}")
        _drop(spark, f"{folder}/state-{number - 1}")
        sums = pushed.agg(*[product(a, b, s) for s in SIDES for a, b in (("rest", "rest"), ("rest", "push"), ("push", "push"), ("step", "push"))]).first()
        error = {s: sums[f"rest_rest_{s}"] for s in SIDES}
        first = first or error
        if all(error[s] <= TOLERANCE * first[s] for s in SIDES):
            break
        columns = {}
        for s in SIDES:
            length = error[s] / sums[f"step_push_{s}"] if sums[f"step_push_{s}"] > 0 else 0.0
            left = max(0.0, error[s] - 2 * length * sums[f"rest_push_{s}"] + length**2 * sums[f"push_push_{s}"])
            rest = F.col(f"rest_{s}") - length * F.col(f"push_{s}")
            columns |= {
                f"effect_{s}": F.col(f"effect_{s}") + length * F.col(f"step_{s}"), f"rest_{s}": rest,
                f"step_{s}": rest / own + (left / error[s] if error[s] else 0.0) * F.col(f"step_{s}"),
            }
        state = pushed.withColumns(columns).drop(*[f"push_{s}" for s in SIDES])

    # The level is where the errors of all scores sum to zero.
    effects = pushed.select("driver_id", *[f"effect_{s}" for s in SIDES])
    per_car = shared.join(effects, "driver_id").groupBy(*CAR).agg(
        F.first("car_level").alias("car_level"),
        *[(F.first(f"car_{s}") - F.sum(F.col("level") * F.col(f"effect_{s}"))).alias(f"over_{s}") for s in SIDES],
    )
    over = per_car.agg(*[F.sum(F.col(f"over_{s}") * penalty / weight).alias(s) for s in SIDES]).first()
    level = over["score"] / over["level"] if over["level"] else 0.0
    rating = level + F.col("effect_score") - level * F.col("effect_level")
    return pushed.select("driver_id", "starts", (F.col("total_score") / F.col("starts")).alias("mean_score"), rating.alias("rating"))
