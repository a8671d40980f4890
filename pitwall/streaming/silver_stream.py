"""Merge bronze result batches into silver as a stream of micro-batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.load import conform_entity
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import ENTITIES, bronze_schema


def bronze_stream(spark: SparkSession, bronze_path: str, entity: str = "results") -> DataFrame:
    """A stream over a bronze table: new batch partitions arrive as new files."""
    return (
        spark.readStream.schema(bronze_schema(ENTITIES[entity]))
        .option("basePath", bronze_path)
        .parquet(f"{bronze_path.rstrip('/')}/batch_id=*/")
    )


def merge_micro_batch(target: Warehouse, entity: str, bronze_path: str):
    """A ``foreachBatch`` function: clean and guard-merge each batch of the micro-batch.

    A batch's files can arrive in several micro-batches.  Each time the whole batch
    is read anew, so its duplicates are resolved among all its lines.
    The batch ids of a micro-batch are few (one per landed folder), so
    collecting them is bounded; each batch is merged in ascending order.
    """
    e = ENTITIES[entity]

    def run(df: DataFrame, epoch_id: int) -> None:
        batches = sorted(r[0] for r in df.select("batch_id").distinct().collect())
        if not batches:
            return
        bronze = df.sparkSession.read.schema(bronze_schema(e)).parquet(bronze_path)
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        for b in batches:
            conform_entity(target, e, [b], now, bronze=bronze)
        target.drop_staging()

    return run


def start(
    spark: SparkSession, bronze_path: str, target: Warehouse, checkpoint: str,
    entity: str = "results", available_now: bool = True,
) -> StreamingQuery:
    writer = (
        bronze_stream(spark, bronze_path, entity).writeStream
        .foreachBatch(merge_micro_batch(target, entity, bronze_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()
