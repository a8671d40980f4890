"""Ingest result files as they land, as a file stream with a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.sources.entities import RESULTS, Entity, bronze_schema
from pitwall.sources.files import file_pattern, source_file


def _root_name(landing_root: str) -> str:
    return landing_root.rstrip("/").split("/")[-1]


def landing_stream(spark: SparkSession, landing_root: str, entity: Entity = RESULTS) -> DataFrame:
    """Streaming bronze rows of every ``<root>/<batch>/<pattern>`` file, taken in once each.

    Folders whose names start with ``_`` or ``.`` are ignored, so a batch
    folder can be prepared under such a name and renamed into place to
    appear whole.
    """
    raw = (
        spark.readStream.schema(entity.schema)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", file_pattern(entity))
        .option("multiLine", entity.multiline)
        .json(f"{landing_root.rstrip('/')}/*/")
    )
    path = F.col("_metadata.file_path")
    return raw.select(
        *entity.landing_columns,
        F.current_timestamp().alias("ingestion_timestamp"),
        source_file().alias("source_file"),
        F.regexp_extract(path, rf"/\Q{_root_name(landing_root)}\E/([^/]+)/[^/]+$", 1).alias("batch_id"),
    )


def start(
    spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str,
    available_now: bool = True, entity: Entity = RESULTS,
) -> StreamingQuery:
    """Start the stream into a bronze table partitioned by batch_id."""
    writer = (
        landing_stream(spark, landing_root, entity).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("batch_id")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start(bronze_path)


def read_output(spark: SparkSession, bronze_path: str, entity: Entity = RESULTS) -> DataFrame:
    """The stream's bronze table, through the sink's commit log (committed files only)."""
    schema = bronze_schema(entity)
    return spark.read.schema(schema).parquet(bronze_path).select(*[f.name for f in schema.fields])
