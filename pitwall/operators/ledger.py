"""The batch ledger: which landed batches exist, which are tracked, which is next.

Ledger rows are ``(batch_id, status, created_timestamp, updated_timestamp)``
with status ``in_progress`` or ``completed``.  Landed batches are discovered
from a listing of the landing store (``path, size_bytes, ...``) with paths
``<root>/<batch_id>/<file>``: a batch is a folder directly under the root
holding at least one non-empty file, in subfolders too; files in the root itself are never
batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

IN_PROGRESS = "in_progress"
COMPLETED = "completed"
TRACKED = (IN_PROGRESS, COMPLETED)

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_timestamp", T.TimestampType()),
    T.StructField("updated_timestamp", T.TimestampType()),
])


class EmptyBatchId(ValueError):
    """A ledger change was asked for with a NULL or empty batch id."""


def check_batch_id(batch_id: str | None) -> str:
    if batch_id is None or str(batch_id).strip() == "":
        raise EmptyBatchId("batch_id must be a non-empty string")
    return batch_id


def listing_parts(listing: DataFrame) -> DataFrame:
    """Split listing paths into folder (NULL for root files) and file name."""
    parts = F.split(F.col("path"), "/")
    return listing.select(
        "path", "size_bytes",
        F.when(F.size(parts) >= 3, parts.getItem(1)).alias("batch_id"),
        F.element_at(parts, -1).alias("file"),
    )


def landing_batches(listing: DataFrame) -> DataFrame:
    """Batch folders holding at least one non-empty file, with file count and bytes."""
    return (
        listing_parts(listing).where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.max("size_bytes").alias("_largest"),
        )
        .where(F.col("_largest") > 0)
        .drop("_largest")
    )


def batch_session_files(listing: DataFrame) -> DataFrame:
    """Result (RACE) and sprint (SPRINT) files of each landed batch, by name prefix."""
    files = listing_parts(listing).where(F.col("batch_id").isNotNull())
    batches = landing_batches(listing).select("batch_id")
    session = (
        F.when(F.col("file").startswith("results_"), F.lit("RACE"))
        .when(F.col("file").startswith("sprints_"), F.lit("SPRINT"))
    )
    return (
        files.join(batches, "batch_id", "left_semi")
        .withColumn("session_type", session)
        .where(F.col("session_type").isNotNull())
        .select("batch_id", "session_type", "path", "size_bytes")
    )


def tracked_batches(ledger: DataFrame, statuses: tuple[str, ...] = TRACKED) -> DataFrame:
    return ledger.where(F.col("status").isin(*statuses)).select("batch_id").distinct()


def next_batch(
    listing: DataFrame, ledger: DataFrame | None, statuses: tuple[str, ...] = TRACKED
) -> DataFrame:
    """Exactly one row: the smallest landed, untracked batch_id and has_batch.

    ``statuses`` are the ledger statuses that count as tracked; passing
    ``("completed",)`` lets a batch stuck ``in_progress`` be retried.
    """
    landed = landing_batches(listing).select("batch_id")
    if ledger is not None:
        landed = landed.join(tracked_batches(ledger, statuses), "batch_id", "left_anti")
    return landed.agg(F.min("batch_id").alias("batch_id")).select(
        "batch_id", F.col("batch_id").isNotNull().alias("has_batch")
    )


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Per batch: ledger rows, current status, first start, last update, run seconds."""
    latest = F.struct(F.col("updated_timestamp"), (F.col("status") == COMPLETED).alias("_c"))
    agg = ledger.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ledger_rows"),
        F.max_by("status", latest).alias("status"),
        F.min("created_timestamp").alias("first_created"),
        F.max("updated_timestamp").alias("last_updated"),
    )
    seconds = (F.unix_micros("last_updated") - F.unix_micros("first_created")) / F.lit(1_000_000.0)
    return agg.withColumn("run_seconds", seconds.cast("double"))


def stuck_batches(ledger: DataFrame) -> DataFrame:
    """Batches left in_progress, never completed, that a later completed batch overtook.

    The per-batch summary has one row per ledger batch, so the ordered window
    that finds the next completed batch runs over a table bounded by the
    number of batches, not by the data.
    """
    per_batch = ledger.groupBy("batch_id").agg(
        F.count_if(F.col("status") == IN_PROGRESS).alias("_ip"),
        F.count_if(F.col("status") == COMPLETED).alias("_done"),
        F.min("created_timestamp").alias("started_at"),
    )
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("_done") > 0, F.col("batch_id"))).over(later)
    return (
        per_batch.withColumn("overtaken_by", nxt)
        .where((F.col("_ip") > 0) & (F.col("_done") == 0) & F.col("overtaken_by").isNotNull())
        .select("batch_id", "started_at", "overtaken_by")
    )


def _ts(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def begin_rows(spark: SparkSession, batch_id: str, now: dt.datetime | None = None) -> DataFrame:
    """The one ledger row that records a batch's start."""
    b = check_batch_id(batch_id)
    t = _ts(now)
    return spark.range(1).select(
        F.lit(b).alias("batch_id"), F.lit(IN_PROGRESS).alias("status"),
        t.alias("created_timestamp"), t.alias("updated_timestamp"),
    )


def completed(ledger: DataFrame, batch_id: str, now: dt.datetime | None = None) -> DataFrame:
    """The ledger with the batch's in_progress rows turned completed; nothing added."""
    b = check_batch_id(batch_id)
    hit = (F.col("batch_id") == F.lit(b)) & (F.col("status") == F.lit(IN_PROGRESS))
    hit = F.coalesce(hit, F.lit(False))
    return ledger.select(
        "batch_id",
        F.when(hit, F.lit(COMPLETED)).otherwise(F.col("status")).alias("status"),
        "created_timestamp",
        F.when(hit, _ts(now)).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"),
    )
