"""Rows whose key comes once, told from the others without a shuffle of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that mark repeated keys, in bitmaps that every task gets: 32 MB at most, however many keys are repeated.
SLOTS = 2**28


def repeated_keys(rows: DataFrame) -> DataFrame:
    """The values of ``_key``, a hash of the key, that more than one row has."""
    return rows.groupBy("_key").count().where("count > 1").select("_key")


def split_repeated(rows: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``_key`` is not among ``repeated``, and all others.

    Each repeated key marks one of :data:`SLOTS` bits, so a few rows of the first kind are among the second ones; rows of one
    key are never parted.
    """
    slot = F.pmod("_key", F.lit(SLOTS)) + 1
    bucket, at = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = repeated.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left").withColumn("_marked", marked)
    return found.where(~F.col("_marked")).select(*rows.columns), found.where("_marked").select(*rows.columns)
