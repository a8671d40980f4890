"""Helpers shared by the corpus operators: lineage cuts and connected components."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for stored intermediate rows, which all executors share.

    It is the session's ``spark.checkpoint.dir``; only a session that names none
    (a local one) gets a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate rows that the caller wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the stored rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: one row (node, component) per linked node.

    ``component`` is the smallest node reachable.  Alternates two steps until
    nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Edges end as stars around each
    component's smallest node; no step holds a node's neighbours together.
    """
    edges = cut_lineage(_descending(links.select("a", "b")))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        edges = cut_lineage(_descending(down.select(F.col("b").alias("a"), F.col("m").alias("b"))))


def _descending(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
