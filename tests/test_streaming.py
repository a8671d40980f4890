"""Streams over the hand-made landing store: exactly-once across a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from pitwall.plans import load
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import read_landing_batch
from pitwall.streaming import bronze_stream, silver_stream
from tests import golden as g


def _arrive(src_root: str, dst_root: str, batch: str) -> None:
    # Copy under a hidden name, then rename, so the stream sees the folder whole.
    hidden = os.path.join(dst_root, f"_incoming_{batch}")
    shutil.copytree(os.path.join(src_root, batch), hidden)
    os.rename(hidden, os.path.join(dst_root, batch))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_bronze_stream_takes_each_file_once(spark, tmp_path):
    src = g.write_golden_landing(str(tmp_path / "src"))
    arrivals = str(tmp_path / "arrivals" / "files")
    os.makedirs(arrivals)
    out, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    _arrive(src, arrivals, g.B1)
    _run(bronze_stream.start(spark, arrivals, out, ckpt))
    assert bronze_stream.read_output(spark, out).count() == 10
    _arrive(src, arrivals, g.B2)
    _run(bronze_stream.start(spark, arrivals, out, ckpt))
    _run(bronze_stream.start(spark, arrivals, out, ckpt))
    got = bronze_stream.read_output(spark, out)
    assert got.count() == 12
    assert {r["batch_id"] for r in got.select("batch_id").distinct().collect()} == {g.B1, g.B2}
    expected = read_landing_batch(spark, src, "results", g.B1).unionByName(
        read_landing_batch(spark, src, "results", g.B2))
    cols = [c for c in got.columns if c not in ("ingestion_timestamp", "source_file")]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0


def test_a_batch_split_over_two_micro_batches_keeps_the_right_line(spark, tmp_path):
    landing = g.write_golden_landing(str(tmp_path / "src"))
    line = read_landing_batch(spark, landing, "results", g.B1).where("season = 2025").limit(1)
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    target = Warehouse(spark, str(tmp_path / "target"))
    for points in (25.0, 2.0):
        line.withColumn("points", F.lit(points)).write.mode("append").partitionBy("batch_id").parquet(bronze)
        _run(silver_stream.start(spark, bronze, target, ckpt))
    assert [r["points"] for r in target.read("silver", "results").collect()] == [25.0]
