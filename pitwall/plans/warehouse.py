"""Warehouse layout and storage calls on plain Parquet.

A warehouse is a root folder with one folder per layer (``bronze``,
``silver``, ``gold``, ``control``) and one Parquet table per entity inside.
Every table that the feed fills is partitioned by ``batch_id``.  In silver and
gold a partition holds the rows that its batch gives the table, and ``read``
takes per key the row of the greatest batch.  So a load writes its own
batch's partition and leaves all other files alone, in whatever order
batches arrive; a full refresh stores only the rows that count.

Without a transactional table format, partitions are replaced with a dynamic
partition overwrite (Spark stages the new partitions and renames them into
place on commit); unpartitioned tables are replaced through a staging copy in
the warehouse's own ``_staging`` folder, on the same shared storage.  The
staging copies are made by the run that removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.lookup import LOOKUP_SCHEMA, nationality_region
from pitwall.operators.model import DIM_CONSTRUCTORS, DIM_DRIVERS, DIM_RACES, FACT, FACT_KEY
from pitwall.operators.repeats import repeated_keys, split_repeated
from pitwall.sources.entities import AUDIT, ENTITIES, bronze_schema

GOLD_COLUMNS = {
    "dim_races": DIM_RACES + AUDIT,
    "dim_constructors": DIM_CONSTRUCTORS + AUDIT,
    "dim_drivers": DIM_DRIVERS + AUDIT,
    "fact_session_results": FACT + AUDIT,
    "ref_nationality_region": ("nationality", "region"),
}
GOLD_KEYS = {
    "dim_races": ("season", "round"),
    "dim_constructors": ("constructor_id",),
    "dim_drivers": ("driver_id",),
    "fact_session_results": FACT_KEY,
}
#: Empty file in the folders of batches that together hold every key once.
SETTLED = "_settled"
#: Codec of the stored tables; smaller files than Spark's usual one gives.
COMPRESSION = "zstd"
#: Stored bytes from which a table's versions are compared for repeated keys alone.
LARGE_TABLE = 32_000_000


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """A task writes the files of its partitions side by side, so that no rows are sorted (and spilled) by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, 200)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Warehouse:
    """Paths and reads/writes of one warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._own_staging: list[str] = []
        self._schemas: dict | None = None

    # Paths -----------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, layer: str, name: str) -> bool:
        fs, p = self._fs(self.path(layer, name))
        return bool(fs.exists(p))

    def staging(self, name: str) -> str:
        p = f"{self.root}/_staging/{self.run_id}/{name}-{uuid.uuid4().hex[:8]}"
        self._own_staging.append(p)
        return p

    def drop_staging(self) -> None:
        """Remove the staging copies this object wrote (and only those)."""
        for p in self._own_staging:
            fs, hp = self._fs(p)
            if fs.exists(hp):
                fs.delete(hp, True)
        self._own_staging.clear()

    # Column orders ----------------------------------------------------------
    @staticmethod
    def columns(layer: str, name: str) -> tuple[str, ...]:
        if layer == "bronze":
            return tuple(f.name for f in bronze_schema(ENTITIES[name]).fields)
        if layer == "silver":
            return ENTITIES[name].output_columns + AUDIT
        if layer == "gold":
            return GOLD_COLUMNS[name]
        if layer == "control":
            return ("batch_id", "status", "created_timestamp", "updated_timestamp")
        raise KeyError(layer)

    @staticmethod
    def version_key(layer: str, name: str) -> tuple[str, ...] | None:
        """The business key of a table that stores rows per batch; None for other tables."""
        if layer == "silver":
            return tuple(ENTITIES[name].key)
        return GOLD_KEYS.get(name) if layer == "gold" else None

    @classmethod
    def partition_column(cls, layer: str, name: str) -> str | None:
        return "batch_id" if layer == "bronze" or cls.version_key(layer, name) else None

    @classmethod
    def stored_columns(cls, layer: str, name: str) -> tuple[str, ...]:
        """The columns as stored: those of the table, and its batch."""
        columns = cls.columns(layer, name)
        part = cls.partition_column(layer, name)
        return columns if part is None or part in columns else (*columns, part)

    # Schemas ----------------------------------------------------------------
    def schema(self, layer: str, name: str) -> T.StructType:
        """The stored schema of a table, so reads never depend on file inference.

        Silver and gold schemas are those the transforms produce from bronze;
        they are found by analysing the transforms over empty bronze frames
        (no stored row is read).
        """
        if layer == "bronze":
            return bronze_schema(ENTITIES[name])
        if layer == "control":
            from pitwall.operators.ledger import LEDGER_SCHEMA
            return LEDGER_SCHEMA
        if self._schemas is None:
            from pitwall.plans.rebuild import rebuild
            empty = {n: self.spark.createDataFrame([], bronze_schema(e)) for n, e in ENTITIES.items()}
            state = rebuild(self.spark, empty)
            self._schemas = {("silver", n): df.schema for n, df in state.silver.items()}
            self._schemas.update({("gold", n): df.schema for n, df in state.gold.items()})
        full = {f.name: f for f in self._schemas[(layer, name)]} | {"batch_id": T.StructField("batch_id", T.StringType())}
        return T.StructType([full[c] for c in self.stored_columns(layer, name)])

    def empty(self, layer: str, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(layer, name))

    # Reads ------------------------------------------------------------------
    def stored(self, layer: str, name: str) -> DataFrame:
        """The rows of a table as stored, those of every batch among them."""
        df = self.spark.read.schema(self.schema(layer, name)).parquet(self.path(layer, name))
        return df.select(*self.stored_columns(layer, name))

    def stored_batches(self, layer: str, name: str, batches: list[str]) -> DataFrame | None:
        """The stored rows of some batches; None if the table holds none of them."""
        fs, _ = self._fs(self.path(layer, name))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if not any(fs.exists(hadoop(f"{self.path(layer, name)}/batch_id={b}")) for b in batches):
            return None
        return self.stored(layer, name).where(F.col("batch_id").isin(batches))

    def read(self, layer: str, name: str, keys: DataFrame | None = None) -> DataFrame:
        """A table as its users see it: one row per key, columns in table order.

        A key counts as created when its first stored row was, and as updated
        when the greatest batch that holds it was last loaded.  ``keys`` limits the rows to
        those keys, before any are compared.
        """
        return self.current(layer, name, keys).select(*self.columns(layer, name))

    def current(self, layer: str, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The rows of :meth:`read`, each with the batch that gave it."""
        df = self.stored(layer, name)
        key = self.version_key(layer, name)
        if keys is not None:
            df = df.join(keys, list(key), "left_semi")
        return self._latest(df, key, layer, name) if key else df

    def region_edits(self) -> DataFrame:
        """What was changed in the curated nationality lookup of this warehouse."""
        if not self.exists("control", "region_edits"):
            return self.spark.createDataFrame([], LOOKUP_SCHEMA)
        return self.spark.read.schema(LOOKUP_SCHEMA).parquet(self.path("control", "region_edits"))

    def regions(self) -> DataFrame:
        """The nationality lookup that loads use: the curated one with this warehouse's edits."""
        edits = self.region_edits()
        return edits.unionByName(nationality_region(self.spark).join(edits, "nationality", "left_anti"))

    def _partitions(self, layer: str, name: str) -> dict[str, object]:
        """The folder of every batch that a table stores, by batch id as text and in its order."""
        fs, path = self._fs(self.path(layer, name))
        folders = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
        return dict(sorted((unquote(p.getName()[9:]), p) for p in folders if p.getName().startswith("batch_id=")))

    def batches(self, layer: str, name: str) -> list[str]:
        return list(self._partitions(layer, name))

    def _latest(self, df: DataFrame, key: tuple[str, ...], layer: str, name: str) -> DataFrame:
        """Per key the row of its greatest batch, by aggregation: each task first reduces its own rows.

        The number of a batch stands for its text, so a query that needs no text column aggregates by hashing alone.
        After a full refresh there is nothing to compare.  Of a large table only the rows of repeated keys are
        shuffled, for most keys come in one batch.
        """
        batches = self.batches(layer, name)
        if self.settled(layer, name) == batches:
            return df
        order = self.spark.createDataFrame(list(enumerate(batches)), "_order int, batch_id string")
        values = [F.max_by(c, "_order").alias(c) for c in df.columns if c not in key and c != "created_timestamp"]

        def greatest(rows: DataFrame) -> DataFrame:
            return rows.join(F.broadcast(order), "batch_id").groupBy(*key).agg(*values, F.min("created_timestamp").alias("created_timestamp"))

        fs, path = self._fs(self.path(layer, name))
        if fs.getContentSummary(path).getLength() < LARGE_TABLE:
            return greatest(df)
        keyed = df.withColumn("_key", F.xxhash64(*key))
        once, compared = split_repeated(keyed, repeated_keys(keyed))
        return greatest(compared.drop("_key")).unionByName(once.drop("_key"))

    def settled(self, layer: str, name: str) -> list[str]:
        """The batches that :meth:`mark_settled` noted and no load has replaced since."""
        fs, _ = self._fs(self.path(layer, name))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return [b for b, folder in self._partitions(layer, name).items() if fs.exists(hadoop(folder, SETTLED))]

    def mark_settled(self, layer: str, name: str, batches: list[str] | None = None) -> None:
        """Note that a table's batches, or those named, together hold every key once, as a full refresh leaves them.

        A later load replaces its batch's folder, note included.
        """
        fs, _ = self._fs(self.path(layer, name))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for batch, folder in self._partitions(layer, name).items():
            if batches is None or batch in batches:
                fs.create(hadoop(folder, SETTLED), True).close()

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    # Writes -----------------------------------------------------------------
    def replace_batch(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Replace exactly one bronze batch partition (cleared when ``df`` is empty).

        Spark writes the rows to a staging folder of its own and moves them into
        place when all are written: a batch that cannot be read leaves the stored one as it is.
        """
        if df.isEmpty():
            folder = self._partitions("bronze", name).get(batch_id, f"{self.path('bronze', name)}/batch_id={batch_id}")
            self.empty("bronze", name).drop("batch_id").write.mode("overwrite").parquet(str(folder))
            return
        rows = df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        rows.partitionBy("batch_id").parquet(self.path("bronze", name))

    def clear_batch(self, layer: str, name: str, batch_id: str) -> None:
        """Replace one stored batch of a table by no rows."""
        if batch_id in self.batches(layer, name):
            part = self.empty(layer, name).drop("batch_id")
            part.write.mode("overwrite").parquet(f"{self.path(layer, name)}/batch_id={batch_id}")

    def _layout(self, df: DataFrame, part: str | None) -> DataFrame:
        """Rows grouped so each partition value is written by few tasks.

        The rebalance hint lets adaptive execution split a large partition
        value over several tasks and merge small ones, so neither a large
        batch nor many tiny files result.
        """
        return df.hint("rebalance", part) if part else df.hint("rebalance")

    def stage(self, df: DataFrame, label: str, part: str | None = None) -> DataFrame:
        """Write ``df`` to a new staging folder and return it re-read (lineage cut)."""
        path = self.staging(label)
        w = self._layout(df, part).write.mode("overwrite").option("compression", COMPRESSION)
        (w.partitionBy(part) if part else w).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def overwrite(self, layer: str, name: str, df: DataFrame, staged: bool = True, gather: bool = True) -> None:
        """Replace a whole table.

        ``staged`` writes a staging copy first, which is required when ``df``
        reads the table it replaces.  ``gather`` brings the rows of each batch together
        first; rows of one batch, or read from files that hold one batch each, need no such shuffle.
        """
        part = self.partition_column(layer, name)
        out = df.select(*self.stored_columns(layer, name))
        if staged:
            out = self.stage(out, f"{layer}_{name}", part)
        # Static, whatever the session says: partitions that the new rows lack must go.
        w = (self._layout(out, part) if gather else out).write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
        (w.partitionBy(part) if part else w).parquet(self.path(layer, name))

    def replace_partitions(self, layer: str, name: str, df: DataFrame, gather: bool = True) -> None:
        """Replace the partitions present in ``df`` and keep all others.

        On a partitioned table this is one dynamic partition overwrite: Spark
        writes the new partitions to its own staging folder and renames them
        over the old ones when the job commits, so ``df`` may read the
        partitions it replaces.  Unpartitioned tables are replaced whole
        through a staging copy.  ``gather`` is as in :meth:`overwrite`.
        """
        part = self.partition_column(layer, name)
        if not self.exists(layer, name):
            # Nothing to read back from: write the new table directly.
            self.overwrite(layer, name, df, staged=False, gather=gather)
            return
        if part is None:
            self.overwrite(layer, name, df)
            return
        out = df.select(*self.stored_columns(layer, name))
        out = self._layout(out, part) if gather else out
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(part).parquet(self.path(layer, name)))

    def amend(self, layer: str, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in the place of the stored rows with the same key and batch; only their batches are rewritten."""
        rows = self.stage(rows.select(*self.stored_columns(layer, name)), f"amended_{name}")
        batches = [r.batch_id for r in rows.select("batch_id").distinct().collect()]
        if batches:
            settled = [b for b in self.settled(layer, name) if b in batches]
            others = self.stored_batches(layer, name, batches).join(rows, [*self.version_key(layer, name), "batch_id"], "left_anti")
            self.replace_partitions(layer, name, others.unionByName(rows))
            self.mark_settled(layer, name, settled)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        df.select(*self.columns(layer, name)).write.mode("append").parquet(self.path(layer, name))

    def create_empty(self, layer: str, name: str, schema: T.StructType) -> None:
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, name))
