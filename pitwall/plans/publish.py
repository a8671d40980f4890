"""Publishing the standings as named views, reconciling two warehouses, quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.orchestrate import create_ledger
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import ENTITIES

GOLD_TABLES = ("dim_races", "dim_constructors", "dim_drivers", "fact_session_results",
               "ref_nationality_region")

DRIVER_STANDINGS_VIEW = """
WITH totals AS (
  SELECT season, driver_id, count(*) AS race_starts, sum(points) AS total_points,
    count_if(is_win) AS number_of_wins, count_if(is_podium) AS number_of_podiums
  FROM {fact_session_results} GROUP BY season, driver_id)
SELECT t.season, t.driver_id, d.driver_name, d.nationality, t.race_starts, t.total_points,
  t.number_of_wins, t.number_of_podiums,
  rank() OVER (PARTITION BY t.season ORDER BY t.total_points DESC NULLS LAST,
    t.number_of_wins DESC) AS standing
FROM totals t JOIN {dim_drivers} d ON t.driver_id = d.driver_id
"""

CONSTRUCTOR_STANDINGS_VIEW = """
WITH totals AS (
  SELECT season, constructor_id, count(*) AS race_starts, sum(points) AS total_points,
    count_if(is_win) AS number_of_wins, count_if(is_podium) AS number_of_podiums
  FROM {fact_session_results} GROUP BY season, constructor_id)
SELECT t.season, t.constructor_id, c.constructor_name, c.nationality, t.race_starts,
  t.total_points, t.number_of_wins, t.number_of_podiums,
  rank() OVER (PARTITION BY t.season ORDER BY t.total_points DESC NULLS LAST,
    t.number_of_wins DESC) AS standing
FROM totals t JOIN {dim_constructors} c ON t.constructor_id = c.constructor_id
"""


def register_table(wh: Warehouse, schema: str, layer: str, name: str) -> str:
    """Register one stored table under its name, at its current folder.

    A table with rows per batch becomes a view of each key's latest row, which
    shows every later load at once.  Others become external Parquet tables,
    partitions included.  An earlier entry of that name gives way, wherever it
    pointed; its files stay.  A managed table is not touched, since dropping it
    would delete its rows.
    """
    spark = wh.spark
    full_name = f"{schema}.{name}"
    if spark.catalog.tableExists(full_name):
        kind = spark.catalog.getTable(full_name).tableType
        if kind not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{full_name} is a managed table")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {full_name}")
    key = wh.version_key(layer, name)
    if key:
        # Read from the path, a batch id stays text; Spark would turn the folder names 09 and 10 into numbers.
        batch = "url_decode(url_decode(regexp_extract(_metadata.file_path, '/batch_id=([^/]+)/', 1)))"
        shown = {c: f"max_by({c}, _batch) AS {c}" for c in wh.columns(layer, name) if c not in key}
        shown |= {"created_timestamp": "min(created_timestamp) AS created_timestamp"} | ({"batch_id": "max(_batch) AS batch_id"} if "batch_id" in shown else {})
        spark.sql(
            f"CREATE VIEW {full_name} AS SELECT {', '.join(shown.get(c, c) for c in wh.columns(layer, name))} "
            f"FROM (SELECT *, {batch} AS _batch FROM parquet.`{wh.path(layer, name)}`) GROUP BY {', '.join(key)}"
        )
        return full_name
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wh.schema(layer, name).fields)
    part = wh.partition_column(layer, name)
    spark.sql(
        f"CREATE TABLE {full_name} ({cols}) USING parquet "
        + (f"PARTITIONED BY ({part}) " if part else "")
        + f"LOCATION '{wh.path(layer, name)}'"
    )
    if part:
        spark.sql(f"ALTER TABLE {full_name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {full_name}")
    return full_name


def register_gold(wh: Warehouse, namespace: str) -> None:
    """Register the gold tables in one catalog schema."""
    wh.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    for t in GOLD_TABLES:
        if wh.exists("gold", t):
            register_table(wh, namespace, "gold", t)


LAYERS = ("landing", "bronze", "silver", "gold", "control")


def create_layers(wh: Warehouse, namespace: str) -> list[str]:
    """Create one catalog schema per layer at the warehouse's layer folders.

    Schemas are ``<namespace>_<layer>``; every stored table of the layer is
    registered, an empty ledger included if there was none.  A schema that exists is kept, with
    its other tables.  Idempotent.  Returns the registered table names.
    """
    spark = wh.spark
    create_ledger(wh)
    names = []
    for layer in LAYERS:
        schema = f"{namespace}_{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{wh.root}/{layer}'")
        tables = (
            [("bronze", n) for n in ENTITIES] if layer == "bronze" else
            [("silver", n) for n in ENTITIES] if layer == "silver" else
            [("gold", n) for n in GOLD_TABLES] if layer == "gold" else
            [("control", "batch_control")] if layer == "control" else []
        )
        for lyr, name in tables:
            if wh.exists(lyr, name):
                names.append(register_table(wh, schema, lyr, name))
    return names


def column_profile(wh: Warehouse, namespace: str) -> DataFrame:
    """Every column of the tables registered under ``namespace``: its type, the table's rows and those with NULL in it.

    Each table is read once, for all its columns.
    """
    spark, profiles = wh.spark, []
    for layer in LAYERS:
        for table in spark.catalog.listTables(f"{namespace}_{layer}"):
            df = spark.table(f"{namespace}_{layer}.{table.name}")
            counted = df.agg(F.count("*").alias("row_count"), *[F.count(c).alias(f"_{i}") for i, c in enumerate(df.columns)])
            columns = [
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), (F.col("row_count") - F.col(f"_{i}")).alias("null_rows"))
                for i, f in enumerate(df.schema.fields)
            ]
            rows = counted.select("row_count", F.explode(F.array(*columns)).alias("c"))
            profiles.append(rows.select(
                F.lit(layer).alias("schema_name"), F.lit(table.name).alias("table_name"), "c.column_name", "c.data_type", "row_count", "c.null_rows"))
    return reduce(lambda a, b: a.unionByName(b), profiles)


def publish_standings_views(wh: Warehouse, namespace: str) -> DataFrame:
    """Create or replace vw_driver_standings and vw_constructor_standings in one namespace.

    The views show every later load at once.
    Returns each view's name with the number of rows it returns.
    """
    spark = wh.spark
    register_gold(wh, namespace)
    views = {
        "vw_driver_standings": DRIVER_STANDINGS_VIEW,
        "vw_constructor_standings": CONSTRUCTOR_STANDINGS_VIEW,
    }
    tables = {t: f"{namespace}.{t}" for t in GOLD_TABLES}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql.format(**tables)}")
    counts = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


RECONCILED = (
    ("silver", "results"), ("silver", "sprints"), ("silver", "drivers"),
    ("silver", "constructors"), ("silver", "circuits"), ("silver", "races"),
    ("gold", "fact_session_results"),
)
IGNORED = ("ingestion_timestamp", "created_timestamp", "updated_timestamp")


def _comparable(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        if c in IGNORED:
            continue
        if c == "source_file":
            # The same landed file may be addressed by different roots.
            cols.append(F.regexp_extract(F.col(c), r"([^/]+/[^/]+)$", 1).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def reconcile(a: Warehouse, b: Warehouse) -> DataFrame:
    """Per table: rows in each warehouse and rows of either side with no equal row on the other.

    The difference is a multiset difference (``exceptAll``) computed both
    ways, so it shuffles on whole rows and never collects anything.
    """
    frames = []
    for layer, name in RECONCILED:
        x = _comparable(a.read(layer, name))
        y = _comparable(b.read(layer, name))
        mismatched = x.exceptAll(y).unionByName(y.exceptAll(x))
        one, zero = F.lit(1), F.lit(0)
        tagged = (
            x.select(one.alias("_a"), zero.alias("_b"), zero.alias("_m"))
            .unionByName(y.select(zero.alias("_a"), one.alias("_b"), zero.alias("_m")))
            .unionByName(mismatched.select(zero.alias("_a"), zero.alias("_b"), one.alias("_m")))
        )
        frames.append(
            tagged.agg(
                F.coalesce(F.sum("_a"), zero).cast("bigint").alias("incremental_rows"),
                F.coalesce(F.sum("_b"), zero).cast("bigint").alias("full_rows"),
                F.coalesce(F.sum("_m"), zero).cast("bigint").alias("mismatched_rows"),
            ).select(F.lit(f"{layer}.{name}").alias("table_name"), "incremental_rows",
                     "full_rows", "mismatched_rows")
        )
    return reduce(lambda p, q: p.unionByName(q), frames)


def write_quarantine(wh: Warehouse, rejected: DataFrame, name: str = "session_rows") -> DataFrame:
    """Write rejected lines to the warehouse's quarantine table and return it, re-read."""
    path = wh.path("quarantine", name)
    rejected.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return wh.spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)
