"""Landed-line tables as a landing store.

A landed-line table holds one row per line of a landed file, with the batch
folder (``batch_id``) and the file name (``file_name``) beside the cells.  This
module turns such a table into the same bronze rows a file read produces:
cells typed by the entity's landing schema, strict entities rejecting every
batch that holds an unparsable cell, permissive entities turning unparsable
cells into NULL, plus the lineage columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.text import is_decimal_text, is_integer_text, is_iso_date_text
from pitwall.sources.entities import ENTITIES, Entity

DEFAULT_LANDING_ROOT = "files"


def read_lines(spark: SparkSession, tables_dir: str, entity: Entity | str) -> DataFrame:
    """The landed-line table of one entity, read from ``tables_dir``."""
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    return spark.read.parquet(f"{tables_dir}/{e.lines_table}.parquet")


def _cell_ok(cell: Column, dtype: T.DataType) -> Column:
    """True when a text cell parses as ``dtype`` (a NULL cell is valid)."""
    if isinstance(dtype, T.IntegerType):
        check = is_integer_text(cell)
    elif isinstance(dtype, T.DoubleType):
        check = is_decimal_text(cell)
    elif isinstance(dtype, T.DateType):
        check = is_iso_date_text(cell)
    else:
        return F.lit(True)
    return cell.isNull() | F.coalesce(check, F.lit(False))


def _typed(cell: Column, dtype: T.DataType, ok: Column) -> Column:
    if isinstance(dtype, T.DateType):
        return F.when(ok, F.try_to_date(cell, "yyyy-MM-dd"))
    return F.when(ok, cell.try_cast(dtype))


def rejected_batches(lines: DataFrame, entity: Entity) -> DataFrame:
    """Batches of a strict entity holding at least one unparsable cell."""
    bad = F.lit(False)
    for f in entity.schema.fields:
        if f.name in lines.columns and isinstance(lines.schema[f.name].dataType, T.StringType) \
                and not isinstance(f.dataType, T.StringType):
            bad = bad | ~_cell_ok(F.col(f.name), f.dataType)
    return lines.where(bad).select("batch_id").distinct()


def bronze_from_lines(
    lines: DataFrame,
    entity: Entity | str,
    landing_root: str = DEFAULT_LANDING_ROOT,
    ingestion_time: Column | None = None,
) -> DataFrame:
    """Bronze rows of every batch in a landed-line table.

    ``source_file`` is ``<landing_root>/<batch_id>/<file_name>``, the path the
    line would have in a landing folder; ``ingestion_timestamp`` is the load
    time, one value for the whole load.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    src = lines
    text_typed = [
        f for f in e.schema.fields
        if isinstance(src.schema[f.name].dataType, T.StringType)
        and not isinstance(f.dataType, T.StringType)
    ]
    if e.strict and text_typed:
        # A strict read fails the whole batch on one bad cell: drop those batches.
        src = src.join(F.broadcast(rejected_batches(src, e)), "batch_id", "left_anti")
    cols = []
    for f in e.schema.fields:
        c = F.col(f.name)
        if f in text_typed:
            c = _typed(c, f.dataType, _cell_ok(c, f.dataType))
        cols.append(c.cast(f.dataType).alias(f.name))
    now = ingestion_time if ingestion_time is not None else F.current_timestamp()
    cols += [
        now.alias("ingestion_timestamp"),
        F.concat_ws("/", F.lit(landing_root), F.col("batch_id"), F.col("file_name")).alias("source_file"),
        F.col("batch_id"),
    ]
    return src.select(*cols)


def bronze_tables(
    spark: SparkSession, tables_dir: str, landing_root: str = DEFAULT_LANDING_ROOT
) -> dict[str, DataFrame]:
    """Bronze DataFrames of all six entities from a folder of landed-line tables."""
    now = F.current_timestamp()
    return {
        name: bronze_from_lines(read_lines(spark, tables_dir, e), e, landing_root, now)
        for name, e in ENTITIES.items()
    }
