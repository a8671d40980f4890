"""Landing-file readers: one dated folder per batch under a landing root.

Each entity is read with its fixed schema: CSV with a header and columns
bound by position, JSON lines, or one JSON document per file.  Strict
entities read with ``FAILFAST`` so a malformed line fails the batch's load;
circuits read permissively so an unparsable coordinate becomes NULL.  Files
are picked by name pattern in the batch folder and its subfolders, where some feeds
move them once loaded; a file present in both counts once.  A file may be
compressed, with ``.gz`` after its name.  The lineage columns
``ingestion_timestamp``, ``source_file`` (without ``.gz``) and ``batch_id`` are added.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.entities import ENTITIES, Entity


class MissingLandingFile(FileNotFoundError):
    """A batch folder lacks a file its entity requires."""


def file_pattern(entity: Entity) -> str:
    """The entity's file name pattern, for plain and compressed files."""
    return f"{entity.file_glob}{{,.gz}}"


def source_file() -> Column:
    """The path of the file that a row was read from, the same whether it is compressed or not."""
    return F.regexp_replace("_metadata.file_path", r"\.gz$", "")


def _batch_dir(landing_root: str, batch_id: str) -> str:
    if batch_id is None or str(batch_id).strip() == "" or "/" in str(batch_id):
        raise ValueError(f"invalid batch_id {batch_id!r}")
    return f"{landing_root.rstrip('/')}/{batch_id}"


def read_landing_batch(
    spark: SparkSession,
    landing_root: str,
    entity: Entity | str,
    batch_id: str,
    load_time: dt.datetime | Column | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Bronze rows of one batch of one entity, lazily; strict parse errors surface on action.

    With ``rejects`` no line fails the read: a column of that name holds the text of a malformed line, else NULL.
    """
    e = ENTITIES[entity] if isinstance(entity, str) else entity
    folder = _batch_dir(landing_root, batch_id)
    schema = e.schema if rejects is None else T.StructType([*e.schema.fields, T.StructField(rejects, T.StringType())])
    options = {
        "mode": "FAILFAST" if e.strict and rejects is None else "PERMISSIVE", "pathGlobFilter": file_pattern(e),
        "recursiveFileLookup": True, "columnNameOfCorruptRecord": rejects or "_corrupt_record",
    }
    if e.file_format == "csv":
        options |= {"header": True, "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    else:
        options |= {"multiLine": e.multiline}
    reader = spark.read.format(e.file_format).schema(schema).options(**options)
    df = reader.load(folder)
    found = df.inputFiles()
    once = list({path.rsplit("/", 1)[1].removesuffix(".gz"): path for path in sorted(found, key=lambda p: (-p.count("/"), p))}.values())
    if len(once) < len(found):
        df = reader.load([unquote(path) for path in once])
    if not found and not e.optional_file:
        raise MissingLandingFile(f"no {e.file_glob} file in {folder}")
    if isinstance(load_time, dt.datetime):
        now = F.lit(load_time).cast("timestamp")
    elif load_time is None:
        now = F.current_timestamp()
    else:
        now = load_time
    return df.select(
        *e.landing_columns,
        now.alias("ingestion_timestamp"),
        source_file().alias("source_file"),
        F.lit(batch_id).alias("batch_id"),
        *([] if rejects is None else [rejects]),
    )


def landing_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Listing of every stored file under the landing root: path, size_bytes, modified_at.

    Paths are given relative to the root's parent (``<root name>/<batch>/<file>``),
    the form the ledger operators expect.  Only file metadata is read.
    """
    root = landing_root.rstrip("/")
    name = root.split("/")[-1]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    below = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).lstrip("/")
    rel = F.regexp_extract(F.col("path"), rf"\Q/{below}/\E(.*)$", 1)
    return files.select(
        F.concat(F.lit(f"{name}/"), rel).alias("path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
