"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = (
    "result_rows", "sprint_rows", "driver_rows", "constructor_rows", "race_rows",
    "circuit_rows", "batch_ledger", "landing_files",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Compare column names and the multiset of rows; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = collections.Counter(tuple(_norm(r[i]) for i in keep) for r in s_rows)
    d = collections.Counter(tuple(_norm(r[i]) for i in keep) for r in d_rows)
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}"
    )
    return len(s_rows)
