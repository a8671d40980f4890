"""Reference SQL (DuckDB) for the data-quality reports in ``quality``."""

from __future__ import annotations

from pitwall.jobs.warehouse_sql import WAREHOUSE_CTES


def _counts(entity: str, source: str, required: list[str], key: list[str]) -> str:
    valid = " AND ".join(f"{c} IS NOT NULL" for c in required)
    k = ", ".join(key)
    return f"""
  SELECT '{entity}' AS entity, batch_id, CAST(count(*) AS BIGINT) AS input_rows,
    CAST(count(*) FILTER (WHERE NOT ({valid})) AS BIGINT) AS null_key_rows,
    CAST(count(*) FILTER (WHERE {valid}) - count(DISTINCT CASE WHEN {valid} THEN row({k}) END) AS BIGINT) AS duplicate_rows,
    CAST(count(DISTINCT CASE WHEN {valid} THEN row({k}) END) AS BIGINT) AS kept_rows
  FROM {source} GROUP BY batch_id"""


_SESSION_KEY = ["season", "round", "constructorId", "driverId"]

BATCH_QUALITY_REPORT_SQL = WAREHOUSE_CTES + " SELECT * FROM (" + " UNION ALL ".join([
    _counts("circuits", "circuit_rows", ["circuitId"], ["circuitId"]),
    _counts("races", "race_typed", ["season", "round", "circuit_id"], ["season", "round"]),
    _counts("constructors", "constructor_rows", ["constructorId"], ["constructorId"]),
    _counts("drivers", "driver_rows", ["driverId"], ["driverId"]),
    _counts("results", "result_rows", _SESSION_KEY, _SESSION_KEY),
    _counts("sprints", "sprint_rows", _SESSION_KEY, _SESSION_KEY),
]) + ")"

NULL_KEY_COUNTS_SQL = f"SELECT entity, batch_id, null_key_rows FROM ({BATCH_QUALITY_REPORT_SQL})"

DUPLICATE_COUNTS_SQL = f"SELECT entity, batch_id, duplicate_rows FROM ({BATCH_QUALITY_REPORT_SQL})"

ROWS_PER_SEASON_SQL = """
SELECT season, CAST(count(*) AS BIGINT) AS rows,
  CAST(row_number() OVER (ORDER BY season ASC NULLS LAST) AS INTEGER) AS sort_position
FROM result_rows GROUP BY season"""

CROSS_BATCH_KEYS_SQL = WAREHOUSE_CTES + """
SELECT session_type, season, round, constructorId AS constructor_id, driverId AS driver_id,
  CAST(count(DISTINCT batch_id) AS BIGINT) AS batches, min(batch_id) AS first_batch,
  max(batch_id) AS last_batch
FROM session_kept WHERE rn_batch = 1
GROUP BY session_type, season, round, constructorId, driverId
HAVING count(DISTINCT batch_id) >= 2"""

LATE_SEASON_ROWS_SQL = WAREHOUSE_CTES + """,
kept AS (SELECT batch_id, season FROM session_kept WHERE rn_batch = 1 AND session_type = 'RACE'),
newest AS (SELECT batch_id, max(season) AS s FROM kept GROUP BY batch_id)
SELECT k.batch_id, CAST(count(*) AS BIGINT) AS late_rows,
  CAST(count(DISTINCT k.season) AS BIGINT) AS older_seasons
FROM kept k JOIN newest n ON k.batch_id = n.batch_id
WHERE k.season < n.s GROUP BY k.batch_id"""


def _changes(entity: str, source: str, key: list[str], valid: str) -> str:
    k = ", ".join(key)
    return f"""
  SELECT '{entity}' AS entity, batch_id,
    CAST(count(*) FILTER (WHERE batch_id = first_batch) AS BIGINT) AS inserted_keys,
    CAST(count(*) FILTER (WHERE batch_id <> first_batch) AS BIGINT) AS updated_keys
  FROM (SELECT DISTINCT {k}, batch_id, min(batch_id) OVER (PARTITION BY {k}) AS first_batch
        FROM (SELECT DISTINCT {k}, batch_id FROM {source} WHERE {valid}))
  GROUP BY batch_id"""


BATCH_CHANGE_SUMMARY_SQL = WAREHOUSE_CTES + " SELECT * FROM (" + " UNION ALL ".join([
    _changes("circuits", "circuit_rows", ["circuitId"], "circuitId IS NOT NULL"),
    _changes("races", "race_typed", ["season", "round"],
             "season IS NOT NULL AND round IS NOT NULL AND circuit_id IS NOT NULL"),
    _changes("constructors", "constructor_rows", ["constructorId"], "constructorId IS NOT NULL"),
    _changes("drivers", "driver_rows", ["driverId"], "driverId IS NOT NULL"),
    _changes("results", "result_rows", _SESSION_KEY, " AND ".join(f"{c} IS NOT NULL" for c in _SESSION_KEY)),
    _changes("sprints", "sprint_rows", _SESSION_KEY, " AND ".join(f"{c} IS NOT NULL" for c in _SESSION_KEY)),
]) + ")"

REJECTED_SESSION_ROWS_SQL = WAREHOUSE_CTES + """
SELECT session_type, batch_id, file_name, season, round, constructorId, driverId, points,
  position, status, 'null_key' AS reason
FROM session_lines
WHERE season IS NULL OR round IS NULL OR constructorId IS NULL OR driverId IS NULL
UNION ALL
SELECT session_type, batch_id, file_name, season, round, constructorId, driverId, points,
  position, status, 'duplicate' AS reason
FROM session_kept WHERE rn_batch > 1"""

RACE_FILE_VALIDATION_SQL = """
SELECT * FROM (
  SELECT batch_id, file_name, season, round, date,
    CASE WHEN season IS NOT NULL AND NOT coalesce(regexp_full_match(season, '[+-]?[0-9]+') AND TRY_CAST(season AS INTEGER) IS NOT NULL, false) THEN 'season'
         WHEN round IS NOT NULL AND NOT coalesce(regexp_full_match(round, '[+-]?[0-9]+') AND TRY_CAST(round AS INTEGER) IS NOT NULL, false) THEN 'round'
         WHEN date IS NOT NULL AND NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL, false) THEN 'date'
    END AS failed_column
  FROM race_rows) WHERE failed_column IS NOT NULL"""

CIRCUIT_PARSE_REPORT_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE lat IS NOT NULL AND NOT regexp_full_match(lat, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS BIGINT) AS lat_unparsed,
  CAST(count(*) FILTER (WHERE long IS NOT NULL AND NOT regexp_full_match(long, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS BIGINT) AS long_unparsed,
  CAST(count(*) FILTER (WHERE circuitId IS NULL) AS BIGINT) AS null_id
FROM circuit_rows GROUP BY batch_id"""

UNMAPPED_NATIONALITIES_SQL = WAREHOUSE_CTES + """
SELECT 'driver' AS entity, nationality, CAST(count(*) AS BIGINT) AS rows
FROM dim_drivers WHERE nationality_region IS NULL GROUP BY nationality
UNION ALL
SELECT 'constructor' AS entity, nationality, CAST(count(*) AS BIGINT) AS rows
FROM dim_constructors WHERE nationality_region IS NULL GROUP BY nationality"""

ORPHAN_SESSION_RESULTS_SQL = WAREHOUSE_CTES + """
SELECT season, round, constructor_id, driver_id, session_type, points
FROM fact WHERE driver_id NOT IN (SELECT driver_id FROM dim_drivers)"""

RACES_MISSING_CIRCUIT_SQL = WAREHOUSE_CTES + """
SELECT r.season, r.round, r.circuit_id,
  CASE WHEN r.circuit_id IN (SELECT circuit_id FROM silver_circuits) THEN 'not_paired'
       ELSE 'unknown_circuit' END AS reason
FROM silver_races r
WHERE NOT EXISTS (SELECT 1 FROM dim_races d WHERE d.season = r.season AND d.round = r.round)"""

# The plain way: every position up to the last one, and every row against every other of its session.
AUDIT_CLASSIFICATIONS_SQL = WAREHOUSE_CTES + """,
lengths AS (SELECT season, round, session_type, max(finish_position) AS last FROM fact GROUP BY ALL),
numbers AS (SELECT season, round, session_type, unnest(range(1, last + 1)) AS p FROM lengths),
missing AS (SELECT n.season, n.round, n.session_type FROM numbers n ANTI JOIN fact f ON f.season = n.season AND f.round = n.round
  AND f.session_type = n.session_type AND f.finish_position = n.p),
shared AS (SELECT season, round, session_type FROM fact WHERE finish_position IS NOT NULL
  GROUP BY season, round, session_type, finish_position HAVING count(*) > 1),
repeated AS (SELECT season, round, session_type FROM fact GROUP BY season, round, session_type, driver_id HAVING count(*) > 1),
unordered AS (SELECT season, round, session_type FROM fact f WHERE EXISTS (SELECT 1 FROM fact g WHERE g.season = f.season
  AND g.round = f.round AND g.session_type = f.session_type AND g.finish_position < f.finish_position AND g.points < f.points)),
findings AS (SELECT *, 'missing_position' AS rule FROM missing UNION ALL SELECT *, 'shared_position' FROM shared
  UNION ALL SELECT *, 'repeated_driver' FROM repeated UNION ALL SELECT *, 'points_order' FROM unordered)
SELECT season, round, session_type, rule, count(*) AS findings FROM findings GROUP BY ALL"""
