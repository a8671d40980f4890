"""Reference SQL (DuckDB) for the ledger and landing-listing queries."""

from __future__ import annotations

LANDING_BATCHES_SQL = """
SELECT split_part(path, '/', 2) AS batch_id, CAST(count(*) AS BIGINT) AS files,
  CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM landing_files WHERE len(string_split(path, '/')) = 3
GROUP BY 1 HAVING max(size_bytes) > 0"""

BATCH_SESSION_FILES_SQL = """
WITH b AS (""" + LANDING_BATCHES_SQL + """)
SELECT split_part(path, '/', 2) AS batch_id,
  CASE WHEN starts_with(split_part(path, '/', 3), 'results_') THEN 'RACE' ELSE 'SPRINT' END AS session_type,
  path, size_bytes
FROM landing_files
WHERE len(string_split(path, '/')) = 3
  AND split_part(path, '/', 2) IN (SELECT batch_id FROM b)
  AND (starts_with(split_part(path, '/', 3), 'results_') OR starts_with(split_part(path, '/', 3), 'sprints_'))"""

NEXT_BATCH_SQL = """
WITH b AS (""" + LANDING_BATCHES_SQL + """)
SELECT min(batch_id) AS batch_id, min(batch_id) IS NOT NULL AS has_batch
FROM b WHERE batch_id NOT IN (
  SELECT batch_id FROM batch_ledger WHERE status IN ('in_progress', 'completed'))"""

LEDGER_STATUS_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS ledger_rows,
  arg_max(status, (updated_timestamp, status = 'completed')) AS status,
  min(created_timestamp) AS first_created, max(updated_timestamp) AS last_updated,
  CAST((epoch_us(max(updated_timestamp)) - epoch_us(min(created_timestamp))) / 1000000.0 AS DOUBLE) AS run_seconds
FROM batch_ledger GROUP BY batch_id"""

STUCK_BATCHES_SQL = """
WITH per AS (
  SELECT batch_id, count(*) FILTER (WHERE status = 'in_progress') AS ip,
    count(*) FILTER (WHERE status = 'completed') AS done, min(created_timestamp) AS started_at
  FROM batch_ledger GROUP BY batch_id)
SELECT p.batch_id, p.started_at,
  (SELECT min(q.batch_id) FROM per q WHERE q.done > 0 AND q.batch_id > p.batch_id) AS overtaken_by
FROM per p
WHERE p.ip > 0 AND p.done = 0
  AND EXISTS (SELECT 1 FROM per q WHERE q.done > 0 AND q.batch_id > p.batch_id)"""
