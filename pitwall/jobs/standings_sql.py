"""Reference SQL (DuckDB) for the standings and dashboard queries in ``standings``."""

from __future__ import annotations

from pitwall.jobs.warehouse_sql import WAREHOUSE_CTES

DRIVER_STANDINGS_SQL = WAREHOUSE_CTES + "SELECT * FROM driver_standings"

CONSTRUCTOR_STANDINGS_SQL = WAREHOUSE_CTES + "SELECT * FROM constructor_standings"

SEASON_CHAMPIONS_SQL = WAREHOUSE_CTES + """
SELECT season, driver_id, driver_name, nationality, total_points, number_of_wins
FROM driver_standings WHERE standing = 1"""

CONSTRUCTOR_CHAMPIONS_SQL = WAREHOUSE_CTES + """
SELECT season, constructor_id, constructor_name, nationality, total_points, number_of_wins
FROM constructor_standings WHERE standing = 1"""

DRIVER_CAREER_TOTALS_SQL = WAREHOUSE_CTES + """
SELECT driver_id, max(driver_name) AS driver_name, max(nationality) AS nationality,
  CAST(count(*) AS BIGINT) AS seasons, CAST(sum(race_starts) AS BIGINT) AS race_starts,
  sum(total_points) AS total_points, CAST(sum(number_of_wins) AS BIGINT) AS wins,
  CAST(sum(number_of_podiums) AS BIGINT) AS podiums,
  CAST(count(*) FILTER (WHERE standing = 1) AS BIGINT) AS championships
FROM driver_standings GROUP BY driver_id"""

CONSTRUCTOR_CAREER_TOTALS_SQL = WAREHOUSE_CTES + """
SELECT constructor_id, max(constructor_name) AS constructor_name, max(nationality) AS nationality,
  CAST(count(*) AS BIGINT) AS seasons, CAST(sum(race_starts) AS BIGINT) AS race_starts,
  sum(total_points) AS total_points, CAST(sum(number_of_wins) AS BIGINT) AS wins,
  CAST(sum(number_of_podiums) AS BIGINT) AS podiums,
  CAST(count(*) FILTER (WHERE standing = 1) AS BIGINT) AS championships
FROM constructor_standings GROUP BY constructor_id"""

WINS_BY_REGION_SQL = WAREHOUSE_CTES + """
SELECT f.season, d.nationality_region, CAST(count(*) AS BIGINT) AS race_starts,
  sum(f.points) AS total_points,
  CAST(count(*) FILTER (WHERE f.is_win) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE f.is_podium) AS BIGINT) AS podiums
FROM fact f JOIN dim_drivers d ON f.driver_id = d.driver_id
GROUP BY f.season, d.nationality_region"""

SESSION_COUNTS_BY_TYPE_SQL = WAREHOUSE_CTES + """
SELECT season, session_type, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_win) AS BIGINT) AS wins
FROM fact GROUP BY season, session_type"""

DOMINANT_DRIVERS_SQL = WAREHOUSE_CTES + "SELECT * FROM dominant_drivers"

SEASON_DRIVER_TABLE_SQL = WAREHOUSE_CTES + """
SELECT standing AS position, driver_name, nationality, total_points, number_of_wins, season
FROM driver_standings WHERE season = 2025"""

SEASON_CONSTRUCTOR_TABLE_SQL = WAREHOUSE_CTES + """
SELECT standing AS position, constructor_name, nationality, total_points, number_of_wins, season
FROM constructor_standings WHERE season = 2025"""

SEASON_OPTIONS_SQL = WAREHOUSE_CTES + """
SELECT season, CAST(row_number() OVER (ORDER BY season DESC) AS INTEGER) AS sort_position,
  season = 2025 AS is_default
FROM (SELECT DISTINCT season FROM driver_standings)"""

POINTS_BY_DRIVER_SQL = WAREHOUSE_CTES + """
SELECT driver_id, driver_name, total_points,
  CAST(row_number() OVER (ORDER BY total_points DESC NULLS LAST, driver_name ASC NULLS LAST,
    driver_id ASC NULLS LAST) AS INTEGER) AS sort_position
FROM driver_standings WHERE season = 2025"""

POINTS_BY_CONSTRUCTOR_SQL = WAREHOUSE_CTES + """
SELECT constructor_name, total_points,
  CAST(row_number() OVER (ORDER BY total_points DESC NULLS LAST, constructor_name ASC NULLS LAST)
    AS INTEGER) AS sort_position
FROM (SELECT constructor_name, sum(total_points) AS total_points FROM constructor_standings
      WHERE season = 2025 GROUP BY constructor_name)"""

WINS_SHARE_BY_DRIVER_SQL = WAREHOUSE_CTES + """
SELECT driver_name, wins,
  CASE WHEN sum(wins) OVER () = 0 THEN NULL ELSE wins / sum(wins) OVER () END AS share
FROM (SELECT driver_name, CAST(sum(number_of_wins) AS BIGINT) AS wins FROM driver_standings
      WHERE season = 2025 GROUP BY driver_name)"""

WINS_SHARE_BY_CONSTRUCTOR_SQL = WAREHOUSE_CTES + """
SELECT constructor_name, wins,
  CASE WHEN sum(wins) OVER () = 0 THEN NULL ELSE wins / sum(wins) OVER () END AS share
FROM (SELECT constructor_name, CAST(sum(number_of_wins) AS BIGINT) AS wins FROM constructor_standings
      WHERE season = 2025 GROUP BY constructor_name)"""

CHAMPIONSHIPS_BY_DRIVER_SQL = WAREHOUSE_CTES + """
SELECT driver_name, CAST(sum(total_championships) AS BIGINT) AS total_championships
FROM dominant_drivers GROUP BY driver_name"""

GREATNESS_BY_DRIVER_SQL = WAREHOUSE_CTES + """
SELECT driver_name, greatness_score,
  CAST(row_number() OVER (ORDER BY greatness_score DESC NULLS LAST, driver_name ASC NULLS LAST)
    AS INTEGER) AS sort_position
FROM (SELECT driver_name, CAST(sum(greatness_score) AS BIGINT) AS greatness_score
      FROM dominant_drivers GROUP BY driver_name)"""


FACT_HISTORY_SQL = WAREHOUSE_CTES + """
, numbered AS (
  SELECT season, round, constructorId AS constructor_id, driverId AS driver_id, grid AS grid_position,
    laps AS completed_laps, number AS car_number, points, position AS finish_position,
    positionText AS finish_position_text, status, session_type, batch_id,
    row_number() OVER (PARTITION BY session_type, season, round, constructorId, driverId ORDER BY batch_id) AS n
  FROM session_kept WHERE rn_batch = 1
),
started AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b
    ON a.session_type = b.session_type AND a.season = b.season AND a.round = b.round
    AND a.constructor_id = b.constructor_id AND a.driver_id = b.driver_id AND a.n = b.n + 1
  WHERE b.n IS NULL OR a.grid_position IS DISTINCT FROM b.grid_position
    OR a.completed_laps IS DISTINCT FROM b.completed_laps OR a.car_number IS DISTINCT FROM b.car_number
    OR a.points IS DISTINCT FROM b.points OR a.finish_position IS DISTINCT FROM b.finish_position
    OR a.finish_position_text IS DISTINCT FROM b.finish_position_text OR a.status IS DISTINCT FROM b.status
)
SELECT * EXCLUDE (batch_id, n), CAST(row_number() OVER w AS INTEGER) AS version, batch_id AS valid_from,
  lead(batch_id) OVER w AS valid_to
FROM started
WINDOW w AS (PARTITION BY session_type, season, round, constructor_id, driver_id ORDER BY batch_id)"""

TEAMMATE_DUELS_SQL = WAREHOUSE_CTES + """
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
  count(*) AS sessions, count(*) FILTER (WHERE a.finish_position < b.finish_position) AS a_ahead,
  count(*) FILTER (WHERE b.finish_position < a.finish_position) AS b_ahead
FROM fact a JOIN fact b USING (season, round, session_type, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL"""

CIRCUIT_RECORD_WINNERS_SQL = WAREHOUSE_CTES + """
, wins AS (
  SELECT c.circuit_id, f.driver_id, c.circuit_name, c.country, d.driver_name, count(*) AS wins,
    min(f.season) AS first_win, max(f.season) AS last_win
  FROM fact f JOIN silver_races r ON f.season = r.season AND f.round = r.round
  JOIN silver_circuits c ON r.circuit_id = c.circuit_id JOIN dim_drivers d ON f.driver_id = d.driver_id
  WHERE f.session_type = 'RACE' AND f.is_win
  GROUP BY ALL
)
SELECT * FROM wins QUALIFY rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) = 1"""

# The plain way: every driver's total at every round of the season, then the best ones.
TITLE_RACE_SQL = WAREHOUSE_CTES + """,
joined AS (SELECT f.season, f.round, f.driver_id, d.driver_name, f.points, f.is_win
  FROM fact f JOIN dim_drivers d ON f.driver_id = d.driver_id),
rounds AS (SELECT DISTINCT season, round FROM joined),
totals AS (SELECT r.season, r.round, j.driver_id, j.driver_name, sum(j.points) AS total_points,
    count(*) FILTER (WHERE j.is_win) AS number_of_wins
  FROM rounds r JOIN joined j ON j.season = r.season AND j.round <= r.round GROUP BY ALL),
ranked AS (SELECT *, rank() OVER w AS place, lead(total_points) OVER w AS next_points, count(*) OVER (
    PARTITION BY season, round, total_points, number_of_wins) AS level
  FROM totals WINDOW w AS (PARTITION BY season, round ORDER BY total_points DESC NULLS LAST, number_of_wins DESC))
SELECT season, round, driver_id, driver_name, total_points, CAST(number_of_wins AS BIGINT) AS number_of_wins,
  CASE WHEN level > 1 THEN 0.0::DOUBLE ELSE total_points - next_points END AS lead_points
FROM ranked WHERE place = 1"""

CONSTRUCTOR_RELIABILITY_SQL = WAREHOUSE_CTES + """,
cars AS (SELECT season, constructor_id, coalesce(finish_position_text = 'R', false) AS retired,
  nullif(trim(lower(status), ' '), '') AS cause FROM fact),
causes AS (SELECT season, constructor_id, cause, count(*) AS n FROM cars WHERE retired AND cause IS NOT NULL GROUP BY ALL),
main AS (SELECT * FROM causes QUALIFY row_number() OVER (PARTITION BY season, constructor_id ORDER BY n DESC, cause) = 1),
totals AS (SELECT season, constructor_id, count(*) AS entries, count(*) FILTER (WHERE retired) AS retirements FROM cars GROUP BY ALL)
SELECT t.*, t.retirements / t.entries AS retirement_share, m.cause AS main_cause, coalesce(m.n, 0) AS main_cause_retirements
FROM totals t LEFT JOIN main m ON t.season = m.season AND t.constructor_id = m.constructor_id"""
