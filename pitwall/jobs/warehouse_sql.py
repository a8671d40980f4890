"""Reference SQL (DuckDB dialect) for the warehouse after an ordered load.

The text reads the landed-line tables registered as views under their table
names (``result_rows``, ``driver_rows``, ...) and states, independently of
the Spark code, what silver and gold hold: per key, the row the greatest
batch kept.  ``WAREHOUSE_CTES`` is a ``WITH`` list that the query texts in
the sibling ``*_sql`` modules complete with a final ``SELECT``.

DuckDB has no ``initcap``; ``TITLE(x)`` below is spelled out as splitting
the lower-cased text on single spaces and upper-casing each word's first
letter, which is what Spark's ``initcap`` does.
"""

from __future__ import annotations


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _decimal_ok(x: str) -> str:
    return f"regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def _date_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME({x}, '%Y-%m-%d') IS NOT NULL)"


SESSION_ORDER = (
    "points DESC NULLS LAST, position ASC NULLS LAST, date ASC NULLS LAST, raceName ASC NULLS LAST, "
    "grid ASC NULLS LAST, laps ASC NULLS LAST, number ASC NULLS LAST, points ASC NULLS LAST, "
    "position ASC NULLS LAST, positionText ASC NULLS LAST, status ASC NULLS LAST, file_name ASC NULLS LAST"
)

WAREHOUSE_CTES = f"""
WITH
nationality_region(nationality, region) AS (
  VALUES ('Rhodesian','Africa'),('South African','Africa'),
  ('Chinese','Asia'),('Hong Kong','Asia'),('Indian','Asia'),('Indonesian','Asia'),
  ('Japanese','Asia'),('Malaysian','Asia'),('Thai','Asia'),
  ('American-italian','Europe'),('Argentine-italian','Europe'),('Austrian','Europe'),
  ('Belgian','Europe'),('Belgium','Europe'),('British','Europe'),('Czech','Europe'),
  ('Danish','Europe'),('Dutch','Europe'),('East German','Europe'),('Finnish','Europe'),
  ('French','Europe'),('German','Europe'),('Hungarian','Europe'),('Irish','Europe'),
  ('Italian','Europe'),('Liechtensteiner','Europe'),('Monegasque','Europe'),('Polish','Europe'),
  ('Portuguese','Europe'),('Russian','Europe'),('Spanish','Europe'),('Swedish','Europe'),
  ('Swiss','Europe'),
  ('American','North America'),('Canadian','North America'),('Mexican','North America'),
  ('Australian','Oceania'),('New Zealand','Oceania'),('New Zealander','Oceania'),
  ('Argentine','South America'),('Brazilian','South America'),('Chilean','South America'),
  ('Colombian','South America'),('Uruguayan','South America'),('Venezuelan','South America')
),
session_lines AS (
  SELECT 'RACE' AS session_type, * FROM result_rows
  UNION ALL BY NAME
  SELECT 'SPRINT' AS session_type, * FROM sprint_rows
),
session_kept AS (
  SELECT *, row_number() OVER (
      PARTITION BY session_type, batch_id, season, round, constructorId, driverId
      ORDER BY {SESSION_ORDER}) AS rn_batch,
    row_number() OVER (
      PARTITION BY session_type, season, round, constructorId, driverId
      ORDER BY batch_id DESC, {SESSION_ORDER}) AS rn_latest
  FROM session_lines
  WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
),
silver_sessions AS (
  SELECT session_type, season, round, constructorId AS constructor_id, driverId AS driver_id,
    date AS race_date, {_title('raceName')} AS race_name, grid AS grid_position,
    laps AS completed_laps, number AS car_number, points, position AS finish_position,
    positionText AS finish_position_text, status, 'files/' || batch_id || '/' || file_name AS source_file,
    batch_id
  FROM session_kept WHERE rn_latest = 1
),
fact AS (
  SELECT season, round, constructor_id, driver_id, grid_position, completed_laps, car_number,
    points, finish_position, finish_position_text, status, session_type,
    finish_position = 1 AS is_win, finish_position BETWEEN 1 AND 3 AS is_podium,
    points > 0 AS has_points
  FROM silver_sessions
),
silver_drivers AS (
  SELECT driver_id, date_of_birth, nationality, batch_id, driver_name FROM (
    SELECT driverId AS driver_id, dateOfBirth AS date_of_birth, {_title('nationality')} AS nationality,
      batch_id, {_title("concat_ws(' ', name.givenName, name.familyName)")} AS driver_name,
      row_number() OVER (PARTITION BY driverId ORDER BY batch_id DESC, dateOfBirth ASC NULLS LAST,
        nationality ASC NULLS LAST, file_name ASC NULLS LAST,
        concat_ws(' ', name.givenName, name.familyName) ASC NULLS LAST) AS rn
    FROM driver_rows WHERE driverId IS NOT NULL) WHERE rn = 1
),
dim_drivers AS (
  SELECT d.driver_id, d.driver_name, d.date_of_birth, d.nationality, r.region AS nationality_region
  FROM silver_drivers d LEFT JOIN nationality_region r ON d.nationality = r.nationality
),
silver_constructors AS (
  SELECT constructor_id, constructor_name, nationality, batch_id FROM (
    SELECT constructorId AS constructor_id, name AS constructor_name, {_title('nationality')} AS nationality,
      batch_id,
      row_number() OVER (PARTITION BY constructorId ORDER BY batch_id DESC, name ASC NULLS LAST,
        nationality ASC NULLS LAST, file_name ASC NULLS LAST) AS rn
    FROM constructor_rows WHERE constructorId IS NOT NULL) WHERE rn = 1
),
dim_constructors AS (
  SELECT c.constructor_id, c.constructor_name, c.nationality, r.region AS nationality_region
  FROM silver_constructors c LEFT JOIN nationality_region r ON c.nationality = r.nationality
),
race_bad_batches AS (
  SELECT DISTINCT batch_id FROM race_rows
  WHERE (season IS NOT NULL AND NOT {_int_ok('season')})
     OR (round IS NOT NULL AND NOT {_int_ok('round')})
     OR (date IS NOT NULL AND NOT {_date_ok('date')})
),
race_typed AS (
  SELECT batch_id, file_name, CAST(season AS INTEGER) AS season, CAST(round AS INTEGER) AS round,
    raceName, CAST(date AS DATE) AS race_date, circuitId AS circuit_id
  FROM race_rows WHERE batch_id NOT IN (SELECT batch_id FROM race_bad_batches)
),
race_kept AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, season, round
      ORDER BY raceName ASC NULLS LAST, race_date ASC NULLS LAST, circuit_id ASC NULLS LAST,
      file_name ASC NULLS LAST) AS rn_batch,
    row_number() OVER (PARTITION BY season, round
      ORDER BY batch_id DESC, raceName ASC NULLS LAST, race_date ASC NULLS LAST,
      circuit_id ASC NULLS LAST, file_name ASC NULLS LAST) AS rn_latest
  FROM race_typed
  WHERE season IS NOT NULL AND round IS NOT NULL AND circuit_id IS NOT NULL
),
batch_races AS (
  SELECT season, round, {_title('raceName')} AS race_name, race_date, circuit_id, batch_id
  FROM race_kept WHERE rn_batch = 1
),
silver_races AS (
  SELECT season, round, {_title('raceName')} AS race_name, race_date, circuit_id, batch_id
  FROM race_kept WHERE rn_latest = 1
),
circuit_typed AS (
  SELECT batch_id, file_name, circuitId AS circuit_id, circuitName,
    CASE WHEN {_decimal_ok('lat')} THEN TRY_CAST(lat AS DOUBLE) END AS latitude,
    CASE WHEN {_decimal_ok('long')} THEN TRY_CAST(long AS DOUBLE) END AS longitude,
    locality, country
  FROM circuit_rows
),
circuit_kept AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, circuit_id
      ORDER BY circuitName ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
      locality ASC NULLS LAST, country ASC NULLS LAST, file_name ASC NULLS LAST) AS rn_batch,
    row_number() OVER (PARTITION BY circuit_id
      ORDER BY batch_id DESC, circuitName ASC NULLS LAST, latitude ASC NULLS LAST,
      longitude ASC NULLS LAST, locality ASC NULLS LAST, country ASC NULLS LAST,
      file_name ASC NULLS LAST) AS rn_latest
  FROM circuit_typed WHERE circuit_id IS NOT NULL
),
batch_circuits AS (
  SELECT circuit_id, {_title('circuitName')} AS circuit_name, latitude, longitude,
    {_title('locality')} AS locality, country, batch_id
  FROM circuit_kept WHERE rn_batch = 1
),
silver_circuits AS (
  SELECT circuit_id, {_title('circuitName')} AS circuit_name, latitude, longitude,
    {_title('locality')} AS locality, country, batch_id
  FROM circuit_kept WHERE rn_latest = 1
),
dim_races AS (
  SELECT season, round, race_name, race_date, circuit_name, locality, country FROM (
    SELECT r.season, r.round, r.race_name, r.race_date, c.circuit_name, c.locality, c.country,
      row_number() OVER (PARTITION BY r.season, r.round ORDER BY r.batch_id DESC) AS rn
    FROM batch_races r JOIN batch_circuits c ON r.circuit_id = c.circuit_id AND r.batch_id = c.batch_id
  ) WHERE rn = 1
),
season_driver_totals AS (
  SELECT season, driver_id, count(*) AS race_starts, sum(points) AS total_points,
    count(*) FILTER (WHERE is_win) AS number_of_wins,
    count(*) FILTER (WHERE is_podium) AS number_of_podiums
  FROM fact GROUP BY season, driver_id
),
driver_standings AS (
  SELECT t.season, t.driver_id, d.driver_name, d.nationality,
    CAST(t.race_starts AS BIGINT) AS race_starts, CAST(t.total_points AS DOUBLE) AS total_points,
    CAST(t.number_of_wins AS BIGINT) AS number_of_wins,
    CAST(t.number_of_podiums AS BIGINT) AS number_of_podiums,
    CAST(rank() OVER (PARTITION BY t.season ORDER BY t.total_points DESC NULLS LAST,
      t.number_of_wins DESC) AS INTEGER) AS standing
  FROM season_driver_totals t JOIN dim_drivers d ON t.driver_id = d.driver_id
),
season_constructor_totals AS (
  SELECT season, constructor_id, count(*) AS race_starts, sum(points) AS total_points,
    count(*) FILTER (WHERE is_win) AS number_of_wins,
    count(*) FILTER (WHERE is_podium) AS number_of_podiums
  FROM fact GROUP BY season, constructor_id
),
constructor_standings AS (
  SELECT t.season, t.constructor_id, c.constructor_name, c.nationality,
    CAST(t.race_starts AS BIGINT) AS race_starts, CAST(t.total_points AS DOUBLE) AS total_points,
    CAST(t.number_of_wins AS BIGINT) AS number_of_wins,
    CAST(t.number_of_podiums AS BIGINT) AS number_of_podiums,
    CAST(rank() OVER (PARTITION BY t.season ORDER BY t.total_points DESC NULLS LAST,
      t.number_of_wins DESC) AS INTEGER) AS standing
  FROM season_constructor_totals t JOIN dim_constructors c ON t.constructor_id = c.constructor_id
),
dominant_drivers AS (
  SELECT * FROM (
    SELECT driver_name, nationality,
      CAST(sum(race_starts) AS BIGINT) AS race_starts,
      CAST(sum(number_of_wins) AS BIGINT) AS total_wins,
      CAST(sum(number_of_podiums) AS BIGINT) AS total_podiums,
      sum(total_points) AS total_points,
      CAST(count(*) FILTER (WHERE standing = 1) AS BIGINT) AS total_championships,
      CAST(100 * count(*) FILTER (WHERE standing = 1) + 10 * sum(number_of_wins)
        + 3 * sum(number_of_podiums) AS BIGINT) AS greatness_score
    FROM driver_standings GROUP BY driver_name, nationality
  ) WHERE total_championships >= 1
  ORDER BY greatness_score DESC, driver_name ASC NULLS LAST, nationality ASC NULLS LAST
  LIMIT 10
)
"""
