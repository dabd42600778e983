"""Plain SQL statements of what the analysis jobs compute, over the delivered tables."""

from pitwall.plans.full_load_sql import (
    LATEST_RACES_SQL,
    RACE_RESULTS_SQL,
    RESULTS_AFTER_ALL_DELIVERIES_SQL,
)

RESULTS_SEASON_TOTALS_SQL = f"""
SELECT count(*) AS result_rows, count(DISTINCT race_name) AS race_names,
       CAST(sum(points) AS DOUBLE) AS total_points
FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020
"""

# The default driver is the season's named driver with the lowest id.
DRIVER_SEASON_TOTALS_SQL = f"""
WITH mart AS ({RACE_RESULTS_SQL}),
pick AS (SELECT driver_name FROM mart WHERE race_year = 2020 AND driver_name IS NOT NULL
         ORDER BY driver_id LIMIT 1)
SELECT CAST(sum(points) AS DOUBLE) AS total_points, count(DISTINCT race_name) AS race_names
FROM mart WHERE race_year = 2020 AND driver_name = (SELECT driver_name FROM pick)
"""

DRIVER_POINTS_BY_NAME_SQL = f"""
SELECT driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT race_name) AS race_names
FROM ({RACE_RESULTS_SQL}) WHERE race_year = 2020
GROUP BY driver_name ORDER BY total_points DESC NULLS LAST
"""

DRIVER_YEAR_RANK_SQL = f"""
SELECT driver_name, race_year, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT race_name) AS race_names,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST)
            AS INTEGER) AS season_rank
FROM ({RACE_RESULTS_SQL}) WHERE race_year IN (2019, 2020)
GROUP BY driver_name, race_year
"""

TOP_RACE_RESULTS_SQL = f"""
SELECT race_id, driver_id, constructor_id, race_year, driver_name, team, points
FROM ({RACE_RESULTS_SQL})
ORDER BY points DESC NULLS LAST, race_id, driver_id, constructor_id
LIMIT 10
"""

# Pit stops after every delivery: per key the latest delivery's row; a
# delivery holding one key with differing rows is refused whole.
PIT_STOPS_AFTER_ALL_DELIVERIES_SQL = """
WITH refused AS (
  SELECT DISTINCT file_date FROM (SELECT DISTINCT * FROM pit_stops)
  GROUP BY raceId, driverId, stop, file_date HAVING count(*) > 1),
kept AS (SELECT * FROM pit_stops WHERE file_date NOT IN (SELECT file_date FROM refused))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                               ORDER BY file_date DESC) AS rn FROM kept) WHERE rn = 1
"""

LAP_TIMES_AFTER_ALL_DELIVERIES_SQL = """
WITH refused AS (
  SELECT DISTINCT file_date FROM (SELECT DISTINCT * FROM lap_times)
  GROUP BY raceId, driverId, lap, file_date HAVING count(*) > 1),
kept AS (SELECT * FROM lap_times WHERE file_date NOT IN (SELECT file_date FROM refused))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                               ORDER BY file_date DESC) AS rn FROM kept) WHERE rn = 1
"""

PIT_STOP_SUMMARY_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms
FROM ({PIT_STOPS_AFTER_ALL_DELIVERIES_SQL})
GROUP BY raceId, driverId
"""

FASTEST_LAPS_SQL = f"""
WITH laps AS ({LAP_TIMES_AFTER_ALL_DELIVERIES_SQL}),
best AS (SELECT raceId, min(milliseconds) AS ms FROM laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, l.time,
       d.name.forename || ' ' || d.name.surname AS driver_name
FROM laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
LEFT JOIN drivers d ON l.driverId = d.driverId
"""

QUALIFYING_VS_RESULT_SQL = f"""
WITH q AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY file_date DESC, qualifyId DESC) AS rn
    FROM qualifying) WHERE rn = 1)
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.position AS qualifying_position,
       r.grid, r.positionOrder AS position_order,
       q.position - r.positionOrder AS places_gained
FROM q JOIN ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) r
  ON q.raceId = r.raceId AND q.driverId = r.driverId
"""

ROWS_PER_RACE_CHECK_SQL = f"""
SELECT raceId AS race_id, count(*) AS result_rows
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) GROUP BY raceId ORDER BY raceId DESC
"""

RESULTS_DUPLICATE_KEYS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS row_count,
       list_sort(list_distinct(list(resultId))) AS result_ids,
       count(DISTINCT file_date) AS deliveries
FROM results GROUP BY raceId, driverId HAVING count(*) > 1
"""

EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL = f"""
SELECT ra.year AS race_year, count(DISTINCT r.driverId) AS drivers
FROM results r JOIN ({LATEST_RACES_SQL}) ra ON r.raceId = ra.raceId
GROUP BY ra.year
"""
