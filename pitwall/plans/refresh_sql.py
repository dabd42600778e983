"""Plain SQL statements of the incremental tables after every delivery.

The incremental mart enriches each kept result row with the race as known at
that row's delivery: the race version whose delivery is the latest one on
or before the result's.
"""

from pitwall.plans.full_load_sql import RACE_TIMESTAMP_SQL, RESULTS_AFTER_ALL_DELIVERIES_SQL

# One row per race and delivery (start-time text sorting last, then the
# later date, round, circuit, name, url), with the next delivery of that race.
RACE_VERSIONS_SQL = f"""
SELECT *, {RACE_TIMESTAMP_SQL} AS race_timestamp,
       lead(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS valid_to
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                    PARTITION BY raceId, file_date
                    ORDER BY time DESC NULLS LAST, date DESC NULLS LAST, round DESC NULLS LAST,
                             circuitId DESC NULLS LAST, name DESC NULLS LAST,
                             year DESC NULLS LAST) AS rn
        FROM races) WHERE rn = 1)
"""

RACE_RESULTS_INCREMENTAL_SQL = f"""
SELECT r.raceId AS race_id, rv.year AS race_year, rv.name AS race_name,
       strftime(rv.race_timestamp, '%Y-%m-%d') AS race_date, ci.name AS circuit_name,
       ci.location || ', ' || ci.country AS circuit_location, r.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       d.nationality AS driver_nationality, c.name AS team, r.grid, r.fastestLap AS fastest_lap,
       r.time AS race_time, r.position, r.points,
       CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS wins, r.file_date
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) r
JOIN constructors c ON r.constructorId = c.constructorId
JOIN drivers d ON r.driverId = d.driverId
JOIN ({RACE_VERSIONS_SQL}) rv
  ON r.raceId = rv.raceId AND r.file_date >= rv.file_date
 AND (rv.valid_to IS NULL OR r.file_date < rv.valid_to)
JOIN circuits ci ON rv.circuitId = ci.circuitId
"""

DRIVER_STANDINGS_INCREMENTAL_SQL = f"""
SELECT race_year, driver_id, driver_name, driver_nationality,
       CAST(sum(points) AS DOUBLE) AS points, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, sum(wins) DESC) AS INTEGER)
         AS driver_ranking
FROM ({RACE_RESULTS_INCREMENTAL_SQL})
GROUP BY race_year, driver_id, driver_name, driver_nationality
"""

CONSTRUCTOR_STANDINGS_INCREMENTAL_SQL = f"""
SELECT race_year, team,
       CAST(sum(points) AS DOUBLE) AS points, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, sum(wins) DESC) AS INTEGER)
         AS team_ranking
FROM ({RACE_RESULTS_INCREMENTAL_SQL})
GROUP BY race_year, team
"""

CHANGED_RESULTS_COLUMNS_SQL = """
resultId AS result_id, raceId AS race_id, driverId AS driver_id,
constructorId AS constructor_id, grid, position, positionOrder AS position_order,
points, laps, time, file_date
"""

UPDATE_POINTS_BY_POSITION_SQL = f"""
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, grid, position, positionOrder AS position_order,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points,
       laps, time, file_date
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL})
"""

DELETE_RESULTS_OUTSIDE_POINTS_SQL = f"""
SELECT {CHANGED_RESULTS_COLUMNS_SQL}
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL})
WHERE NOT coalesce(position > 10, false)
"""

# Results as loaded up to the earliest delivery, plus the pairs it lacks from
# the results as of the last delivery.
REPAIR_MISSING_RESULTS_SQL = f"""
WITH first_delivery AS (SELECT min(file_date) AS d FROM results),
partial AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                                 ORDER BY file_date DESC, resultId) AS rn
    FROM results WHERE file_date <= (SELECT d FROM first_delivery)) WHERE rn = 1),
complete AS ({RESULTS_AFTER_ALL_DELIVERIES_SQL})
SELECT {CHANGED_RESULTS_COLUMNS_SQL} FROM partial
UNION ALL
SELECT {CHANGED_RESULTS_COLUMNS_SQL} FROM complete c
WHERE NOT EXISTS (SELECT 1 FROM partial p WHERE p.raceId = c.raceId AND p.driverId = c.driverId)
"""
