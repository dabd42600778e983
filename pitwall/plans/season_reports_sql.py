"""Plain SQL statements of reports over the racing tables after all deliveries."""

from pitwall.plans.full_load_sql import LATEST_RACES_SQL, RESULTS_AFTER_ALL_DELIVERIES_SQL
from pitwall.plans.refresh_sql import DRIVER_STANDINGS_INCREMENTAL_SQL, RACE_RESULTS_INCREMENTAL_SQL

DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT m.driver_id, max(driver_name) AS driver_name, min(race_year) AS first_season,
       max(race_year) AS last_season, count(DISTINCT race_year) AS seasons, count(*) AS races,
       CAST(sum(wins) AS BIGINT) AS wins, count(*) FILTER (position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (grid = 1) AS poles, CAST(sum(points) AS DOUBLE) AS points,
       coalesce(max(f.firsts), 0) AS seasons_ranked_first
FROM ({RACE_RESULTS_INCREMENTAL_SQL}) m
LEFT JOIN (SELECT driver_id, count(DISTINCT race_year) AS firsts
           FROM ({DRIVER_STANDINGS_INCREMENTAL_SQL}) WHERE driver_ranking = 1 GROUP BY 1) f
  ON m.driver_id = f.driver_id
GROUP BY m.driver_id
"""

MISSING_RESULT_KEYS_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL})
EXCEPT SELECT race_id, driver_id FROM ({RACE_RESULTS_INCREMENTAL_SQL})
"""

STINT_PACE_SQL = """
WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (
                PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
     stops AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (
                PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
     numbered AS (SELECT l.*, 1 + (SELECT count(DISTINCT s.lap) FROM stops s
                    WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint
                  FROM laps l)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_lap_ms
FROM numbered GROUP BY ALL
"""

# Every driver is paired with every race of the season.
CHAMPIONSHIP_LEAD_HISTORY_SQL = f"""
WITH m AS (SELECT m.*, l.date FROM ({RACE_RESULTS_INCREMENTAL_SQL}) m JOIN ({LATEST_RACES_SQL}) l ON l.raceId = m.race_id),
     totals AS (SELECT r.race_year, r.race_id, r.date, m.driver_id, max(m.driver_name) AS name,
                       CAST(sum(m.points) AS DOUBLE) AS points, sum(m.wins) AS wins
                FROM (SELECT DISTINCT race_year, race_id, date FROM m) r
                JOIN m ON m.race_year = r.race_year AND (m.date, m.race_id) <= (r.date, r.race_id)
                GROUP BY ALL),
     placed AS (SELECT *, row_number() OVER (PARTITION BY race_year, race_id
                                             ORDER BY points DESC NULLS LAST, wins DESC, driver_id) AS place FROM totals)
SELECT a.race_year, a.race_id, a.driver_id AS leader_id, a.name AS leader_name, a.points AS leader_points,
       a.points - b.points AS lead_points,
       coalesce(a.driver_id <> lag(a.driver_id) OVER (PARTITION BY a.race_year ORDER BY a.date, a.race_id), false) AS lead_changed
FROM placed a LEFT JOIN placed b ON b.race_year = a.race_year AND b.race_id = a.race_id AND b.place = 2
WHERE a.place = 1
"""
