"""Plain SQL statements of the race-craft reports, over the delivered tables."""

from pitwall.plans.full_load_sql import LATEST_RACES_SQL, RESULTS_AFTER_ALL_DELIVERIES_SQL

GRID_TO_FINISH_BY_CIRCUIT_SQL = f"""
SELECT ra.circuitId AS circuit_id, ci.name AS circuit_name, count(*) AS finishes,
       CAST(sum(r.grid - r.position) AS BIGINT) AS total_places_gained,
       sum(r.grid - r.position) / count(*) AS avg_places_gained
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) r
JOIN ({LATEST_RACES_SQL}) ra ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
WHERE r.grid > 0 AND r.position IS NOT NULL
GROUP BY ra.circuitId, ci.name
"""

# Every classified driver beat each classified team-mate placed behind them.
TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH c AS (SELECT * FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) WHERE position IS NOT NULL),
pairs AS (
  SELECT a.raceId, a.constructorId, a.driverId,
         count(b.driverId) AS mates, count_if(b.position > a.position) AS beaten
  FROM c a JOIN c b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                   AND a.driverId <> b.driverId
  GROUP BY a.raceId, a.constructorId, a.driverId)
SELECT ra.year AS race_year, p.constructorId AS constructor_id, t.name AS team,
       p.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       count(*) AS races_with_teammate, CAST(sum(p.beaten) AS BIGINT) AS teammates_beaten
FROM pairs p JOIN ({LATEST_RACES_SQL}) ra ON p.raceId = ra.raceId
LEFT JOIN constructors t ON p.constructorId = t.constructorId
LEFT JOIN drivers d ON p.driverId = d.driverId
GROUP BY ra.year, p.constructorId, t.name, p.driverId, d.name.forename, d.name.surname
"""
