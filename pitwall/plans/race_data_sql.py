"""Plain SQL statements of the reports on timing feeds, over the delivered tables."""

from pitwall.plans.analysis_sql import LAP_TIMES_AFTER_ALL_DELIVERIES_SQL, PIT_STOPS_AFTER_ALL_DELIVERIES_SQL
from pitwall.plans.full_load_sql import RESULTS_AFTER_ALL_DELIVERIES_SQL

# A driver's total counts only if all laps up to this one are there and have a time.
RACE_TRACE_SQL = f"""
WITH laps AS (
  SELECT raceId, driverId, lap,
         coalesce(CAST(milliseconds AS BIGINT), CASE WHEN regexp_full_match(time, '[0-9]+:[0-5][0-9][.][0-9]{{3}}')
           THEN 60000 * CAST(split_part(time, ':', 1) AS BIGINT)
                + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT) END) AS ms
  FROM ({LAP_TIMES_AFTER_ALL_DELIVERIES_SQL})),
totals AS (
  SELECT *, CASE WHEN count(ms) OVER upto = lap THEN CAST(sum(ms) OVER upto AS BIGINT) END AS total
  FROM laps WINDOW upto AS (PARTITION BY raceId, driverId ORDER BY lap)),
compared AS (
  SELECT raceId, driverId, lap, total - first_value(total) OVER line AS to_leader,
         total - lag(total) OVER line AS to_ahead
  FROM totals WHERE total IS NOT NULL
  WINDOW line AS (PARTITION BY raceId, lap ORDER BY total, driverId))
SELECT t.raceId AS race_id, t.driverId AS driver_id, t.lap, t.ms AS lap_ms, t.total AS race_ms,
       c.to_leader AS gap_to_leader_ms, c.to_ahead AS gap_ahead_ms
FROM totals t LEFT JOIN compared c ON t.raceId = c.raceId AND t.driverId = c.driverId AND t.lap = c.lap
"""

QUALIFIED_DRIVERS_SQL = """
WITH refused AS (
  SELECT DISTINCT file_date FROM (SELECT DISTINCT * FROM qualifying)
  GROUP BY qualifyId, raceId, file_date HAVING count(*) > 1)
SELECT raceId, driverId FROM qualifying WHERE file_date NOT IN (SELECT file_date FROM refused)
QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
"""

# Missing laps are found one by one, from the list of all laps that each entry ran.
RACE_DATA_COMPLETENESS_SQL = f"""
WITH entries AS (SELECT raceId, driverId, coalesce(laps, 0) AS ran FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL})),
qualified AS ({QUALIFIED_DRIVERS_SQL}),
laps AS (SELECT raceId, driverId, lap FROM ({LAP_TIMES_AFTER_ALL_DELIVERIES_SQL})),
stops AS (SELECT raceId, driverId, lap FROM ({PIT_STOPS_AFTER_ALL_DELIVERIES_SQL})),
expected AS (SELECT raceId, driverId, unnest(range(1, ran + 1)) AS lap FROM entries),
per_entry AS (SELECT raceId, count(*) AS n, CAST(sum(ran) AS BIGINT) AS ran,
                     count(*) FILTER ((raceId, driverId) NOT IN (SELECT (raceId, driverId) FROM qualified)) AS unqualified
              FROM entries GROUP BY raceId),
missing AS (SELECT raceId, count(*) AS n FROM expected ANTI JOIN laps USING (raceId, driverId, lap) GROUP BY raceId),
extra_laps AS (SELECT raceId, count(*) AS n FROM laps ANTI JOIN expected USING (raceId, driverId, lap) GROUP BY raceId),
extra_stops AS (SELECT raceId, count(*) AS n FROM stops ANTI JOIN expected USING (raceId, driverId, lap) GROUP BY raceId),
named AS (SELECT raceId FROM races UNION SELECT raceId FROM entries UNION SELECT raceId FROM qualified
          UNION SELECT raceId FROM laps UNION SELECT raceId FROM stops)
SELECT r.raceId AS race_id, r.raceId IN (SELECT raceId FROM races) AS race_known, coalesce(e.n, 0) AS entries,
       coalesce(e.unqualified, 0) AS without_qualifying, coalesce(e.ran, 0) AS laps_run, coalesce(m.n, 0) AS laps_missing,
       coalesce(l.n, 0) AS laps_extra, coalesce(s.n, 0) AS stops_extra
FROM named r LEFT JOIN per_entry e ON r.raceId = e.raceId LEFT JOIN missing m ON r.raceId = m.raceId
LEFT JOIN extra_laps l ON r.raceId = l.raceId LEFT JOIN extra_stops s ON r.raceId = s.raceId
"""
