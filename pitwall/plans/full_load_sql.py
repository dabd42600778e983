"""Plain SQL statements of what the full-load jobs compute.

They run on any SQL engine over the delivered feed tables registered under
their own names (circuits, races, constructors, drivers, results), and serve
as an independent statement of each job's result for tests. Load-time
columns are left out, since SQL cannot know them.
"""

# Races as known after every delivery: per raceId the latest delivery's row,
# within a delivery the one whose start-time text sorts last (then the later
# date, round, circuit, name and url).
LATEST_RACES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId
                               ORDER BY file_date DESC, time DESC NULLS LAST,
                                        date DESC NULLS LAST, round DESC NULLS LAST,
                                        circuitId DESC NULLS LAST, name DESC NULLS LAST,
                                        year DESC NULLS LAST) AS rn
  FROM races) WHERE rn = 1
"""

# Race start: date plus a valid 24-hour HH:mm:ss text, else null.
RACE_TIMESTAMP_SQL = """
CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END
"""

# The full-load results mart, without created_date.
RACE_RESULTS_SQL = f"""
SELECT r.constructorId AS constructor_id, r.driverId AS driver_id, r.raceId AS race_id,
       r.fastestLap AS fastest_lap, r.grid, r.time AS race_time, r.points, r.position,
       c.name AS team, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.nationality AS driver_nationality, d.number AS driver_number,
       ra.circuitId AS circuit_id, ra.name AS race_name, ra.year AS race_year,
       strftime(ra.race_timestamp, '%Y-%m-%d') AS race_date,
       ci.name AS circuit_name, ci.location || ', ' || ci.country AS circuit_location,
       ci.country AS circuit_country,
       CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS wins
FROM results r
JOIN constructors c ON r.constructorId = c.constructorId
JOIN drivers d ON r.driverId = d.driverId
JOIN (SELECT *, {RACE_TIMESTAMP_SQL} AS race_timestamp FROM ({LATEST_RACES_SQL})) ra
  ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
"""

DRIVER_STANDINGS_SQL = f"""
SELECT race_year, driver_id, driver_name, driver_nationality, team,
       CAST(sum(points) AS DOUBLE) AS points, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, sum(wins) DESC) AS INTEGER)
         AS driver_ranking
FROM ({RACE_RESULTS_SQL})
GROUP BY race_year, driver_id, driver_name, driver_nationality, team
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
SELECT race_year, team,
       CAST(sum(points) AS DOUBLE) AS points, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST, sum(wins) DESC) AS INTEGER)
         AS team_ranking
FROM ({RACE_RESULTS_SQL})
GROUP BY race_year, team
"""

# Results after every delivery is upserted: per (race, driver) the latest
# delivery's row, within it the lowest resultId.
RESULTS_AFTER_ALL_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId
                               ORDER BY file_date DESC, resultId) AS rn
  FROM results) WHERE rn = 1
"""

CALCULATED_RACE_RESULTS_SQL = f"""
SELECT ra.year AS race_year, c.name AS team_name, r.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, r.raceId AS race_id,
       r.position, r.points, CAST(11 - r.position AS INTEGER) AS calc_points
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) r
JOIN ({LATEST_RACES_SQL}) ra ON r.raceId = ra.raceId
JOIN constructors c ON r.constructorId = c.constructorId
JOIN drivers d ON r.driverId = d.driverId
WHERE r.position BETWEEN 1 AND 10
"""


def dominance_sql(by: str, min_count: int, first: int | None = None,
                  last: int | None = None) -> str:
    """Mean uniform score per driver or team name; half-up rounding in integers."""
    period = f"WHERE race_year BETWEEN {first} AND {last}" if first is not None else ""
    return f"""
SELECT {by}, count(*) AS total_races, CAST(sum(calc_points) AS BIGINT) AS total_points,
       CAST((200 * sum(calc_points) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) {period}
GROUP BY {by}
HAVING count(*) >= {min_count}
ORDER BY avg_points DESC
"""


DOMINANT_DRIVERS_SQL = dominance_sql("driver_name", 50, 1981, 1990)
DOMINANT_TEAMS_SQL = dominance_sql("team_name", 101)
DOMINANT_TEAMS_PERIOD_SQL = dominance_sql("team_name", 101, 2001, 2010)
