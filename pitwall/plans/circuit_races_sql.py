"""Plain SQL statements of the season-races-against-circuits reports (season 2019,
circuit ids below 70, round 5)."""

from pitwall.plans.full_load_sql import LATEST_RACES_SQL, RACE_TIMESTAMP_SQL

SEASON_RACES_SQL = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       {RACE_TIMESTAMP_SQL} AS race_timestamp
FROM ({LATEST_RACES_SQL}) WHERE year = 2019
"""

SELECTED_CIRCUITS_SQL = """
SELECT name AS circuit_name, circuitId AS circuit_id, location, country
FROM circuits WHERE circuitId < 70
"""

RACES_FILTERED_SQL = f"SELECT * FROM ({SEASON_RACES_SQL}) WHERE round = 5"


def _pairs(how: str) -> str:
    return f"""
SELECT c.circuit_name, c.circuit_id, c.location, c.country, r.name AS race_name, r.round
FROM ({SELECTED_CIRCUITS_SQL}) c {how} JOIN ({SEASON_RACES_SQL}) r
  ON c.circuit_id = r.circuit_id
"""


RACES_CIRCUITS_INNER_SQL = _pairs("INNER")
RACES_CIRCUITS_LEFT_SQL = _pairs("LEFT")
RACES_CIRCUITS_RIGHT_SQL = _pairs("RIGHT")
RACES_CIRCUITS_FULL_SQL = _pairs("FULL")

CIRCUITS_WITH_RACES_SQL = f"""
SELECT * FROM ({SELECTED_CIRCUITS_SQL}) c
WHERE EXISTS (SELECT 1 FROM ({SEASON_RACES_SQL}) r WHERE r.circuit_id = c.circuit_id)
"""

CIRCUITS_WITHOUT_RACES_SQL = f"""
SELECT * FROM ({SELECTED_CIRCUITS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({SEASON_RACES_SQL}) r WHERE r.circuit_id = c.circuit_id)
"""

RACES_WITHOUT_CIRCUIT_SQL = f"""
SELECT r.race_id, r.name AS race_name, r.round, r.circuit_id FROM ({SEASON_RACES_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({SELECTED_CIRCUITS_SQL}) c WHERE c.circuit_id = r.circuit_id)
"""

RACES_CIRCUITS_CROSS_SQL = f"""
SELECT r.race_id, r.name AS race_name, r.round, c.circuit_id, c.circuit_name
FROM ({SEASON_RACES_SQL}) r CROSS JOIN ({SELECTED_CIRCUITS_SQL}) c
"""
