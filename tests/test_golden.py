"""Small hand-built feeds with known standings, scores and dominance figures.

The tables are made up for the test: two teams, six drivers (one with no
surname), three races in two seasons, delivered in three batches, with a
duplicate race-and-driver key, an unclassified result and a team change.
"""

import datetime as dt

import pytest

from pitwall.plans import full_load

BATCHES = ("2024-01-01", "2024-01-08", "2024-01-15")
RED, BLUE = 1, 2

# result_id, batch, race_id, driver_id, team, position, points
RESULTS = [
    (1, 0, 1, 1, RED, 1, 10.0),
    (2, 0, 1, 2, BLUE, 2, 6.0),
    (3, 0, 1, 3, RED, 3, 4.5),
    (4, 0, 1, 4, BLUE, None, 0.0),
    (5, 1, 2, 2, BLUE, 2, 4.0),
    (6, 1, 2, 1, RED, 11, 0.0),
    (7, 1, 2, 4, RED, 3, 4.5),
    (8, 1, 2, 5, BLUE, 10, 1.0),
    (9, 1, 2, 5, BLUE, 12, 0.0),
    (10, 2, 3, 1, RED, 1, 10.0),
    (11, 2, 3, 6, BLUE, 5, 2.0),
]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden-feeds"))
    tables = {
        "circuits": ([(1, "ring", "Test Ring", "Testville", "Testland", 1.0, 2.0, 100, None)],
                     "circuitId bigint, circuitRef string, name string, location string, "
                     "country string, lat double, lng double, alt int, url string"),
        "races": ([(1, 2020, 1, 1, "Opening Grand Prix", dt.date(2020, 3, 1), "14:00:00", None,
                    BATCHES[0]),
                   (2, 2020, 2, 1, "Second Grand Prix", dt.date(2020, 3, 8), "14:00:00", None,
                    BATCHES[1]),
                   (3, 2021, 1, 1, "Opening Grand Prix", dt.date(2021, 3, 7), "TBC", None,
                    BATCHES[2])],
                  "raceId bigint, year int, round int, circuitId bigint, name string, date date, "
                  "time string, url string, file_date string"),
        "constructors": ([(RED, "red", "Red", "Redland", None), (BLUE, "blue", "Blue", "Blueland",
                                                                 None)],
                         "constructorId bigint, constructorRef string, name string, "
                         "nationality string, url string"),
        "drivers": ([(i, f"d{i}", i, f"D{i}", (f"First{i}", None if i == 6 else f"Last{i}"),
                      dt.date(1990, 1, i), "Testish", None) for i in range(1, 7)],
                    "driverId bigint, driverRef string, number int, code string, "
                    "name struct<forename:string, surname:string>, dob date, "
                    "nationality string, url string"),
        "results": ([(rid, race, drv, team, drv, 1, pos, str(pos) if pos else "R",
                      pos or 20, pts, 50, None, None, None, None, None, None, 1, BATCHES[batch])
                     for rid, batch, race, drv, team, pos, pts in RESULTS],
                    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                    "number int, grid int, position int, positionText string, positionOrder int, "
                    "points float, laps int, time string, milliseconds int, fastestLap int, "
                    "rank int, fastestLapTime string, fastestLapSpeed string, statusId int, "
                    "file_date string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_full_load_driver_standings_keep_team_grain(spark, feeds):
    df = full_load.driver_standings(spark, feeds).filter("race_year = 2020")
    rows = {(r.driver_id, r.team): (r.points, r.wins, r.driver_ranking) for r in df.collect()}
    assert rows == {(1, "Red"): (10.0, 1, 1), (2, "Blue"): (10.0, 0, 2),
                    (3, "Red"): (4.5, 0, 3), (4, "Red"): (4.5, 0, 3),
                    (5, "Blue"): (1.0, 0, 5), (4, "Blue"): (0.0, 0, 6)}


def test_full_load_team_standings(spark, feeds):
    df = full_load.constructor_standings(spark, feeds).filter("race_year = 2020")
    rows = {r.team: (r.points, r.wins, r.team_ranking) for r in df.collect()}
    assert rows == {"Red": (19.0, 1, 1), "Blue": (11.0, 0, 2)}


def test_uniform_scores_keep_top_ten_after_deduplication(spark, feeds):
    df = full_load.calculated_race_results(spark, feeds)
    assert sorted((r.race_id, r.driver_id, r.calc_points) for r in df.collect()) == [
        (1, 1, 10), (1, 2, 9), (1, 3, 8), (2, 2, 9), (2, 4, 8), (2, 5, 1), (3, 1, 10),
        (3, 6, 6)]
    nameless = [r for r in df.collect() if r.driver_id == 6]
    assert nameless[0].driver_name is None


def test_dominance_figures(spark, feeds):
    drivers = full_load.dominant_drivers(spark, feeds, 1900, 2100, min_count=2).collect()
    assert [(r.driver_name, r.total_races, r.total_points, r.avg_points) for r in drivers] == [
        ("First1 Last1", 2, 20, 10.0), ("First2 Last2", 2, 18, 9.0)]
    teams = full_load.dominant_teams(spark, feeds, min_count=3).collect()
    assert [(r.team_name, r.total_races, r.total_points, r.avg_points) for r in teams] == [
        ("Red", 4, 36, 9.0), ("Blue", 4, 25, 6.25)]
