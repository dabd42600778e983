"""Loads that go on, repeat or correct earlier ones, on small feeds made up for the tests."""

import datetime as dt
import json

import pytest
from conftest import rows_of_spark
from pitwall.operators.history import VersionedTable
from pitwall.plans import incremental as inc
from pitwall.plans.context import Run
from pitwall.session import new_run_id
from pitwall.sources.deliveries import DeliveredTables, LandedFeeds
from pitwall.sources.feeds import FEEDS
from pitwall.streaming import deliveries as streams

FIRST, SECOND = "2024-01-01", "2024-01-08"
TABLES = [("processed", n) for n in ("circuits", "races", "constructors", "drivers", "results")] + [
    ("presentation", n) for n in ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")]


def result(result_id, race, driver, team, position, points, file_date):
    return (result_id, race, driver, team, driver, 1, position, str(position), position, points, 50, None, None, None, None, None,
            None, 1, file_date)


def race(race_id, year, file_date):
    return (race_id, year, 1, 1, f"Grand Prix {race_id}", dt.date(year, 3, 1), "14:00:00", None, file_date)


@pytest.fixture
def feeds(spark, tmp_path):
    """Writes feeds with one circuit, two teams and three drivers around given rows."""
    def write(races, results):
        rows = {"circuits": [(1, "ring", "Test Ring", "Testville", "Testland", 1.0, 2.0, 100, None)],
                "constructors": [(i, f"t{i}", f"Team {i}", "Testish", None) for i in (1, 2)],
                "drivers": [(i, f"d{i}", i, f"D{i}", (f"First{i}", f"Last{i}"), dt.date(1990, 1, i), "Testish", None) for i in (1, 2, 3)],
                "races": races, "results": results, "pit_stops": [], "lap_times": [], "qualifying": []}
        root = tmp_path / new_run_id()
        for name, values in rows.items():
            schema = FEEDS[name].schema + ("" if name in ("circuits", "constructors", "drivers") else ", file_date STRING")
            spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
        return DeliveredTables(spark, str(root))
    return write


def contents(spark, run):
    times = ("ingestion_date", "created_date")
    return {name: rows_of_spark(spark.table(run.lake.table(layer, name)).drop(*times)) for layer, name in TABLES}


def test_only_touched_race_blocks_are_rewritten(spark, feeds):
    source = feeds([race(1, 2020, FIRST), race(1500, 2020, FIRST)],
                   [result(1, 1, 1, 1, 1, 10.0, FIRST), result(2, 1500, 2, 2, 1, 10.0, FIRST), result(3, 1500, 2, 2, 2, 6.0, SECOND)])
    run = Run.start(spark)
    inc.load_fact(run, source, "results", FIRST)
    files = lambda: {f.rsplit("race_block=", 1)[1] for f in spark.table(run.lake.processed("results")).inputFiles()}
    before = files()
    inc.load_fact(run, source, "results", SECOND)
    assert {f for f in before if f.startswith("0/")} == {f for f in files() if f.startswith("0/")}
    assert not before & {f for f in files() if f.startswith("1/")}


@pytest.mark.parametrize("files_per_batch", [1, 8])
def test_a_stream_keeps_what_a_batch_keeps(spark, tmp_path, files_per_batch):
    folder = tmp_path / "landing/results" / f"file_date={FIRST}"
    folder.mkdir(parents=True)
    for number in range(10):
        row = {"resultId": 109 - number if number % 2 else 101 + number, "raceId": 1, "driverId": number % 2, "constructorId": 1}
        (folder / f"results_{number}.json").write_text(json.dumps(row) + "\n")
    source = LandedFeeds(spark, str(tmp_path / "landing"))
    batch, stream = Run.start(spark), Run.start(spark)
    inc.load_fact(batch, source, "results", FIRST)
    streams.stream_results_upsert(stream, source, f"{stream.lake.state}/results", files_per_batch)
    kept = [sorted((r.driver_id, r.result_id) for r in spark.table(run.lake.processed("results")).collect()) for run in (batch, stream)]
    assert kept[0] == kept[1] == [(0, 101), (1, 100)]


def test_purge_by_another_process_erases_superseded_rows(spark, tmp_path):
    root, now = str(tmp_path / "versioned"), dt.datetime(2024, 1, 1)
    table = VersionedTable(spark, root, "id int, name string")
    table.create(now)
    table.commit(spark.createDataFrame([(1, "old name")], "id int, name string"), "LOAD", now)
    # Another object stands for another process: it made none of these folders.
    later = VersionedTable(spark, root, "id int, name string")
    later.commit(spark.createDataFrame([(1, "new name")], "id int, name string"), "MERGE", now)
    VersionedTable(spark, root, "id int, name string").purge(now=now + dt.timedelta(days=30))
    stored = spark.read.option("recursiveFileLookup", "true").schema("name string").parquet(root)
    assert stored.filter("name = 'old name'").count() == 0
    assert [tuple(r) for r in later.current().collect()] == [(1, "new name")]
