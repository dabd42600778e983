"""Physical plans: filters and column pruning reach the scan, no Python in the hot path."""

import gzip
import re

from pitwall.operators.tables import overwrite_table, session_setting
from pitwall.plans import analysis, circuit_races, full_load, marts
from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed, without_refused
from pitwall.sources.deliveries import DeliveredTables, LandedFeeds

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mart_and_standings_stay_in_the_jvm(spark, small_dir):
    run = Run.start(spark)
    mart = full_load.mart_frame(spark, small_dir, run)
    for df in (mart, marts.driver_standings(mart), marts.constructor_standings(mart),
               full_load.dominant_drivers(spark, small_dir)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_mart_scan_reads_only_needed_columns(spark, small_dir):
    run = Run.start(spark)
    plan = plan_of(full_load.mart_frame(spark, small_dir, run))
    sections = [part for part in plan.split("\n\n") if "results.parquet" in part]
    assert sections, plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", sections[0]).group(1)
    read = {f.split(":")[0] for f in schema.split(",")}
    assert read == {"constructorId", "driverId", "raceId", "fastestLap", "grid", "time",
                    "points", "position"}


def test_circuit_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(circuit_races.races_circuits_inner(spark, small_dir))
    sections = [part for part in plan.split("\n\n") if "circuits.parquet" in part]
    assert sections and "LessThan(circuitId,70)" in sections[0], plan


def test_delivery_read_pushes_the_date_filter(spark, small_dir):
    source = DeliveredTables(spark, small_dir)
    plan = plan_of(source.delivery("results", "2024-03-04"))
    assert "EqualTo(file_date,2024-03-04)" in plan, plan


def test_season_filter_prunes_season_partitions(spark, small_dir):
    run = Run.start(spark)
    races = full_processed(spark, small_dir, "races", run.data_source, run.load_time)
    table = run.layers().processed("races")
    overwrite_table(races, table, "race_year")
    plan = plan_of(spark.table(table).filter("race_year = 2020"))
    assert "PartitionFilters: [" in plan and "2020" in plan, plan


def test_reports_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = plan_of(analysis.pit_stop_summary(spark, small_dir))
    assert plan.count("HashAggregate") >= 2 or "ObjectHashAggregate" in plan, plan


def test_laps_are_never_shuffled_by_delivery(spark):
    """The first delivery brings nearly all laps, which would meet in one task."""
    laps = spark.createDataFrame([(1, 1, 90, "d1"), (1, 2, 91, "d1"), (1, 1, 95, "d2"), (1, 1, 96, "d2")],
                                 "race_id long, lap int, milliseconds int, file_date string")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        kept = without_refused(laps, ["race_id", "lap"])
        assert "hashpartitioning(file_date" not in plan_of(kept)
        assert sorted(r.milliseconds for r in kept.collect()) == [90, 91]


def test_compressed_deliveries_are_read_like_plain_ones(spark, tmp_path):
    plain, packed = (tmp_path / "lap_times" / f"file_date=2024-03-{day}" for day in ("04", "11"))
    for folder in (plain, packed):
        folder.mkdir(parents=True)
    (plain / "lap_times_split_1.csv").write_text("1,1,1,1,1:30.000,90000\n")
    (packed / "lap_times_split_1.csv.gz").write_bytes(gzip.compress(b"2,1,1,1,1:31.000,91000\n"))
    (packed / "lap_times_split_1.csv.bak").write_text("3,1,1,1,1:32.000,92000\n")
    source = LandedFeeds(spark, str(tmp_path))
    assert sorted((r.raceId, r.file_date) for r in source.raw("lap_times").collect()) == [(1, "2024-03-04"), (2, "2024-03-11")]
    assert [r.milliseconds for r in source.delivery("lap_times", "2024-03-11").collect()] == [91000]
