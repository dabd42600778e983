import os

from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from pitwall.operators.changes import earlier_rows, latest_version, read_version
from pitwall.operators.tables import session_setting
from pitwall.plans import incremental, results_changes
from pitwall.plans import refresh_sql as rsql
from pitwall.plans.context import Run
from pitwall.sources.feeds import FEEDS


def test_update_points_matches_sql(spark, medium_dir):
    df = results_changes.update_points_by_position(spark, medium_dir)
    assert_same_rows(df, medium_dir, rsql.UPDATE_POINTS_BY_POSITION_SQL)


def test_delete_outside_points_matches_sql(spark, medium_dir):
    df = results_changes.delete_results_outside_points(spark, medium_dir)
    assert_same_rows(df, medium_dir, rsql.DELETE_RESULTS_OUTSIDE_POINTS_SQL)


def test_repair_matches_sql_and_is_idempotent(spark, medium_dir):
    df = results_changes.repair_missing_results(spark, medium_dir)
    assert_same_rows(df, medium_dir, rsql.REPAIR_MISSING_RESULTS_SQL)


def test_changes_twice_change_nothing(spark, small_dir):
    run = results_changes.loaded_results(spark, small_dir)
    table = run.lake.processed("results")
    results_changes.rescore_top_ten(spark, table, run.lake.staging)
    once = rows_of_spark(spark.table(table))
    results_changes.rescore_top_ten(spark, table, run.lake.staging)
    assert rows_of_spark(spark.table(table)) == once
    results_changes.delete_outside_points(spark, table, run.lake.staging)
    once = rows_of_spark(spark.table(table))
    results_changes.delete_outside_points(spark, table, run.lake.staging)
    assert rows_of_spark(spark.table(table)) == once


def test_changes_in_place_leave_earlier_versions(spark, medium_dir):
    run = results_changes.loaded_results(spark, medium_dir)
    table, block = run.lake.processed("results"), "race_block"
    # Only one block is changed by the deletion below.
    states = [rows_of_spark(spark.table(table))]
    results_changes.rescore_top_ten(spark, table, run.lake.staging)
    states.append(rows_of_spark(spark.table(table)))
    last = spark.table(table).agg(F.max(block)).first()[0]
    results_changes.delete_where(spark, table, F.col(block) == last, run.lake.staging, block, keep_earlier=True)
    states.append(rows_of_spark(spark.table(table)))
    assert latest_version(spark, table) == 2 and states[0] != states[1] != states[2]
    for version, rows in enumerate(states):
        assert rows_of_spark(read_version(spark, table, version, block)) == rows
    kept = spark.table(earlier_rows(table)).filter("version = 1").select(block).distinct().collect()
    assert [r[0] for r in kept] == [last]


def test_loaded_rows_of_a_race_block_leave_one_task(spark):
    """They can then be written without a second shuffle."""
    laps = spark.createDataFrame([(race, 1, 1, 1, "1:30.000", 90000, "2024-03-04") for race in range(4000)],
                                 f"{FEEDS['lap_times'].schema}, file_date string")
    rows = incremental.fact_rows(Run.start(spark), FEEDS["lap_times"], laps).withColumn("task", F.spark_partition_id())
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = rows.groupBy("race_block").agg(F.countDistinct("task").alias("tasks"), F.count("*").alias("rows")).collect()
    assert {(r.tasks, r.rows) for r in found} == {(1, 1000)} and len(found) == 4


def test_a_new_lap_table_is_loaded_in_parts(spark, monkeypatch):
    """Each is shuffled on its own, so that the disk never holds a shuffle of all laps."""
    schema = f"{FEEDS['lap_times'].schema}, file_date string"
    delivered = [(race, 1, 1, 1, "1:30.000", 90000, "2024-03-04") for race in [*range(0, 12000, 100), None, None]]
    shaped, sizes = incremental.fact_rows, []

    def counted(run, feed, rows):
        sizes.append(rows.count())
        return shaped(run, feed, rows)

    monkeypatch.setattr(incremental, "fact_rows", counted)
    run = Run.start(spark)
    table = incremental.upsert_fact(run, FEEDS["lap_times"], spark.createDataFrame(delivered, schema))
    assert max(sizes) < len(delivered) / 3 and sum(sizes) == len(delivered)
    loaded = rows_of_spark(spark.table(table).select("race_id", "lap"))
    assert loaded == [*((race, 1) for race in range(0, 12000, 100)), (None, 1), (None, 1)]
    incremental.upsert_fact(run, FEEDS["lap_times"], spark.createDataFrame(delivered[:5], schema))
    assert rows_of_spark(spark.table(table).select("race_id", "lap")) == loaded
