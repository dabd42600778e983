"""Operators and column functions on small rows built here, odd ones included.

All names, ids and values below are made up for the test.
"""

import time
from datetime import datetime

from pyspark.sql import functions as F

from pitwall.functions.columns import (
    digest,
    full_name,
    id_block,
    mean_half_up,
    race_start,
    uniform_score,
    win_flag,
)
from pitwall.operators.changes import (
    delete_where,
    insert_missing,
    merge_with_audit,
    update_where,
    upsert,
)
from pitwall.operators.dedupe import conflict_details, conflicting_keys, keep_one_per_key
from pitwall.operators.tables import overwrite_table, session_setting
from pitwall.plans.context import Run

SCHEMA = "race_id bigint, driver_id bigint, points double, file_date string, blk bigint"


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def table_with(spark, data):
    run = Run.start(spark)
    table = run.layers().processed("facts")
    overwrite_table(spark.createDataFrame(data, SCHEMA), table, "blk")
    return run, table


def test_upsert_matches_inserts_keeps_newer_and_never_matches_null_keys(spark):
    run, table = table_with(spark, [(1, 1, 10.0, "d1", 0), (1, 2, 6.0, "d2", 0),
                                    (2000, 1, 1.0, "d1", 2)])
    source = spark.createDataFrame([
        (1, 1, 12.0, "d2", 0),      # newer delivery: replaces
        (1, 2, 0.0, "d1", 0),       # older delivery than the table's row: ignored
        (1, 3, 4.0, "d2", 0),       # new key: inserted
        (None, 9, 1.0, "d2", 0),    # null key: never matches, inserted
    ], SCHEMA)
    upsert(spark, table, source, ["race_id", "driver_id"], run.lake.staging, "blk",
           sequence="file_date")
    got = rows(spark.table(table), "race_id", "driver_id", "points", "file_date")
    assert sorted(got, key=str) == sorted([
        (1, 1, 12.0, "d2"), (1, 2, 6.0, "d2"), (1, 3, 4.0, "d2"), (2000, 1, 1.0, "d1"),
        (None, 9, 1.0, "d2")], key=str)
    upsert(spark, table, source.filter("race_id is not null"), ["race_id", "driver_id"],
           run.lake.staging, "blk", sequence="file_date")
    assert sorted(rows(spark.table(table), "race_id", "driver_id", "points", "file_date"),
                  key=str) == sorted(got, key=str)


def test_untouched_block_is_not_rewritten(spark):
    run, table = table_with(spark, [(1, 1, 10.0, "d1", 0), (2000, 1, 1.0, "d1", 2)])
    before = {f for f in spark.table(table).inputFiles() if "blk=2" in f}
    upsert(spark, table, spark.createDataFrame([(1, 1, 3.0, "d2", 0)], SCHEMA),
           ["race_id", "driver_id"], run.lake.staging, "blk", sequence="file_date")
    after = {f for f in spark.table(table).inputFiles() if "blk=2" in f}
    assert before == after


def test_update_where_null_outcome_keeps_row(spark):
    run, table = table_with(spark, [(1, 1, 10.0, "d1", 0), (1, 2, None, "d1", 0),
                                    (2000, 3, 2.0, "d1", 2)])
    update_where(spark, table, F.col("points") > 5, {"points": F.col("points") * 2},
                 run.lake.staging, "blk")
    assert rows(spark.table(table), "driver_id", "points") == [(1, 20.0), (2, None), (3, 2.0)]


def test_delete_drops_emptied_partitions_and_is_idempotent(spark):
    run, table = table_with(spark, [(1, 1, 10.0, "d1", 0), (2000, 3, 2.0, "d1", 2),
                                    (1, 2, None, "d1", 0)])
    delete_where(spark, table, F.col("points") < 5, run.lake.staging, "blk")
    assert rows(spark.table(table), "driver_id", "points") == [(1, 10.0), (2, None)]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert parts == ["blk=0"]
    delete_where(spark, table, F.col("points") < 5, run.lake.staging, "blk")
    assert rows(spark.table(table), "driver_id", "points") == [(1, 10.0), (2, None)]


def test_insert_missing_adds_only_absent_keys(spark):
    run, table = table_with(spark, [(1, 1, 10.0, "d1", 0)])
    source = spark.createDataFrame([(1, 1, 99.0, "d2", 0), (1, 2, 5.0, "d2", 0)], SCHEMA)
    insert_missing(spark, table, source, ["race_id", "driver_id"], "blk")
    insert_missing(spark, table, source, ["race_id", "driver_id"], "blk")
    assert rows(spark.table(table), "driver_id", "points") == [(1, 10.0), (2, 5.0)]


def test_keep_one_per_key_keeps_every_null_key_row(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (None, "c", 1), (None, "d", 1)],
                               "k bigint, v string, o int")
    kept = keep_one_per_key(df, ["k"], [F.col("o").asc()])
    assert sorted(r.v for r in kept.collect()) == ["b", "c", "d"]


def test_conflicts_ignore_identical_repeats_and_compare_nulls(spark):
    df = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "x", None), (2, "x", 1),
                                (3, None, 1)], "k bigint, a string, b int")
    assert sorted(r.k for r in conflicting_keys(df, ["k"]).collect()) == [2]


def test_conflicts_are_counted_in_one_shuffle(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (2, "y"), (2, "y"), (None, "x"), (None, "y")],
                               "k bigint, v string")
    found = conflict_details(df, ["k"])
    assert [tuple(r) for r in found.collect()] == [(2, 3, 2)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1


def test_a_write_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = blocks.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    table_with(spark, [(i, 1, 1.0, "d1", i % 3) for i in range(100)])
    wait_until = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < wait_until:
        time.sleep(0.2)
    assert not shuffle_files() - before


def test_merge_with_audit_stamps_and_never_matches_null_ids(spark):
    target = spark.createDataFrame([(1, "A", None, None), (None, "N", None, None)],
                                   "id bigint, name string, created timestamp, "
                                   "updated timestamp")
    source = spark.createDataFrame([(1, "A2"), (2, "B"), (None, "N2")], "id bigint, name string")
    when = datetime(2024, 3, 4, 12, 0, 0)
    out = merge_with_audit(target, source, "id", ["name"], when, "created", "updated").collect()
    got = sorted(((r.id, r.name, r.created is not None, r.updated is not None) for r in out),
                 key=str)
    assert got == sorted([(1, "A2", False, True), (2, "B", True, False),
                          (None, "N", False, False), (None, "N2", True, False)], key=str)


def test_column_functions(spark):
    df = spark.createDataFrame([
        ("2020-03-01", "14:05:00", "Ann", "Lee", 1, 201, 200),
        ("2020-03-01", "25:61:00", "Bo", None, None, 1, 3),
        ("2020-03-01", "\\N", None, "X", 11, 2, 3),
        ("2020-03-01", "", "  Cy", "Di ", 10, 1005, 1000),
        ("2020-03-01", "14h10", "E", "F", 2, 0, 7),
    ], "d string, t string, f string, s string, pos int, total bigint, n bigint")
    out = df.select(
        race_start(F.col("d").cast("date"), "t").alias("ts"), full_name("f", "s").alias("name"),
        win_flag("pos").alias("win"), uniform_score("pos").alias("score"),
        mean_half_up("total", "n").alias("mean"), id_block(F.lit(1999), 1000).alias("blk"),
        digest(F.lit("abc")).alias("md5")).collect()
    assert [r.ts for r in out] == [datetime(2020, 3, 1, 14, 5), None, None, None, None]
    assert [r.name for r in out] == ["Ann Lee", None, None, "  Cy Di ", "E F"]
    assert [r.win for r in out] == [1, 0, 0, 0, 0]
    assert [r.score for r in out] == [10, None, 0, 1, 9]
    assert [r.mean for r in out] == [1.01, 0.33, 0.67, 1.01, 0.0]
    assert out[0].blk == 1
    assert out[0].md5 == "900150983cd24fb0d6963f7d28e17f72"


def test_rows_of_a_race_stay_together_while_repeats_are_dropped(spark):
    rows = spark.range(0, 4000, 1, 4).selectExpr("if(id % 40 = 7, null, id % 40) AS race_id", "id % 400 AS driver_id", "id AS version")
    order = [F.col("version").desc()]
    apart = keep_one_per_key(rows, ["race_id", "driver_id"], order)
    near = keep_one_per_key(rows, ["race_id", "driver_id"], order, near="race_id")
    assert sorted(near.collect(), key=str) == sorted(apart.collect(), key=str)
    with_task = near.withColumn("task", F.spark_partition_id())
    # Spark would merge so few rows into one task.
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tasks = {r.race_id: r.tasks for r in with_task.groupBy("race_id").agg(F.countDistinct("task").alias("tasks")).collect()}
    # Rows without a race match nothing and needn't meet.
    assert tasks.pop(None) > 1 and set(tasks.values()) == {1}
