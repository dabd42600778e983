"""Row-level changes on the loaded results table: rescore, delete, repair.

The results table is partitioned by race, so each change rewrites only the
races holding a changed row.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import uniform_score
from pitwall.operators.changes import delete_where, insert_missing, update_where
from pitwall.operators.history import VersionedTable
from pitwall.plans import incremental as inc
from pitwall.plans.context import Run
from pitwall.plans.processed import incremental_processed
from pitwall.sources.deliveries import DeliveredTables
from pitwall.sources.feeds import FEEDS, with_race_block

CHANGED_RESULT_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "grid",
                          "position", "position_order", "points", "laps", "time", "file_date")


def loaded_results(spark: SparkSession, tables_dir: str, upto: str | None = None) -> Run:
    """A run whose processed results table holds every delivery up to ``upto``."""
    run = Run.start(spark)
    source = DeliveredTables(spark, tables_dir)
    last = upto or source.dates()[-1]
    inc.load_fact_backlog(run, source, "results", last)
    return run


def rescore_top_ten(spark: SparkSession, table: str, staging_root: str) -> None:
    """Points of every top-ten finish become 11 minus its position; others unchanged. The
    state before can be read as an earlier version."""
    update_where(spark, table, F.col("position") <= 10,
                 {"points": uniform_score("position")}, staging_root,
                 partition_by=FEEDS["results"].partition_by, keep_earlier=True)


def delete_outside_points(spark: SparkSession, table: str, staging_root: str) -> None:
    """Delete results placed worse than tenth; unclassified rows stay. The state before can
    be read as an earlier version."""
    delete_where(spark, table, F.col("position") > 10, staging_root,
                 partition_by=FEEDS["results"].partition_by, keep_earlier=True)


def update_points_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore the loaded results table in place and return it."""
    run = loaded_results(spark, tables_dir)
    table = run.lake.processed("results")
    rescore_top_ten(spark, table, run.lake.staging)
    return spark.table(table).select(*CHANGED_RESULT_COLUMNS)


def delete_results_outside_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete results outside the top ten from the loaded table and return it."""
    run = loaded_results(spark, tables_dir)
    table = run.lake.processed("results")
    delete_outside_points(spark, table, run.lake.staging)
    return spark.table(table).select(*CHANGED_RESULT_COLUMNS)


def results_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore the loaded results, delete those outside the top ten and restore the table
    as it was, each as a version that can be read later, and list what each changed."""
    run = Run.start(spark)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    results = results.select(*CHANGED_RESULT_COLUMNS)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in results.dtypes)
    table = VersionedTable(spark, f"{run.lake.root}/versioned/results", schema)
    now = lambda: datetime.now(UTC)
    table.create(now())
    loaded = table.commit(results, "LOAD", now())
    table.update(F.col("position") <= 10, {"points": uniform_score("position")}, now())
    table.delete(F.col("position") > 10, now())
    table.restore(loaded, now())
    return row_changes(table, loaded)


def row_changes(table: VersionedTable, first: int) -> DataFrame:
    """Results that each version after ``first`` changed, with their points before and
    after; versions are counted from ``first`` on."""
    rows = table.history()
    keys = ["version", "race_id", "driver_id"]
    version = lambda column: (F.col(column) - first).alias("version")
    before = rows.filter("valid_to is not null").select(
        version("valid_to"), *keys[1:], F.col("points").alias("points_before"), F.lit(True).alias("was"))
    after = rows.filter(F.col("valid_from") > first).select(
        version("valid_from"), *keys[1:], F.col("points").alias("points_after"), F.lit(True).alias("is"))
    change = F.when(F.col("was").isNull(), "insert").when(F.col("is").isNull(), "delete").otherwise("update")
    return (before.join(after, keys, "full_outer")
            .select(*keys, change.alias("change"), "points_before", "points_after"))


def repair_missing_results(spark: SparkSession, tables_dir: str,
                           first_delivery: str | None = None) -> DataFrame:
    """Insert into a partly loaded results table only the race and driver pairs it lacks.

    The table holds the deliveries up to ``first_delivery`` (default: the
    earliest); the repair source is the results as of the last delivery.
    """
    source = DeliveredTables(spark, tables_dir)
    first = first_delivery or min(source.dates(feeds=("results",)))
    run = loaded_results(spark, tables_dir, first)
    table = run.lake.processed("results")
    complete = incremental_processed(spark, tables_dir, "results", run.data_source,
                                     run.load_time)
    insert_missing(spark, table, with_race_block(complete), ["race_id", "driver_id"])
    return spark.table(table).select(*CHANGED_RESULT_COLUMNS)
