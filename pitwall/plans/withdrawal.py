"""Taking back a results delivery that should never have been sent.

Only the pairs of race and driver whose loaded result came from that delivery are corrected,
in the partitions that hold them. Afterwards results, mart, scores and standings are what
they would be had the delivery brought no results. Loading it again restores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.changes import in_partitions, upsert
from pitwall.operators.dedupe import latest_per_key
from pitwall.operators.shaping import shape
from pitwall.operators.tables import Staging, overwrite_table
from pitwall.plans import incremental as inc
from pitwall.plans import marts, refresh
from pitwall.plans.context import Run
from pitwall.sources.deliveries import DeliveredTables, Deliveries
from pitwall.sources.feeds import FEEDS, RACE_BLOCK, with_race_block

KEYS = ["race_id", "driver_id"]


class WithoutResults(Deliveries):
    """Deliveries as they would be if one of them had brought no results."""

    def __init__(self, source: Deliveries, file_date: str):
        self.spark, self.source, self.file_date = source.spark, source, file_date

    def raw(self, feed: str) -> DataFrame:
        rows = self.source.raw(feed)
        return rows.filter(~F.col("file_date").eqNullSafe(F.lit(self.file_date))) if feed == "results" else rows

    def snapshot(self, feed: str, file_date: str) -> DataFrame:
        return self.source.snapshot(feed, file_date)


def largest_correction(source: Deliveries) -> str | None:
    """The results delivery with the most rows, the first one aside: it brings the backlog."""
    sizes = source.raw("results").where("file_date is not null").groupBy("file_date").count()
    # The first delivery comes last, so that it is taken only if there is no other.
    first = F.col("file_date") == F.lit(min(source.dates(("results",)), default=None))
    found = sizes.orderBy(first, F.desc("count"), F.desc("file_date")).first()
    return found.file_date if found else None


def withdraw(run: Run, source: Deliveries, file_date: str) -> DataFrame:
    """Correct all stored tables, and return the pairs whose result changed: ``removed`` if no
    other delivery has the pair, else ``reverted`` to the row that the load then keeps."""
    spark, lake = run.spark, run.layers()
    results, last = lake.processed("results"), source.dates()[-1]
    blocks = inc.delivered_blocks(source, [file_date])
    with Staging(spark, lake.staging) as staging:
        loaded = in_partitions(spark.table(results), RACE_BLOCK, blocks).filter(F.col("file_date") == file_date)
        before = staging.stage(loaded.select(*KEYS, RACE_BLOCK, "points"), "withdrawn")
        others = shape(FEEDS["results"], WithoutResults(source, file_date).up_to("results", last), run.data_source,
                       run.load_time, keep_file_date=True).join(before.select(*KEYS), KEYS, "left_semi")
        after = staging.stage(with_race_block(latest_per_key(others, KEYS, tiebreak=inc.row_order(FEEDS["results"]))), "kept")

        def without_row_in(rows: DataFrame) -> DataFrame:
            return before.select(*KEYS, RACE_BLOCK).join(rows.select(*KEYS), KEYS, "left_anti")

        upsert(spark, results, after, KEYS, lake.staging, RACE_BLOCK, gone=without_row_in(after))
        drivers, teams, circuits = (spark.table(lake.processed(n)) for n in ("drivers", "constructors", "circuits"))
        mart = staging.stage(with_race_block(marts.race_results_incremental(
            after, inc.race_versions(run, source, last), drivers, teams, circuits, run.load_time)), "mart")
        upsert(spark, lake.presentation("race_results"), mart, KEYS, lake.staging, RACE_BLOCK, gone=without_row_in(mart))
        changes = before.select(*KEYS, F.col("points").alias("points_before")).join(
            after.select(*KEYS, F.col("points").alias("points_after"), F.col("file_date").alias("file_date_after")), KEYS, "left")
        report = lake.processed("withdrawn_results")
        overwrite_table(changes.select(*KEYS, F.when(F.col("file_date_after").isNull(), "removed").otherwise("reverted").alias("change"),
                                       "points_before", "points_after", "file_date_after"), report)
    inc.refresh_standings(run, source, last, backlog=True, dates=[file_date])
    inc.rebuild_scores(run)
    return spark.table(report)


def withdraw_delivery(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Load all deliveries, then take back the results of one (default: the largest correction)."""
    run, source = Run.start(spark), DeliveredTables(spark, tables_dir)
    last = source.dates()[-1]
    refresh.prepare(run, source, last)
    refresh.incremental_refresh(run, source, last)
    return withdraw(run, source, file_date or largest_correction(source))
