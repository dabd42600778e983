"""Ingest jobs: delivered feed files to processed tables.

Full load: each feed's files are read whole with the declared schema and the
processed table is replaced. Incremental load: dimensions are replaced from
delivery D's folder, facts are read from D's folder only and upserted (see
``incremental``). Every job stamps data source, load time and, where dated,
the delivery date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import duplicate_keys, latest_per_key
from pitwall.operators.shaping import shape
from pitwall.operators.tables import overwrite_table
from pitwall.plans import incremental as inc
from pitwall.plans.context import Run
from pitwall.plans.processed import race_row_order
from pitwall.sources.deliveries import LandedFeeds
from pitwall.sources.feeds import FEEDS, LOAD_ORDER, read_delivered


def processed_columns(name: str, with_file_date: bool) -> list[str]:
    """Columns a processed table shows, in order (storage puts partition columns last)."""
    cols = [*FEEDS[name].target_columns, "data_source", "ingestion_date"]
    if with_file_date:
        cols.append("file_date")
    return cols


class FeedLoadError(RuntimeError):
    """A feed failed to load; the message names it."""

    def __init__(self, feed: str, cause: Exception):
        super().__init__(f"loading feed {feed!r} failed: {cause}")
        self.feed = feed


def read_full(run: Run, folder: str, name: str) -> DataFrame:
    """The delivered files of a feed in one folder, with the declared schema."""
    feed = FEEDS[name]
    return read_delivered(run.spark, folder, feed, feed.file_pattern)


def ingest_dimension(run: Run, source: LandedFeeds, name: str, file_date: str) -> DataFrame:
    """Replace a dimension table (circuits, constructors, drivers) from delivery D."""
    feed = FEEDS[name]
    rows = shape(feed, source.snapshot(name, file_date), run.data_source, run.load_time,
                 file_date=file_date)
    table = run.layers().processed(name)
    overwrite_table(rows, table)
    return run.spark.table(table).select(*processed_columns(name, True))


def ingest_races(run: Run, source: LandedFeeds, file_date: str | None = None) -> DataFrame:
    """Races as known at delivery D (default: the latest), partitioned by season."""
    file_date = file_date or source.dates(("races",))[-1]
    latest = latest_per_key(source.up_to("races", file_date), ["raceId"],
                            tiebreak=race_row_order())
    rows = shape(FEEDS["races"], latest, run.data_source, run.load_time, file_date=file_date)
    table = run.layers().processed("races")
    overwrite_table(rows, table, FEEDS["races"].partition_by)
    return run.spark.table(table).select(*processed_columns("races", True))


def ingest_full(run: Run, folder: str, name: str, file_date: str | None = None) -> DataFrame:
    """Full load of one feed from its undated folder; replaces the processed table."""
    feed = FEEDS[name]
    delivered = read_full(run, folder, name)
    if name == "races":
        delivered = latest_per_key(delivered.withColumn("file_date", F.lit("")), ["raceId"],
                                   tiebreak=race_row_order()).drop("file_date")
    # A dimension is stamped with the delivery it came with, when one is given.
    dated = feed.dimension and file_date is not None
    rows = shape(feed, delivered, run.data_source, run.load_time,
                 file_date=file_date if dated else None)
    table = run.layers().processed(name)
    overwrite_table(rows, table, feed.partition_by if name == "races" else None)
    return run.spark.table(table).select(*processed_columns(name, dated))


def ingest_incremental(run: Run, source: LandedFeeds, name: str, file_date: str) -> DataFrame:
    """Load one delivery of a fact feed: read D's folder only, reduce, upsert. Keys that
    the table then holds more than once are an error."""
    table = inc.load_fact(run, source, name, file_date)
    repeated = duplicate_key_count(run, name)
    if repeated:
        raise ValueError(f"{table} holds {repeated} keys more than once")
    return run.spark.table(table).select(*processed_columns(name, True))


def duplicate_key_count(run: Run, name: str) -> int:
    """Keys of a processed fact table held by more than one row (expected none)."""
    table = run.lake.processed(name)
    return duplicate_keys(run.spark.table(table), FEEDS[name].keys).count()


def ingest_all_full(run: Run, folder_of, file_date: str | None = None) -> DataFrame:
    """Load all eight feeds in order; stop at the first failure, naming the feed.

    ``folder_of`` maps a feed name to its undated folder. Row counts of every
    processed table come back as one small table.
    """
    counts = []
    for name in LOAD_ORDER:
        try:
            df = ingest_full(run, folder_of(name), name, file_date)
            counts.append((name, df.count()))
        except Exception as err:
            raise FeedLoadError(name, err) from err
    return run.spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_all_incremental(run: Run, source: LandedFeeds, file_date: str) -> DataFrame:
    """Load every feed of delivery D; result rows held per race D touches."""
    from pitwall.plans.refresh import load_delivery
    load_delivery(run, source, file_date)
    results = run.spark.table(run.lake.processed("results"))
    touched = (source.delivery("results", file_date)
               .select(F.col("raceId").alias("race_id")).distinct())
    return (results.join(touched, "race_id", "left_semi")
            .groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows")))
