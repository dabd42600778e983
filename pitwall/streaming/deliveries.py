"""Structured Streaming over landed deliveries.

Delivery files are read with a file stream source (new files are new
arrivals; the checkpoint records which files were processed, so a restarted
query resumes after the last committed micro-batch). Each micro-batch is
applied with ``foreachBatch`` through the same idempotent table operations as
the batch jobs: replaying a micro-batch after a failure changes nothing.

The file source takes files oldest first by modification time, so deliveries
landed in date order arrive in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.changes import insert_missing
from pitwall.operators.dedupe import keep_one_per_key
from pitwall.operators.tables import overwrite_table
from pitwall.plans import incremental as inc
from pitwall.plans.context import Run
from pitwall.sources.deliveries import LandedFeeds
from pitwall.sources.feeds import EMPTY_MARKER, FEEDS, keep_empty_text, with_race_block

DEFAULT_FILES_PER_BATCH = 8


def delivery_stream(run: Run, source: LandedFeeds, feed: str,
                    files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame of a feed's delivery files, each row with its ``file_date``."""
    spec = FEEDS[feed]
    folder = source.feed_folder(feed)
    reader = (run.spark.readStream.schema(f"{spec.schema}, file_date STRING")
              .options(**spec.options)
              .option("pathGlobFilter", spec.file_pattern or "*")
              .option("maxFilesPerTrigger", files_per_batch)
              .option("basePath", folder)
              .format(spec.fmt))
    if spec.fmt == "csv":
        return keep_empty_text(reader.option("emptyValue", EMPTY_MARKER).load(folder))
    return reader.load(folder)


def _drain(stream: DataFrame, checkpoint: str, apply_batch) -> None:
    """Process every available file, then stop (an hourly or daily trigger)."""
    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_dates(batch: DataFrame) -> list[str]:
    # Delivery dates of one micro-batch: a handful of values.
    return sorted(r[0] for r in batch.select("file_date").distinct().collect())


def stream_results_upsert(run: Run, source: LandedFeeds, checkpoint: str,
                          files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> str:
    """Keep the processed results table current from the results stream. The table is
    the same however many files a micro-batch takes."""
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        inc.upsert_fact(run, FEEDS["results"], batch)

    _drain(delivery_stream(run, source, "results", files_per_batch), checkpoint, apply_batch)
    return run.lake.processed("results")


def stream_lap_times_dedupe(run: Run, source: LandedFeeds, checkpoint: str,
                            table_name: str = "lap_times_first_arrival") -> str:
    """Keep each driver's lap once: the first delivery holding it wins.

    Within a micro-batch the earliest delivery of a key is kept; across
    micro-batches only keys the table lacks are appended, so repeats and late
    re-sends are dropped and a replayed micro-batch adds nothing.
    """
    spec = FEEDS["lap_times"]
    table = run.layers().processed(table_name)
    columns = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*spec.select_list(), F.col("file_date"))
        first = keep_one_per_key(rows, list(spec.keys), [F.col("file_date").asc()])
        first = with_race_block(first.select(*columns))
        if not run.spark.catalog.tableExists(table):
            overwrite_table(first, table, spec.partition_by)
        else:
            insert_missing(run.spark, table, first, list(spec.keys), spec.partition_by)

    _drain(delivery_stream(run, source, "lap_times"), checkpoint, apply_batch)
    return table


def stream_season_standings(run: Run, source: LandedFeeds, checkpoint: str) -> str:
    """Live season driver standings from the results stream.

    Each micro-batch upserts its results (a correction replaces the earlier
    row), upserts the mart rows it changes, and recomputes the standings of
    the seasons it touches from the whole mart.
    """
    inc.load_dimensions(run, source, source.dates()[-1])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        dates = _batch_dates(batch)
        if not dates:
            return
        inc.upsert_fact(run, FEEDS["results"], batch)
        inc.refresh_mart(run, source, dates[-1], backlog=True, dates=dates)
        inc.refresh_standings(run, source, dates[-1], backlog=True, dates=dates)

    _drain(delivery_stream(run, source, "results"), checkpoint, apply_batch)
    return run.lake.presentation("driver_standings")

