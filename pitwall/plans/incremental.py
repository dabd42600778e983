"""The incremental load: dated deliveries upserted into processed and presentation tables.

Per delivery D:

* dimensions are replaced: circuits, constructors, drivers by D's snapshot,
  races by the latest row per race up to D (partitioned by season);
* facts are read from D's folder only, reduced to one row per key and
  upserted by key into tables partitioned by race, so a delivery rewrites
  only the races it touches; a delivery holding one key with differing rows
  is refused whole and changes nothing;
* the mart upserts D's result rows, enriched with the race as known at D;
* standings recompute every season D touches from the whole mart and replace
  only those seasons' partitions;
* the uniform-score table is rebuilt from the results table.

A backlog of deliveries can be caught up in one pass: per key the latest
delivery wins, which is what delivery-by-delivery loading leaves, so the
tables end the same while the work is one shuffle instead of one per
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.changes import in_partitions, touched_partitions, upsert
from pitwall.operators.dedupe import conflict_details, latest_per_key
from pitwall.operators.shaping import shape, with_lineage
from pitwall.operators.tables import (
    Staging,
    append_table,
    create_table_as,
    drop_partitions,
    overwrite_table,
    replace_partitions,
)
from pitwall.plans import marts, reports
from pitwall.plans.context import Run
from pitwall.plans.processed import race_row_order
from pitwall.sources.deliveries import Deliveries
from pitwall.sources.feeds import FEEDS, RACE_BLOCK, Feed, parts_by_race_block, with_race_block


class DeliveryRejected(ValueError):
    """A delivery holds one key with differing rows; nothing of it was written."""

    def __init__(self, feed: str, file_date: str):
        super().__init__(f"delivery {file_date} of {feed} holds conflicting rows for one key")
        self.feed = feed
        self.file_date = file_date


def row_order(feed: Feed) -> list:
    """Which of several rows that one delivery holds for a key is kept."""
    return [F.col("result_id").asc()] if feed.name == "results" else []


def fact_rows(run: Run, feed: Feed, delivered: DataFrame) -> DataFrame:
    """Shaped rows of a fact delivery, one per key (results: lowest resultId). Those of a
    race block are in one task, ready to be written."""
    rows = with_race_block(delivered.select(*feed.select_list(), "file_date"))
    kept = latest_per_key(rows, list(feed.keys), tiebreak=row_order(feed), near=RACE_BLOCK)
    # Stamped last, so that what is the same in all rows isn't shuffled.
    return with_lineage(kept, run.data_source, run.load_time, keep_file_date=True)


def load_parts(run: Run, feed: Feed, delivered: DataFrame) -> list[DataFrame]:
    """Parts in which delivered rows are loaded, one after another. A new table of a large
    feed gets several, since its first load brings most rows that it will ever hold."""
    new = not run.spark.catalog.tableExists(run.layers().processed(feed.name))
    return parts_by_race_block(delivered, feed.first_load_parts if new else 1)


def upsert_fact(run: Run, feed: Feed, delivered: DataFrame) -> str:
    """Upsert delivered rows of a fact feed; returns the processed table's name. The
    outcome is the same however a delivery is split into calls."""
    table = run.layers().processed(feed.name)
    first, *others = load_parts(run, feed, delivered)
    upsert(run.spark, table, fact_rows(run, feed, first), feed.keys, run.lake.staging,
           feed.partition_by, sequence="file_date", tiebreak=row_order(feed), clustered=True)
    for part in others:
        # No part holds keys of another, so there is nothing to match in the new table.
        append_table(fact_rows(run, feed, part), table, feed.partition_by, clustered=True)
    return table


REFUSED_KEYS = ("feed", "file_date", "race_id", "driver_id", "item")


def conflicts(feed: Feed, delivered: DataFrame) -> DataFrame:
    """Keys that a delivery holds with differing rows, for which it is refused whole.

    One row per feed, delivery and key; ``item`` is the part of the key beside race and
    driver (the stop, the lap, or the qualifying entry) as text.
    """
    shaped = delivered.select(*feed.select_list(), "file_date")
    found = conflict_details(shaped, [*feed.keys, "file_date"], near="race_id")
    item = next(k for k in feed.keys if k not in ("race_id", "driver_id"))
    driver = F.col("driver_id") if "driver_id" in feed.keys else F.lit(None)
    return found.select(F.lit(feed.name).alias("feed"), "file_date", "race_id", driver.cast("bigint").alias("driver_id"),
                        F.col(item).cast("string").alias("item"), "delivered_rows", "differing_rows")


def refused_table(run: Run) -> str:
    return run.layers().processed("refused_deliveries")


def record_refusals(run: Run, found: DataFrame) -> list[str]:
    """Keep conflicting keys in the table of refused deliveries; returns the deliveries
    (a short list)."""
    with Staging(run.spark, run.lake.staging) as staging:
        found = staging.stage(found, "refused")
        dates = sorted(r[0] for r in found.select("file_date").distinct().collect())
        if dates:
            upsert(run.spark, refused_table(run), found, REFUSED_KEYS, run.lake.staging)
    return dates


def refuse_conflicts(run: Run, feed: Feed, delivered: DataFrame) -> list[str]:
    """Record the conflicting keys of a feed that refuses them; returns the deliveries."""
    if feed.conflicts != "reject":
        return []
    return sorted({date for part in load_parts(run, feed, delivered)
                   for date in record_refusals(run, conflicts(feed, part))})


def _ensure_table(run: Run, feed: Feed) -> None:
    """Create a fact table without rows, so that a refused first delivery leaves one."""
    table = run.layers().processed(feed.name)
    if not run.spark.catalog.tableExists(table):
        none = run.spark.createDataFrame([], f"{feed.schema}, file_date STRING")
        overwrite_table(fact_rows(run, feed, none), table, feed.partition_by)


def load_fact(run: Run, source: Deliveries, feed_name: str, file_date: str) -> str:
    """Upsert one delivery of a fact feed; returns the processed table name.

    A delivery that holds one key with differing rows is refused: its conflicts are
    recorded, the table stays as it was (empty if new) and ``DeliveryRejected`` is raised.
    """
    feed = FEEDS[feed_name]
    delivered = source.delivery(feed_name, file_date)
    if refuse_conflicts(run, feed, delivered):
        _ensure_table(run, feed)
        raise DeliveryRejected(feed.name, file_date)
    return upsert_fact(run, feed, delivered)


def load_fact_backlog(run: Run, source: Deliveries, feed_name: str, upto: str,
                      dates: list[str] | None = None) -> list[str]:
    """Upsert every delivery up to ``upto`` (or only ``dates``) in one pass. Refused
    deliveries are recorded, left out and returned."""
    feed = FEEDS[feed_name]
    delivered = _only(source.up_to(feed_name, upto), dates)
    refused = refuse_conflicts(run, feed, delivered)
    if refused:
        delivered = delivered.filter(~F.col("file_date").isin(refused))
    upsert_fact(run, feed, delivered)
    return refused


def _only(rows: DataFrame, dates: list[str] | None) -> DataFrame:
    return rows if dates is None else rows.filter(F.col("file_date").isin(list(dates)))


def races_as_of(source: Deliveries, file_date: str | None) -> DataFrame:
    """Per race the latest delivered row up to ``file_date``."""
    return latest_per_key(source.up_to("races", file_date), ["raceId"], tiebreak=race_row_order())


def race_versions(run: Run, source: Deliveries, upto: str | None) -> DataFrame:
    """Every delivered version of each race with the deliveries in which it was current.

    ``race_valid_from`` is the version's delivery, ``race_valid_to`` the next
    delivery holding that race (null while current).
    """
    per_delivery = latest_per_key(source.up_to("races", upto), ["raceId", "file_date"],
                                  tiebreak=race_row_order())
    shaped = shape(FEEDS["races"], per_delivery, run.data_source, run.load_time,
                   keep_file_date=True)
    w = Window.partitionBy("race_id").orderBy("file_date")
    return (shaped.withColumn("race_valid_to", F.lead("file_date").over(w))
            .withColumnRenamed("file_date", "race_valid_from"))


def load_dimensions(run: Run, source: Deliveries, file_date: str) -> list[str]:
    """Replace the four dimension tables as known at ``file_date``. Tables that already
    hold a later delivery's snapshot stay, so a replayed delivery sets nothing back."""
    lake = run.layers()
    written = [lake.processed(n) for n in ("circuits", "constructors", "drivers", "races")]
    if run.spark.catalog.tableExists(written[-1]):
        held = run.spark.table(written[-1]).agg(F.max("file_date")).first()[0]
        if held is not None and held > file_date:
            return written
    for name in ("circuits", "constructors", "drivers"):
        snapshot = source.snapshot(name, file_date)
        df = shape(FEEDS[name], snapshot, run.data_source, run.load_time, file_date=file_date)
        overwrite_table(df, lake.processed(name))
    races = shape(FEEDS["races"], races_as_of(source, file_date), run.data_source,
                  run.load_time, file_date=file_date)
    overwrite_table(races, lake.processed("races"), FEEDS["races"].partition_by)
    return written


def refresh_mart(run: Run, source: Deliveries, file_date: str, backlog: bool = False,
                 dates: list[str] | None = None) -> str:
    """Upsert the results mart with the result rows of delivery ``file_date``
    (or, for a backlog, every kept result row up to it, or of ``dates``)."""
    spark = run.spark
    lake = run.layers()
    results = spark.table(lake.processed("results"))
    if not backlog or dates is not None:
        # Only the race blocks these deliveries touch are read, so a daily
        # delivery does not scan the whole results table.
        touched = delivered_blocks(source, [file_date] if not backlog else dates)
        results = in_partitions(results, RACE_BLOCK, touched)
    if backlog:
        # The dimensions as delivered up to the backlog's last delivery.
        results = _only(results.filter(F.col("file_date") <= F.lit(file_date)), dates)
        dims = {name: shape(FEEDS[name], source.snapshot(name, file_date), run.data_source,
                            run.load_time, file_date=file_date)
                for name in ("drivers", "constructors", "circuits")}
    else:
        results = results.filter(F.col("file_date") == F.lit(file_date))
        dims = {name: spark.table(lake.processed(name))
                for name in ("drivers", "constructors", "circuits")}
    # The races table may already hold a later delivery's corrections, so each result
    # meets the race as it was known when the result was delivered.
    races = race_versions(run, source, file_date)
    mart = marts.race_results_incremental(
        results, races, dims["drivers"], dims["constructors"], dims["circuits"],
        run.load_time)
    table = lake.presentation("race_results")
    keys = ["race_id", "driver_id"]
    with Staging(spark, lake.staging) as staging:
        # Joined once: the upsert and the search for results without a match read this.
        mart = staging.stage(with_race_block(mart), "mart")
        # A correction may name an unknown driver, team, race or circuit. It then has no
        # mart row, and the row of the result it corrects must go.
        unmatched = results.select(*keys, "file_date", RACE_BLOCK).join(mart.select(*keys), keys, "left_anti")
        upsert(spark, table, mart, keys, lake.staging, RACE_BLOCK, sequence="file_date", gone=unmatched)
    return table


def delivered_blocks(source: Deliveries, dates: list[str]) -> list:
    """Race blocks holding the results of some deliveries (read from those
    deliveries only; one value per block comes to the driver)."""
    rows = source.raw("results").filter(F.col("file_date").isin(list(dates)))
    return touched_partitions(with_race_block(rows.select(F.col("raceId").alias("race_id"))),
                              RACE_BLOCK)


def touched_seasons(source: Deliveries, file_date: str, dates: list[str] | None) -> DataFrame:
    """Seasons (``year``) that the results of ``dates`` (all up to ``file_date`` if None)
    can change: those that any delivery places their races in. A race that moves to
    another season so refreshes the one it left, too."""
    results = _only(source.up_to("results", file_date), dates).select("raceId")
    return source.up_to("races", file_date).join(results, "raceId", "left_semi").select("year").distinct()


def refresh_standings(run: Run, source: Deliveries, file_date: str, backlog: bool = False,
                      dates: list[str] | None = None) -> list[str]:
    """Recompute the standings of every season the delivery touches, from the whole mart."""
    spark = run.spark
    lake = run.layers()
    # One value per season comes to the driver.
    seasons = sorted(r[0] for r in touched_seasons(source, file_date, dates if backlog else [file_date]).collect())
    # Race blocks of every race any delivered version places in those seasons: only
    # those mart partitions are read.
    season_races = (source.up_to("races", file_date).filter(F.col("year").isin(seasons))
                    .select(F.col("raceId").alias("race_id")))
    blocks = touched_partitions(with_race_block(season_races), RACE_BLOCK)
    season_rows = (in_partitions(spark.table(lake.presentation("race_results")), RACE_BLOCK, blocks)
                   .filter(F.col("race_year").isin(seasons)))
    emptied = sorted(set(seasons) - set(touched_partitions(season_rows, "race_year")))
    out = []
    for df, name in ((marts.driver_standings(season_rows, by_team=False), "driver_standings"),
                     (marts.constructor_standings(season_rows), "constructor_standings")):
        table = lake.presentation(name)
        replace_partitions(df, table, "race_year")
        drop_partitions(spark, table, "race_year", emptied)
        out.append(table)
    return out


def rebuild_scores(run: Run) -> str:
    """Rebuild the uniform-score table from the loaded results and dimensions."""
    spark = run.spark
    lake = run.layers()
    scored = reports.calculated_race_results(
        spark.table(lake.processed("results")), spark.table(lake.processed("races")),
        spark.table(lake.processed("drivers")), spark.table(lake.processed("constructors")))
    table = lake.presentation("calculated_race_results")
    create_table_as(scored, table, lake.staging)
    return table
