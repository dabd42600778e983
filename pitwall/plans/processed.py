"""Processed tables computed straight from feeds delivered as Parquet tables.

A delivered feed table holds every delivery, each row tagged with its
``file_date``. The full load keeps every fact row; the incremental load keeps,
per key, the row of the latest delivery up to a date. Because "later
replaces earlier" is associative, the incremental state after any number of
deliveries is one keyed reduction, not one merge per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import latest_per_key, row_hash
from pitwall.operators.shaping import shape
from pitwall.sources.feeds import FEEDS, delivered_table


def up_to(df: DataFrame, file_date: str | None) -> DataFrame:
    """Rows delivered on or before ``file_date`` (all rows when None)."""
    if file_date is None:
        return df
    return df.filter(F.col("file_date") <= F.lit(file_date))


def latest_races(races_delivered: DataFrame, file_date: str | None = None) -> DataFrame:
    """Races as known at a delivery date: per raceId the row of its latest
    delivery; within one delivery, the one whose start-time text sorts last."""
    return latest_per_key(up_to(races_delivered, file_date), ["raceId"],
                          tiebreak=race_row_order())


def race_row_order() -> list:
    """Order among one delivery's rows for a race: start-time text sorting last
    first; remaining ties go to the later race date, then round, circuit, name, season."""
    return [F.col("time").desc_nulls_last(), F.col("date").desc_nulls_last(),
            F.col("round").desc_nulls_last(), F.col("circuitId").desc_nulls_last(),
            F.col("name").desc_nulls_last(), F.col("year").desc_nulls_last()]


def full_processed(spark: SparkSession, tables_dir: str, name: str, data_source: str,
                   load_time: datetime, file_date: str | None = None) -> DataFrame:
    """A processed table as the full load leaves it.

    Facts keep every delivered row; races keep the latest row per raceId;
    the fixed dimensions are taken as delivered.
    """
    feed = FEEDS[name]
    delivered = delivered_table(spark, tables_dir, name)
    if name == "races":
        delivered = latest_races(delivered, file_date)
    return shape(feed, delivered, data_source, load_time, file_date=file_date)


def incremental_processed(spark: SparkSession, tables_dir: str, name: str, data_source: str,
                          load_time: datetime, file_date: str | None = None) -> DataFrame:
    """A fact table as delivery-by-delivery upserts leave it after ``file_date``.

    Per key, the row of the latest delivery holding it; results break ties
    within a delivery by the lowest resultId. ``file_date`` of each row is its
    own delivery. Deliveries a per-delivery load would refuse are left out.
    """
    feed = FEEDS[name]
    delivered = up_to(delivered_table(spark, tables_dir, name), file_date)
    shaped = shape(feed, delivered, data_source, load_time, keep_file_date=True)
    if feed.conflicts == "reject":
        shaped = without_refused(shaped, feed.keys)
    tiebreak = [F.col("result_id").asc()] if name == "results" else []
    return latest_per_key(shaped, list(feed.keys), tiebreak=tiebreak)


def without_refused(shaped: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Leave out deliveries that hold a key twice with different values, which are
    refused whole.

    Both the search for such keys and the rows themselves come from one scan and one
    shuffle by race, which later steps on race, driver or lap use as well.
    """
    per_delivery = Window.partitionBy(*keys, "file_date")
    row = row_hash([c for c in shaped.columns if c not in (*keys, "file_date", "data_source", "ingestion_date")])
    marked = (shaped.repartition("race_id")
              .withColumn("_conflict", F.min(row).over(per_delivery) != F.max(row).over(per_delivery)))
    refused = marked.filter("_conflict").select(F.col("file_date").alias("refused")).distinct()
    # At most one row per delivery is refused. Without the hint both sides may be shuffled by
    # date, and the first delivery, which brings all history, would meet in one task.
    return (marked.filter("not _conflict")
            .join(F.broadcast(refused), F.col("file_date").eqNullSafe(F.col("refused")), "left_anti").drop("_conflict"))


def processed_dimensions(spark: SparkSession, tables_dir: str, data_source: str,
                         load_time: datetime, file_date: str | None = None) -> dict[str, DataFrame]:
    """The four dimension tables (circuits, races, constructors, drivers)."""
    return {n: full_processed(spark, tables_dir, n, data_source, load_time, file_date)
            for n in ("circuits", "races", "constructors", "drivers")}
