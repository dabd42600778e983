"""Where dated deliveries come from.

Two kinds of source give the same rows: feed files landed in one folder per
delivery (``<root>/<feed>/file_date=<D>/``, read with the feed's declared
schema), and feed tables in Parquet holding every delivery with a
``file_date`` column (one delivery is a pushed-down filter on that column).
Dimensions without a ``file_date`` are full snapshots that arrive with every
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.feeds import (
    DATED_FEEDS,
    EMPTY_MARKER,
    FEEDS,
    delivered_table,
    keep_empty_text,
    read_delivered,
)


class Deliveries:
    """A source of dated feed deliveries."""

    spark: SparkSession

    def raw(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, each with its ``file_date``."""
        raise NotImplementedError

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        """The rows of one delivery only."""
        return self.raw(feed).filter(F.col("file_date") == F.lit(file_date))

    def snapshot(self, feed: str, file_date: str) -> DataFrame:
        """A dimension's full snapshot as delivered with ``file_date``."""
        raise NotImplementedError

    def up_to(self, feed: str, file_date: str | None) -> DataFrame:
        """Rows of every delivery on or before ``file_date`` (all when None)."""
        rows = self.raw(feed)
        if file_date is None:
            return rows
        return rows.filter(F.col("file_date") <= F.lit(file_date))

    def dates(self, feeds=DATED_FEEDS) -> list[str]:
        """Delivery dates found in any dated feed, oldest first (a small list).

        Remembered per source and feed set: a source's deliveries are read
        once per job, not once per step.
        """
        cache = self.__dict__.setdefault("_dates", {})
        key = tuple(feeds)
        if key not in cache:
            union = None
            for name in feeds:
                d = self.raw(name).select("file_date").distinct()
                union = d if union is None else union.union(d)
            cache[key] = sorted(r[0] for r in union.distinct().collect() if r[0] is not None)
        return list(cache[key])


class DeliveredTables(Deliveries):
    """Feeds delivered as Parquet tables ``<dir>/<feed>.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, feed: str) -> DataFrame:
        return delivered_table(self.spark, self.tables_dir, feed)

    def snapshot(self, feed: str, file_date: str) -> DataFrame:
        """A dimension as delivered; the same snapshot comes with every delivery."""
        return self.raw(feed)


class LandedFeeds(Deliveries):
    """Feed files landed as ``<root>/<feed>/file_date=<D>/<files>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def feed_folder(self, feed: str) -> str:
        """Where all deliveries of a feed lie."""
        return f"{self.root}/{feed}"

    def folder(self, feed: str, file_date: str) -> str:
        return f"{self.feed_folder(feed)}/file_date={file_date}"

    def dates(self, feeds=DATED_FEEDS) -> list[str]:
        """Delivery dates, from the delivery folder names alone (no file is read)."""
        cache = self.__dict__.setdefault("_dates", {})
        key = tuple(feeds)
        if key not in cache:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            found = set()
            for feed in feeds:
                base = jvm.org.apache.hadoop.fs.Path(self.feed_folder(feed))
                fs = base.getFileSystem(conf)
                if not fs.exists(base):
                    continue
                for status in fs.listStatus(base):
                    name = status.getPath().getName()
                    if status.isDirectory() and name.startswith("file_date="):
                        found.add(name.split("=", 1)[1])
            cache[key] = sorted(found)
        return list(cache[key])

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        """Only the folder of this delivery is listed and read; a delivery
        without a folder for the feed brought no rows of it."""
        spec = FEEDS[feed]
        folder = self.folder(feed, file_date)
        if not self._exists(folder):
            return self.spark.createDataFrame([], f"{spec.schema}, file_date STRING")
        rows = read_delivered(self.spark, folder, spec, spec.file_pattern)
        return rows.withColumn("file_date", F.lit(file_date))

    def raw(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        path = self.feed_folder(feed)
        rows = (self.spark.read.schema(f"{spec.schema}, file_date STRING")
                .options(**spec.options).option("pathGlobFilter", spec.file_pattern or "*")
                .option("basePath", path))
        if spec.fmt == "csv":
            rows = keep_empty_text(rows.option("emptyValue", EMPTY_MARKER).csv(path))
        else:
            rows = rows.json(path)
        return rows.withColumn("file_date", F.col("file_date").cast("string"))

    def snapshot(self, feed: str, file_date: str) -> DataFrame:
        return self.delivery(feed, file_date)
