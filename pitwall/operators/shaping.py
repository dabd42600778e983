"""Turning delivered records into processed rows: renames, drops, lineage columns."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.feeds import Feed


def load_time_now() -> datetime:
    """One load time for a whole run, taken once on the driver."""
    return datetime.now(timezone.utc)


def with_lineage(df: DataFrame, data_source: str, load_time: datetime,
                 file_date: str | None = None, keep_file_date: bool = False) -> DataFrame:
    """Stamp source, load time and delivery date on every row.

    ``data_source`` is kept as given, even when it is a glob. ``file_date``
    is either a literal delivery date or, with ``keep_file_date``, the row's
    own ``file_date`` column (a multi-delivery batch).
    """
    cols = {"data_source": F.lit(data_source).cast("string"),
            "ingestion_date": F.lit(load_time).cast("timestamp")}
    if keep_file_date:
        cols["file_date"] = F.col("file_date").cast("string")
    elif file_date is not None:
        cols["file_date"] = F.lit(file_date).cast("string")
    return df.withColumns(cols)


def shape(feed: Feed, delivered: DataFrame, data_source: str, load_time: datetime,
          file_date: str | None = None, keep_file_date: bool = False) -> DataFrame:
    """Project a delivered feed onto its processed columns and add lineage.

    One ``select`` does every rename, derivation and drop, so the optimizer
    sees a single projection and prunes unread source columns at the scan.
    """
    extra = [F.col("file_date")] if keep_file_date else []
    projected = delivered.select(*feed.select_list(), *extra)
    out = with_lineage(projected, data_source, load_time, file_date, keep_file_date)
    return out
