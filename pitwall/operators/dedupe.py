"""Keyed deduplication and key-quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     near: str | None = None) -> DataFrame:
    """Keep the first row of every key under an explicit order.

    Rows with a null key part never match one another, so each is kept: it
    gets a group of its own through a unique tag. One pass, one shuffle on
    the key; ``row_number() == 1`` lets Spark apply a partial group limit
    before the shuffle, so repeated keys are thinned map-side.

    ``near`` names a column that the key decides, such as a part of it, and that has few
    rows per value. All of these then go to one task in the order they were read, which
    takes far less disk than rows dealt out by the whole key, as neighbours share most of
    their values. They are still together in the result.
    """
    keys = list(keys)
    tagged = df.withColumn("_alone", F.when(_any_null(keys), F.monotonically_increasing_id()))
    groups = [*keys, "_alone"]
    if near:
        # Rows without a value there are alone anyway and needn't meet.
        tagged = tagged.withColumn("_apart", F.when(F.col(near).isNull(), F.col("_alone"))).repartition(near, "_apart")
        groups = [near, *(g for g in groups if g != near), "_apart"]
    w = Window.partitionBy(*groups).orderBy(*order)
    return (tagged.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn", "_alone", "_apart"))


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str = "file_date",
                   tiebreak: Sequence[Column] = (), near: str | None = None) -> DataFrame:
    """One row per key from its latest delivery, then by ``tiebreak``.

    Applying deliveries one by one with "later replaces earlier" gives the
    same rows, so a backlog of deliveries can be caught up in one pass.
    """
    return keep_one_per_key(df, keys, [F.col(sequence).desc(), *tiebreak], near)


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one distinct row (identical repeats do not count).

    One aggregation: a key conflicts when its rows' smallest and largest hashes
    differ. The hashes are fixed-size numbers, which are cheap to combine before the
    shuffle; nulls count as equal.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).filter(F.lit(False))
    row = row_hash(others)
    return (df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi")).select(*keys))


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row in which a null differs from every value and from a null
    in another column."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def conflict_details(df: DataFrame, keys: Sequence[str], near: str | None = None) -> DataFrame:
    """The keys held by more than one distinct row, with how many rows hold each
    (``delivered_rows``) and how many of these differ (``differing_rows``). Keys with a
    null part never match. Only keys and hashes are shuffled, once for both counts, and by
    ``near`` if given, as in ``keep_one_per_key``."""
    others = [c for c in df.columns if c not in keys]
    rows = df.filter(~_any_null(keys)).select(*keys, row_hash(others).alias("_row")).repartition(*([near] if near else keys))
    return (rows.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(*keys).agg(F.sum("_copies").alias("delivered_rows"), F.count(F.lit(1)).alias("differing_rows"))
            .filter("differing_rows > 1"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def rows_per_key(df: DataFrame, key: str, name: str = "result_rows") -> DataFrame:
    """Row count per key value, newest (largest) key first."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(key).desc()))
