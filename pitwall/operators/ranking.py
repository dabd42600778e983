"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: Sequence[str] | str, measures: Sequence[str],
                name: str) -> DataFrame:
    """Competition rank within ``group`` by ``measures``, all descending.

    Nulls rank last; rows equal on every measure share a rank and the next
    rank skips (1, 2, 2, 4). Ranking runs after aggregation, on one row per
    competitor, so each window partition is one season's field.
    """
    if isinstance(group, str):
        group = [group]
    w = Window.partitionBy(*group).orderBy(*[F.col(m).desc_nulls_last() for m in measures])
    return df.withColumn(name, F.rank().over(w))
