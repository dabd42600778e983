"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A start time is valid only as 24-hour HH:mm:ss; anything else (\N, empty,
# TBC, 25:61:00, 14h10) leaves the race timestamp unknown.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; null when either part is null (no trimming)."""
    return F.concat(col_or_name(forename), F.lit(" "), col_or_name(surname))


def joined_text(first: Column | str, second: Column | str, sep: str = ", ") -> Column:
    """Two texts joined by a separator; null when either is null."""
    return F.concat(col_or_name(first), F.lit(sep), col_or_name(second))


def race_start(date: Column | str, time: Column | str) -> Column:
    """Race start timestamp from a date and an HH:mm:ss text, read in the session zone.

    Invalid or missing times give null instead of failing the load.
    """
    time_c = col_or_name(time)
    text = F.concat(col_or_name(date).cast("string"), F.lit(" "), time_c)
    return F.when(time_c.rlike(TIME_OF_DAY_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def date_text(ts: Column | str) -> Column:
    """yyyy-MM-dd text of a timestamp or date; null stays null."""
    return F.date_format(col_or_name(ts), "yyyy-MM-dd")


def win_flag(position: Column | str) -> Column:
    """1 for a win, else 0 (an unclassified result counts as no win)."""
    return F.when(col_or_name(position) == 1, F.lit(1)).otherwise(F.lit(0))


def uniform_score(position: Column | str, top: int = 10) -> Column:
    """Points on one scale for every era: ``top + 1 - position``."""
    return (F.lit(top + 1) - col_or_name(position)).cast("int")


def mean_half_up(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact ``total / count`` rounded half up, for a non-negative integer total.

    Computed in integers (``floor((2 * 10^p * total + count) / (2 * count))``)
    so the result does not depend on how a double mean happens to round.
    """
    scale = 10 ** places
    t = col_or_name(total).cast("long")
    n = col_or_name(count).cast("long")
    return (F.floor((F.lit(2 * scale) * t + n) / (F.lit(2) * n)) / F.lit(scale)).cast("double")


def digest(value: Column | str, algorithm: str = "md5") -> Column:
    """Lowercase hex digest of the UTF-8 text; null stays null."""
    v = col_or_name(value).cast("string")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm == "md5":
        return F.md5(v)
    if algorithm == "sha256":
        return F.sha2(v, 256)
    raise ValueError(f"unsupported digest {algorithm!r}; use md5 or sha256")


def holds(predicate: Column) -> Column:
    """True only where the predicate is true; an unknown (null) outcome is false."""
    return F.coalesce(predicate, F.lit(False))


def id_block(value: Column | str, size: int) -> Column:
    """Block number of an integer id: ids ``[k*size, (k+1)*size)`` share block ``k``."""
    return F.floor(col_or_name(value) / F.lit(size)).cast("long")
