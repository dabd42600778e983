"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words whose smallest period fits into it at least three
times. Periods below 32 words are found by comparing the text with itself at every lag.
Longer ones are found scale by scale, by minimizers: of every window of word groups the
one with the smallest hash is marked. Inside a run the marks repeat one period apart, so
two equal marks at such a distance are the seed of a run, which is then lengthened both
ways. Word groups that lie in a run of a much shorter period are left unmarked; so equal
marks never crowd, and the work stays in proportion to the text however it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import ragged, text_slices, utf8_buffer

#: Words that a run has at least, and how often its period fits into it.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Periods from here on are found by minimizers.
FIRST_SCALE = 32

_UNMARKED = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two neighbouring word groups from theirs."""
    found = left * _ODD[0] + (right ^ (right >> np.uint64(31))) * _ODD[1]
    found ^= found >> np.uint64(29)
    found *= _ODD[0]
    found ^= found >> np.uint64(32)
    return found


def _sliding(values: np.ndarray, width: int, best: np.ufunc, filler: np.uint64) -> np.ndarray:
    """The smallest or largest value of every window of ``width``, in two passes."""
    blocks = np.full(-(-len(values) // width) * width, filler)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return best(behind[:count], ahead[width - 1:width - 1 + count])


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window that covers them."""
    least = _sliding(hashes, width, np.minimum, _UNMARKED)
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate((edge, least, edge)), width, np.maximum, np.uint64(0))
    return np.flatnonzero((most == hashes) & (hashes != _UNMARKED))


def _lag_runs(words: np.ndarray, lag: int) -> np.ndarray:
    """Runs ``start, end, period`` in which words ``lag`` apart are equal."""
    same = np.flatnonzero(words[:-lag] == words[lag:])
    if not len(same):
        return np.zeros((0, 3), np.int64)
    cuts = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.concatenate(([0], cuts + 1))], same[np.concatenate((cuts, [len(same) - 1]))]
    ends = last + lag + 1
    long = ends - first >= max(MIN_WORDS, MIN_REPEATS * lag)
    return np.stack((first, ends, np.full(len(first), lag)), axis=1)[long]


def _seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of equal minimizers from ``size`` to twice as far apart."""
    marks = _minimizers(hashes, size // 2)
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    at, distance = [], []
    # Equal marks are more than a third of ``size`` apart, so few lie within reach.
    for step in range(1, 6):
        first, second = marks[:-step], marks[step:]
        apart = second - first
        near = (hashes[first] == hashes[second]) & (apart >= size) & (apart < 2 * size)
        at.append(first[near])
        distance.append(apart[near])
    return np.concatenate(at), np.concatenate(distance)


def _lengthened(levels: list[tuple[int, np.ndarray]], at: np.ndarray, lag: np.ndarray, way: int) -> np.ndarray:
    """How far from ``at`` on (way 1) or before it (way -1) words ``lag`` apart are equal."""
    place = at.copy()
    for size, hashes in reversed(levels):
        going = np.arange(len(place))
        while len(going):
            left = place[going] - (size if way < 0 else 0)
            right = left + lag[going]
            inside = (left >= 0) & (right < len(hashes))
            going, left, right = going[inside], left[inside], right[inside]
            going = going[hashes[left] == hashes[right]]
            place[going] += way * size
    return np.abs(place - at)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All periodic runs of a sequence of numbers, as rows ``start, end, period``.

    ``longest`` bounds the length of a run, if that is known.
    """
    longest = min(longest or len(words), len(words))
    found = [_lag_runs(words, lag) for lag in range(1, min(FIRST_SCALE - 1, longest // MIN_REPEATS) + 1)]
    size, hashes = 1, words.astype(np.uint64)
    levels = [(1, hashes)]
    while size < FIRST_SCALE or size * MIN_REPEATS <= longest:
        if len(hashes) <= size:
            break
        if size >= FIRST_SCALE:
            short = np.concatenate(found)
            short = short[(MIN_REPEATS * short[:, 2] <= size) & (short[:, 1] - short[:, 0] >= size)]
            depth = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(depth, short[:, 0], 1)
            np.add.at(depth, short[:, 1] - size + 1, -1)
            at, lag = _seeds(np.where(np.cumsum(depth[:-1]) > 0, _UNMARKED, hashes), size)
            start = at - _lengthened(levels, at, lag, -1)
            end = at + lag + _lengthened(levels, at, lag, 1)
            long = end - start >= MIN_REPEATS * lag
            found.append(np.unique(np.stack((start, end, lag), axis=1)[long], axis=0))
        hashes = _mixed(hashes[:-size], hashes[size:])
        size *= 2
        if size.bit_length() % 4 == 1:
            levels.append((size, hashes))
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # The same stretch also has the multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    return runs[~again]


def _word_bounds(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts that lie end to end begin and end, in bytes."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    opens, closes = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    opens[1:] = closes[:-1] = False
    opens[1:-1] = space[:-1]
    closes[1:-1] = space[1:]
    opens[texts] = closes[texts] = True
    return np.flatnonzero(opens[:-1] & ~space), np.flatnonzero(closes[1:] & ~space) + 1


def _collapsed(part: pa.RecordBatch, text_col: str) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the texts without what runs repeat."""
    data, texts = utf8_buffer(part.column(text_col))
    begin, end = _word_bounds(data, texts)
    length = end - begin
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begin] = 1
    np.add.at(inside, end, -1)
    letters = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate(([0], np.cumsum(length)))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])])
    codes = words.dictionary_encode().indices.to_numpy()
    # A number of its own follows each text, so that no run leaves it.
    first = np.searchsorted(begin, texts)
    row = np.repeat(np.arange(part.num_rows), np.diff(first))
    line = np.empty(len(begin) + part.num_rows, np.int64)
    line[np.arange(len(begin)) + row] = codes
    line[first[1:] + np.arange(part.num_rows)] = -1 - np.arange(part.num_rows)
    runs = find_runs(line, int(np.diff(first).max(initial=0)))
    of = np.searchsorted(first[1:] + np.arange(part.num_rows), runs[:, 0])
    runs[:, :2] -= of[:, None]

    dropped = np.zeros(len(begin) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    row, begin, length = row[kept], begin[kept], length[kept] + 1
    ends = np.cumsum(length)
    out = np.append(data, np.uint8(32))[ragged(begin, length)]
    out[ends - 1] = 32
    # The last word of a text has no space after it.
    last = np.flatnonzero(np.diff(row, append=-1))
    stays = np.ones(len(out), bool)
    stays[ends[last] - 1] = False
    sizes = np.zeros(part.num_rows, np.int64)
    np.add.at(sizes, row, length)
    sizes[row[last]] -= 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    text = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(bounds), pa.py_buffer(out[stays]))

    fields = [runs[:, 0] - first[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    lists = np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])), text


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Words are what lies between spaces, tabs and line ends. A run has at least 24 words and
    three periods, and no neighbouring word continues it. Returns one row per input row:
    ``id_col``, ``runs`` (start and length in words, and the smallest period; by start, then
    period) and ``text_col``, the words that stay with one space between them. Null and
    empty texts have no runs and stay empty. Rows are independent: repeated rows and ids
    each get their result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            runs, text = _collapsed(part, text_col)
            yield pa.record_batch([part.column(id_col), runs, text.cast(pa.string())], names=[id_col, "runs", text_col])

    columns = docs.select(id_col, text_col)
    schema = columns.select(id_col, F.lit(None).cast(_RUNS).alias("runs"), F.lit("").alias(text_col)).schema
    return columns.mapInArrow(run, schema)


def strongest_run(runs: Column | str) -> Column:
    """Of a column of runs the one that repeats most often for its length; of equals the
    one that starts first, then the one with the shorter period. Null without runs."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more)).otherwise(F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"])
                                                                   .otherwise(a["period"] - b["period"]))).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the
    collapsed text."""
    best = collapse_runs(docs).withColumn("best", strongest_run("runs"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"], F.lit("\n")))), "")
    return best.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
