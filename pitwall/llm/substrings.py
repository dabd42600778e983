"""Exact removal of text that repeats earlier text, by suffix sorting.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or further up in its own. Sorting every suffix of a corpus
would move a hundred times its size. Three steps find the same strings with less:

1. Every string is filed under the smallest hash of the short strings inside it.
   Neighbouring strings mostly share theirs and so form one segment. Equal strings are
   in segments with equal hashes.
2. Segments with equal hashes meet. A segment that is an earlier one's copy repeats as a
   whole. One whose hash no other segment has repeats nothing.
3. Only what is left, where a repetition begins or ends, is compared as text: the
   suffixes of those segments are sorted, and of equal ones the earliest stays.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.llm.batches import cut_lineage, ragged, text_slices, utf8_buffer
from pitwall.llm.suffix_sort import sort_suffixes

LENGTH = 100
#: Length of the short strings whose smallest hash stands for a string.
SEED_LENGTH = 40

_SLICE_BYTES = 512 << 10
#: Text hashed at once, and sorted at once. Their arrays then stay in a processor's cache.
_HASH_BYTES, _SORT_BYTES = 32 << 10, 128 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(size, base, np.uint64) for base in (_BASE, _INVERSE)]
    for step in steps:
        step[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the strings of all texts into segments.

    ``bounds`` has where each text begins in ``data``, and the end. Returns for each
    segment its text, first string, number of strings, smallest hash, hash of all its
    bytes, and whether a string may occur in it twice, as in a text with a short period.
    """
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * power[:len(data)], out=sums[1:])
    seeds = (sums[SEED_LENGTH:] - sums[:-SEED_LENGTH]) * inverse[:len(data) - SEED_LENGTH + 1]
    seeds ^= seeds >> np.uint64(31)
    seeds *= np.uint64(0xBF58476D1CE4E5B9)
    seeds ^= seeds >> np.uint64(29)
    width = LENGTH - SEED_LENGTH + 1
    smallest = _sliding(seeds, width, np.minimum)
    text = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - LENGTH + 1, 0))
    first = np.searchsorted(text, np.arange(len(bounds) - 1))
    at = np.arange(len(text)) - first[text] + bounds[text]
    key = smallest[at]
    cut = np.flatnonzero(np.insert((key[1:] != key[:-1]) | (text[1:] != text[:-1]), 0, True)) if len(text) else np.zeros(0, int)
    strings = np.diff(np.append(cut, len(text)))
    start, key = at[cut], key[cut]
    end = start + strings - 1 + LENGTH
    whole = (sums[end] - sums[start]) * inverse[start]
    # A string that recurs within its segment brings its smallest seed along.
    chosen = np.flatnonzero(seeds == _sliding(np.concatenate((np.zeros(width - 1, np.uint64), smallest,
                                                              np.zeros(width - 1, np.uint64))), width, np.maximum))
    twins = chosen[:-1][(seeds[chosen[1:]] == seeds[chosen[:-1]]) & (np.diff(chosen) < width)]
    periodic = np.searchsorted(twins, end - SEED_LENGTH) > np.searchsorted(twins, start)
    return text[cut], start - bounds[text[cut]], strings, key, whole, periodic


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join spans of one owner that touch or overlap."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Owners lie apart on one line, so that a running maximum never crosses them.
    apart = np.cumsum(np.insert(owner[1:] != owner[:-1], 0, False)) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + apart)
    heads = np.flatnonzero(np.insert(start[1:] + apart[1:] > reach[:-1], 0, True)
                           | np.insert(owner[1:] != owner[:-1], 0, True))
    return owner[heads], start[heads], np.append(reach[heads[1:] - 1], reach[-1]) - apart[heads]


_FOUND = "meeting long, whole long, id long, start int, strings int, periodic boolean"


def _found(meeting: np.ndarray, whole: np.ndarray, ids: np.ndarray, start: np.ndarray, strings: np.ndarray,
           periodic: np.ndarray | None) -> pa.RecordBatch:
    """Rows of segments to compare, or of repeated strings if ``periodic`` is None."""
    flags = pa.nulls(len(ids), pa.bool_()) if periodic is None else pa.array(periodic)
    return pa.record_batch([pa.array(meeting.astype(np.uint64).view(np.int64)), pa.array(whole.astype(np.uint64).view(np.int64)),
                            pa.array(ids.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32)),
                            flags], names=["meeting", "whole", "id", "start", "strings", "periodic"])


def _repeats(heads: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of sorted places repeat the first of their group, which ``heads`` marks. The
    same place, given again by a repeated row, is no repetition."""
    first = np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0))
    return (ids != ids[first]) | (start != start[first])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", _SLICE_BYTES):
        found = []
        for piece in text_slices([part], "text", _HASH_BYTES):
            data, bounds = utf8_buffer(piece.column("text"))
            if len(data) >= LENGTH:
                text, *columns = segments(data, bounds)
                found.append((piece.column("id").to_numpy(zero_copy_only=False)[text], *columns))
        if not found:
            continue
        ids, start, strings, key, whole, periodic = (np.concatenate(c) for c in zip(*found, strict=True))
        # Copies within these texts are settled here, so that a passage of very many
        # documents sends one row per slice of the corpus, not one per document.
        order = np.lexsort((start, ids, whole, key))
        start, strings, key, whole, periodic, ids = (c[order] for c in (start, strings, key, whole, periodic, ids))
        rest = np.ones(len(order), bool)
        rest[1:] = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])
        copy = _repeats(rest, ids, start)
        yield _found(key[rest], whole[rest], ids[rest], start[rest], strings[rest], periodic[rest])
        owner, first, last = _joined(ids[copy], start[copy], (start + strings)[copy])
        yield _found(owner, first, owner, first, last - first, None)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle sorted segments. Of each group only its first segment is held back, until
    it is known whether another one shares the hash."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches(([waiting] if waiting else []) + [batch]).combine_chunks().to_batches()[0]
        done = rows.column("periodic").is_null().to_numpy(zero_copy_only=False)
        key, whole, ids, start, strings = (rows.column(c).to_numpy() for c in ("meeting", "whole", "id", "start", "strings"))
        periodic = rows.column("periodic").fill_null(False).to_numpy(zero_copy_only=False)
        yield _found(ids[done], start[done], ids[done], start[done], strings[done], None)
        at = np.flatnonzero(~done)
        if not len(at):
            waiting = None
            continue
        same_key = np.insert(key[at][1:] == key[at][:-1], 0, False)
        copy = same_key & np.insert(whole[at][1:] == whole[at][:-1], 0, False)
        copies = at[_repeats(~copy, ids[at], start[at])]
        yield _found(ids[copies], start[copies], ids[copies], start[copies], strings[copies], None)
        kept = at[~copy]
        shared = np.zeros(len(kept), bool)
        meets = key[kept][1:] == key[kept][:-1]
        shared[1:] |= meets
        shared[:-1] |= meets
        # The last one waits for the next batch; if it already met another, it will be
        # sent then, marked as periodic so that it is compared in any case.
        send = kept[:-1][(shared | periodic[kept])[:-1]]
        yield _found(key[send], whole[send], ids[send], start[send], strings[send], np.ones(len(send), bool))
        last = kept[-1]
        waiting = _found(key[[last]].view(np.uint64), whole[[last]].view(np.uint64), ids[[last]], start[[last]], strings[[last]],
                         np.array([shared[-1] or periodic[last]]))
    if waiting and waiting.column("periodic")[0].as_py():
        yield waiting


def _texts_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        rows = part.column("found").flatten()
        if not len(rows):
            continue
        data, bounds = utf8_buffer(part.column("text"))
        text = pc.list_parent_indices(part.column("found")).to_numpy()
        start = bounds[text] + rows.field("start").to_numpy()
        sizes = rows.field("strings").to_numpy().astype(np.int64) - 1 + LENGTH
        # Another row of the same id may have a shorter text.
        held = start + sizes <= bounds[text + 1]
        rows, start, sizes = rows.filter(pa.array(held)), start[held], sizes[held]
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        segment = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[ragged(start, sizes)])])
        yield pa.record_batch([rows.field("meeting"), rows.field("id"), rows.field("start"), segment],
                              names=["meeting", "id", "start", "segment"])


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole groups, as many groups at once as fit."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in filter(len, batches):
        key = batch.column("meeting").to_numpy()
        heads = np.flatnonzero(np.insert(key[1:] != key[:-1], 0, key[:1] != last))
        before = np.append(0, np.cumsum(pc.binary_length(batch.column("segment")).to_numpy(), dtype=np.int64))
        at = 0
        while (enough := int(np.searchsorted(before[heads], before[at] + _SORT_BYTES - size))) < len(heads):
            stop = int(heads[enough])
            yield _repeated(pa.Table.from_batches([*held, batch.slice(at, stop - at)]).combine_chunks().to_batches()[0])
            held, size, at = [], 0, stop
        held.append(batch.slice(at))
        size, last = size + int(before[-1] - before[at]), key[-1]
    if held:
        yield _repeated(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _repeated(rows: pa.RecordBatch) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in rows.column("segment").to_pylist()], np.int64)
    data = np.frombuffer(b"".join(rows.column("segment").to_pylist()), np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
    ids, start = rows.column("id").to_numpy()[row], rows.column("start").to_numpy()[row] + within
    rank = sort_suffixes(data, (np.cumsum(sizes) - sizes)[row] + within, rows.column("meeting").to_numpy()[row], LENGTH)
    order = np.lexsort((start, ids, rank))
    heads = np.insert(rank[order][1:] != rank[order][:-1], 0, True)
    later = order[_repeats(heads, ids[order], start[order])]
    owner, first, last = _joined(ids[later], start[later], start[later] + 1)
    return pa.record_batch([pa.array(owner), pa.array(first.astype(np.int32)), pa.array((last - first).astype(np.int32))],
                           names=["id", "start", "strings"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every text that repeats earlier text: the byte ranges, as
    an array of (start, strings), whose strings all start earlier too.

    Rows with one id count as one document and should hold one text. Rows without an id
    repeat nothing and are repeated by nothing. Null and short texts repeat nothing.
    """
    return _spans(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")))


def _spans(named: DataFrame) -> DataFrame:
    """``repeated_spans`` of rows with an ``id`` and a ``text``. Other columns travel with
    the texts: a caller that joins the same rows with the spans shares their one shuffle."""
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(named.where("id is not null").select("id", "text").mapInArrow(_cut, _FOUND)
                        .repartition(tasks, "meeting").sortWithinPartitions("meeting", "whole", "id", "start")
                        .mapInArrow(_compare, _FOUND))
    by_text = lambda rows: rows.groupBy("id").agg(F.collect_list("row").alias("found"))
    unsettled = by_text(found.where("periodic").select("id", F.struct("meeting", "id", "start", "strings").alias("row")))
    sorted_out = (named.join(unsettled, "id", "left")
                  .mapInArrow(_texts_to_compare, "meeting long, id long, start int, segment binary")
                  .repartition(tasks, "meeting").sortWithinPartitions("meeting")
                  .mapInArrow(_sort, "id long, start int, strings int"))
    spans = found.where("periodic is null").select("id", "start", "strings").union(sorted_out)
    return by_text(spans.select("id", F.struct("start", "strings").alias("row"))).withColumnRenamed("found", "spans")


def kept_bytes(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many runs."""
    data, left, at, runs = (text or "").encode(), [], 0, 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        start, end = span["start"], span["start"] + span["strings"] - 1 + LENGTH
        if start > at or not runs:
            left.append(data[at:start])
            runs += 1
        at = max(at, end)
    kept = b"".join([*left, data[at:]])
    return kept, len(data) - len(kept), runs


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows with the repeated bytes cut out of their text. Where a cut splits a
    character, the rest of it goes too. Rows without an id keep their text, and a text
    that only repeats earlier ones becomes empty."""
    def run(column: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([kept_bytes(t.as_py(), s.as_py())[0].decode("utf-8", "ignore") if s.is_valid else t.as_py()
                         for t, s in zip(column, spans, strict=True)], pa.string())

    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text_col}
    named = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"), *[docs[c].alias(n) for c, n in others.items()])
    kept = F.arrow_udf(run, StringType())("text", "spans")
    return named.join(_spans(named), "id", "left").select(*[(kept if c == text_col else F.col(others[c])).alias(c) for c in docs.columns])


def repetition_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how much of it repeats earlier text, and a digest of the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = [kept_bytes(t.as_py(), s.as_py()) for t, s in zip(part.column("text"), part.column("spans"), strict=True)]
            yield pa.record_batch([part.column("id"), pa.array([len(k) + n for k, n, _ in rows], pa.int64()),
                                   pa.array([n for _, n, _ in rows], pa.int64()), pa.array([r for _, _, r in rows], pa.int64()),
                                   pa.array([hashlib.sha256(k).hexdigest() for k, _, _ in rows], pa.string())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    named = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    return named.join(repeated_spans(docs), "id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
