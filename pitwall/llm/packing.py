"""Packing tokenized documents into training sequences of fixed length.

Documents are placed by best fit, longest first. A local search then exchanges and
moves documents between underfull sequences so that full ones get fuller and poor ones
poorer, until sequences run empty.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices, texts
from pitwall.llm.tokens import load_encoding

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces that one task packs together. Each such share wastes at most part of one
#: sequence more than a single share would.
SHARE_PIECES = 50_000


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: one if it fits, else full pieces, of
    which the first takes what is left over."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


class _Lengths:
    """Pieces of open sequences by length, with a bit for every length at hand."""

    def __init__(self) -> None:
        self.at: dict[int, set[int]] = defaultdict(set)
        self.bits = 0

    def add(self, length: int, piece: int) -> None:
        self.at[length].add(piece)
        self.bits |= 1 << length

    def remove(self, length: int, piece: int) -> None:
        self.at[length].discard(piece)
        if not self.at[length]:
            self.bits &= ~(1 << length)

    def longest_within(self, limit: int) -> int:
        return (self.bits & ((1 << (limit + 1)) - 1)).bit_length() - 1 if limit > 0 else -1


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: longest first, each into the fullest bin that
    has room for it."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[piece]
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(piece)
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def _best_exchange(own: list[int], lengths: Sequence[int], room: int, others: _Lengths) -> tuple[int, tuple[int, ...], int]:
    """The gain of the best change for a bin, which of its pieces leave and the length
    of the piece that comes: a move (none leaves), one for one, or two for one."""
    kinds = {lengths[p]: p for p in own}
    twice = {lengths[p]: p for p in own if kinds[lengths[p]] != p}
    leaving = [((), 0)] + [((p,), n) for n, p in kinds.items()]
    leaving += [((kinds[a], kinds[b]), a + b) for a, b in combinations(kinds, 2)]
    leaving += [((kinds[n], p), 2 * n) for n, p in twice.items()]
    best = (0, (), 0)
    for pieces, total in leaving:
        length = others.longest_within(total + room)
        if length - total > best[0]:
            best = (length - total, pieces, length)
            if best[0] == room:
                break
    return best


def local_search(bins: list[list[int]], lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Make bins empty by exchanges between underfull ones.

    Bins are served from the fullest down and take only from bins less full, so every
    change raises the sum of squared fills and the search ends. It is repeated while
    it saves bins.
    """
    while True:
        fill = [sum(lengths[p] for p in b) for b in bins]
        owner = {}
        others = _Lengths()
        todo = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: -fill[b])
        for b in todo:
            for piece in bins[b]:
                owner[piece] = b
                others.add(lengths[piece], piece)
        for b in sorted(todo, key=lambda b: -fill[b]):
            for piece in bins[b]:
                others.remove(lengths[piece], piece)
            while bins[b] and fill[b] < capacity:
                gain, leaving, length = _best_exchange(bins[b], lengths, capacity - fill[b], others)
                if not gain:
                    break
                coming = min(others.at[length])
                giver = owner[coming]
                others.remove(length, coming)
                bins[giver].remove(coming)
                for piece in leaving:
                    bins[b].remove(piece)
                    bins[giver].append(piece)
                    owner[piece] = giver
                    others.add(lengths[piece], piece)
                bins[b].append(coming)
                fill[b] += gain
                fill[giver] -= gain
        left = [b for b in bins if b]
        if len(left) == len(bins):
            return left
        bins = left


def pack(lengths: Sequence[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Pack positions of ``lengths`` into as few bins as the search finds."""
    return local_search(best_fit(lengths, capacity), lengths, capacity)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents, end each with token 0 and cut those over ``capacity``.

    Returns ``id_col, piece, start, length, ids_crc32``, and the piece's ``input_ids``
    if asked for. Null texts are empty: a single token 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        for part in text_slices(batches, text_col):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(texts(part.column(text_col))):
                tokens = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                for k, (begin, n) in enumerate(cut_points(len(tokens), capacity)):
                    part_ids = tokens[begin:begin + n]
                    row.append(i)
                    piece.append(k)
                    start.append(begin)
                    length.append(n)
                    crc.append(zlib.crc32(part_ids))
                    if with_ids:
                        ids.append(part_ids.view(np.int32))
            columns = [part.column(id_col).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            columns += [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
            yield pa.record_batch(columns, names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["input_ids"] * with_ids
    columns = docs.select(id_col, text_col)
    kinds = {"piece": "int", "input_ids": "array<int>"}
    schema = columns.select(id_col, *[F.lit(None).cast(kinds.get(n, "bigint")).alias(n) for n in names[1:]]).schema
    return columns.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, share: int = SHARE_PIECES) -> DataFrame:
    """Place pieces with a ``length`` into sequences: adds ``sequence_id`` and the
    ``offset`` of each piece there. Shares of pieces, dealt out at random so that all
    hold the same mix of lengths, are packed side by side."""
    pieces = cut_lineage(pieces)
    shares = max(1, -(-pieces.count() // share))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, kind="stable", ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(pack(lengths, capacity)):
            sequence[members] = (key[0] << 32) + number
            offset[members] = np.cumsum([0] + [lengths[m] for m in members[:-1]])
        return rows.drop(columns="share").assign(sequence_id=sequence, offset=offset)

    order = ["length", "ids_crc32", "start"]
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return dealt.groupBy("share").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents and pack them: ``tokenized_pieces`` with their ``input_ids``, each
    with its ``sequence_id`` and ``offset``.

    Only lengths are packed. The ids wait in the shared checkpoint folder and are joined to
    their places, so no task holds more of them than it tokenizes at once. Null and empty
    texts are a single token 0; repeated rows and ids are packed as pieces of their own; ties
    are packed in any order; an empty table gives an empty one.
    """
    pieces = cut_lineage(tokenized_pieces(docs, tokenizer_path, id_col, text_col, capacity, with_ids=True)
                         .withColumn("number", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("number", "start", "length", "ids_crc32"), capacity).select("number", "sequence_id", "offset")
    return pieces.join(places, "number").drop("number")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences. The
    tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_pieces(tokenized_pieces(docs, path))
