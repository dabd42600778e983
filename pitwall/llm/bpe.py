"""Byte-level BPE encoding and decoding of a corpus, each distinct word merged once.

Merging byte pairs is the costly part of tokenizing, and a corpus repeats its words.
So documents are split into words and kept as word codes with their positions, the
different words are shuffled so that equal ones meet, each is merged once, and its ids
go back to the documents that hold it.

Words travel in compressed packets, one for each share of documents and each group of
words, not one by one: single rows would outweigh the text several times over.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from pitwall.llm.batches import text_slices, texts
from pitwall.llm.tokens import load_encoding, read_ranks, split_words

#: Text whose words are coded together. Larger shares send a common word less often
#: but take more memory.
SHARE_BYTES = 8 << 20
#: Parts words of a packet; no byte of UTF-8 has this value.
_BETWEEN = b"\xff"


def _packed(values: np.ndarray) -> bytes:
    """Non-negative 32-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _inverse(order: np.ndarray) -> np.ndarray:
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``input_ids`` (array of int) of every whole text.

    Every match of the split pattern is encoded by itself and without special tokens.
    Null and empty texts have no ids. Repeated rows each get theirs.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = docs.select(id_col, text_col)
    id_type = columns.schema[id_col].dataType
    # Packets that belong together share a meeting: those of one group of words, then
    # those of one share of documents. Shares are numbered from the groups on.
    packets = StructType([StructField("meeting", LongType()), StructField("share", LongType()),
                          StructField("word_group", IntegerType()), StructField("ids", ArrayType(id_type)),
                          StructField("sizes", BinaryType()), StructField("data", BinaryType())])
    result = StructType([StructField(id_col, id_type), StructField("input_ids", ArrayType(IntegerType()))])
    arrow_ids = pa.list_(to_arrow_type(id_type))
    empty = pa.schema([(id_col, arrow_ids.value_type), ("input_ids", pa.list_(pa.int32()))]).empty_table()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = groups + (TaskContext.get().partitionId() << 32)
        for part in text_slices(batches, text_col, SHARE_BYTES):
            code: dict[str, int] = defaultdict(lambda: len(code))
            coded = []
            for text in texts(part.column(text_col)):
                words = split_words(text)
                coded.append(np.fromiter(map(code.__getitem__, words), np.uint32, len(words)))
            words = [w.encode() for w in code]
            group = np.fromiter((xxhash.xxh3_64_intdigest(w) % groups for w in words), np.int64, len(words))
            order = np.argsort(group, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                g = int(group[some[0]])
                yield packet(g, share, g, None, b"", zstandard.compress(_BETWEEN.join([words[i] for i in some]), 3))
            # Common words get small numbers, which compress well. In front of the texts
            # stands where each number's ids lie in the order in which they come back.
            flat = np.concatenate(coded)
            common = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
            number = _inverse(common)
            data = _packed(np.concatenate([_inverse(order)[common], number[flat]]))
            yield packet(share, share, groups, part.column(id_col).to_pylist(), _packed(np.array([len(c) for c in coded])), data)
            share += 1

    def packet(meeting: int, share: int, group: int, ids: list | None, sizes: bytes, data: bytes) -> pa.RecordBatch:
        return pa.record_batch([pa.array([meeting], pa.int64()), pa.array([share], pa.int64()), pa.array([group], pa.int32()),
                                pa.array([ids], arrow_ids), pa.array([sizes], pa.binary()), pa.array([data], pa.binary())],
                               names=packets.names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks_path)._encode_single_piece
        known, current = {}, None
        for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
            if row["word_group"] == groups:
                continue
            if row["word_group"] != current:
                known, current = {}, row["word_group"]
            found = []
            for word in zstandard.decompress(row["data"]).split(_BETWEEN):
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encode(word)
                found.append(ids)
            yield packet(row["share"], row["share"], current, None, _packed(np.array([len(x) for x in found])),
                         _packed(np.array([i for x in found for i in x])))

    def assemble(share: pa.Table, words: pa.Table) -> pa.Table:
        row = share.slice(0, 1).to_pylist()
        if not row or row[0]["word_group"] < groups:
            return empty
        words = words.sort_by("word_group")
        sizes, ids = ([_unpacked(x.as_py()) for x in words.column(name)] for name in ("sizes", "data"))
        return pa.Table.from_batches(documents(row[0], np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64),
                                               np.concatenate([np.zeros(0, np.uint32), *ids])), empty.schema)

    def documents(row: dict, sizes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        data = _unpacked(row["data"])
        place, words = data[:len(sizes)], data[len(sizes):]
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.cumsum(_unpacked(row["sizes"]), dtype=np.int64)
        step = 500
        for first in range(0, len(ends), step):
            begin = ends[first - 1] if first else 0
            own = ends[first:first + step] - begin
            some = words[begin:begin + own[-1]]
            flat = ids[_ragged(starts[some], sizes[some])]
            bounds = np.concatenate(([0], np.cumsum(sizes[some])))[np.concatenate(([0], own))]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.astype(np.int32)))
            yield pa.record_batch([pa.array(row["ids"][first:first + step], arrow_ids.value_type), lists],
                                  names=[id_col, "input_ids"])

    # Both sides read the same shuffle, so the documents' packets move only once.
    met = columns.mapInArrow(split, packets).repartition(groups, "meeting")
    ids = met.sortWithinPartitions("word_group").mapInArrow(merge, packets)
    return met.groupBy("meeting").cogroup(ids.groupBy("meeting")).applyInArrow(assemble, result)


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks_path: str) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(ranks_path).items()}


def decode(ids: list[int], ranks_path: str) -> bytes:
    """The bytes that token ids stand for, by lookup in the table of tokens, whose size
    the vocabulary fixes."""
    return b"".join(map(_token_bytes(ranks_path).__getitem__, ids))


def decoded(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for. Null ids are no bytes."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array([decode(row.as_py() or [], ranks_path) for row in column], pa.binary())

    return F.arrow_udf(run, BinaryType())(ids)


def digests(ids: Column | str, ranks_path: str) -> Column:
    """SHA-256 digests of a column of token ids, written as decimal numbers with spaces
    between them, and of the bytes that they decode to."""
    def run(column: pa.Array) -> pa.Array:
        numbers = {i: str(i) for i in _token_bytes(ranks_path)}
        found = []
        for row in column:
            tokens = row.as_py() or []
            found.append({"ids_sha256": hashlib.sha256(" ".join(map(numbers.__getitem__, tokens)).encode()).hexdigest(),
                          "decoded_sha256": hashlib.sha256(decode(tokens, ranks_path)).hexdigest()})
        return pa.array(found, pa.struct({"ids_sha256": pa.string(), "decoded_sha256": pa.string()}))

    return F.arrow_udf(run, "ids_sha256 string, decoded_sha256 string")(ids)


def encoding_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to. The
    vocabulary is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR unless given."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (encode_documents(docs, path)
            .select("doc_id", F.size("input_ids").cast("bigint").alias("n_tokens"), digests("input_ids", path).alias("found"))
            .select("doc_id", "n_tokens", "found.*"))
