"""Which tokens of two tokenizers cover the same text.

Both tokenizers say which stretch of a text each token comes from. These spans are coarse:
several tokens may share one character, and bytes that stand for themselves have none. So
there the bytes that the tokens decode to settle where each one ends. Text is cut where
tokens of both end, and tokens whose bytes overlap are linked.

No token of either tokenizer goes on past a letter into a space. A text can therefore be
aligned word by word, and each distinct word only once. How often a pair of tokens is linked
in the whole corpus is counted by shares of documents, which then get back the counts of
their own pairs.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitwall.llm.batches import cut_lineage, ragged, text_slices, texts
from pitwall.llm.tokens import load_encoding

#: Text that is aligned together. Larger shares send fewer pairs but take more memory.
SHARE_BYTES = 8 << 20

#: Before a space that follows other text; a lone space at the end stays with its word.
_WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Words that tokenizers get in one text.
_AT_ONCE = 2000


class Aligned(NamedTuple):
    """The tokens of some words, and their links.

    ``written`` has the tokens in the order in which groups are written out: token id, then
    one bit that says which tokenizer's it is, then one for its last of the group. ``pairs``
    has linked tokens, two ids in one number. ``tokens`` and ``links`` say how many entries
    of each are a word's; ``changed``, whether a tokenizer changes it."""

    written: np.ndarray
    tokens: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    changed: np.ndarray


def _joined(parts: list[Aligned]) -> Aligned:
    none = np.zeros(0, np.int64)
    return Aligned(*[np.concatenate([none, *p]) for p in zip(*parts, strict=True)]) if parts else Aligned(*[none] * 5)


def link_tokens(a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray, words: np.ndarray) -> Aligned:
    """Group and link two tokenizers' tokens by the bytes at which they end. Words end at
    ``words``, where tokens of both do."""
    a_starts, b_starts = (np.concatenate(([0], e[:-1])) for e in (a_ends, b_ends))
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends)
    pairs = np.repeat(a_ids, last - first) << 32 | b_ids[ragged(first, last - first)]
    links = np.diff(np.searchsorted(np.repeat(a_ends, last - first), words, "right"), prepend=0)
    cuts = np.intersect1d(a_ends, b_ends)
    group = np.concatenate((2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1))
    order = np.argsort(group, kind="stable")
    group = group[order]
    written = np.concatenate((a_ids, b_ids))[order] << 2 | (group & 1) << 1 | (np.diff(group, append=-1) != 0)
    tokens = np.diff(np.searchsorted(cuts[group >> 1], words, "right"), prepend=0)
    return Aligned(written, tokens, pairs, links, np.zeros(len(words), np.int64))


class Aligner:
    """Aligns words by a byte-level BPE ``.json`` file and a sentencepiece model."""

    def __init__(self, bpe_path: str, piece_path: str) -> None:
        self.bpe = Tokenizer.from_file(bpe_path)
        self.bpe.encode_special_tokens = True
        special = self.bpe.get_added_tokens_decoder()
        bytes_of = load_encoding(bpe_path).decode_single_token_bytes
        self.bpe_bytes = [b"" if i in special else bytes_of(i) for i in range(self.bpe.get_vocab_size())]
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.single = np.array([self.pieces.is_byte(i) for i in range(len(names))])
        self.piece_bytes = [bytes([int(n[3:5], 16)]) if s else n.replace("▁", " ").encode()
                            for n, s in zip(names, self.single, strict=True)]
        self.bpe_sizes, self.piece_sizes = (np.array([len(x) for x in v]) for v in (self.bpe_bytes, self.piece_bytes))
        # Byte-level BPE splits texts there before it merges anything.
        if any(re.search(r"[^\s▁]▁", n) for n in names):
            raise ValueError("a piece goes on past a word's end, so words can't be aligned one by one")

    def _bpe_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        tokens = self.bpe.encode(text, add_special_tokens=False)
        if b"".join([self.bpe_bytes[i] for i in tokens.ids]) != data:
            return None
        ids, spans = np.array(tokens.ids), np.array(tokens.offsets)
        ends = spans[:, 1]
        if not text.isascii():
            letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            ends = np.cumsum(np.concatenate(([0], 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))))[ends]
        # Of tokens that share a character only the last ends where the character does.
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return ids, np.where(shared, np.cumsum(self.bpe_sizes[ids]), ends)

    def _piece_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        spans = [(p.id, p.end) for p in self.pieces.encode(text[1:], return_type="proto").pieces]
        if b"".join([self.piece_bytes[i] for i, _ in spans]) != data:
            return None
        ids, ends = np.array(spans).T
        # Spans leave out the space that the tokenizer itself puts in front.
        return ids, np.where(self.single[ids], np.cumsum(self.piece_sizes[ids]), ends + 1)

    def _align(self, words: list[str]) -> Aligned:
        text = "".join(words)
        data = text.encode()
        a, b = self._bpe_tokens(text, data), self._piece_tokens(text, data)
        if a and b:
            return link_tokens(*a, *b, np.cumsum([len(w.encode()) for w in words]))
        if len(words) == 1:
            none = np.zeros(0, np.int64)
            return Aligned(none, np.zeros(1, np.int64), none, np.zeros(1, np.int64), np.ones(1, np.int64))
        half = len(words) // 2
        return _joined([self._align(words[:half]), self._align(words[half:])])

    def align(self, words: list[str]) -> Aligned:
        """Align words, each of which begins with a space. What ends in white space can't
        have another word after it, so it must come last."""
        inner = next((i for i, w in enumerate(words) if w[-1].isspace()), len(words))
        cuts = [*range(0, inner, _AT_ONCE), *range(inner, len(words) + 1)]
        return _joined([self._align(words[i:j]) for i, j in pairwise(cuts) if i < j])


@functools.lru_cache(maxsize=1)
def load_aligner(bpe_path: str, piece_path: str) -> Aligner:
    return Aligner(bpe_path, piece_path)


def _packed(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array([zstandard.compress(np.asarray(values, "<u4").tobytes(), 3)], pa.binary())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4").astype(np.int64)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes."""
    ends = np.cumsum(sizes)
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[ends] - total[ends - sizes]


def _packet(share: int, part: pa.RecordBatch, id_col: str, text_col: str, aligner: Aligner) -> list[pa.Array]:
    """One row for a share of documents: their words as numbers, the tokens and links of each
    distinct word, and the linked pairs with the number of documents that hold them."""
    split = [_WORD_START.split(" " + t) if t else [] for t in texts(part.column(text_col))]
    words = sorted({w for x in split for w in x}, key=lambda w: w[-1].isspace())
    code = {w: i for i, w in enumerate(words)}
    found = aligner.align(words)
    lines = [np.fromiter(map(code.__getitem__, x), np.int64, len(x)) for x in split]
    lines = [x[:0] if found.changed[x].any() else x for x in lines]
    pairs, place = np.unique(found.pairs, return_inverse=True)
    starts, documents = np.cumsum(found.links) - found.links, np.zeros(len(pairs), np.int64)
    for line in lines:
        once = np.unique(line)
        documents[np.unique(place[ragged(starts[once], found.links[once])])] += 1
    ids = part.column(id_col)
    flat = np.concatenate([np.zeros(0, np.int64), *lines])
    return [pa.array([share]), *map(_packed, ([len(x) for x in lines], flat, found.tokens, found.written, found.links, place)),
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([pairs]), pa.array([documents])]


@functools.lru_cache(maxsize=8)
def _written_forms(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of every entry of ``Aligned.written`` below ``count``: bytes, starts, sizes."""
    forms = [f"{i >> 2}{',|,;'[i & 3]}".encode() for i in range(count)]
    sizes = np.array([len(f) for f in forms])
    return np.frombuffer(b"".join(forms), np.uint8), np.cumsum(sizes) - sizes, sizes


def _written_groups(written: np.ndarray, tokens: np.ndarray) -> pa.Array:
    """The groups of documents as text, of which each has so many tokens."""
    data, starts, sizes = _written_forms(1 << int(written.max(initial=0)).bit_length())
    size = sizes[written]
    text = data[ragged(starts[written], size)]
    length = _sums(size, tokens)
    # No semicolon follows the last group.
    last = np.cumsum(length)[length > 0] - 1
    ends = np.concatenate(([0], np.cumsum(length - (length > 0)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(tokens), pa.py_buffer(ends), pa.py_buffer(np.delete(text, last)))


def align_tokenizers(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align two tokenizers over every whole text, with a space put in front of it.

    Returns one row per input row: ``id_col``; the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of links; ``n_best``, links whose pair is in as many documents as any with the
    same first token; ``count_sum``, over all links the number of documents that hold the pair;
    and ``groups``, the token ids as ``a1,a2|b1;a3|b2,b3``. Special tokens' names in a text are
    plain text. A text that is null, empty or changed by a tokenizer has no tokens: zeros and
    empty groups. Repeated rows count as documents of their own.
    """
    columns = docs.select(id_col, text_col)
    id_type = columns.schema[id_col].dataType
    stats = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    result = pa.schema([(id_col, to_arrow_type(id_type)), *[(s, pa.int64()) for s in stats], ("groups", pa.string())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, text_col, SHARE_BYTES):
            yield pa.record_batch(_packet(share, part, id_col, text_col, load_aligner(bpe_path, piece_path)), names=packets.names)
            share += 1

    def finish(packet: pa.Table, counted: pa.Table) -> pa.Table:
        if not packet.num_rows:
            return result.empty_table()
        row = {n: packet[n][0] for n in packet.column_names}
        sizes, words, tokens, written, links, place = (_unpacked(row[n].as_py()) for n in numbers)
        # Both are in the order of pairs.
        counted = counted.sort_by("pair")
        of_pair = np.stack([counted[n].to_numpy().astype(np.int64) for n in ("best", "documents")], axis=1)
        kinds = np.stack([written & 2 == 0, written & 2 == 2, written & 3 == 3], axis=1)
        of_word = np.concatenate((_sums(kinds, tokens), links[:, None], _sums(of_pair[place], links)), axis=1)
        starts, ends, found = np.cumsum(tokens) - tokens, np.cumsum(sizes), []
        for first in range(0, len(sizes), 200):
            own = sizes[first:first + 200]
            some = words[ends[first] - own[0]:ends[first] - own[0] + own.sum()]
            groups = _written_groups(written[ragged(starts[some], tokens[some])], _sums(tokens[some], own))
            found.append(pa.record_batch([row["ids"].values.slice(first, 200), *map(pa.array, _sums(of_word[some], own).T), groups], schema=result))
        return pa.Table.from_batches(found, result)

    numbers = ["sizes", "words", "tokens", "written", "links", "place"]
    packets = StructType.fromDDL(f"share long, {', '.join(f'{n} binary' for n in numbers)}, ids array<{id_type.simpleString()}>, pairs array<long>, documents array<long>")
    shares = cut_lineage(columns.mapInArrow(align, packets))
    held = shares.select("share", F.explode(F.arrays_zip("pairs", "documents")).alias("of")).select("share", F.col("of.pairs").alias("pair"), "of.documents")
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    totals = (held.groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("best", F.col("documents") == F.max("documents").over(same_a)))
    counted = held.select(F.col("share").alias("holder"), "pair").join(totals, "pair")
    kinds = StructType.fromDDL(f"id {id_type.simpleString()}, {', '.join(f'{s} long' for s in stats)}, groups string")
    kinds = StructType([StructField(id_col, id_type), *kinds.fields[1:]])
    return shares.drop("pairs", "documents").groupBy("share").cogroup(counted.groupBy("holder")).applyInArrow(finish, kinds)


def alignment_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers align over every document. The vocabularies are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
