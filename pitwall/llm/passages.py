"""Passages that recur across documents, small edits included, by collinear chaining.

Short word sequences (seeds) that a document shares with an earlier one are chained
where they keep their order in both. Chains that pay for their gaps are aligned word by
word. Each seed refers only to the first document that holds it, so a passage of many
documents gives each one link to an early holder, not one to every other. Longer windows
that begin with the seed refer to their own first holders. So a passage is found too if
its parts stand in different earlier documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices, texts

SEED_WORDS = 5
#: Of so many neighbouring seeds the one with the smallest hash is used. About one in four
#: is, alike in all documents, and any SEED_WINDOW + SEED_WORDS - 1 equal words hold one.
SEED_WINDOW = 7
#: Shortest passage in words, and the least share of its words that must align.
MIN_WORDS, MIN_SIMILARITY = 40, 0.8
#: Windows that look for holders of their own, in words from a seed on.
WINDOWS = (MIN_WORDS // 2, MIN_WORDS)
#: Chains break at gaps longer than this many words, and pay for each word of a gap.
MAX_GAP, GAP_COST = 30, 0.25
#: Shortest chain of seeds, in words, that is compared word by word. Edits leave chains much
#: shorter than the passages that they belong to.
CHAIN_WORDS = 12
#: A passage goes on past changed words until they outweigh the equal ones beyond its end by
#: this much; a changed word weighs EDIT_COST equal ones.
MOST_BEHIND, EDIT_COST = 6.0, 1.5
#: Longer passages are aligned by parts of about so many words.
PART_WORDS = 4096
#: Sources are compared by stretches that begin and end at multiples of so many words.
STRETCH_WORDS = 64

_FACTOR = 0x9E3779B97F4A7C15
_FACTORS = [np.uint64(pow(_FACTOR, k, 1 << 64)) for k in range(1, SEED_WORDS + 1)]
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MATCH = ["id", "at", "source", "source_at", "words"]
#: Where a seed stands, with hashes of the windows that begin there (0: the text ends before).
#: The zeros of small numbers lie at both ends, where they compress best in a shuffle.
_PLACE = np.dtype([("id", ">i8"), ("windows", "<u4", len(WINDOWS)), ("at", "<i4")])


def _smallest(seeds: np.ndarray) -> np.ndarray:
    """Where the smallest of every ``SEED_WINDOW`` neighbouring seeds are."""
    near = np.lib.stride_tricks.sliding_window_view(seeds, min(SEED_WINDOW, len(seeds)))
    at = near.argmin(1) + np.arange(len(near))
    return at[np.insert(at[1:] != at[:-1], 0, True)]


def _window_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place, hashes of the windows of words that begin there."""
    sums = np.insert(np.cumsum(hashes * np.cumprod(np.full(len(hashes), _FACTOR, np.uint64))), 0, 0)
    scale = np.cumprod(np.full(len(hashes), _INVERSE, np.uint64))[at]
    found = np.zeros((len(at), len(WINDOWS)), np.uint32)
    for column, words in enumerate(WINDOWS):
        value = (sums[np.minimum(at + words, len(hashes))] - sums[at]) * scale
        found[:, column] = np.where(at + words <= len(hashes), value >> np.uint64(32), 0)
    return found


def seeds_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the chosen seeds of a text, the word each begins at, and hashes of the
    windows that begin there.

    Where a few words repeat over and over, a seed's hash also tells its turn. So such
    runs align turn by turn, instead of each turn with the first one."""
    words = text.lower().split()
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, len(WINDOWS)), np.uint32)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SEED_WORDS + 1
    seeds = sum(hashes[k:k + n] * factor for k, factor in enumerate(_FACTORS))
    seeds ^= seeds >> np.uint64(32)
    at = _smallest(seeds)
    order = np.argsort(seeds[at], kind="stable")
    values, place = seeds[at[order]], np.arange(len(at))
    again = np.insert((values[1:] == values[:-1]) & (np.diff(at[order]) <= MAX_GAP), 0, False)
    turn = place - np.maximum.accumulate(np.where(again, 0, place))
    return values + turn.astype(np.uint64) * _FACTORS[0], at[order], _window_hashes(hashes, at[order])


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each seed of a slice of texts, with all its places there. So a seed of very
    many documents sends one row per slice of the corpus, not one per document."""
    for part in text_slices(batches, "text"):
        found = [seeds_of(t) for t in texts(part.column("text"))]
        ids = np.repeat(part.column("id").to_numpy(), [len(s) for s, *_ in found])
        seed, at, windows = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(seed, kind="stable")
        seed, places = seed[order].view(np.int64), np.empty(len(seed), _PLACE)
        places["id"], places["at"], places["windows"] = ids[order], at[order], windows[order]
        first = np.flatnonzero(np.insert(seed[1:] != seed[:-1], 0, True)) if len(seed) else np.zeros(0, np.int64)
        ends = (np.append(first, len(seed)) * _PLACE.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(places.tobytes())])
        yield pa.record_batch([pa.array(seed[first]), packed], names=["seed", "places"])


def _match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Refer the places of rows sorted by seed to the first holders."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches(([held] if held else []) + [batch]).combine_chunks().to_batches()
        if rows:
            seed = rows[0].column("seed").to_numpy()
            whole = int(np.searchsorted(seed, seed[-1]))
            yield _first_holders(rows[0].slice(0, whole))
            held = rows[0].slice(whole)
    if held:
        yield _first_holders(held)


def _first_holders(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Matches of each place with the first holder of its seed and with those of its windows.
    Where several of them are one place, the longest counts."""
    column = rows.column("places")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    places = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(_PLACE) if len(column) else np.zeros(0, _PLACE)
    seed = np.repeat(rows.column("seed").to_numpy(), np.diff(ends) // _PLACE.itemsize)
    if len(seed):
        start = np.insert(seed[1:] != seed[:-1], 0, True)
        bounds = np.flatnonzero(start)
        ids = places["id"].astype(np.int64)
        shared = np.minimum.reduceat(ids, bounds) != np.maximum.reduceat(ids, bounds)
        kept = shared[np.cumsum(start) - 1]
        seed, places = seed[kept], places[kept]
    order = np.lexsort((places["at"], places["id"], seed))
    seed, places = seed[order], places[order]
    ids, at, parts = places["id"].astype(np.int64), places["at"], []
    longer = np.full(len(seed), -1)
    for words, window in [*((w, places["windows"][:, c]) for c, w in enumerate(WINDOWS))][::-1] + [(SEED_WORDS, np.ones(len(seed), np.uint32))]:
        order = np.lexsort((window, seed))
        new = np.insert((np.diff(seed[order]) != 0) | (np.diff(window[order]) != 0), 0, True)[:len(seed)]
        first = np.empty(len(seed), np.int64)
        first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(seed)), 0))]
        earlier = (window != 0) & (ids[first] != ids)
        hit = np.flatnonzero(earlier & (first != longer))
        longer = np.where(earlier, first, longer)
        parts.append((ids[hit], at[hit], ids[first[hit]], at[first[hit]], np.full(len(hit), words, np.int32)))
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=_MATCH)


class _Fenwick:
    """Greatest value so far among the positions before a given one."""

    def __init__(self, size: int) -> None:
        self.best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, owner))
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while place > 0:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chain(runs: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Chain runs of matches ``(start, source start, words)`` that follow each other in
    both texts, at the least cost of gaps. Returns (start, end, source start, source
    end) of every chain, end exclusive; each run is in one chain at most."""
    order = sorted(range(len(runs)), key=lambda r: runs[r])
    ends = sorted(range(len(runs)), key=lambda r: runs[r][0] + runs[r][2])
    places = sorted({s + n for _, s, n in runs})
    tree, score, parent, done = _Fenwick(len(places)), [0.0] * len(runs), [-1] * len(runs), 0
    for r in order:
        start, source, words = runs[r]
        while done < len(ends) and runs[ends[done]][0] + runs[ends[done]][2] <= start:
            e = ends[done]
            at, other = runs[e][0] + runs[e][2], runs[e][1] + runs[e][2]
            tree.put(bisect_left(places, other), score[e] + GAP_COST * (at + other), e)
            done += 1
        value, before = tree.before(bisect_left(places, source + 1))
        gain = value - GAP_COST * (start + source)
        score[r] = words + max(0.0, gain)
        if gain > 0 and max(start - sum(runs[before][::2]), source - sum(runs[before][1:])) <= MAX_GAP:
            parent[r] = before
        else:
            score[r] = words
    used, chains = set(), []
    for r in sorted(range(len(runs)), key=lambda r: -score[r]):
        last = first = r
        if r in used:
            continue
        used.add(r)
        while parent[first] >= 0 and parent[first] not in used:
            first = parent[first]
            used.add(first)
        chains.append((runs[first][0], runs[last][0] + runs[last][2], runs[first][1], runs[last][1] + runs[last][2]))
    return chains


def _chain_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = pa.Table.from_batches(([held] if held else []) + [batch]).combine_chunks().to_batches()[0]
        ids = rows.column("id").to_numpy()
        whole = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
        yield _chains(rows.slice(0, whole))
        held = rows.slice(whole)
    if held:
        yield _chains(held)


def _chains(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [rows.column(c).to_numpy().astype(np.int64) for c in _MATCH]
    order = np.lexsort((columns[1], columns[1] - columns[3], columns[2], columns[0]))
    ids, at, source, source_at, words = (c[order] for c in columns)
    found: list[tuple[int, ...]] = []
    if len(ids):
        pair = np.insert((ids[1:] != ids[:-1]) | (source[1:] != source[:-1]), 0, True)
        # Matches at one distance from their sources and close together are one run.
        line = pair | np.insert(np.diff(at - source_at) != 0, 0, True)
        apart = np.cumsum(line) << 32
        reach = np.maximum.accumulate(at + words + apart) - apart
        cut = line | np.insert(at[1:] - reach[:-1] > MAX_GAP - SEED_WORDS, 0, True)
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(ids)) - 1
        runs = np.stack([at[first], source_at[first], reach[last] - at[first]], 1)
        bounds = np.append(np.flatnonzero(pair[first]), len(first))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = runs[begin:end]
            if (own[:, 0] + own[:, 2]).max() - own[:, 0].min() >= CHAIN_WORDS:
                spans = chain([tuple(r) for r in own.tolist()])
                found += [(int(ids[first[begin]]), int(source[first[begin]]), *s) for s in spans if s[1] - s[0] >= CHAIN_WORDS]
    columns = list(zip(*found, strict=True)) or [[]] * 6
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "source", "start", "end", "source_start", "source_end"])


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_places = full
    for word in b:
        hit = open_places & places.get(word, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & full
    return len(a) - open_places.bit_count()


def _cut(a: list[str], b: list[str]) -> tuple[int, int]:
    """Where to part two texts: after the last equal seed of their first ``PART_WORDS``
    words, of several the one that lies most alike in both."""
    last = min(PART_WORDS, len(a)), min(PART_WORDS, len(b))
    places: dict[tuple[str, ...], list[int]] = {}
    for j in range(last[1] // 2, last[1] - SEED_WORDS + 1):
        places.setdefault(tuple(b[j:j + SEED_WORDS]), []).append(j)
    for i in range(last[0] - SEED_WORDS, last[0] // 2, -1):
        if found := places.get(tuple(a[i:i + SEED_WORDS])):
            return i + SEED_WORDS, min(found, key=lambda j: abs(i - j)) + SEED_WORDS
    return last


def aligned_words(a: list[str], b: list[str]) -> int:
    """How many words of two texts align, in their order. Long texts are parted at equal
    seeds, so the time grows with their length and not with its square."""
    count = i = j = 0
    while i < len(a) and j < len(b):
        while a[i:i + PART_WORDS] == b[j:j + PART_WORDS] and i < len(a):
            count, i, j = count + len(a[i:i + PART_WORDS]), i + PART_WORDS, j + PART_WORDS
        some, other = a[i:i + PART_WORDS], b[j:j + PART_WORDS]
        if len(a) - i > PART_WORDS or len(b) - j > PART_WORDS:
            end, other_end = _cut(some, other)
            some, other = some[:end], other[:other_end]
        count, i, j = count + common_words(some, other), i + len(some), j + len(other)
    return count


def _reach(a: list[str], b: list[str]) -> tuple[int, int]:
    """How far the beginnings of two texts belong together. After a changed, added or missing
    word they go on where two words in a row are equal again."""
    i = j = 0
    value = best = 0.0
    reached = 0, 0
    while i < len(a) and j < len(b) and value > best - MOST_BEHIND:
        if a[i] == b[j]:
            i, j, value = i + 1, j + 1, value + 1
            if value > best:
                best, reached = value, (i, j)
            continue
        steps = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2))
        more, other = next((s for s in steps if a[i + s[0]:i + s[0] + 2] == b[j + s[1]:j + s[1] + 2]), (1, 1))
        i, j, value = i + more, j + other, value - EDIT_COST * max(more, other)
    return reached


def align(words: list[str], start: int, end: int, source: list[str], source_start: int, source_end: int) -> tuple[int, int, int, int, float]:
    """Lengthen a chain's spans both ways while the words beside them belong together, and
    measure which share of both spans' words align."""
    while start and source_start and words[start - 1] == source[source_start - 1]:
        start, source_start = start - 1, source_start - 1
    while end < len(words) and source_end < len(source) and words[end] == source[source_end]:
        end, source_end = end + 1, source_end + 1
    before, source_before = _reach(words[max(0, start - PART_WORDS):start][::-1], source[max(0, source_start - PART_WORDS):source_start][::-1])
    after, source_after = _reach(words[end:end + PART_WORDS], source[source_end:source_end + PART_WORDS])
    start, source_start, end, source_end = start - before, source_start - source_before, end + after, source_end + source_after
    a, b = words[start:end], source[source_start:source_end]
    return start, end, source_start, source_end, 2 * aligned_words(a, b) / (len(a) + len(b))


_ALIGNED = "id long, start int, end int, source long, source_start int, source_end int, similarity double"


def _align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "end", "source", "source_start", "source_end", "similarity"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
    for part in text_slices(batches, "stretch"):
        found, words, known = [], [], None
        for row in part.to_pylist():
            place = row["source"], row["first"], row["last"]
            if known != place:
                words, known = row["stretch"].split(), place
            skipped, first = row["skipped"], row["first"]
            start, end, source_start, source_end, similarity = align(
                row["words"].split(), row["start"] - skipped, row["end"] - skipped,
                words, row["source_start"] - first, row["source_end"] - first)
            if similarity >= MIN_SIMILARITY and end - start >= MIN_WORDS:
                found.append((row["id"], start + skipped, end + skipped, row["source"], source_start + first, source_end + first, similarity))
        columns = list(zip(*found, strict=True)) or [[]] * 7
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


_CHAIN = ["id", "source", "start", "end", "source_start", "source_end"]
_STRETCH = ["source", "first", "last"]
_PIECE = [*_CHAIN, "first", "last", "skipped"]


def _take_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a text's own passages, and of the stretches that later ones name."""
    schema = pa.schema([(n, pa.int64()) for n in _PIECE] + [("words", pa.string())])
    for part in text_slices(batches, "text"):
        for row in part.to_pylist():
            words, pieces = (row["text"] or "").lower().split(), []
            for chain_found in row["chains"]:
                skipped = max(0, chain_found["start"] - MAX_GAP)
                pieces.append(chain_found | {"skipped": skipped, "words": " ".join(words[skipped:chain_found["end"] + MAX_GAP])})
            for stretch in row["stretches"]:
                pieces.append(stretch | {"words": " ".join(words[stretch["first"]:stretch["last"]])})
            yield pa.RecordBatch.from_pylist(pieces, schema)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that a document shares with an earlier
    one (smaller id), edited in up to a fifth of their words.

    Returns ``id, start, end`` (words, end exclusive), ``source, source_start,
    source_end`` and ``similarity``. Words are compared without case. Null and short
    texts share nothing; rows without an id are left out. A passage that a document holds
    several times is returned at each place.

    Equal stretches of ``MIN_WORDS + SEED_WINDOW - 1`` words are always found. An edited
    passage can be missed if other earlier documents hold all of its unedited parts.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    matches = (named.where("id is not null").mapInArrow(_find_seeds, "seed long, places binary")
               .repartition(tasks, "seed").sortWithinPartitions("seed")
               .mapInArrow(_match_seeds, "id long, at int, source long, source_at int, words int"))
    # Many documents may name one source. They share its stretches, which start and end
    # at round numbers, so a source sends each stretch once and never its whole text.
    step = F.lit(STRETCH_WORDS)
    chains = cut_lineage(matches.repartition(tasks, "id").sortWithinPartitions("id")
                         .mapInArrow(_chain_matches, ", ".join(f"{n} long" for n in _CHAIN))
                         .withColumn("first", F.greatest(F.lit(0), F.floor((F.col("source_start") - MAX_GAP) / step) * step))
                         .withColumn("last", F.ceil((F.col("source_end") + MAX_GAP) / step) * step))
    own = chains.select("id", F.struct(*_CHAIN, "first", "last").alias("chain"))
    named_by_others = chains.select(*_STRETCH).distinct().select(F.col("source").alias("id"), F.struct(*_STRETCH).alias("stretch"))
    wanted = (own.unionByName(named_by_others, allowMissingColumns=True).groupBy("id")
              .agg(F.collect_list("chain").alias("chains"), F.collect_list("stretch").alias("stretches")))
    pieces = cut_lineage(named.join(wanted, "id").select("text", "chains", "stretches")
                         .mapInArrow(_take_pieces, ", ".join(f"{n} long" for n in _PIECE) + ", words string"))
    stretches = pieces.where("id is null").select(*_STRETCH, F.col("words").alias("stretch"))
    return pieces.where("id is not null").join(stretches, _STRETCH).mapInArrow(_align_all, _ALIGNED)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy passages that documents share, each with the earlier document that has it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shared_passages(docs).withColumnsRenamed({"id": "doc_id", "source": "source_doc_id"})
