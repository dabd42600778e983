"""Near-duplicate embeddings by nearest-neighbour descent.

Every vector keeps a short list of the nearest others found so far. Neighbours of
neighbours are compared round after round, which improves the lists quickly. A list
that holds nothing but links is saturated and may grow. Lists start from vectors that
lie next to each other in a few random orders of the space.

Linked vectors form groups. In a tight group all members link to each other, which
their angles to the group's centre prove without comparing pairs; only members for
which they don't are compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage
from pitwall.llm.components import connected_components

MIN_COSINE = 0.9
NEIGHBOURS = 8
#: Random orders that the first lists are taken from. Further orders add links alone.
ORDERS = 6
LEAST_ROUNDS, MOST_ROUNDS = 2, 12
#: Rounds go on until audited vectors have found this share of their links on average.
AUDIT_RECALL = 0.99
#: The audited sample grows from the first size to the last until it holds so many linked
#: vectors outside large groups, which are those of more links than SMALL_GROUP.
AUDIT_SIZES, AUDIT_LINKED, SMALL_GROUP = (1024, 4096, 16384), 200, 100

_BLOCK = 128
_EDGES = "id long, other long, cosine double"


def _units(column: pa.Array) -> np.ndarray:
    """The vectors of a binary column as rows of unit length, in double precision."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and the unit vector as the bytes of its doubles. Vectors that are null, zero
    or hold null or non-finite components have no row. Shorter ones end in zeros."""
    size = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, max(size, 1)))
            for row, values in zip(rows, batch.column("vector"), strict=True):
                if values.is_valid and values.values.null_count == 0:
                    row[:len(values.values)] = values.values.to_numpy(zero_copy_only=False)
                else:
                    row[0] = np.nan
            usable = np.isfinite(rows).all(1) & (rows != 0).any(1)
            rows = rows[usable]
            rows /= np.abs(rows).max(1, keepdims=True, initial=0)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.record_batch([batch.column("id").filter(pa.array(usable)), pa.array([r.tobytes() for r in rows], pa.binary())],
                                  names=["id", "unit"])

    named = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    return cut_lineage(named.mapInArrow(run, "id long, unit binary"))


def _nearest(ids: np.ndarray, units: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For each vector of a block its nearest others there, if nearer than ``least``."""
    cosine = units @ units.T
    cosine[ids[:, None] == ids] = -2
    count = min(count, len(ids) - 1)
    if count < 1:
        return ids[:0], ids[:0], least[:0]
    best = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    value = np.take_along_axis(cosine, best, 1)
    row, column = np.nonzero(value > np.maximum(least, -1.5)[:, None])
    return ids[row], ids[best[row, column]], np.minimum(value[row, column], 1.0)


def _edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.record_batch([pa.array(c) for c in columns], names=["id", "other", "cosine"])


def _order_plan(rows: int, min_cosine: float) -> tuple[int, int]:
    """How many signs make up an order, so that a cell holds half a block on average, and
    how many orders bring a pair at ``min_cosine`` into one cell with 99% certainty."""
    signs = min(30, max(8, int(np.ceil(np.log2(max(rows, 1) / (_BLOCK // 2))))))
    together = (1 - np.arccos(np.clip(min_cosine, -1, 1)) / np.pi) ** signs
    return signs, max(ORDERS, int(np.ceil(np.log(0.01) / np.log1p(-np.clip(together, 0.01, 0.99)))))


def _first_lists(units: DataFrame, seed: int, tasks: int, signs: int, above: float = -1.5) -> DataFrame:
    """Candidates nearer than ``above`` from one random order: by the signs of random
    projections, then along another one. The order is dealt out in ranges, so no cell of
    the space is too full."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _units(batch.column("unit"))
                seen = rows @ np.random.default_rng(seed).normal(size=(rows.shape[1], signs + 1))
                cell = (seen[:, 1:] > 0) @ (1 << np.arange(signs))
                yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(seen[:, 0])],
                                      names=["id", "unit", "cell", "along"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches(([held] if held else []) + [batch]).combine_chunks().to_batches()[0]
            ids, vectors, parts = rows.column("id").to_numpy(), _units(rows.column("unit")), []
            # Blocks overlap by half, so that neighbours in the order always meet.
            for start in range(0, max(len(ids) - _BLOCK // 2, 1), _BLOCK // 2):
                some = slice(start, start + _BLOCK)
                parts.append(_nearest(ids[some], vectors[some], np.full(len(ids[some]), above), NEIGHBOURS))
            yield _edge_batch(parts)
            held = rows.slice(max(0, len(ids) - _BLOCK // 2))

    placed = units.mapInArrow(place, "id long, unit binary, cell int, along double")
    return (placed.repartitionByRange(tasks, "cell", "along").sortWithinPartitions("cell", "along")
            .mapInArrow(compare, _EDGES))


def _shortened(edges: DataFrame, growth: int, min_cosine: float) -> DataFrame:
    """Each vector's nearest others; lists full of links may be ``growth`` times as long."""
    nearest = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    ranked = (edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
              .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS * growth))
    return cut_lineage(ranked.where((F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= min_cosine)).drop("place"))


def _descend(units: DataFrame, lists: DataFrame, tasks: int, growth: int, min_cosine: float) -> DataFrame:
    """One round: whatever two vectors share a neighbour are compared."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches(([held] if held else []) + [batch]).combine_chunks().to_batches()[0]
            centre = rows.column("centre").to_numpy()
            cuts = np.flatnonzero(np.diff(centre)) + 1
            whole = int(cuts[-1]) if len(cuts) else 0
            yield joined(rows.slice(0, whole))
            held = rows.slice(whole)
        if held:
            yield joined(held)

    def joined(rows: pa.RecordBatch) -> pa.RecordBatch:
        if not rows.num_rows:
            return _edge_batch([])
        centre, ids = rows.column("centre").to_numpy(), rows.column("id").to_numpy()
        vectors, least, parts = _units(rows.column("unit")), rows.column("least").to_numpy(), []
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(centre)) + 1, [len(centre)]))
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            # Many lists may name one vector; its visitors are compared by blocks.
            for first in range(start, end, 2 * _BLOCK):
                some = slice(first, min(end, first + 2 * _BLOCK))
                parts.append(_nearest(ids[some], vectors[some], least[some], NEIGHBOURS * growth))
        return _edge_batch(parts)

    ends = lists.select(F.col("other").alias("centre"), "id").union(lists.select(F.col("id").alias("centre"), F.col("other").alias("id")))
    # A list that may still grow takes any link; others only what is nearer than their last.
    least = lists.groupBy("id").agg(F.min("cosine").alias("least"))
    known = units.join(least, "id", "left").select("id", "unit", F.least(F.coalesce("least", F.lit(-1.5)), F.lit(min_cosine - 1e-12)).alias("least"))
    visits = ends.distinct().join(known, "id").select("centre", "id", "unit", "least")
    found = visits.repartition(tasks, "centre").sortWithinPartitions("centre", "id").mapInArrow(compare, _EDGES)
    return _shortened(lists.union(found), growth, min_cosine)


def _audited_links(units: DataFrame, min_cosine: float) -> tuple[DataFrame, bool]:
    """All links ``id, other`` of a sample of linked vectors, by comparison with every row,
    and whether the sample is large enough to judge by. Few are from large groups."""
    for size in AUDIT_SIZES:
        sample = units.orderBy(F.xxhash64("id"), "id").limit(size).toArrow().combine_chunks()
        ids = sample["id"].to_numpy()
        queries = _units(sample["unit"].combine_chunks()) if len(ids) else np.zeros((0, 1))

        def count(batches: Iterator[pa.RecordBatch], queries: np.ndarray = queries) -> Iterator[pa.RecordBatch]:
            links = np.zeros(len(queries), np.int64)
            for batch in batches:
                rows = _units(batch.column("unit")) if batch.num_rows else queries[:0]
                for first in range(0, len(queries) if len(rows) else 0, 1024):
                    links[first:first + 1024] += (rows @ queries[first:first + 1024].T >= min_cosine).sum(0)
            found = np.flatnonzero(links)
            yield pa.record_batch([pa.array(found), pa.array(links[found])], names=["query", "links"])

        counted = units.mapInArrow(count, "query long, links long").groupBy("query").agg(F.sum("links").alias("links")).toArrow()
        links = np.zeros(len(ids), np.int64)
        links[counted["query"].to_numpy()] = counted["links"].to_numpy() - 1  # without itself
        small = np.flatnonzero((links > 0) & (links <= SMALL_GROUP))
        enough = len(small) >= AUDIT_LINKED or len(ids) < size
        if enough:
            break
    chosen = np.concatenate((small, np.flatnonzero(links > SMALL_GROUP)[:32]))
    ids, queries = ids[chosen], queries[chosen]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(ids):
                row, query = np.nonzero(_units(batch.column("unit")) @ queries.T >= min_cosine)
                yield pa.record_batch([pa.array(ids[query]), batch.column("id").take(pa.array(row))], names=["id", "other"])

    return cut_lineage(units.mapInArrow(run, "id long, other long").where("id <> other")), enough


def _recall(truth: DataFrame, groups: DataFrame) -> float:
    """Which share of its links an audited vector has in its group, on average: the lower
    of the averages inside and outside large groups."""
    near, far = (groups.select(F.col("node").alias(n), F.col("component").alias(f"of_{n}")) for n in ("id", "other"))
    share = F.avg(F.coalesce(F.col("of_id") == F.col("of_other"), F.lit(False)).cast("int"))
    found = truth.join(near, "id", "left").join(far, "other", "left").groupBy("id").agg(F.count("*").alias("links"), share.alias("share"))
    means = found.groupBy(F.col("links") > SMALL_GROUP).agg(F.avg("share").alias("share")).collect()
    return min((m.share for m in means), default=1.0)


def link_counts(units: DataFrame, groups: DataFrame, min_cosine: float) -> DataFrame:
    """``id, n_links``: with how many members of its group each vector is linked."""
    reach = float(np.arccos(min_cosine)) - 1e-9
    members = cut_lineage(groups.select(F.col("node").alias("id"), "component").join(units, "id"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, at = np.unique(batch.column("component").to_numpy(), return_inverse=True)
            if len(names):
                sums = np.zeros((len(names), _units(batch.column("unit").slice(0, 1)).shape[1]))
                np.add.at(sums, at, _units(batch.column("unit")))
                yield pa.record_batch([pa.array(names), pa.array([s.tobytes() for s in sums], pa.binary())], names=["component", "unit"])

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centre = _units(batch.column("centre"))
                cosine = (_units(batch.column("unit")) * centre).sum(1) / np.maximum(np.linalg.norm(centre, axis=1), 1e-300)
                yield pa.record_batch([*batch.columns[:3], pa.array(np.arccos(np.clip(cosine, -1, 1)))],
                                      names=["id", "component", "unit", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component = batch.column("component").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(component)) + 1, [len(component)]))
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                for first in range(start, end, _BLOCK):
                    some = batch.slice(first, min(end - first, _BLOCK))
                    yield pa.record_batch([pa.array([component[first]]), pa.array([some.column("id").to_pylist()], pa.list_(pa.int64())),
                                           pa.array([b"".join(some.column("unit").to_pylist())], pa.binary())],
                                          names=["component", "ids", "units"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unit = np.frombuffer(row["unit"], np.float64)
                hits = np.frombuffer(row["units"], np.float64).reshape(len(row["ids"]), -1) @ unit >= min_cosine
                linked = np.array(row["ids"])[hits]
                yield pa.record_batch([pa.array(linked[linked != row["id"]])], names=["id"])

    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = "component long, unit binary"
    partial = members.select("component", "unit").mapInArrow(add, sums)
    centres = (partial.repartition(tasks, "component").sortWithinPartitions("component").mapInArrow(add, sums)
               .groupBy("component").agg(F.collect_list("unit").alias("parts")))

    def total(parts: pa.Array) -> pa.Array:
        return pa.array([sum(np.frombuffer(p, np.float64) for p in row.as_py()).tobytes() for row in parts], pa.binary())

    centres = centres.select("component", F.arrow_udf(total, "binary")("parts").alias("centre"))
    placed = cut_lineage(members.join(centres, "component").select("id", "component", "unit", "centre")
                         .mapInArrow(angles, "id long, component long, unit binary, angle double"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("members"), F.max("angle").alias("widest"))
    judged = placed.join(sizes, "component").withColumn("sure", F.col("angle") + F.col("widest") <= reach)
    blocks = (judged.where("not sure").select("component", "id", "unit").repartition(tasks, "component", "id")
              .sortWithinPartitions("component").mapInArrow(pack, "component long, ids array<long>, units binary"))
    compared = (placed.select("component", "id", "unit").join(blocks, "component").select("id", "unit", "ids", "units")
                .mapInArrow(count, "id long").groupBy("id").agg(F.count("*").alias("n_links")))
    return judged.where("sure").select("id", (F.col("members") - 1).alias("n_links")).union(compared)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``id_col``, ``n_links``, ``component_id`` (the
    smallest id reachable through links, itself included) and ``kept``, true for the
    vector that gives the group its id. Vectors that can't be compared link with nothing.
    Raises RuntimeError if an audited sample still misses links after all rounds.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = unit_vectors(vectors, id_col, vector_col)
    signs, orders = _order_plan(units.count(), min_cosine)
    linked = min_cosine - 1e-12
    edges = _first_lists(units, 0, tasks, signs)
    for seed in range(1, orders):
        edges = edges.union(_first_lists(units, seed, tasks, signs, -1.5 if seed < ORDERS else linked))
    lists = _shortened(edges, 1, min_cosine)
    truth, enough = _audited_links(units, min_cosine)
    known = -1
    for turn in range(1, MOST_ROUNDS + 1):
        lists = _descend(units, lists, tasks, 1 << min(turn, 3), min_cosine)
        if turn < LEAST_ROUNDS:
            continue
        links = lists.where(F.col("cosine") >= min_cosine).select(F.col("id").alias("a"), F.col("other").alias("b"))
        groups = cut_lineage(connected_components(links))
        recall, before, known = _recall(truth, groups), known, groups.count()
        # Where links are too rare to judge by, rounds go on until they link no more vectors.
        if recall >= AUDIT_RECALL and (enough or known == before):
            break
        for seed in range(orders, orders + ORDERS):
            lists = lists.union(_first_lists(units, seed, tasks, signs, linked))
        orders += ORDERS
    else:
        raise RuntimeError(f"near-duplicate vectors: {recall:.1%} of audited links found after {MOST_ROUNDS} rounds, too few or still growing")
    counts = link_counts(units, groups, min_cosine).join(groups.withColumnRenamed("node", "id"), "id")
    own = vectors.select(F.col(id_col), F.col(id_col).cast("bigint").alias("id")).join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return own.select(F.col(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table, whatever the vectors' labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
