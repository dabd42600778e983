"""Nearest neighbours by inner product, with vantage-point trees.

The largest inner product is the shortest distance once every vector has one more
coordinate, which gives all of them the same length. A tree splits the space again and
again by the distance to a vantage point. A small tree over a sample says in which region
a vector lies, and each region is kept in shards that have a tree of their own.

A query first searches its own region. By the triangle inequality it can then leave out
every region, and every leaf of a shard's tree, that is farther away than the neighbours
it has. The relaxation multiplies these lower bounds: at one the search is exact, above
one it leaves out more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage

NEIGHBOURS = 20
RELAXATION = 1.5
#: Vectors of a shard, queries that search it together, and vectors of a tree's leaf.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 8192, 256
#: The regions' tree is planted on at most so many vectors and has at most so many levels.
SAMPLE_ROWS, MOST_LEVELS = 16_384, 10

#: Rounding must not leave out a neighbour.
_SLACK = 1e-7
_FOUND = pa.schema([("query", pa.int64()), ("shard", pa.int64()), ("id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


class Tree(NamedTuple):
    """Vantage points and radii, level by level. The inner half of a node's vectors is its
    left child."""

    points: np.ndarray
    radii: np.ndarray

    def _levels(self) -> int:
        return (len(self.radii) + 1).bit_length() - 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self._levels()):
            away = np.sqrt(np.maximum(0, 2 - 2 * (vectors * self.points[node]).sum(1)))
            node = 2 * node + 1 + (away > self.radii[node])
        return node - len(self.radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and leaf a distance that none of the leaf's vectors is below."""
        beyond = np.sqrt(np.maximum(0, 2 - 2 * queries @ self.points.T)) - self.radii
        least = np.zeros((len(queries), 1))
        for level in range(self._levels()):
            own = beyond[:, (1 << level) - 1:(2 << level) - 1]
            least = np.stack((np.maximum(least, own), np.maximum(least, -own)), axis=2).reshape(len(queries), -1)
        return least


def plant(vectors: np.ndarray, levels: int) -> Tree:
    """A tree over vectors of unit length whose leaves hold about equally many."""
    points, radii = np.zeros(((1 << levels) - 1, vectors.shape[1])), np.zeros((1 << levels) - 1)
    members = [np.arange(len(vectors))]
    for node in range(len(radii)):
        own = members[node]
        halves = own, own
        if len(own):
            points[node] = vectors[own[0]]
            away = np.sqrt(np.maximum(0, 2 - 2 * (vectors[own] * points[node]).sum(1)))
            radii[node] = np.median(away)
            halves = own[away <= radii[node]], own[away > radii[node]]
        members += halves
    return Tree(points, radii)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that brings them to unit length."""
    scaled = vectors / longest
    return np.column_stack((scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))))


def _directions(queries: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack((queries / lengths, np.zeros(len(queries))))


def _distance(score: np.ndarray, queries: np.ndarray, longest: float) -> np.ndarray:
    """How far a vector of such an inner product is from its query."""
    return np.sqrt(np.maximum(0, 2 - 2 * score / (np.linalg.norm(queries, axis=1) * longest)))


def _best(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each row's highest scores; of equal ones those with the smallest ids."""
    if scores.shape[1] <= count:
        return scores, ids, places
    least = np.partition(scores, -count, axis=1)[:, -count]
    keep = scores >= least[:, None]
    for row in np.flatnonzero(keep.sum(1) > count):
        keep[row] = False
        keep[row, np.lexsort((ids[row], -scores[row]))[:count]] = True
    return tuple(x[keep].reshape(-1, count) for x in (scores, ids, places))


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, count: int,
                 longest: float, relaxation: float = RELAXATION) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, places in ``vectors`` and scores of each query's nearest vectors with
    a score of at least ``least``. No vector is longer than ``longest``."""
    raised = _raised(vectors, longest)
    tree = plant(raised, max(0, int(np.ceil(np.log2(max(len(vectors), 1) / LEAF_ROWS)))))
    leaf = tree.leaf_of(raised)
    bounds = relaxation * tree.bounds(_directions(queries)) - _SLACK
    home = bounds.argmin(1)
    found = [np.full((len(queries), count), -np.inf), np.full((len(queries), count), np.iinfo(np.int64).max), np.full((len(queries), count), -1)]
    for own in (True, False):
        for number in range(bounds.shape[1]):
            members = np.flatnonzero(leaf == number)
            farthest = _distance(np.maximum(found[0].min(1), least), queries, longest)
            some = np.flatnonzero(((home == number) == own) & (bounds[:, number] <= farthest))
            if len(some) and len(members):
                shape = len(some), len(members)
                new = queries[some] @ vectors[members].T, np.broadcast_to(ids[members], shape), np.broadcast_to(members, shape)
                for old, better in zip(found, _best(*[np.hstack((f[some], n)) for f, n in zip(found, new, strict=True)], count), strict=True):
                    old[some] = better
    query, column = np.nonzero(found[2] >= 0)
    place = found[2][query, column]
    # One way of adding up, wherever a vector lies, so that equal vectors tie.
    score = (queries[query] * vectors[place]).sum(1)
    near = score >= least[query] - _SLACK * np.abs(least[query])
    return query[near], place[near], score[near]


def _search(shards: DataFrame, visits: DataFrame, count: int, longest: float, relaxation: float) -> DataFrame:
    """``query, shard, id, ids, score`` of the best vectors for visits ``query, asked, least,
    at``. Shards that many queries visit are searched by several tasks."""
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        query, place, score = search_shard(_matrix(held["vector"]), held["id"].to_numpy(), _matrix(asked["asked"]), asked["least"].to_numpy(), count, longest, relaxation)
        return pa.table({"query": asked["query"].take(query), "shard": held["shard"].take(place), "id": held["id"].take(place),
                         "ids": held["ids"].take(place), "score": score}).cast(_FOUND)

    visits = cut_lineage(visits)
    blocks = visits.groupBy("at").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
    held = (shards.join(blocks.withColumnRenamed("at", "shard"), "shard")
            .select("shard", "id", "ids", "vector", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    asked = visits.join(blocks, "at").withColumn("turn", F.pmod(F.xxhash64("query"), "blocks"))
    return held.groupBy("shard", "block").cogroup(asked.groupBy("at", "turn")).applyInArrow(run, "query long, shard long, id long, ids array<long>, score double")


def nearest_neighbours(vectors: DataFrame, queries: Column | str, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = NEIGHBOURS, relaxation: float = RELAXATION) -> DataFrame:
    """For each row that fulfils ``queries`` the ``count`` other rows with the largest inner
    products, nearest first.

    Returns ``query_id, rank, id_col, score``. Equal scores go to the smaller id. Vectors that
    are null, zero or hold null or non-finite components take no part; shorter vectors end in
    zeros. Ids must be whole numbers, and rows without one are left out. Rows that share an id
    count as one, with the best score of any. Equal vectors are searched for once, however
    many rows hold them.
    """
    spark = vectors.sparkSession
    size = max(0, vectors.agg(F.max(F.size(vector_col))).first()[0] or 0)
    chosen = (F.expr(queries) if isinstance(queries, str) else queries).alias("q")
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = cut_lineage(vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), chosen)
                       .where(usable & F.col("id").isNotNull())
                       .select("id", "q", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v"))).alias("vector")))
    wanted = count + 1
    # No more copies of a vector than these can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    points = cut_lineage(rows.select("id", "vector").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= wanted)
                         .groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_set("id")).alias("ids")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    known, longest = points.agg(F.count("*"), F.max(length)).first()
    longest = (longest or 1.0) * (1 + 1e-12)

    levels = min(MOST_LEVELS, max(0, int(np.ceil(np.log2(max(known, 1) / SHARD_ROWS)))))
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS if levels else 1).select("vector").toArrow()
    tree = plant(_raised(_matrix(sample["vector"]) if sample.num_rows else np.zeros((0, size)), longest), levels)

    def region(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_raised(_matrix(column), longest)) if len(column) else [], pa.int64())

    def own_region(column: pa.Array) -> pa.Array:
        return pa.array(tree.bounds(_directions(_matrix(column))).argmin(1) if len(column) else [], pa.int64())

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                asked = _matrix(batch.column("asked"))
                bounds, least = tree.bounds(_directions(asked)), batch.column("least").to_numpy()
                near = relaxation * bounds - _SLACK <= _distance(least, asked, longest)[:, None]
                near[np.arange(len(asked)), bounds.argmin(1)] = False
                row, leaf = np.nonzero(near)
                for first in range(0, len(row), 10_000):
                    some = slice(first, first + 10_000)
                    yield pa.record_batch([*batch.take(pa.array(row[some])).columns, pa.array(leaf[some])], names=["query", "asked", "least", "region"])

    placed = cut_lineage(points.withColumn("region", F.arrow_udf(region, "long")("vector")))
    parts = placed.groupBy("region").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts"))
    first_shard = F.col("region") * (1 << 32)
    shards = placed.join(parts, "region").withColumn("shard", first_shard + F.pmod(F.xxhash64("id"), "parts"))
    to_shards = F.explode(F.sequence(first_shard, first_shard + F.col("parts") - 1)).alias("at")

    asked = rows.where("q").groupBy("vector").agg(F.min("id").alias("query")).select("query", F.col("vector").alias("asked"))
    asked = cut_lineage(asked)
    never = F.lit(float("-inf")).alias("least")
    visits = asked.select("query", "asked", never, F.arrow_udf(own_region, "long")("asked").alias("region")).join(parts, "region")
    found = _search(shards, visits.select("query", "asked", "least", to_shards), wanted, longest, relaxation)
    if levels:
        found = cut_lineage(found)
        full = found.groupBy("query", "shard").agg(F.count("*").alias("n"), F.min("score").alias("score"))
        least = full.groupBy("query").agg(F.max(F.when(F.col("n") == wanted, F.col("score"))).alias("least"))
        known_least = asked.join(least, "query", "left").select("query", "asked", F.coalesce("least", never).alias("least"))
        visits = known_least.mapInArrow(others, "query long, asked array<double>, least double, region long").join(parts, "region")
        found = found.union(_search(shards, visits.select("query", "asked", "least", to_shards), wanted, longest, relaxation))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    nearest = (found.select("query", "id", "ids", "score").withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted)
               .select("query", "score", F.explode("ids").alias("id"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted))
    askers = rows.where("q").select(F.col("id").alias("query_id"), F.col("vector").alias("asked")).distinct().join(asked, "asked").select("query_id", "query")
    pairs = askers.join(nearest, "query").where(F.col("id") != F.col("query_id")).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the embeddings table."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
