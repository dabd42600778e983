"""Toxicity scoring with non-negative positive-unlabelled learning.

Moderators confirm toxic documents; nobody confirms that all others are clean. The
classifier therefore learns from confirmed toxic texts and from unlabelled ones. The
unlabelled texts hold toxic ones too, in a share that the class prior states, and the
risk that they add is corrected by it and kept from falling below zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices, texts

#: Most confirmed toxic and most unlabelled texts that one classifier is fitted on.
MAX_POSITIVE, MAX_UNLABELLED = 8_000, 24_000
#: A word is a feature if at least this many confirmed texts hold it, and by so many
#: standard deviations more of them than unlabelled texts lead to expect.
MIN_TEXTS, MIN_SURPRISE = 3, 5.0
THRESHOLD = 0.7

_WORD = re.compile(r"\w+")


#: Insults are inflected, so the openings of a word speak for it too.
OPENINGS = (4, 5, 6, 7)


def words_of(text: str) -> set[str]:
    """The different words of a text in lower case, and their openings."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] for w in words} for n in OPENINGS))


@dataclass
class ToxicityModel:
    """A logistic classifier over the presence of words and of their openings."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self._starts = {w[:OPENINGS[0]] for w in self.weights}

    def score(self, text: str) -> float:
        known, starts = self.weights, self._starts
        telling = [w for w in set(_WORD.findall(text.lower())) if w[:OPENINGS[0]] in starts]
        features = {w for word in telling for w in (word, *[word[:n] for n in OPENINGS]) if w in known}
        total = self.bias + sum(known[w] for w in sorted(features))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_positive_unlabelled(rows: np.ndarray, features: np.ndarray, n_features: int, positive: np.ndarray,
                            prior: float, steps: int = 1000, rate: float = 0.1,
                            penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Fit a linear classifier by the non-negative risk estimator.

    ``rows`` and ``features`` list which text holds which feature; ``positive`` marks
    the confirmed texts, all others being unlabelled. The risk is
    ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))`` under the
    logistic loss; while the second term is below zero, steps go against it, which
    keeps the classifier from learning the unlabelled texts by heart. Steps by Adam.
    """
    n = len(positive)
    weight = np.where(positive, prior / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[features], n) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_minus = np.logaddexp(0, margin) * weight
        negative = loss_minus[~positive].sum() - loss_minus[positive].sum()
        slope_minus = np.where(positive, -weight, weight) * p
        slope = np.where(positive, weight * (p - 1), 0) + slope_minus if negative >= 0 else -slope_minus
        gradient = np.append(np.bincount(features, slope[rows], n_features), slope.sum())
        gradient[:-1] += penalty * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def choose_features(words: np.ndarray, in_toxic: np.ndarray, in_others: np.ndarray,
                    n_toxic: int, n_others: int) -> np.ndarray:
    """Which words speak for toxicity: those in far more confirmed texts than their
    share among unlabelled texts explains, in standard deviations of that count."""
    expected = n_toxic * (in_others + 1) / (n_others + 1)
    return words[(in_toxic - expected) / np.sqrt(expected) >= MIN_SURPRISE]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_positive: int = MAX_POSITIVE,
          max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit a classifier on documents of which ``labels`` confirms some as toxic.

    The class prior is the share of toxic rows among all labels. If more texts are at
    hand than ``max_positive`` and ``max_unlabelled``, those whose id hashes lowest are
    taken, whatever their order. Equal texts count once. Rows without an id are not
    learned from. The unlabelled texts are drawn from all rows, confirmed ones too, so
    that the prior holds among them. Without any confirmed toxic text, everything
    scores 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label is not null")
    counts = known.agg(F.count("*").alias("n"), F.sum((F.col("label") == 1).cast("long")).alias("toxic")).first()
    if not counts.toxic:
        return ToxicityModel({}, -30.0)
    toxic = known.where("label = 1").select("id").distinct().withColumn("positive", F.lit(True))
    ids = (docs.select(F.col(id_col).alias("id")).where("id is not null").join(toxic, "id", "left")
           .select("id", F.coalesce("positive", F.lit(False)).alias("positive")))
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = (ids.where("positive").orderBy(order, "id").limit(max_positive)
              .union(ids.select("id", F.lit(False).alias("positive")).orderBy(order, "id").limit(max_unlabelled)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = [list(words_of(t)) for t in texts(part.column("text"))]
            yield pa.record_batch([part.column("positive"), pa.array(words, pa.list_(pa.string()))],
                                  names=["positive", "words"])

    # The chosen ids are bounded by the two limits, so every task can hold them.
    sample = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen.distinct()), "id").select("positive", "text").distinct()
        .mapInArrow(run, "positive boolean, words array<string>").withColumn("row", F.monotonically_increasing_id()))
    sizes = {r.positive: r.n for r in sample.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True):
        return ToxicityModel({}, -30.0)
    holds = sample.select("row", "positive", F.explode("words").alias("word"))
    found = (holds.groupBy("word").agg(F.count_if("positive").alias("toxic"), F.count_if(~F.col("positive")).alias("others"))
             .where(F.col("toxic") >= MIN_TEXTS).toArrow())
    words = choose_features(np.array(found["word"].to_pylist(), object), found["toxic"].to_numpy(),
                            found["others"].to_numpy(), sizes[True], sizes.get(False, 0))
    place = {w: i for i, w in enumerate(words)}
    rows = sample.select("positive", F.array_intersect("words", F.lit(list(place)) if place else F.array().cast("array<string>"))
                         .alias("words")).toArrow()
    lists = rows["words"].to_pylist()
    weights, bias = fit_positive_unlabelled(
        np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
        np.array([place[w] for x in lists for w in x], np.int64), len(place),
        rows["positive"].to_numpy(), counts.toxic / counts.n)
    return ToxicityModel(dict(zip(words.tolist(), weights.tolist(), strict=True)), bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the toxicity ``score`` from 0 to 1 of every whole text; null and
    empty texts get the score of a text without any telling word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            scores = [model.score(t) for t in texts(part.column(text_col))]
            yield pa.record_batch([part.column(id_col), pa.array(scores, pa.float64())], names=[id_col, "score"])

    columns = docs.select(id_col, text_col)
    return columns.mapInArrow(run, columns.select(id_col, F.lit(0.0).alias("score")).schema)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            yield part.filter(pa.array([model.score(t) < threshold for t in texts(part.column(text_col))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
