"""Vantage-point search against a comparison of all vectors made up for the test."""

import numpy as np
import pytest

from pitwall.llm import neighbours


def vectors(kind, rows=600):
    rng = np.random.default_rng(7)
    if kind == "clusters of any length":
        found = rng.normal(size=(12, 16))[rng.integers(0, 12, rows)] + 0.2 * rng.normal(size=(rows, 16))
        return found * rng.exponential(size=(rows, 1))
    if kind == "whole numbers":  # many equal scores
        return rng.integers(-1, 2, (rows, 6)).astype(float) + [2, 0, 0, 0, 0, 0]
    found = rng.normal(size=(rows, 8))
    found[::3] = found[0]  # a third are copies
    return found


@pytest.mark.parametrize("kind", ["clusters of any length", "whole numbers", "copies"])
def test_relaxation_one_is_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rows = vectors(kind)
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, query string")
    result = neighbours.nearest_neighbours(table, "vec_id % 7 = 0", count=5, relaxation=1.0).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, len(rows), 7):
        score = (rows[query] * rows).sum(1)
        order = [i for i in np.lexsort((np.arange(len(rows)), -score)).tolist() if i != query][:5]
        expected += [(query, rank, i, pytest.approx(score[i])) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in result] == expected


def test_relaxed_search_keeps_nine_in_ten_neighbours():
    rows = np.random.default_rng(3).normal(size=(6000, 64))
    longest = np.linalg.norm(rows, axis=1).max()
    query, place, _ = neighbours.search_shard(rows, np.arange(6000), rows[:200], np.full(200, -np.inf), 20, longest)
    truth = np.argsort(-(rows[:200] @ rows.T), axis=1)[:, :20]
    assert np.mean([np.isin(truth[q], place[query == q]).mean() for q in range(200)]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [2.0]), (8, [1.0, 1.0]), (8, [1.0, 1.0]),
            (20, [1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 2.0), (0, 2, 8, 1.0), (0, 3, 20, 1.0), (20, 1, 7, 2.0), (20, 2, 0, 1.0), (20, 3, 8, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), "true").count() == 0
    assert neighbours.nearest_neighbours(table.where("vec_id in (1, 3)"), "true").count() == 0
