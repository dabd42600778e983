"""Periodic runs against a search that tries every period at every word."""

import re

import numpy as np
import pytest

from pitwall.llm.loops import collapse_runs, find_runs, run_digests


def slow_runs(words):
    """Every maximal stretch by its smallest period, found by trying all."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def nested(rng):
    """A long period that itself holds a run of a short one."""
    unit = [0] * int(rng.integers(20, 150)) + rng.integers(0, 9, int(rng.integers(1, 60))).tolist()
    return rng.integers(0, 9, 30).tolist() + unit * 3 + unit[:int(rng.integers(len(unit)))]


def planted(rng):
    parts = []
    for _ in range(4):
        unit = rng.integers(0, int(rng.integers(2, 400)), int(rng.integers(1, 220))).tolist()
        parts += rng.integers(0, 400, int(rng.integers(0, 90))).tolist() + unit * 3 + unit[:int(rng.integers(len(unit) + 1))]
    return parts


@pytest.mark.parametrize("make", [planted, nested, lambda rng: rng.integers(0, 2, 900).tolist(), lambda rng: [1] * int(rng.integers(0, 400))])
def test_runs_equal_a_search_of_all_periods(make):
    for seed in range(12):
        words = make(np.random.default_rng(seed))
        assert find_runs(np.array(words, np.int64)).tolist() == [list(r) for r in slow_runs(words)]


def test_a_million_equal_words_and_a_long_period():
    assert find_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]
    unit = np.random.default_rng(1).integers(0, 10**6, 100_003)
    assert find_runs(np.tile(unit, 4)).tolist() == [[0, 400_012, 100_003]]


def test_documents_keep_the_first_period_of_each_run(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t ", "one  two x y\tthree\n", "la " * 40, "\n" + "é ab\x1fc " * 30 + "end", "x" * 200_000]
    texts += [" ".join(f"w{w}" for w in planted(rng)) for _ in range(8)]
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    result = {(r.doc_id, r.text, tuple(map(tuple, r.runs))) for r in collapse_runs(docs).collect()}
    expected = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words)
        gone = {w for start, end, period in runs for w in range(start + period, end)}
        expected.add((i // 2, " ".join(w for k, w in enumerate(words) if k not in gone),
                      tuple((start, end - start, period) for start, end, period in runs)))
    assert result == expected
    assert collapse_runs(docs).count() == len(texts)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_reported(spark):
    texts = [" ".join(["a"] * 30 + ["b"] * 30 + ["c d"] * 30), "none"]
    first, second = run_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 30, 1, 30000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
