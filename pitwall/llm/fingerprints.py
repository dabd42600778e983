"""Document fingerprints by consistent weighted sampling.

A document is a bag of weighted terms: its word shingles and how often each occurs.
Each of a fingerprint's samples picks one term and a level of its weight, by random
gamma and uniform values that depend on the term alone. Two documents pick the same
sample with a probability equal to their generalised Jaccard similarity, the sum of
smaller weights over the sum of larger ones, so the share of equal samples estimates
it.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.llm.batches import texts

SAMPLES = 64
SHINGLE_WORDS = 5
#: Hexadecimal digits of one sample. Unequal samples look equal once in 65,536 times.
DIGITS = 4

_SEED = 20_240_229
_POOL = 1 << 12
_BLOCK_TERMS = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _random_values() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pooled rows and every sample: gamma(2, 1) values r, uniform values, and the
    logarithms of gamma(2, 1) values c. A term's hash picks one row for the first two
    and another for the third."""
    rng = np.random.default_rng(_SEED)
    shape = (_POOL, SAMPLES)
    return (rng.gamma(2, 1, shape).astype(np.float32), rng.random(shape, np.float32),
            np.log(rng.gamma(2, 1, shape)).astype(np.float32))


def weighted_terms(text: str, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles that end at each word, and how often each occurs. The
    first shingles of a text are shorter, so that brief texts have terms too."""
    tokens = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shingles = hashes.copy()
    for back in range(1, words):
        shingles[back:] += hashes[:-back] * np.uint64(pow(int(_MIX), back, 1 << 64))
    shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles * _MIX, return_counts=True)


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The 16-bit samples of a bag of weighted terms; zeros for an empty bag."""
    best, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    with np.errstate(over="ignore"):
        r_pool, beta_pool, log_c_pool = _random_values()
        for start in range(0, len(terms), _BLOCK_TERMS):
            term = terms[start:start + _BLOCK_TERMS]
            row = (term & np.uint64(_POOL - 1)).astype(np.int64)
            other = (term >> np.uint64(52)).astype(np.int64)
            r, beta = r_pool[row], beta_pool[row]
            level = np.floor(np.log(weights[start:start + _BLOCK_TERMS]).astype(np.float32)[:, None] / r + beta)
            value = log_c_pool[other] - r * (level - beta + 1)
            first = value.argmin(0)
            lowest = value[first, np.arange(SAMPLES)]
            sample = term[first] + level[first, np.arange(SAMPLES)].astype(np.int64).view(np.uint64) * _MIX
            better = lowest < best
            best, chosen = np.where(better, lowest, best), np.where(better, sample, chosen)
        return ((chosen * _MIX) >> np.uint64(48)).astype(">u2")


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text in hexadecimal digits."""
    return weighted_samples(*weighted_terms(text)).tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of every whole text; null counts as the empty text. Equal texts
    have equal fingerprints."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(value) for value in texts(column)], pa.string())

    return F.arrow_udf(run, StringType())(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1: an estimate of the
    documents' generalised Jaccard similarity."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
                     lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(equal) / F.lit(float(SAMPLES))
