"""Language identification with interpolated Kneser-Ney character models.

Every language has a character model of order four, counted over all of its
training documents. A text belongs to the language whose model gives it the lowest
cross-entropy per character.

Characters are kept as 16-bit hashes (the code point itself for nearly all
scripts), so that four of them pack into one 64-bit key. A key's lower bits are its
shorter suffixes and its upper bits its context, which lets every table of the
model be one sorted array searched with numpy.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices, texts

ORDER = 4
#: Most n-grams of each length that a language's model stores, the most frequent first. It
#: bounds what every task loads. All n-grams shape the model; those that are not stored are
#: scored through shorter ones.
MAX_NGRAMS = 300_000
UNKNOWN = "und"
#: A text is rejected when its cross-entropy exceeds its language's own by this
#: many standard deviations of one character, plus the second for one character's
#: worth of text, shrinking with the square root of the length.
REJECT_SPREAD, REJECT_ERROR = 0.6, 5.0
#: Confidence is given as if this many characters had been read, however many were.
SCORE_CHARACTERS = 25

_SLICE_BYTES = 512 << 10
_BITS = np.uint64(16)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its 16-bit character hash, 0 where it is neither a letter nor a
    mark, such as the vowel signs of Hindi and Thai."""
    table = np.zeros(sys.maxunicode + 1, np.uint64)
    for code in range(len(table)):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = (code ^ (code >> 16) * 0x9E5) & 0xFFFF or 1
    return table


def character_keys(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at every letter and every word end of the texts,
    and where each text's keys start (one more entry than texts). Contexts end at the
    last word boundary, so no n-gram spans two words or two texts."""
    lowered = [v.lower() for v in values]
    code = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    symbol = _letters()[code]
    ends = np.cumsum([len(v) + 1 for v in lowered])
    before = np.concatenate(([np.uint64(0)], symbol[:-1]))
    keep = (symbol > 0) | (before > 0)
    counts = np.concatenate(([0], np.cumsum(keep)))
    starts = counts[np.concatenate(([0], ends))]
    symbol = symbol[keep]
    key, seen = symbol.copy(), np.ones(len(symbol), bool)
    for back in range(1, ORDER):
        previous = np.zeros_like(symbol)
        previous[back:] = symbol[:-back]
        seen &= previous > 0
        key |= np.where(seen, previous, np.uint64(0)) << (_BITS * np.uint64(back))
    return key, starts


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class CharacterModel:
    """One language: for each order the sorted n-grams with their discounted share, and the
    sorted contexts with the weight that goes to the next shorter order."""

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]], symbols: int) -> None:
        self.grams, self.contexts, self.symbols = [], [], symbols
        for keys, share in grams:
            order = np.argsort(keys)
            context, group = np.unique(keys[order] >> _BITS, return_inverse=True)
            self.grams.append((keys[order], share[order]))
            # Shorter n-grams get what the stored ones leave.
            self.contexts.append((context, np.maximum(1 - np.bincount(group, share[order]), 1e-12)))

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """The probability of each key's last character after those before it."""
        found = np.full(len(keys), 1.0 / self.symbols)
        for n, ((grams, share), (contexts, rest)) in enumerate(zip(self.grams, self.contexts, strict=True), 1):
            part = keys & np.uint64((1 << 16 * n) - 1)
            at, known = _find(contexts, part >> _BITS)
            found *= np.where(known, rest[at], 1.0)
            at, known = _find(grams, part)
            found += np.where(known, share[at], 0.0)
        return found


class LanguageModels:
    """The models of all languages, and what text of each usually costs under its own."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.languages = sorted(models)
        self.models = [models[name] for name in self.languages]
        self.usual, self.spread = np.zeros(len(self.languages)), np.zeros(len(self.languages))

    def calibrate(self, moments: dict[str, tuple[float, float, float]]) -> None:
        """Set what each language's own characters usually cost, from their number, the
        sum of their losses and the sum of the squares."""
        for i, name in enumerate(self.languages):
            n, total, squares = moments[name]
            self.usual[i] = total / n
            self.spread[i] = np.sqrt(max(squares / n - self.usual[i] ** 2, 0.0))

    def losses(self, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Cross-entropy per character of each text under each language, in nats."""
        different, back = np.unique(keys, return_inverse=True)
        lengths = np.diff(starts)
        sums = np.zeros((len(lengths), len(self.models)))
        some = lengths > 0
        for i, model in enumerate(self.models if some.any() else []):
            sums[some, i] = np.add.reduceat(np.log(model.probabilities(different))[back], starts[:-1][some])
        return -sums / np.maximum(lengths, 1)[:, None]

    def predict(self, values: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text its language, a confidence from 0 to 1, and whether the text
        reads like that language at all."""
        keys, starts = character_keys(values)
        lengths = np.diff(starts)
        if not self.languages or not len(keys):
            return [UNKNOWN] * len(values), np.zeros(len(values)), np.zeros(len(values), bool)
        loss = self.losses(keys, starts)
        best = loss.argmin(1)
        lowest = loss[np.arange(len(best)), best]
        weight = np.exp(-(loss - lowest[:, None]) * np.minimum(lengths, SCORE_CHARACTERS)[:, None])
        limit = self.usual[best] + self.spread[best] * (REJECT_SPREAD + REJECT_ERROR / np.sqrt(np.maximum(lengths, 1)))
        read = np.array([any(map(str.isalpha, v)) for v in values])
        names = [self.languages[b] if r else UNKNOWN for b, r in zip(best.tolist(), read.tolist(), strict=True)]
        return names, np.where(read, 1 / weight.sum(1), 0.0), read & (lowest <= limit)


def _shares(counts: DataFrame) -> DataFrame:
    """``lang, size, gram, n, share, symbols``: interpolated Kneser-Ney shares of the n-grams of
    all lengths, from the counts of the longest. Shorter ones count the different characters
    seen before them, not their occurrences."""
    level = counts.select("lang", F.lit(ORDER).alias("size"), "gram", "n")
    every = level
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        level = level.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")).select("lang", F.lit(size).alias("size"), "gram", "n")
        every = every.union(level)
    every = cut_lineage(every.withColumn("context", F.shiftrightunsigned("gram", 16)))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = every.groupBy("lang", "size").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
    symbols = every.where("size = 1").groupBy("lang").agg((F.count("*") + 1).alias("symbols"))
    contexts = every.groupBy("lang", "size", "context").agg(F.sum("n").alias("total"))
    return (every.join(contexts, ["lang", "size", "context"]).join(discounts, ["lang", "size"]).join(symbols, "lang")
            .select("lang", "size", "gram", "n", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"), "symbols"))


def _most_frequent(shares: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` n-grams of each language and length.

    How many n-grams have counts of each size tells from which size on they fit. Sizes are
    a sixteenth of a doubling apart, so they are few however much is read."""
    step = F.floor(F.log2("n") * 16)
    sizes = shares.groupBy("lang", "size", step.alias("step")).agg(F.count("*").alias("grams"))
    larger = Window.partitionBy("lang", "size").orderBy(F.desc("step"))
    fits = (F.sum("grams").over(larger) <= most) | (F.row_number().over(larger) == 1)
    least = sizes.withColumn("fits", fits).where("fits").groupBy("lang", "size").agg(F.min("step").alias("least"))
    return shares.join(least, ["lang", "size"]).where(step >= F.col("least"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_ngrams: int = MAX_NGRAMS) -> LanguageModels:
    """Count character n-grams over all rows with a language, and fit the models.

    Every task adds up its own rows first, so a language that holds most of the
    corpus is no hot key. Only the models' own bounded tables reach the driver.
    Without a text that has a language there are no models.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, _SLICE_BYTES):
            langs = np.array(part.column(lang_col).to_pylist(), object)
            keys, starts = character_keys(texts(part.column(text_col)))
            owner = np.repeat(langs, np.diff(starts))
            for lang in set(langs):
                found, counts = np.unique(keys[owner == lang], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                       pa.array(counts)], names=["lang", "gram", "n"])

    counts = cut_lineage(docs.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
                         .mapInArrow(run, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    stored = _most_frequent(_shares(counts), max_ngrams).select("lang", "size", "gram", "share", "symbols").toArrow()
    lang, size = np.array(stored["lang"].to_pylist(), object), stored["size"].to_numpy()
    grams, share, symbols = stored["gram"].to_numpy().view(np.uint64), stored["share"].to_numpy(), stored["symbols"].to_numpy()
    models = LanguageModels({name: CharacterModel([(grams[own], share[own]) for own in ((lang == name) & (size == n) for n in range(1, ORDER + 1))],
                                                  int(symbols[lang == name][0])) for name in set(lang)})
    if models.languages:
        models.calibrate(_own_losses(counts, models))
    return models


def _own_losses(counts: DataFrame, models: LanguageModels) -> dict[str, tuple[float, float, float]]:
    """For each language the number of its n-grams, the sum of their losses under its
    model and that of the squares. All n-grams count, those that are not stored too."""
    shared = counts.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, rows = np.array(batch.column("lang").to_pylist(), object), []
            keys, n = batch.column("gram").to_numpy().view(np.uint64), batch.column("n").to_numpy()
            for lang, model in zip(shared.value.languages, shared.value.models, strict=True):
                own = langs == lang
                loss = -np.log(model.probabilities(keys[own]))
                rows.append((lang, float(n[own].sum()), float(n[own] @ loss), float(n[own] @ loss**2)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema([("lang", pa.string()), ("n", pa.float64()), ("total", pa.float64()), ("squares", pa.float64())])
    found = (counts.mapInArrow(run, "lang string, n double, total double, squares double")
             .groupBy("lang").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")))
    return {row.lang: (row.n, row.total, row.squares) for row in found.collect()}


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, accepted`` for every row.

    Null texts and texts without a letter are ``und``, with score 0, and are not
    accepted. All other texts get the nearest language, and are accepted if they read
    as much like it as its own documents do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, _SLICE_BYTES):
            names, score, accepted = shared.value.predict(texts(part.column(text_col)))
            yield pa.record_batch([part.column(id_col), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                                  names=[id_col, "lang_pred", "score", "accepted"])

    columns = docs.select(id_col, text_col)
    schema = columns.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema
    return columns.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows whose text reads like one of the languages, with all their columns.

    Raises ValueError if there are rows but no models to judge them by."""
    if not models.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language, so none can be identified")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, _SLICE_BYTES):
            yield part.filter(pa.array(shared.value.predict(texts(part.column(text_col)))[2]))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; models learn from three quarters."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
