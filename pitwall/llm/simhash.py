"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

A text's fingerprint is the bitwise majority of its shingles' hashes. Two
fingerprints at most two bits apart always share a value that is at most one bit
away from each of them. So every distinct fingerprint emits itself and its 64
one-bit variants, the variants are shuffled, and fingerprints that meet on a
variant are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import cut_lineage, text_slices, texts
from pitwall.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    # Both calls treat ASCII letters and ASCII white space alone.
    tokens = text.lower().split()
    if not tokens:
        return []
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(line[s:e], HASH_SEED) for s, e in zip(starts[:n].tolist(), last)]


def majority_bits(hashes: list[int]) -> int:
    """The 64-bit value whose bits are set where over half the hashes have them set."""
    if not hashes:
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[start:start + (1 << 16)], "<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and the 64-bit ``fingerprint`` of every whole text.

    Texts are compared without regard to ASCII case or white space. A text with
    fewer words than a shingle is one shingle; null and blank texts get 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            values = [majority_bits(_shingle_hashes(t.encode(), shingle_words)) for t in texts(part.column(text_col))]
            yield pa.record_batch([part.column(id_col), pa.array(np.array(values, np.uint64).view(np.int64))],
                                  names=[id_col, "fingerprint"])

    columns = docs.select(id_col, text_col)
    return columns.mapInArrow(run, columns.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``max_distance`` bits apart.

    All fingerprints that meet on one variant lie within two bits of each other, so
    each is linked with the smallest of them and no pair is lost to a component. For a
    distance of one bit, each is linked with the fingerprint that the variant itself
    is, if there is one. At most 65 distinct fingerprints can meet, whatever the data.
    """
    if max_distance not in (1, 2):
        raise ValueError("one-bit variants find fingerprints one or two bits apart")
    bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    own = F.lit(0).cast("long")
    # A fingerprint that emits a variant differs from it in one bit or none, so the
    # whole meeting is the union of those bits: a plain pre-aggregated bit_or.
    # Spread over all tasks first, as each row becomes 65.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (prints.select("fingerprint").distinct().repartition(tasks)
           .select("fingerprint", F.explode(F.concat(F.array(own), bits)).alias("flip"))
           .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "flip",
                   (F.col("flip") == 0).cast("int").alias("centre"))
           .groupBy("variant").agg(F.bit_or("flip").alias("flips"), F.max("centre").alias("centre"))
           .where(F.bit_count("flips") + F.col("centre") > 1))
    members = F.concat(F.filter(F.array(own), lambda b: F.col("centre") == 1),
                       F.filter(bits, lambda b: b.bitwiseAND(F.col("flips")) != 0))
    met = met.select("variant", "centre", F.transform(members, lambda b: b.bitwiseXOR(F.col("variant"))).alias("members"))
    hub = F.array_min("members") if max_distance == 2 else F.when(F.col("centre") == 1, F.col("variant"))
    pairs = met.select(hub.alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id_col, fingerprint`` (64 bits as a long) and ``component_id``, the
    smallest id of the group. Rows with equal fingerprints share one node of the
    graph, so thousands of copies cost no more than one. Repeated rows stay; a null
    id is never a group's id unless no row of the group has another.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    links = fingerprint_links(prints, max_distance)
    graph = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = cut_lineage(first.join(graph, "fingerprint", "left")
                          .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The row with the smallest id of every near-duplicate group, with all its columns.

    One row stays of each group, also where rows share an id or have none.
    """
    # Rows are told apart by numbers, which must not change when they are read again.
    number = "row_number_" + "_".join(docs.columns)
    numbered = cut_lineage(docs.withColumn(number, F.monotonically_increasing_id()))
    rows = numbered.select(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(number).alias("number")).alias("row"), text_col)
    groups = near_duplicate_groups(rows, "row", text_col, shingle_words, max_distance)
    kept = groups.where("row = component_id").select(F.col("row.number").alias(number))
    return numbered.join(kept, number, "left_semi").select(*[numbered[c] for c in docs.columns])


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints in hexadecimal."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
