"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import langid, packing, simhash, substrings, toxicity
from pitwall.session import new_run_id, storage_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that a classifier learned from the labels table finds clean."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.keep_clean(docs, toxicity.train(docs, labels))


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that read like one of the corpus's languages."""
    return langid.keep_identified(docs, langid.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text that repeats earlier text out of the documents, and count their characters
    (``n_chars``) anew. The old counts are dropped first: a column that only one of the
    stage's two joins needs would keep them from sharing one shuffle of the texts."""
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return substrings.without_repeats(docs.drop("n_chars")).withColumn("n_chars", n_chars).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them, with their ids, in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table. What a stage returns is written to the
    shared storage root and read back by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{storage_root(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
