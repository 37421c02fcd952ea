"""Cleaning and packing a document corpus: a fixed sequence of stages over whole tables.

Each stage takes ``(spark, docs, root)`` and returns a table that is written
before the next stage reads it. All but the last return the columns of ``docs``.
``root`` holds the ``labels`` table that the classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import packing, pii, quality, simhash_dedup, toxicity
from kestrel.llm.corpus import read_corpus
from kestrel.llm.queries import tokenizer_file, toxicity_training_labels
from kestrel.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_corpus(spark, root, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, toxicity_training_labels(spark, root)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return pii.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every result but the last is written and read again."""
    docs = read_corpus(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, root)
        if number < len(STAGES) - 1:
            path = work_folder(spark, f"corpus-{number}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
