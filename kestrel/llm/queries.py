"""The operators applied to whole tables, each as a function of ``(spark, root)``.

``root`` holds the corpus tables as ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (filter_audit, ngram_lm, one_bit_search, packing, piece_sampling, pii, quality, segment_search,
                         simhash_dedup, token_counts, toxicity)
from kestrel.llm.corpus import read_corpus

# One row in this many is kept from training to measure models on; one vector in QUERY_STEP is a query.
TOXICITY_FOLDS, TOXICITY_HELD = 3, 1
LM_FOLDS, LM_HELD = 10, 0
QUERY_STEP = 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """A document's fold, from the checksum of its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read_corpus(spark, root, "documents"))


def toxicity_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that toxicity models may learn from; the other fold is held out."""
    return read_corpus(spark, root, "labels").where(_fold(TOXICITY_FOLDS) != TOXICITY_HELD)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fold's labels."""
    docs = read_corpus(spark, root, "documents")
    model = toxicity.train(docs, toxicity_training_labels(spark, root))
    return docs.select("doc_id", (_fold(TOXICITY_FOLDS) == TOXICITY_HELD).alias("held_out"),
                       toxicity.toxicity(docs["text"], model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    return quality.score_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of near duplicates of every document."""
    return simhash_dedup.near_duplicates(read_corpus(spark, root, "documents"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, with the result of decoding it."""
    return piece_sampling.sample_pieces(read_corpus(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def _queries(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_STEP == 0)


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The vectors with exactly the largest whole-number inner products, for every query vector."""
    vectors = read_corpus(spark, root, "embeddings")
    return segment_search.search(_queries(vectors), vectors)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(read_corpus(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors found through one-bit codes, for every query vector."""
    vectors = read_corpus(spark, root, "embeddings")
    return one_bit_search.search(_queries(vectors), vectors)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model trained on all but the held-out fold."""
    docs = read_corpus(spark, root, "documents")
    model = ngram_lm.train(docs.where(_fold(LM_FOLDS) != LM_HELD))
    return ngram_lm.score_documents(docs, model).withColumn("held_out", _fold(LM_FOLDS) == LM_HELD)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in tokens, and whether it is over the limit of one training sequence."""
    return token_counts.count_tokens(read_corpus(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What every filter removes from each language in every order of the filters."""
    return filter_audit.audit_filters(filter_audit.text_failures(read_corpus(spark, root, "documents")),
                                      read_corpus(spark, root, "labels"))
