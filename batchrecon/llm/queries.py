"""The operations over a folder of Parquet tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrecon.llm import bpe, decontamination, language, licenses, near_duplicates, packing, pages, personal_data, sharding, topk, toxicity
from batchrecon.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 8 shards."""
    return sharding.shards(read_table(spark, folder, "documents"), 8)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is its first."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity labels of the training folds."""
    return read_table(spark, folder, "labels").select("doc_id", "toxic").where(_fold(5) != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents")
    found = toxicity.scores(docs, training_labels(spark, folder))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest and spans."""
    return personal_data.find(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
