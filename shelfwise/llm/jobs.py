"""Jobs over a folder of tables: each applies one operator to a whole table.

Each function takes the session and the folder and returns a DataFrame.
Models learn from a part of the labelled rows; ``held_out`` marks the others,
on which accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (alignment, bpe, language, likelihood, line_dedup, mixing, near_vectors, neighbours,
                           ngram_join, quality, toxicity)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(of: int) -> Column:
    """A number from 0 to ``of`` - 1 that a document keeps on every run; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)), F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; learnt from two thirds of the labels."""
    measured = quality.measures(_read(spark, folder, "documents")).checkpoint()
    labels = _read(spark, folder, "labels").filter(fold(3) != 1)
    return quality.score(measured, quality.fit(measured, labels)).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; learnt from four fifths of the documents."""
    docs = _read(spark, folder, "documents")
    model = language.fit(docs.filter(fold(5) != 0))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "ambiguous")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity; learnt from three quarters of the labels."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels").filter(fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def tokenizer_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests."""
    return bpe.round_trip_digests(_read(spark, folder, "documents"), tokenizer_file())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over every document."""
    return alignment.align_tokenizers(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model; learnt from nine tenths of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", (fold(10) != 0).alias("learn"))
    return likelihood.score_documents(docs).withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 in turn, no document more than three times."""
    return mixing.mix(_read(spark, folder, "documents")).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors whose cosine is at least 0.95."""
    return near_vectors.link_near_vectors(_read(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return ngram_join.join_documents(_read(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
