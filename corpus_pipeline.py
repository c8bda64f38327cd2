"""Prepare a text corpus for training, in stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the input tables, and returns
a DataFrame that is written as Parquet before the next stage reads it.  All but
the last return the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, jobs, language, line_dedup, mixing, ngram_join
from shelfwise.session import new_run_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_any_columns(stage: Stage) -> Stage:
    """Let documents carry further columns of any name through a stage.

    They get names of their own meanwhile, so none is taken for a column that
    the stage makes.  A column that the stage itself returns replaces them.
    """
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {name: f"carried_column_{i}" for i, name in enumerate(docs.columns) if name not in COLUMNS}
        if not others:
            return stage(spark, docs, sf_dir)
        kept = stage(spark, docs.toDF(*(others.get(name, name) for name in docs.columns)), sf_dir)
        back = {new: name for name, new in others.items()}
        names = [name for name in kept.columns if back.get(name) not in kept.columns]
        return kept.select(*(F.col(name).alias(back.get(name, name)) for name in names))

    return run_stage


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, its character counts made right."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


@_with_any_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language nobody knows; fill missing languages."""
    found = language.identify(docs, language.fit(docs))
    clear = ~F.col("ambiguous")
    if "lang" in docs.columns:
        clear |= F.col("lang").isNotNull() & (F.col("lang_pred") != language.UNDETERMINED)
    found = found.filter(clear)
    if "lang" in docs.columns:
        found = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.select(docs.columns)


@_with_any_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    found = line_dedup.remove_repeated_lines(docs)
    return _with_text(docs, found.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")))


@_with_any_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their shingles keep the one with the smallest id, then text hash.

    A missing id comes last.  Rows that repeat both id and text are one
    document.  Texts without words all stay.
    """
    rows = (ngram_join.document_groups(docs).filter(F.col("group").isNotNull())
            .groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")))
    firsts = rows.groupBy("group").agg(F.min("key").alias("first"))
    # Rows not listed here are the only ones to keep of their group.
    listed = (rows.join(firsts, "group")
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "copies",
                      F.col("key").eqNullSafe(F.col("first")).alias("_first"))
              .filter("not _first or copies > 1").checkpoint())
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = docs.join(listed, match, "left_anti")
    repeated = listed.filter("_first")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)


@_with_any_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mixing.take(docs, mixing.mix(docs))


@_with_any_columns
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each reread from what the last wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
