"""Remove lines that repeat earlier ones: an exact set-similarity join of lines.

A line is the set of its five-word shingles, its tokens.  They are ordered from
rare to frequent, and a line is indexed under its first ones only (the prefix):
a line that is similar enough must share one of them.  Of the lines under one
token, those pairs remain whose sizes are near enough and whose tokens after the
shared one could still suffice, and whose sketches do not differ too much.  They are verified by their
Jaccard similarity, and of two similar lines the later one goes.  A line of fewer words is similar only to lines of the same words, which
are found by the hash of the whole line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.set_links import (distinct_tokens, frequency_levels, may_be_member, members, similar_sets,
                                     token_buckets)
from shelfwise.llm.text import mix, shingle_hashes, slices, string_bytes, word_hashes, word_spans
from shelfwise.session import ensure_checkpoint_dir, new_run_dir


def _line_edges(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n + 1 edges of all lines, and the document and number of each line."""
    breaks = np.flatnonzero(text == 10)
    # One line begins with each text, one after each break, also at the end of a text.
    edges = np.concatenate([offsets[:-1], breaks + 1])
    document = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((edges, document))
    edges, document = edges[order], document[order]
    number = np.arange(len(edges)) - np.searchsorted(document, document, "left")
    return np.append(edges, len(text)), document, number


def _lines(batches, width):
    """(rows, shingles, their offsets, document, number, words) of all lines with words."""
    for rows, text, offsets in slices(batches):
        starts, ends, _ = word_spans(text, offsets)
        words = word_hashes(text, starts, ends)
        edges, document, number = _line_edges(text, offsets)
        bounds = np.searchsorted(starts, edges)
        count = np.diff(bounds)
        keep = count > 0
        shingles, bounds = shingle_hashes(words, bounds, width)
        yield rows, shingles, np.append(bounds[:-1][keep], len(shingles)), document[keep], number[keep], count[keep]


def line_nodes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of all shingles of each line."""
    if len(offsets) < 2:
        return np.zeros(0, np.int64)
    return mix(np.add.reduceat(mix(words ^ np.uint64(0x2545F4914F6CDD1D)), offsets[:-1])).view(np.int64)


def line_sketches(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64 bits for each line, each telling whether an odd number of its distinct tokens falls on it."""
    if len(offsets) < 2:
        return np.zeros(0, np.int64)
    return np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), offsets[:-1]).view(np.int64)


def _similar_lines(percent: int, width: int):
    """Of rows with ``a_text`` and ``b_text``, the ``node`` of those whose lines are similar."""
    def sets(text, offsets):
        starts, ends, bounds = word_spans(text, offsets)
        return distinct_tokens(*shingle_hashes(word_hashes(text, starts, ends), bounds, width))

    def compare(batches):
        for pairs, *one in slices(batches, "a_text"):
            alike = similar_sets(sets(*one), sets(*string_bytes(pairs.column("b_text"))), percent)
            yield pa.RecordBatch.from_arrays([pairs.column("node").filter(pa.array(alike))], ["node"])

    return compare


def could_match(one: str, two: str, percent: int) -> Column:
    """Length, positional and sketch filter for two lines under a shared token.

    ``size`` counts a line's tokens and ``place`` those before the shared one.
    Each token that only one of the lines has changes one bit of its sketch, so
    sketches differ in no more bits than the lines differ in tokens.  The filter
    holds at the first shared token of any similar pair.
    """
    a, b = F.col(f"{one}.size"), F.col(f"{two}.size")
    most = 1 + F.least(a - F.col(f"{one}.place"), b - F.col(f"{two}.place")) - 1
    differ = F.bit_count(F.col(f"{one}.sketch").bitwiseXOR(F.col(f"{two}.sketch")))
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & ((100 + percent) * most >= percent * (a + b))
            & ((100 + percent) * differ <= (100 - percent) * (a + b)))


def repeated_lines(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Find the lines to remove: ``doc_id, text_hash, lines`` (numbers from 0).

    A line goes if an earlier line, in the order of doc_id, text hash and line
    number, has a Jaccard similarity of ``percent`` or more.  A line of fewer
    than ``width`` words goes if an earlier one has the same words.  Lines
    without words stay.
    Rows that repeat both id and text count as one document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    folder = new_run_dir(spark, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Rows written in less room than a checkpoint takes."""
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def tokens_of(batches):
        for _, words, *_ in _lines(batches, width):
            yield words

    levels = frequency_levels(docs.select("text"), tokens_of)

    def describe(batches):
        seen: set[int] = set()  # copies within a task are indexed once
        for rows, words, offsets, document, number, count in _lines(batches, width):
            nodes = line_nodes(words, offsets)
            tokens, ends = distinct_tokens(words, offsets)
            level = levels[token_buckets(tokens)].astype(np.int64)
            line = np.repeat(np.arange(len(nodes)), np.diff(ends))
            tokens = tokens[np.argsort(line << 8 | level, kind="stable")]
            size = np.diff(ends)
            sketches = line_sketches(tokens, ends)
            new = count >= width  # equal nodes are all that shorter lines can match
            new[new] = [not (n in seen or seen.add(n)) for n in nodes[new].tolist()]
            prefix = np.where(new, size - -(-percent * size // 100) + 1, 0)
            inside = np.arange(len(tokens)) - ends[:-1][line] < prefix[line]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)),
                pa.array(tokens[inside].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(document)), rows.column("text_hash").take(pa.array(document)),
                 pa.array(number.astype(np.int32)), pa.array(nodes), pa.array(size.astype(np.int32)), pa.array(sketches),
                 lists],
                ["doc_id", "text_hash", "line", "node", "size", "sketch", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, line int, node long, size int, sketch long, prefix array<long>"
    lines = stored(docs.mapInArrow(describe, schema), "lines")
    firsts = stored(lines.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("first"),
                                              F.min("size").alias("size"), F.min("sketch").alias("sketch")), "firsts")

    # Nearly all tokens are of one line only, so the rows that look for others carry no more than they must.
    group = Window.partitionBy("token")
    tokens = (lines.select("node", F.posexplode("prefix").alias("place", "token")).select("node", "token", "place")
              .withColumns({"_low": F.min("node").over(group), "_high": F.max("node").over(group)})
              .filter("_low < _high").drop("_low", "_high").distinct())
    # Lines compare by their first place.
    shared = stored(tokens.join(firsts, "node").select(
        "token", F.struct("first.*", "node", "size", "place", "sketch").alias("line")), "shared")

    owner = F.xxhash64("doc_id", "text_hash")

    def place_of(side: str) -> Column:
        """A hash of the first place of a line, by which its text is found."""
        line = F.col(f"{side}.line").cast("long")
        return (F.xxhash64(f"{side}.doc_id", f"{side}.text_hash")
                .bitwiseXOR(F.shiftleft(line, 44)).bitwiseXOR(F.shiftright(line, 20)))

    def texts_at(places: DataFrame) -> DataFrame:
        """``place, text`` of the lines at these places, and of a few others."""
        wanted = members(places, "place")

        def fetch(batches):
            seen: set[int] = set()
            for rows, text, offsets in slices(batches):
                edges, document, number = _line_edges(text, offsets)
                place = rows.column("owner").to_numpy()[document] ^ number << 44 ^ number >> 20
                new = may_be_member(wanted, place)
                new[new] = [not (p in seen or seen.add(p)) for p in place[new].tolist()]
                lines = pa.StringArray.from_buffers(
                    len(place), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays([pa.array(place[new]), lines.filter(pa.array(new))], ["place", "text"])

        return docs.select("text", owner.alias("owner")).mapInArrow(fetch, "place long, text string")

    def later(pairs: DataFrame, name: str) -> DataFrame:
        """Nodes of the later lines of similar (earlier, later) pairs."""
        pairs = stored(pairs.filter(could_match("earlier", "later", percent)).select(
            place_of("earlier").alias("a"), place_of("later").alias("b"), F.col("later.node").alias("node")).distinct(),
            f"{name}_pairs")
        # Texts take less room than their tokens, which are soon made again.
        texts = stored(texts_at(pairs.select(F.explode(F.array("a", "b")).alias("place"))), f"{name}_texts")
        one, two = (texts.select(F.col("place").alias(side), F.col("text").alias(f"{side}_text")) for side in "ab")
        return (pairs.join(one, "a").join(two, "b").select("node", "a_text", "b_text")
                .mapInArrow(_similar_lines(percent, width), "node long").distinct())

    # Most copies are like the first line under a token; only the others are
    # compared with all earlier lines there.
    leaders = shared.groupBy("token").agg(F.min("line").alias("earlier"))
    gone = later(shared.withColumnRenamed("line", "later").join(leaders, "token")
                 .filter("earlier.node <> later.node"), "leader").checkpoint()
    open_lines = (shared.withColumn("node", F.col("line.node")).join(gone, "node", "left_anti")
                  .select("token", F.col("line").alias("later")))
    others = (shared.withColumnRenamed("line", "earlier").join(open_lines, "token")
              .filter("earlier < later"))
    gone = gone.unionByName(later(others, "other")).withColumn("_gone", F.lit(True))
    return (lines.join(firsts, "node").join(gone, "node", "left")
            .filter(F.col("_gone") | ~F.struct("doc_id", "text_hash", "line").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines")))


def remove_repeated_lines(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Drop repeated lines from the texts; add ``removed_lines``, their numbers from 0.

    All rows and columns stay; a column named ``removed_lines`` is replaced.  A
    text whose lines all go becomes empty, a null text stays null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = repeated_lines(docs, percent, width).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.array_sort("lines").alias("_lines")).checkpoint()
    changed = members(found, "_hash")

    @F.pandas_udf("boolean")
    def may_change(text_hash: pd.Series) -> pd.Series:
        return pd.Series(may_be_member(changed, text_hash.to_numpy(np.int64)))

    order = [name for name in docs.columns if name != "removed_lines"]
    docs = docs.select(*order, may_change(F.xxhash64("text")).alias("_may_change"))

    def result(rows: DataFrame, text: Column, removed: Column) -> DataFrame:
        return rows.select(*(text.alias("text") if name == "text" else F.col(name) for name in order),
                           removed.alias("removed_lines"))

    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    none = F.array().cast("array<int>")
    # Texts that surely stay as they are need not be shuffled.
    return result(docs.filter("not _may_change"), F.col("text"), none).unionByName(
        result(docs.filter("_may_change").join(found, match, "left"),
               F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
               F.coalesce("_lines", none)))
