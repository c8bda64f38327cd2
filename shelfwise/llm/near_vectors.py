"""Near-duplicate embeddings by counting collisions on random lines.

Every vector is projected on many random directions.  On each line the vectors
are sorted, and those within a window around a query's place collide with it.
Near vectors collide on most lines, others on few, so only pairs with enough
collisions are compared exactly.  How many are enough follows from the
binomial law of a pair that is just near enough to count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, lowest_reached
from shelfwise.llm.vectors import matrix, unit, usable

BLOCK_ROWS = 4096

# Rows of a block whose collisions are counted together.
ROWS_AT_ONCE = 32


def least_collisions(lines: int, chance: float, recall: float) -> int:
    """The largest count that a pair with this chance on each line reaches with ``recall``."""
    reached = 1.0
    for count in range(lines + 1):
        reached -= math.comb(lines, count) * chance ** count * (1 - chance) ** (lines - count)
        if reached < recall:
            return count
    return lines


def near_pairs(a: np.ndarray, b: np.ndarray, least_cosine: float, lines: int = 32,
               width: float = 1.5, recall: float = 0.9995) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) whose cosine reaches ``least_cosine``.

    The window reaches ``width`` standard deviations of the gap that a pair at
    ``least_cosine`` has on a line.  Places on a line are kept in one byte, which
    widens a window by less than two of 256 steps, and rows of ``a`` are taken a
    few at a time, so that their counts stay in the processor's cache.
    """
    spread = math.sqrt(2 - 2 * least_cosine)
    least = least_collisions(lines, math.erf(width / math.sqrt(2)), recall)
    directions = np.random.default_rng(11).standard_normal((a.shape[1], lines))
    on_a, on_b = a @ directions, b @ directions
    steps = (np.arange(len(b)) * 256 // len(b)).astype(np.uint8)
    place = np.empty((lines, len(b)), np.uint8)
    first, reach = np.empty((2, lines, len(a), 1), np.uint8)
    for line in range(lines):
        order = np.argsort(on_b[:, line])
        place[line, order] = steps
        along = on_b[order, line]
        start = np.searchsorted(along, on_a[:, line] - width * spread, "left")
        end = np.searchsorted(along, on_a[:, line] + width * spread, "right")
        start = np.minimum(start, len(b) - 1)
        first[line, :, 0] = steps[start]
        reach[line, :, 0] = steps[np.maximum(end - 1, start)] - steps[start]
    found = [np.zeros(0, np.int64)]
    away, inside, hits = (np.empty((ROWS_AT_ONCE, len(b)), kind) for kind in (np.uint8, bool, np.uint8))
    for at in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(at, min(at + ROWS_AT_ONCE, len(a)))
        some = slice(rows.stop - at)
        hits.fill(0)
        for line in range(lines):
            # Places before the window wrap around to large numbers.
            np.subtract(place[line], first[line, rows], out=away[some])
            np.less_equal(away[some], reach[line, rows], out=inside[some])
            np.add(hits[some], inside[some].view(np.uint8), out=hits[some])
        found.append(np.flatnonzero(hits[some] >= least) + at * len(b))
    left, right = np.divmod(np.concatenate(found), len(b))
    near = np.zeros(len(left), bool)
    for at in range(0, len(left), 1 << 16):
        part = slice(at, at + (1 << 16))
        near[part] = (a[left[part]] * b[right[part]]).sum(1) >= least_cosine
    return left[near], right[near]


def _compare_blocks(least_cosine: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        key = key[1:]  # without the length of the vectors
        rows = rows.sort_values("rep")
        one, two = (rows[rows["block"] == block] for block in key)
        a, b = unit(matrix(one["vector"])) if len(one) else None, unit(matrix(two["vector"])) if len(two) else None
        if a is None or b is None:
            return pd.DataFrame({"rep": [], "links": [], "low": []}).astype("int64")
        left, right = near_pairs(a, b, least_cosine)
        if key[0] == key[1]:
            left, right = left[left < right], right[left < right]
        ids = np.concatenate([one["rep"], two["rep"]]) if key[0] != key[1] else one["rep"].to_numpy()
        copies = np.concatenate([one["copies"], two["copies"]]) if key[0] != key[1] else one["copies"].to_numpy()
        right = right + (len(one) if key[0] != key[1] else 0)
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        low = lowest_reached(left, right, len(ids))
        some = links > 0
        return pd.DataFrame({"rep": ids[some], "links": links[some].astype(np.int64), "low": ids[low][some]})

    return compare


def link_near_vectors(vectors: DataFrame, least_cosine: float = 0.95,
                      vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``; one row for each row.

    Returns ``vec_id, n_links, component_id, kept``: how many other rows a row
    is linked with, the smallest ``vec_id`` that links reach, and whether that
    is the row itself.  Vectors that are null, zero or hold null or non-finite
    components link with nothing; others link within their own length.

    Equal vectors are compared once.  Blocks of different vectors meet in pairs,
    a task for each; it returns counts and a spanning forest, never all links.
    """
    good = usable(F.col(vector)) & F.col("vec_id").isNotNull()
    distinct = (vectors.filter(good).groupBy(F.col(vector).alias("vector"))
                .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))).checkpoint()
    blocks = max(1, -(-distinct.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
        F.least("block", other).alias("one"), F.greatest("block", other).alias("two")))
    found = (distinct.withColumns({"block": block, "length": F.size("vector")}).select("*", F.inline(partners))
             .groupBy("length", "one", "two").applyInPandas(_compare_blocks(least_cosine), "rep long, links long, low long")
             .checkpoint())
    components = connected_components(found, "rep", "low")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "rep", "left")
              .join(components.withColumnRenamed("node", "rep"), "rep", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    known = F.when(good, F.col(vector)).alias("vector")
    return (vectors.select("vec_id", known).join(groups, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
