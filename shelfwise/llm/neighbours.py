"""Nearest neighbours by cosine, with a vantage-point tree for each shard.

All rows are dealt to shards of bounded size, and each shard becomes a tree:
a vantage point parts the rows into those nearer than the median distance and
the rest, again and again.  Queries go to every shard in blocks.  A side of a
tree is skipped when the triangle inequality shows that it holds nothing nearer
than what a query has; ``reach`` below 1 skips more, 1 gives exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import matrix, unit, usable

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
LEAF_ROWS = 256


@dataclass
class Node:
    """A leaf holds rows; an inner node a vantage point and the two sides of a radius."""

    rows: np.ndarray
    point: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    """The vantage-point tree of some rows of ``points`` (all of length 1)."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    point = points[rng.choice(rows)]
    far = distances(points[rows], point[None])[:, 0]
    order = np.argsort(far, kind="stable")
    half = len(rows) // 2
    return Node(rows[:0], point, float(far[order[half]]), build_tree(points, rows[order[:half]], rng),
                build_tree(points, rows[order[half:]], rng))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, which grow as the cosine falls."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Search:
    """The k best rows found so far for each query of a block."""

    def __init__(self, points, ids, queries, query_ids, k: int, reach: float):
        self.points, self.ids, self.queries, self.query_ids = points, ids, queries, query_ids
        self.k, self.reach = k, reach
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node: Node, active: np.ndarray) -> None:
        """Look for neighbours of the ``active`` queries below ``node``, on the nearer side first."""
        if not len(active):
            return
        if node.point is None:
            self._scan(node.rows, active)
            return
        edge = distances(self.queries[active], node.point[None])[:, 0] - node.radius
        near = edge < 0
        self.visit(node.inside, active[near])
        self.visit(node.outside, active[~near])
        # Rounding may shift a distance a little, hence the allowance.
        worst = np.sqrt(np.maximum(2 - 2 * np.maximum(self.scores[active, -1], -1), 0)) + 1e-7
        cross = np.abs(edge) <= self.reach * worst
        self.visit(node.outside, active[near & cross])
        self.visit(node.inside, active[~near & cross])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        # einsum adds up each pair in the same order, so equal vectors tie exactly.
        scores = np.einsum("qd,rd->qr", self.queries[active], self.points[rows])
        scores[self.query_ids[active][:, None] == self.ids[rows][None, :]] = -np.inf
        scores = np.concatenate([self.scores[active], scores], 1)
        ids = np.concatenate([self.found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))], 1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[active] = np.take_along_axis(scores, best, 1)
        self.found[active] = np.take_along_axis(ids, best, 1)


def _search_shard(k: int, reach: float):
    def search(shard: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(blocks):
            points, ids = unit(matrix(shard["vector"])), shard["vec_id"].to_numpy(np.int64)
            tree = build_tree(points, np.arange(len(ids)), np.random.default_rng(5))
            queries, query_ids = unit(matrix(blocks["vector"])), blocks["vec_id"].to_numpy(np.int64)
            found = Search(points, ids, queries, query_ids, k, reach)
            found.visit(tree, np.arange(len(query_ids)))
            real = np.isfinite(found.scores)
            out.append(pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()],
                                     "vec_id": found.found[real], "score": found.scores[real]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, reach: float = 1.0,
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both tables have ``vec_id`` and a vector column.  Returns ``query_id, rank,
    vec_id, score``: nearest first, equal cosines by smaller ``vec_id``.  A row
    is no neighbour of its own id.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those without an id; of rows that
    repeat an id, one is used.  A query meets the vectors of its own length.

    Each shard meets the queries in blocks, so a task holds one shard and one
    block however many rows or queries there are.
    """
    good = usable(F.col(vector)) & F.col("vec_id").isNotNull()

    def clean(table: DataFrame) -> DataFrame:
        return (table.filter(good).groupBy("vec_id").agg(F.min(vector).alias("vector"))
                .withColumn("length", F.size("vector")))

    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    mark = F.xxhash64("vec_id")
    dealt = clean(vectors).withColumns({
        "shard": F.pmod(mark, F.lit(shards)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    asked = clean(queries).withColumns({
        "block": F.pmod(mark, F.lit(blocks)).cast("int"),
        "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    found = (dealt.groupBy("length", "shard", "block").cogroup(asked.groupBy("length", "shard", "block"))
             .applyInPandas(_search_shard(k, reach), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
