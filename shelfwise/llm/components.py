"""Connected components of a large graph, by joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each left end, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component``: the smallest node that links reach from each node.

    Only nodes with a link to another node are returned; every other node is
    its own component.  Null ends are left out.

    Links are rewired in turns: first every larger neighbour of a node to the
    node's smallest neighbour, then the smaller ones, until only stars around
    the smallest nodes remain.  This takes a few rounds even for long chains,
    and a node with very many links is aggregated before it is shuffled.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .filter(F.col("a") > F.col("b")).distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = _lowest(large)
        small = (large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lows.select("a", F.col("low").alias("b")))
                 .filter(F.col("a") > F.col("b")).distinct())
        links = small.checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))


def lowest_reached(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that links reach from each of some numbered nodes,
    found in memory."""
    low = np.arange(nodes)
    while True:
        now = low.copy()
        np.minimum.at(now, left, low[right])
        np.minimum.at(now, right, low[left])
        now = now[now]
        if (now == low).all():
            return low
        low = now
