"""Steps that the exact set-similarity joins share: token frequencies, bit tables and verification.

A set is an array of distinct 64-bit token hashes and has a node, a 64-bit hash
of the whole set, so equal sets are one node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import mix, summed

# Token frequencies are counted in this many buckets, so the table has the same
# size for any corpus.  A bucket's count is never below that of a token in it.
BUCKET_BITS = 20

# A table of set members has this power of two of bits: 8 MB for any corpus.
MEMBER_BITS = 26


def token_buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def set_nodes(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set of distinct tokens, whatever their order; 0 for an empty set."""
    nodes = np.zeros(len(offsets) - 1, np.uint64)
    full = np.diff(offsets) > 0
    if full.any():
        nodes[full] = mix(np.add.reduceat(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1][full]))
    return nodes.view(np.int64)


def token_order(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The order of tokens by their owner, a number from 0, then by value.

    Sorting owners by 16 bits at a time takes a third of the time of ``np.lexsort``.
    """
    order = np.argsort(tokens)
    for shift in range(0, int(owner.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((owner[order] >> shift & 0xFFFF).astype(np.uint16), kind="stable")]
    return order


def distinct_tokens(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each set in the order of their hashes, and their offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = token_order(tokens, owner)
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def members(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size that marks the well-spread 64-bit hashes of a column.

    It tells a task which rows cannot take part in a join; others may pass too.
    """
    place = F.shiftrightunsigned(column, 64 - MEMBER_BITS)
    words = (hashes.select((place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))).toArrow()
    table = np.zeros(1 << MEMBER_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def may_be_member(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is marked."""
    place = hashes.view(np.uint64) >> np.uint64(64 - MEMBER_BITS)
    return (table.view(np.uint64)[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)) > 0


def frequency_levels(df: DataFrame, tokens_of, floor: int = 32) -> np.ndarray:
    """A level for each token bucket: 0 for rare tokens, one more for each doubling.

    ``tokens_of(batches)`` yields arrays of distinct tokens of sets.  A token
    above level 0 stands out from what different tokens add up to by chance.
    """
    def count(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for tokens in tokens_of(batches):
            np.add.at(counts, token_buckets(tokens), 1)
        return counts

    counts = summed(df, count, 1 << BUCKET_BITS)
    usual = counts.mean()
    limit = usual + 5 * np.sqrt(usual) + floor
    return np.where(counts < limit, 0, 1 + np.log2(np.maximum(counts, 1) / limit)).astype(np.uint8)


def similar_sets(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Whether the sets at each place of two lists reach this Jaccard similarity, in whole numbers.

    A list is all its distinct tokens and their offsets.
    """
    sizes = [np.diff(offsets) for _, offsets in (one, two)]
    owner = np.concatenate([np.repeat(np.arange(len(size)), size) for size in sizes])
    tokens = np.concatenate([one[0], two[0]])
    order = token_order(tokens, owner)
    tokens, owner = tokens[order], owner[order]
    again = (tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])
    common = np.bincount(owner[1:][again], minlength=len(sizes[0]))
    return 100 * common >= percent * (sizes[0] + sizes[1] - common)
