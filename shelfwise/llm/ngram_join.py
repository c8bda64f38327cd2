"""Documents that share most of their word shingles: an exact Jaccard join.

Two sets of which neither misses more than a quarter of the other must share
one of the first tokens of a common order, rare tokens first: the prefix.  So
only documents with a common signature are compared.  A rare token is a
signature by itself.  Frequent tokens, as those of passages that many documents
quote, would bring together too many documents; they are dealt to small
classes, and a signature is a combination of two tokens of one class.  As one
missing token spoils at most one further pair of a class, the prefix is extended
until its signatures outnumber the tokens that a similar set may miss.

Documents that share rare signatures must share several of them: the prefix is
longer than needed for one, by the share ``EXTRA``.  That leaves out documents
which have no more than a short passage in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, lowest_reached
from shelfwise.llm.set_links import (distinct_tokens, frequency_levels, may_be_member, members,
                                     set_nodes, token_buckets)
from shelfwise.llm.text import mix, shingle_hashes, slices, word_hashes, word_spans
from shelfwise.session import ensure_checkpoint_dir

# Sets below this size use single tokens only, as do sets that may match one.
LEAST_COMBINED = 32

# Further rare tokens in a prefix, for each token that a similar set may miss.
EXTRA = 1.0

# Bytes of a token's hash that travel with a set to be compared.
TOKEN_BYTES = 5

# Documents under one leader are compared in blocks of about this many.
BLOCK_ROWS = 1024


def _shingle_sets(batches, width):
    """(rows, tokens, offsets) of each slice: the distinct shingles of every text."""
    for rows, text, offsets in slices(batches):
        starts, ends, bounds = word_spans(text, offsets)
        yield rows, *distinct_tokens(*shingle_hashes(word_hashes(text, starts, ends), bounds, width))


def missable(size: int, percent: int) -> int:
    """How many tokens of a set of this size a similar set may miss."""
    return size - -(-percent * size // 100)


def combined_signatures(frequent: np.ndarray, need: int, size: int, percent: int) -> np.ndarray:
    """Signatures from frequent tokens, in order, that ``need`` missing tokens cannot spoil.

    How many classes there are depends on the power of two below the size.  A
    set that may match a larger one above the next power also gives the
    signatures of that scheme.
    """
    found = []
    scale = 1 << int(size).bit_length() - 1
    for scheme in (scale, 2 * scale):
        if scheme > scale and 100 * size < percent * scheme:
            continue
        if scheme < LEAST_COMBINED:
            found.append(frequent[:need + 1])
            continue
        classes = (mix(frequent ^ np.uint64(scheme)) % np.uint64(scheme // 8)).astype(np.int64)
        order = np.argsort(classes, kind="stable")
        first = np.searchsorted(classes[order], classes[order], "left")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - first
        enough = np.searchsorted(np.cumsum(place > 0), need + 1) + 1
        for token, kind, before in zip(frequent[:enough], classes, place, strict=False):
            if before:
                found.append(mix(token * np.uint64(3) + frequent[:enough][
                    (classes[:enough] == kind) & (place[:enough] < before)] * np.uint64(5)))
    return np.unique(np.concatenate(found)) if found else frequent[:0]


def _signatures(tokens, offsets, levels, percent):
    """For each set: its rare signatures, its combined ones, and how many rare ones a match shares."""
    level = levels[token_buckets(tokens)]
    rare, combined, least = [], [], []
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        own, kind = tokens[first:last], level[first:last]
        size = last - first
        need = missable(size, percent)
        single = own[kind == 0][:need + 1 + int(EXTRA * need)]
        rare.append(single)
        if len(single) == need + 1 + int(EXTRA * need) or not size:
            # The match may be smaller, with a shorter prefix.
            combined.append(own[:0])
            least.append(1 + int(EXTRA * missable(-(-percent * size // 100), percent)))
            continue
        least.append(0)
        frequent = own[kind > 0][np.argsort(kind[kind > 0], kind="stable")]
        with np.errstate(over="ignore"):
            combined.append(combined_signatures(frequent, need - min(len(single), need), size, percent))
    return rare, combined, least


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def pack_tokens(arrays: list[np.ndarray]) -> pa.Array:
    """The first five bytes of each token, for comparing sets: enough to tell the tokens of two sets apart."""
    packed = [a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes() for a in arrays]
    return pa.array(packed, pa.binary())


def unpack_tokens(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // TOKEN_BYTES, 8), np.uint8)
    wide[:, 8 - TOKEN_BYTES:] = np.frombuffer(packed, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view(">u8")[:, 0].astype(np.uint64)


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets, by counting common tokens with matrix products."""
    size = np.array([len(tokens) for tokens in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner, place = owner[times[place] > 1], column[place[times[place] > 1]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, (start, start + 4096)))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], place[part] - start] = 1
        common += has @ has.T
    return np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size[None, :] - common), 1))


def _link_leaders(percent: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.groupby(["leader", "one", "two"], sort=False):
            nodes = family["node"].to_numpy()
            low = lowest_reached(*link_sets([unpack_tokens(tokens) for tokens in family["tokens"]], percent), len(nodes))
            far = low != np.arange(len(nodes))
            found.append(pd.DataFrame({"a": nodes[far], "b": nodes[low[far]]}))
        return pd.concat(found)

    return link


def document_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, text_hash, n_shingles, group`` for each row of ``docs``,
    whether its id is unique or not: the size of its set and a number that all
    rows reached by links share.  A text without words, or null, has no group.

    The documents of one signature gather under a leader, the one with the fewest
    rare tokens, which is the least edited of a group of copies.  Those under one
    leader are compared in blocks, a task at a time, and only a spanning forest of
    their links leaves the task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def tokens_of(batches):
        for _, tokens, _ in _shingle_sets(batches, width):
            yield tokens

    levels = frequency_levels(docs.select("text"), tokens_of)

    def describe(batches):
        for rows, tokens, offsets in _shingle_sets(batches, width):
            _, combined, least = _signatures(tokens, offsets, levels, percent)
            rare = np.diff(np.concatenate([[0], np.cumsum(levels[token_buckets(tokens)] == 0)])[offsets])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(offsets)), pa.array(set_nodes(tokens, offsets)),
                 pa.array(rare), pa.array(least, pa.int64()), _lists(combined)],
                ["doc_id", "text_hash", "n_shingles", "node", "rare", "least", "combined"])

    def sign(batches):
        seen: set[int] = set()  # copies within a task need no further rows
        for _, tokens, offsets in _shingle_sets(batches, width):
            rare, *_ = _signatures(tokens, offsets, levels, percent)
            nodes = set_nodes(tokens, offsets)
            new = [i for i, node in enumerate(nodes.tolist()) if not (node in seen or seen.add(node))]
            sizes = [len(rare[i]) for i in new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*(rare[i] for i in new), np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(nodes[new], sizes))], ["signature", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.mapInArrow(
        describe, f"doc_id {kind}, text_hash long, n_shingles long, node long, rare long, least long, "
                  "combined array<long>").checkpoint()
    group = Window.partitionBy("signature")
    # A rare token has few documents, so its group may be held together.
    rare = (docs.select("text").mapInArrow(sign, "signature long, node long")
            .withColumns({"_low": F.min("node").over(group), "_high": F.max("node").over(group)})
            .filter("_low < _high").select("signature", "node").distinct().checkpoint())
    facts = described.select("node", "rare", "least").distinct()
    able = (facts.join(rare.groupBy("node").agg(F.count(F.lit(1)).alias("_shared")), "node", "left")
            .filter(F.coalesce("_shared", F.lit(0)) >= F.col("least")).select("node", "rare"))
    combined = described.select("node", F.explode("combined").alias("signature")).distinct()
    signed = rare.unionByName(combined).join(able, "node").checkpoint()
    leaders = (signed.groupBy("signature")
               .agg(F.min(F.struct("rare", "node"))["node"].alias("leader"), F.count(F.lit(1)).alias("_n"))
               .filter("_n > 1").drop("_n"))
    shared = signed.join(leaders, "signature").select("leader", "node").distinct().checkpoint()

    wanted = members(shared, "node")

    def fetch(batches):
        seen: set[int] = set()
        for _, tokens, offsets in _shingle_sets(batches, width):
            nodes = set_nodes(tokens, offsets)
            new = [i for i in np.flatnonzero(may_be_member(wanted, nodes))
                   if not (int(nodes[i]) in seen or seen.add(int(nodes[i])))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[new]), pack_tokens([tokens[offsets[i]:offsets[i + 1]] for i in new])], ["node", "tokens"])

    sets = docs.select("text").mapInArrow(fetch, "node long, tokens binary").dropDuplicates(["node"])
    blocks = (shared.groupBy("leader").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_blocks", F.ceil(F.col("_rows") / BLOCK_ROWS).cast("int")))
    block = F.pmod(F.hash("node"), "_blocks")
    partners = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("one"), F.greatest(block, other).alias("two")))
    # Many small families share a call of the function; of a large one, a call holds a few pairs of blocks.
    calls = max(1, (blocks.agg(F.sum(F.col("_rows") * F.col("_blocks"))).first()[0] or 0) // BLOCK_ROWS)
    families = shared.join(blocks.drop("_rows"), "leader").select("leader", "node", F.inline(partners)).join(sets, "node")
    links = (families.groupBy(F.pmod(F.hash("leader", "one", "two"), F.lit(calls)).alias("call"))
             .applyInPandas(_link_leaders(percent), "a long, b long"))
    components = connected_components(links)
    return described.join(components, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))


def join_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Name each group of ``document_groups`` by its smallest id.

    Returns ``doc_id, n_shingles, component_id`` for each row of ``docs``.  A
    text without words is its own component; so is a row without an id.
    """
    rows = document_groups(docs, width, percent)
    smallest = rows.filter(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (rows.withColumn("group", F.when(F.col("doc_id").isNotNull(), F.col("group")))
            .join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
