"""A Merkle manifest of documents: one digest that covers them all, and a proof for each.

The documents of a source, in the order of their ids, are the leaves of a tree
in which up to 16 neighbours share a parent.  The roots of all sources, in the
order of their names, are the leaves of one more tree.  Its root changes
whenever any document does, and the siblings along the way from a document to
the root prove that this document was among those recorded.

A level of the tree is kept in aligned blocks of 256 nodes.  A block holds its
nodes as one string of hexadecimal digests of equal width, so the digests that
have one parent are a substring, and so are those to the left and the right of
a node.  The digests of the blocks are the next level, and so on up to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

WIDTH = 64  # characters of a digest
RUN = 16  # nodes with one parent
BLOCK = RUN * RUN

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document: its columns one by one, each with its length in bytes, or ``-`` for null."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*(field(name) for name in COLUMNS)))


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, from 0 within each ``tree`` in this order, and ``total``, the nodes of the tree.

    The nodes are sorted in ranges, so a tree of any size spreads over many
    tasks; only the sizes of the ranges are added up.
    """
    ranged = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33))
              .checkpoint())
    tree = Window.partitionBy("tree")
    ranges = (ranged.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(F.col("tree").alias("_tree"), F.col("_range").alias("_of"), "_first",
                      F.sum("_n").over(tree).alias("total"),
                      (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n")).alias("_before")))
    return (ranged.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_range") == F.col("_of")))
            .select("tree", (F.col("_at") - F.col("_first") + F.col("_before")).alias("position"), "total",
                    "digest", "item"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather ``tree, position, total, digest, item`` in blocks with the two levels above them.

    ``low`` and ``high`` are a block's nodes and their parents, ``top`` the
    digest of the block.  A level of one node is the last of its tree.
    """
    member = F.struct((F.col("position") % BLOCK).cast("int").alias("place"), "digest", "item")
    text = F.array_join(F.transform("members", lambda m: m["digest"]), "")
    parents = F.array_join(F.transform(
        F.sequence(F.lit(0), F.floor((F.size("members") - 1) / RUN).cast("int")),
        lambda run: digest(F.substring(F.col("low"), run * RUN * WIDTH + 1, F.lit(RUN * WIDTH)))), "")
    return (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
            .agg(F.first("total").alias("total"), F.array_sort(F.collect_list(member)).alias("members"))
            .withColumn("low", text)
            .withColumn("high", F.when(F.col("total") > 1, parents).otherwise(F.col("low")))
            .withColumn("top", F.when(F.col("total") > RUN, digest(F.col("high"))).otherwise(F.col("high")))
            .checkpoint())


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all levels, from the leaves up; each tree has one block in the last."""
    levels = [_blocks(nodes)]
    while levels[-1].filter(F.col("total") > BLOCK).limit(1).count():
        levels.append(_blocks(levels[-1].select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("top").alias("digest"), F.lit(None).cast("string").alias("item"))))
    return levels


def _siblings(level: str, start: Column, place: Column) -> Column:
    """What stands left and right of a node in the run that starts at ``start``."""
    run = F.substring(F.col(level), start * WIDTH + 1, F.lit(RUN * WIDTH))
    return F.struct(F.substring(run, F.lit(1), place * WIDTH).alias("left"),
                    F.substring(run, place * WIDTH + WIDTH + 1, F.lit(RUN * WIDTH)).alias("right"))


def _members(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf as ``tree, item, digest, path`` and the columns of ``above``.

    ``above`` has a row for each tree with its ``path`` from there on.  A path
    lists the siblings of a node and of each node above it.
    """
    above = above.withColumn("position", F.lit(0).cast("long"))
    carried = [name for name in above.columns if name not in ("tree", "position", "path")]
    place = F.col("member.place")
    own = F.filter(F.array(
        F.when(F.col("total") > 1, _siblings("low", place - place % RUN, place % RUN)),
        F.when(F.col("total") > RUN, _siblings("high", F.lit(0), F.floor(place / RUN).cast("int")))),
        lambda siblings: siblings.isNotNull())
    for blocks in reversed(levels):
        up = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("path").alias("_above"),
                          *carried)
        above = (blocks.join(up, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
                 .select("tree", "block", "total", "low", "high", "_above", *carried, F.explode("members").alias("member"))
                 .select("tree", (F.col("block") * BLOCK + place).alias("position"), F.concat(own, "_above").alias("path"),
                         F.col("member.digest").alias("digest"), F.col("member.item").alias("item"), *carried))
        carried = [name for name in carried if name not in ("digest", "item")]
        if blocks is not levels[0]:
            above = above.drop("digest", "item")
    return above


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Record ``docs`` in a manifest and check the texts of column ``received`` against it.

    Returns for each row ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``: its digest, the roots of its source and of all, a
    digest of the siblings on its path, the root that follows from the received
    text and those siblings, and whether that is the recorded root.  Nulls have
    a digest of their own, a null source comes first and so does a null id.
    Rows of one id are ordered by their digests, so repeated rows and any order
    of the input give the same root.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    same = F.col(received).eqNullSafe(F.col("text"))
    leaves = docs.select(
        F.col("source").alias("tree"), "doc_id", leaf_digest().alias("digest"),
        F.when(~same, leaf_digest(text=F.col(received))).alias("other")).checkpoint()
    leaves = leaves.select("tree", "doc_id", "digest", F.struct("doc_id", "other").alias("item"))
    trees = _levels(numbered(leaves, "doc_id", "digest"))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("item"))
    top = _levels(numbered(subroots, "item"))
    root = top[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                          F.col("top").alias("root"))
    sources = _members(top, root).select(F.col("item").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    sides = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.coalesce("item.other", "digest"),
                         lambda node, s: digest(F.concat(s["left"], node, s["right"])))
    return _members(trees, sources).select(
        F.col("item.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        digest(sides).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
