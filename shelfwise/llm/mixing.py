"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` that says how often the mix
takes it.  Of all rates that give each source its target number of words, the
chosen ones stay closest to 1, in relative entropy.  They are exponentially
tilted by document size: ``most * e / (most - 1 + e)`` with
``e = exp(tilt * size / mean size)``.  One tilt for each source solves the
convex dual problem; Newton steps find all tilts at once from aggregates.
Rates are then rounded into whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"

# Documents of one source and size are rounded in groups of about this many.
GROUP_ROWS = 10_000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources by code point, null last, take the ``weights`` in turn and share
    the total size by them.  No target exceeds ``most`` times its source's
    size; the excess goes to the other sources by weight.  The table holds one
    row a source, so its positions and sums may use a single window.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sized = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # Sources reach their cap in the order of size / weight.  With the first k
    # capped, the rest share what is left; the first k for which no further
    # source would exceed its cap is right.
    by_cap = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, every = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    share = left / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    held = (sized.withColumn("_share", share)
            .withColumn("_free", F.col("_share") * F.col("_weight") <= most * F.col("source_size")))
    level = F.min(F.when(F.col("_free"), F.struct(F.col("source_size") / F.col("_weight"),
                                                  F.col("_share").alias("share")))).over(every)["share"]
    return (held.withColumn("target", F.least(F.coalesce(level * F.col("_weight"), most * F.col("source_size")),
                                              most * F.col("source_size")).cast("double"))
            .drop("_weight", "_share", "_free"))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    """The tilted rate; written with exp of a negative number so that it never overflows."""
    down = F.exp(-F.abs(tilt * size))
    return most * F.when(tilt > 0, 1 / (1 + (most - 1) * down)).otherwise(down / (most - 1 + down))


def tilts(classes: DataFrame, targets: DataFrame, most: float = 3.0, steps: int = 60) -> DataFrame:
    """Solve for each source's tilt: ``source_no, mean_size, target, tilt``.

    ``classes`` counts the documents ``n`` of each ``source_no`` and ``size``.
    Newton steps run for all sources together; a step that leaves the interval
    known to hold the root is replaced by its middle.  A source whose target is
    its cap needs the full rate, an endless tilt.
    """
    state = (targets.withColumn("tilt", F.lit(0.0)).withColumn("low", F.lit(-700.0))
             .withColumn("high", F.lit(700.0)).checkpoint())
    for _ in range(steps):
        z = F.col("size") / F.col("mean_size")
        rate = _rate(F.col("tilt"), z, most)
        sums = (classes.join(F.broadcast(state.select("source_no", "mean_size", "tilt")), "source_no")
                .groupBy("source_no")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                     F.sum(F.col("n") * F.col("size") * z * rate * (1 - rate / most)).alias("slope")))
        off = F.coalesce("taken", F.lit(0.0)) - F.col("target")
        step = F.col("tilt") - off / F.col("slope")
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        inside = (F.col("slope") > 0) & (step > low) & (step < high)
        near = F.abs(off) <= 1e-6 * F.col("target") + 1e-6
        state = (state.join(sums, "source_no", "left")
                 .select("source_no", "mean_size", "target", low.alias("low"), high.alias("high"),
                         F.when(near, F.col("tilt")).when(inside, step).otherwise((low + high) / 2)
                         .alias("tilt"), near.alias("near"))).checkpoint()
        if state.filter(~F.col("near") & (F.col("high") - F.col("low") > 1e-9)).isEmpty():
            break
    return state.select("source_no", "mean_size", "target", "tilt")


def _round_classes(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size of one source, largest first; what rounding leaves goes to the next."""
    classes = classes.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, rate, most in zip(classes["size"], classes["n"], classes["rate"], classes["most"], strict=True):
        wanted = n * rate + (owed / size if size else 0.0)
        took = int(min(max(round(wanted), 0), n * int(most)))
        owed = (wanted - took) * size if size else 0.0
        copies.append(took)
    return classes[["source_no", "size", "n"]].assign(total=copies)


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Say how often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns a row for each row: ``doc_id, source, text_hash, size, source_size,
    target, copies, taken``.  ``size`` counts the words of the text (null: 0),
    ``copies`` is 0 to ``most``, ``taken`` the words of all copies.  Among equal
    sizes of a source the choice goes by a hash of id and text, so a rerun on
    the same rows gives the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size")).checkpoint()
    counted = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                           F.sum("n").alias("docs"))
    # Sources are numbered, as a null source joins with nothing.
    targets = (source_targets(totals, weights, most)
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("mean_size", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)))
               .checkpoint())
    named = F.broadcast(targets.select(F.col("source").alias("_source"), "source_no"))
    classes = (counted.join(named, F.col("source").eqNullSafe(F.col("_source")))
               .select("source_no", "size", "n").checkpoint())
    solved = tilts(classes, targets.select("source_no", "mean_size", "target"), most)
    rated = (classes.join(F.broadcast(solved), "source_no")
             .select("source_no", "size", "n", F.lit(float(most)).alias("most"),
                     _rate(F.col("tilt"), F.col("size") / F.col("mean_size"), most).alias("rate")))
    rounded = rated.groupBy("source_no").applyInPandas(
        _round_classes, "source_no int, size long, n long, total long")
    # The documents of one source and size share its copies evenly.  A large
    # class is cut into groups by hash, each with its part of the remainder.
    mark = F.xxhash64("doc_id", "text_hash")
    salt = F.pmod(F.shiftrightunsigned(mark, 8), F.ceil(F.col("n") / GROUP_ROWS).cast("long"))
    group = Window.partitionBy("source_no", "size", "_salt")
    part = F.count(F.lit(1)).over(group) * F.pmod("total", "n") / F.col("n")
    offset = F.pmod(F.xxhash64("size", "_salt"), F.lit(1000)) / 1000
    extra = F.row_number().over(group.orderBy("_mark", "doc_id")) <= F.floor(part + offset + 1e-9)
    return (rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .join(rounded, ["source_no", "size"]).withColumns({"_mark": mark, "_salt": salt})
            .withColumn("copies", (F.floor(F.col("total") / F.col("n")) + extra.cast("int")).cast("int"))
            .join(F.broadcast(targets.select("source_no", "source_size", "target")), "source_no")
            .select("doc_id", "source", "text_hash", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` says.

    Rows that repeat both id and text get the same number of copies.
    """
    copies = (mixed.groupBy("doc_id", "text_hash").agg(F.max("copies").alias("_copies"))
              .filter("_copies > 0").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return (docs.join(copies, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(docs.columns))
