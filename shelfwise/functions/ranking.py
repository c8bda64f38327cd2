"""Global positions without funnelling a table through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts everything in a
single task.  ``sorted_position`` instead range-partitions the rows on the
sort key, numbers rows inside each sorted partition, and adds the number of
rows of all earlier partitions, which is one small row per partition.  The
numbered rows are checkpointed so that both uses see one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def sorted_position(df: DataFrame, order: list[str | Column], name: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ascending).

    Ties keep distinct consecutive positions.  The sort key should be unique
    for a reproducible numbering.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    ranged = ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    # The partition sizes and the rows must come from the same partitioning;
    # a reliable checkpoint fixes it once instead of sampling the range
    # bounds twice.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1).cast("int"))
            .drop("_part", "_mid", "_local", "_offset"))
