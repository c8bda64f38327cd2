"""The sales aggregate maintained as orders arrive, late ones included.

Each micro-batch is handled by ``foreachBatch``:

1. its order lines are written under ``business_date=D/batch_id=N``,
   replacing that folder, so a batch replayed after a failure overwrites
   its own output instead of adding to it;
2. dates that received orders after their day ended are recorded for a
   rerun of the daily job, again keyed by batch.

When all waiting batches are stored, the aggregate is recomputed from the
stored lines, once for each date that they touched, however many batches
brought orders for it.  Which batches the aggregate holds is written down
after it, so a run that stops in between refreshes those dates the next time.

The stream's checkpoint records which files each batch read, so a
restart resumes without losing or re-reading input.  Exact distinct counts
are kept, which a streaming aggregation with state could not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.functions.dates import strict_date
from shelfwise.operators.orders import flatten_orders
from shelfwise.operators.sales import sales_by_sku
from shelfwise.sinks.files import open_files, path_exists, present_dates, replace_dates

STREAM_LINES = T.StructType(schemas.ORDER_LINES.fields + [T.StructField("batch_id", T.LongType())])
RERUN_MARKS = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("late_orders", T.LongType()),
    T.StructField("last_received_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])


class StreamPaths:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.sales = f"{self.root}/sales"
        self.reruns = f"{self.root}/reruns"
        self.refreshed = f"{self.root}/refreshed"


def _process_batch(paths: StreamPaths, batch: DataFrame, batch_id: int) -> None:
    lines = flatten_orders(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    with open_files(batch.sparkSession):
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("business_date", "batch_id").parquet(paths.lines))
    late = (batch.select(F.to_date("received_at").alias("arrived"), "received_at",
                         F.col("order_date"))
            .withColumn("business_date", strict_date("order_date"))
            .where(F.col("arrived") > F.col("business_date"))
            .groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("late_orders"),
                 F.max("received_at").alias("last_received_at"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))
    (late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(paths.reruns))


def refresh_sales(spark: SparkSession, root: str) -> list:
    """Recompute the aggregate of the dates that batches since the last refresh touched; returns those dates."""
    paths = StreamPaths(root)
    if not path_exists(spark, paths.lines):
        return []
    last = -1
    if path_exists(spark, paths.refreshed):
        last = spark.read.schema("batch_id long").parquet(paths.refreshed).agg(F.max("batch_id")).first()[0]
    stored = spark.read.schema(STREAM_LINES).parquet(paths.lines)
    new = stored.where(F.col("batch_id") > last)
    newest = new.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return []
    dates = sorted(present_dates(new))
    replace_dates(sales_by_sku(stored.where(F.col("business_date").isin(dates)).drop("batch_id")), paths.sales,
                  "parquet", dates, one_file_per_date=True, sort=["sku"])
    spark.range(1).select(F.lit(newest).cast("long").alias("batch_id")).write.mode("append").parquet(paths.refreshed)
    return dates


def sales_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Process every order file now in ``source`` that earlier runs did not
    (``availableNow`` trigger), keeping the aggregate under ``root``."""
    paths = StreamPaths(root)
    reader = spark.readStream.schema(schemas.POS_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: _process_batch(paths, df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    refresh_sales(spark, root)


def read_stream_sales(spark: SparkSession, root: str) -> DataFrame:
    """The maintained aggregate."""
    return (spark.read.schema(schemas.SALES).parquet(StreamPaths(root).sales)
            .select(*[f.name for f in schemas.SALES.fields]))


def read_rerun_marks(spark: SparkSession, root: str) -> DataFrame:
    """Dates that late orders changed, with the batch that changed them."""
    return spark.read.schema(RERUN_MARKS).parquet(StreamPaths(root).reruns)
