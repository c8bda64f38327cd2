"""Land arriving orders in the raw zone, exactly once.

Two streaming queries read the same order files: one writes the rows with
a valid business date as JSON Lines partitioned by date, the other puts
the rows without one in the rejected folder.  Both use Spark's file sink,
whose commit log makes each micro-batch visible exactly once, and their
checkpoints let a stopped landing resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import strict_date
from shelfwise.plans.lake import RAW_JSON_OPTIONS, Lake
from shelfwise.sinks.files import open_files


def land_orders_stream(spark: SparkSession, source: str, lake: Lake, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Land every order file now in ``source`` that earlier runs did not,
    then return (``availableNow`` trigger)."""
    reader = spark.readStream.schema(schemas.POS_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source).withColumn("business_date", strict_date("order_date"))
    with open_files(spark):
        valid = (orders.where(F.col("business_date").isNotNull())
                 .writeStream.format("json").options(**RAW_JSON_OPTIONS).partitionBy("business_date")
                 .option("checkpointLocation", f"{checkpoint}/valid")
                 .trigger(availableNow=True).start(lake.streamed_orders))
        rejected = (orders.where(F.col("business_date").isNull()).drop("business_date")
                    .writeStream.format("json").options(**RAW_JSON_OPTIONS)
                    .option("checkpointLocation", f"{checkpoint}/rejected")
                    .trigger(availableNow=True).start(lake.streamed_orders_rejected))
        for query in (valid, rejected):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
