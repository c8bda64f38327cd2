"""Raw POS orders: one row per order with a nested ``items`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import strict_date


def with_business_date(orders: DataFrame) -> DataFrame:
    """Add ``business_date`` parsed strictly from ``order_date``."""
    return orders.withColumn("business_date", strict_date("order_date"))


def read_pos_orders(orders: DataFrame) -> DataFrame:
    """Raw orders as read, with the parsed business date and item count.

    Keeps every row (repeats included): ``order_date_raw`` is the stored
    text, ``business_date`` its strict parse, ``item_count`` the number of
    items (0 for null or empty ``items``).
    """
    return orders.select(
        "order_id", "store_id",
        F.col("order_date").alias("order_date_raw"),
        strict_date("order_date").alias("business_date"),
        "items", "received_at",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count")
    ).withColumn("item_count", F.greatest(F.col("item_count"), F.lit(0)))


def read_orders_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read orders written as JSON with the declared nested schema.

    ``multiline=True`` reads a file holding one JSON array of orders (each
    element becomes a row); the default reads splittable JSON Lines.  An
    unreadable record fails the read instead of turning into nulls.
    """
    return (spark.read.schema(schemas.POS_ORDERS)
            .option("multiLine", multiline)
            .option("mode", "FAILFAST")
            .json(path))
