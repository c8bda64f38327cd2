"""Jobs over the order history: repeated deliveries settled, small files compacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import strict_date
from shelfwise.jobs.sql_blocks import ORDER_LINES, SALES, STRICT_ORDER_DATE
from shelfwise.operators import deliveries
from shelfwise.operators.orders import flatten_orders
from shelfwise.session import checked_broadcast, new_run_dir
from shelfwise.sinks.files import open_files
from shelfwise.sinks.history import DatedHistory
from shelfwise.sources import Tables


def settle_resent_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales with every store order counted once, beside those of all deliveries.

    Writes settled orders by business date to ``<out>/settled``, and to
    ``<out>/set_apart`` the deliveries that later ones replaced and those that
    contradict each other.  ``out`` is a fresh folder by default.
    """
    orders, out = Tables(spark, root).pos_orders, out or new_run_dir(spark, "settled")
    # Most orders come once; only the others are compared and joined.
    hashes = checked_broadcast(deliveries.repeated_hashes(orders).checkpoint(), deliveries.MOST_HASHES)
    several, single = deliveries.split_repeated(orders, hashes)
    marked = deliveries.with_delivery_state(several, deliveries.repeated_orders(several).checkpoint())
    settled = single.unionByName(deliveries.settled_orders(marked)).withColumn("business_date", strict_date("order_date"))
    with open_files(spark):
        settled.write.partitionBy("business_date").parquet(f"{out}/settled")
    marked.where("state IN ('replaced', 'unresolved')").write.partitionBy("state").parquet(f"{out}/set_apart")
    settled = spark.read.schema(schemas.POS_ORDERS).parquet(f"{out}/settled")
    return deliveries.compare_settled_sales(flatten_orders(orders), flatten_orders(settled))


SETTLED_SALES_SQL = f"""
WITH {ORDER_LINES}, {SALES},
latest AS (
  SELECT DISTINCT order_id, store_id, order_date, items FROM pos_orders
  QUALIFY received_at = max(received_at) OVER (PARTITION BY order_id)),
settled_lines AS (
  SELECT {STRICT_ORDER_DATE} AS business_date, unnest(items) AS i
  FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY order_id) = 1)),
settled AS (
  SELECT business_date, coalesce(i.sku, i.product_id, '') AS sku, CAST(sum(i.quantity) AS BIGINT) AS quantity,
         sum(CAST(i.quantity AS DOUBLE) * i.unit_price) AS amount
  FROM settled_lines GROUP BY ALL)
SELECT s.business_date, s.sku, s.total_quantity AS delivered_quantity, t.quantity AS settled_quantity,
       s.total_value AS delivered_value, t.amount AS settled_value
FROM sales s LEFT JOIN settled t ON t.business_date = s.business_date AND t.sku = s.sku"""


def compact_order_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Store order lines as they arrived, day by day, then compact them; files and rows of each date."""
    orders = Tables(spark, root).pos_orders.withColumn("arrival_day", F.to_date("received_at"))
    history = DatedHistory(spark, history_root or new_run_dir(spark, "history"), schemas.ORDER_LINES)
    history.append(flatten_orders(orders, keep=("arrival_day",)), "arrival_day")
    before = history.file_counts().withColumnRenamed("files", "files_before").drop("bytes").checkpoint()
    history.compact()
    history.remove_replaced()
    after = history.file_counts().withColumnRenamed("files", "files_after").drop("bytes")
    lines = history.read().groupBy("business_date").agg(
        F.count(F.lit(1)).alias("order_lines"), F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("total_quantity"))
    return lines.join(before, "business_date").join(after, "business_date").select(
        "business_date", "order_lines", "orders", "total_quantity", "files_before", "files_after")


# One file for each day of arrival before, and one for each date after: no date of these tables reaches 128 MB.
COMPACTED_HISTORY_SQL = f"""
WITH {ORDER_LINES},
arrivals AS (
  SELECT {STRICT_ORDER_DATE} AS business_date, count(DISTINCT CAST(received_at AS DATE)) AS files
  FROM pos_orders WHERE len(items) > 0 GROUP BY ALL)
SELECT l.business_date, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, any_value(a.files) AS files_before, 1 AS files_after
FROM order_lines l JOIN arrivals a ON a.business_date = l.business_date GROUP BY l.business_date"""
