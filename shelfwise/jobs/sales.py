"""Jobs over the raw POS orders: reading, flattening, the sales aggregate
and the intake checks and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_range, strict_date
from shelfwise.jobs.sql_blocks import ORDER_LINES, SALES, STRICT_ORDER_DATE, STRICT_SNAPSHOT_DATE
from shelfwise.operators import orders as ops
from shelfwise.operators import deliveries
from shelfwise.operators import sales as sales_ops
from shelfwise.sources import Tables
from shelfwise.sources.orders import read_pos_orders as parse_orders


def read_pos_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders with their declared schema, parsed date and item count."""
    return parse_orders(Tables(spark, root).pos_orders)


READ_POS_ORDERS_SQL = f"""
SELECT order_id, store_id, order_date AS order_date_raw,
       {STRICT_ORDER_DATE} AS business_date, items, received_at,
       CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
FROM pos_orders"""


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order line with the SKU fallback."""
    return ops.flatten_orders(Tables(spark, root).pos_orders)


FLATTEN_ORDERS_SQL = f"WITH {ORDER_LINES} SELECT * FROM order_lines"


def aggregate_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per business date and SKU over every order line."""
    return deliveries.exact_sales(Tables(spark, root).pos_orders)


SALES_BY_SKU_SQL = f"WITH {ORDER_LINES}, {SALES} SELECT * FROM sales"


def sales_by_sku_approx(spark: SparkSession, root: str) -> DataFrame:
    """The sales aggregate with approximate distinct order and store counts."""
    return sales_ops.sales_by_sku_approx(ops.flatten_orders(Tables(spark, root).pos_orders))


def rank_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each SKU within its date by quantity sold."""
    return sales_ops.rank_sales(aggregate_daily_sales(spark, root).select(
        "business_date", "sku", "total_quantity"))


RANK_SALES_SQL = f"""
WITH {ORDER_LINES}, {SALES}
SELECT business_date, sku, total_quantity,
       CAST(row_number() OVER (PARTITION BY business_date
            ORDER BY total_quantity DESC NULLS LAST, sku) AS INTEGER) AS sales_rank
FROM sales"""


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: SKUs sold, total quantity and total value."""
    return sales_ops.sales_summary(aggregate_daily_sales(spark, root))


SALES_SUMMARY_SQL = f"""
WITH {ORDER_LINES}, {SALES}
SELECT business_date, CAST(count(*) AS BIGINT) AS skus,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity, sum(total_value) AS total_value
FROM sales GROUP BY business_date"""


def placeholder_products(spark: SparkSession, root: str) -> DataFrame:
    """Fallback product master invented from the sales ranking."""
    return sales_ops.placeholder_products(aggregate_daily_sales(spark, root).select(
        "business_date", "sku", "total_quantity"))


PLACEHOLDER_PRODUCTS_SQL = f"""
WITH {ORDER_LINES}, {SALES}
SELECT business_date, sku,
       'Produit ' || CAST(row_number() OVER (PARTITION BY business_date
            ORDER BY total_quantity DESC NULLS LAST, sku) - 1 AS VARCHAR) AS product_name,
       'Catégorie A' AS category, 'SUP_001' AS supplier_id,
       CAST(100.00 AS DECIMAL(10,2)) AS unit_price, CAST(50 AS INTEGER) AS safety_stock_qty
FROM sales"""


def nest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order documents rebuilt from the flat lines."""
    return ops.nest_orders(ops.flatten_orders(Tables(spark, root).pos_orders))


NEST_ORDERS_SQL = f"""
WITH {ORDER_LINES}
SELECT order_id, store_id, business_date,
       list({{'sku': sku, 'quantity': quantity, 'unit_price': unit_price}}
            ORDER BY sku NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST) AS items
FROM order_lines GROUP BY order_id, store_id, business_date"""


def intake_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per business date: orders, stores, items, stock rows and value."""
    t = Tables(spark, root)
    return ops.intake_stats(t.pos_orders, t.stock_snapshots)


INTAKE_STATS_SQL = f"""
WITH o AS (
  SELECT {STRICT_ORDER_DATE} AS business_date, store_id,
         coalesce(len(items), 0) AS n_items,
         list_sum(list_transform(list_filter(items, lambda x: x.quantity IS NOT NULL AND x.unit_price IS NOT NULL),
                                 lambda x: CAST(x.quantity AS DOUBLE) * x.unit_price)) AS value
  FROM pos_orders),
s AS (SELECT {STRICT_SNAPSHOT_DATE} AS business_date, count(*) AS stock_rows FROM stock_snapshots GROUP BY 1)
SELECT o.business_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(sum(n_items) AS BIGINT) AS items,
       CAST(coalesce(any_value(s.stock_rows), 0) AS BIGINT) AS stock_rows,
       sum(value) AS total_value
FROM o LEFT JOIN s ON s.business_date = o.business_date
WHERE o.business_date IS NOT NULL
GROUP BY o.business_date"""


def check_inputs(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per requested date (default: from the first to one week past the last
    order date), whether orders, order lines and stock are present."""
    t = Tables(spark, root)
    orders = t.pos_orders
    if start is None or end is None:
        bounds = (orders.select(strict_date("order_date").alias("d"))
                  .agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first())
        start = start or bounds.lo
        end = end or (bounds.hi + dt.timedelta(days=7))
    return ops.check_inputs(date_range(spark, start, end), orders, t.stock_snapshots)


CHECK_INPUTS_SQL = f"""
WITH o AS (SELECT {STRICT_ORDER_DATE} AS d, coalesce(len(items), 0) AS n FROM pos_orders),
bounds AS (SELECT min(d) AS lo, max(d) + 7 AS hi FROM o),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS business_date
         FROM bounds),
oc AS (SELECT d, count(*) AS orders, sum(n) AS lines FROM o WHERE d IS NOT NULL GROUP BY d),
sc AS (SELECT {STRICT_SNAPSHOT_DATE} AS d, count(*) AS stock_rows FROM stock_snapshots GROUP BY 1),
j AS (
  SELECT days.business_date, CAST(coalesce(oc.orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(oc.lines, 0) AS BIGINT) AS lines,
         CAST(coalesce(sc.stock_rows, 0) AS BIGINT) AS stock_rows
  FROM days LEFT JOIN oc ON oc.d = days.business_date LEFT JOIN sc ON sc.d = days.business_date
)
SELECT *, orders > 0 AND lines > 0 AND stock_rows > 0 AS ok,
       CASE WHEN orders = 0 THEN 'no orders' WHEN lines = 0 THEN 'no order lines'
            WHEN stock_rows = 0 THEN 'no stock' END AS reason
FROM j"""


def late_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business dates that received orders after their day ended."""
    return ops.late_order_dates(Tables(spark, root).pos_orders)


LATE_ORDER_DATES_SQL = f"""
WITH o AS (SELECT {STRICT_ORDER_DATE} AS business_date, received_at,
                  coalesce(len(items), 0) AS n FROM pos_orders)
SELECT business_date, CAST(count(*) AS BIGINT) AS late_orders,
       CAST(sum(n) AS BIGINT) AS late_lines, max(received_at) AS last_received_at,
       CAST(date_diff('day', business_date, CAST(max(received_at) AS DATE)) AS INTEGER) AS days_late_max
FROM o WHERE business_date IS NOT NULL AND CAST(received_at AS DATE) > business_date
GROUP BY business_date"""


def duplicate_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order ids delivered more than once, re-sends told from conflicts."""
    return ops.duplicate_order_audit(Tables(spark, root).pos_orders)


DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (store_id, order_date, items, received_at)) AS BIGINT) AS versions,
       count(DISTINCT (store_id, order_date, items)) > 1 AS conflicting,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM pos_orders GROUP BY order_id HAVING count(*) > 1"""
