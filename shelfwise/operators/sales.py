"""Sales per business date and SKU, and what is derived from it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.operators.orders import flatten_orders, order_skus

SALES_KEYS = ["business_date", "sku"]


def _line_value() -> F.Column:
    return F.col("quantity").cast("double") * F.col("unit_price")


def sales_by_sku(lines: DataFrame) -> DataFrame:
    """Aggregate order lines per business date and SKU.

    ``total_quantity`` (null when every quantity is null), exact distinct
    ``num_orders`` and ``num_stores``, ``avg_quantity_per_order`` (mean per
    line) and ``total_value`` (quantity times the till price, over lines
    where both are set).  Spark plans the two distinct counts with one
    ``Expand`` and partial aggregates keyed by the distinct value as well, so
    a SKU that dominates the sales is still spread over many tasks.
    """
    return (lines.groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("order_id").alias("num_orders"),
                 F.countDistinct("store_id").alias("num_stores"),
                 F.avg("quantity").alias("avg_quantity_per_order"),
                 F.sum(_line_value()).alias("total_value")))


def _orders_of_skus(orders: DataFrame) -> DataFrame:
    """One row for each order row with a valid business date and each SKU on it."""
    return (orders.select("order_id", "store_id", strict_date("order_date").alias("business_date"),
                          F.explode(F.array_distinct(order_skus())).alias("sku"))
            .where(F.col("business_date").isNotNull()))


def sales_of_orders(orders: DataFrame, repeated: DataFrame) -> DataFrame:
    """``sales_by_sku`` of the lines of ``orders``, which need not keep order ids apart.

    Every order row with a SKU counts once.  That counts orders that stand on
    several rows too often, so what is too much is taken off again: ``repeated``
    holds at least all rows of those orders.  Only stores are kept apart, which
    are few beside orders; quantities and values are added up on their own.
    """
    again = (_orders_of_skus(repeated).where(F.col("order_id").isNotNull())
             .groupBy(*SALES_KEYS, "order_id").agg((1 - F.count(F.lit(1))).alias("orders")).where("orders < 0"))
    counts = (_orders_of_skus(orders).groupBy(*SALES_KEYS, "store_id").agg(F.count("order_id").alias("orders"))
              .unionByName(again.drop("order_id"), allowMissingColumns=True)
              .groupBy(*SALES_KEYS).agg(F.sum("orders").alias("num_orders"), F.count("store_id").alias("num_stores")))
    sums = (flatten_orders(orders).groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.avg("quantity").alias("avg_quantity_per_order"),
                 F.sum(_line_value()).alias("total_value")))
    return sums.join(counts, SALES_KEYS).select(
        *SALES_KEYS, "total_quantity", "num_orders", "num_stores", "avg_quantity_per_order", "total_value")


def sales_by_sku_approx(lines: DataFrame, precision: int = 12) -> DataFrame:
    """``sales_by_sku`` with distinct counts from HyperLogLog sketches.

    Every aggregate is then an ordinary mergeable partial aggregate: no
    ``Expand`` and no shuffle of distinct values, which matters for long
    histories.  A sketch holds few bytes for a small count, which it gives
    exactly, and at most 2 to the power ``precision`` registers; 12 keeps
    large counts within about 3%.
    """
    return (lines.groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(precision))).alias("num_orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("store_id", F.lit(precision))).alias("num_stores"),
                 F.avg("quantity").alias("avg_quantity_per_order"),
                 F.sum(_line_value()).alias("total_value")))


def sales_quantity_by_sku(lines: DataFrame) -> DataFrame:
    """Only ``total_quantity`` per date and SKU: what the reorder plan needs.

    Skips the distinct counts entirely, so the plan never pays for them.
    """
    return (lines.groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity")))


def sales_value_by_sku(lines: DataFrame) -> DataFrame:
    """``total_quantity`` and ``total_value`` per date and SKU, without the distinct counts."""
    return (lines.groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum(_line_value()).alias("total_value")))


def sales_quantity_when_sent(lines: DataFrame) -> DataFrame:
    """``sales_quantity_by_sku`` with the part that had arrived in time.

    ``lines`` carry ``late``.  One pass gives the quantity of all lines, and
    quantity and number of those that were not late.
    """
    in_time = ~F.col("late")
    return (lines.groupBy(*SALES_KEYS)
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.sum(F.when(in_time, F.col("quantity"))).cast("long").alias("sent_quantity"),
                 F.count_if(in_time).alias("sent_lines")))


def _sales_order():
    return Window.partitionBy("business_date").orderBy(
        F.col("total_quantity").desc_nulls_last(), F.col("sku").asc())


def rank_sales(sales: DataFrame) -> DataFrame:
    """Position of each SKU within its date by quantity sold (1..n, no gaps)."""
    return sales.select("business_date", "sku", "total_quantity",
                        F.row_number().over(_sales_order()).cast("int").alias("sales_rank"))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Per date: SKUs sold, total quantity and total sales value."""
    return (sales.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("skus"),
                 F.sum("total_quantity").cast("long").alias("total_quantity"),
                 F.sum("total_value").alias("total_value")))


def placeholder_products(sales: DataFrame,
                         unit_price: Decimal = Decimal("100.00"),
                         safety_stock: int = 50) -> DataFrame:
    """Fallback product master invented from the sales when the real one is
    unavailable: ``Produit {i}`` numbered from 0 by sales rank within the date.

    Used only when the caller asks for it.  The ranking window sorts one
    date's SKUs in one task; a date holds at most the SKUs sold that day.
    """
    rank = F.row_number().over(_sales_order()) - 1
    return sales.select(
        "business_date", "sku",
        F.concat(F.lit("Produit "), rank.cast("string")).alias("product_name"),
        F.lit("Catégorie A").alias("category"),
        F.lit("SUP_001").alias("supplier_id"),
        F.lit(unit_price).cast("decimal(10,2)").alias("unit_price"),
        F.lit(safety_stock).cast("int").alias("safety_stock_qty"))


def store_sales(lines: DataFrame) -> DataFrame:
    """Per business date and store: orders, lines, units and till value.

    A dominant store is summed by partial aggregates in every task before
    the shuffle, so it costs one row per task, not its lines; the one
    distinct count (orders) is keyed by order id as well.
    """
    return (lines.groupBy("business_date", "store_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum(_line_value()).alias("till_value")))


def days_of_cover(sales_qty: DataFrame, stock_qty: DataFrame, window_days: int = 7) -> DataFrame:
    """Per date and SKU with stock: how many days the summed stock lasts at
    the average daily quantity sold over the last ``window_days`` days.

    ``avg_daily_sales`` divides the units of the trailing window (days
    without sales count as zero) by its length; ``days_of_cover`` is null
    when nothing was sold in the window.  The window is a range over the
    date within each SKU: one SKU holds at most one row per day, so a
    window partition is bounded by the calendar, however much it sells.
    """
    day = F.datediff(F.col("business_date"), F.lit("1970-01-01"))
    trailing = (Window.partitionBy("sku").orderBy(day)
                .rangeBetween(-(window_days - 1), 0))
    daily = (stock_qty.select("business_date", "sku", "current_stock")
             .join(sales_qty.select("business_date", "sku", "total_quantity"),
                   ["business_date", "sku"], "full_outer"))
    avg = (F.coalesce(F.sum("total_quantity").over(trailing), F.lit(0)).cast("double")
           / F.lit(float(window_days)))
    return (daily.withColumn("avg_daily_sales", avg)
            .where(F.col("current_stock").isNotNull())
            .select("business_date", "sku", "current_stock", "avg_daily_sales",
                    F.when(F.col("avg_daily_sales") > 0,
                           F.col("current_stock") / F.col("avg_daily_sales"))
                    .alias("days_of_cover")))
