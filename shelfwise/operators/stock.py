"""Stock per date and SKU, and the dense stock grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, strict_date
from shelfwise.session import checked_broadcast


def stock_by_sku(stock: DataFrame, date_name: str = "snapshot_date") -> DataFrame:
    """Summed ``available_qty`` per date and exact SKU over all warehouses.

    Duplicates count, nulls are ignored (null when all are null), negative
    stock is summed as given; ``reserved_qty`` is not used.  ``date_name``
    lets the plan key the result as ``business_date`` so it shares the
    sales aggregate's hash partitioning and the join needs no extra shuffle.
    """
    return (stock.select(strict_date("snapshot_date").alias(date_name),
                         "sku", "warehouse_id", "available_qty")
            .where(F.col(date_name).isNotNull())
            .groupBy(date_name, "sku")
            .agg(F.sum("available_qty").cast("long").alias("current_stock"),
                 F.countDistinct("warehouse_id").alias("warehouses")))


def stock_quantity_by_sku(stock: DataFrame) -> DataFrame:
    """``current_stock`` per ``business_date`` and SKU, for the reorder plan."""
    return (stock.select(strict_date("snapshot_date").alias("business_date"),
                         "sku", "available_qty")
            .where(F.col("business_date").isNotNull())
            .groupBy("business_date", "sku")
            .agg(F.sum("available_qty").cast("long").alias("current_stock")))


def stock_grid(stock: DataFrame, warehouses: DataFrame, products: DataFrame,
               start, end) -> DataFrame:
    """Every active warehouse with every active product for each date from
    ``start`` to ``end``.

    ``available_qty`` and ``reserved_qty`` are the sums of the matching
    stock rows (same date, warehouse and exact SKU; nulls ignored), 0 when
    there are none.  Stock rows of unknown SKUs or inactive warehouses do
    not appear.  Active means ``is_active`` true; null is not active.

    The grid is the product of its three sides by definition.  Warehouses and
    dates are paired first and spread over all tasks, so that the products,
    the side that is sent to every task when it is small enough, multiply
    there.  Stock is aggregated before the one join on the grid's keys.
    """
    s, e = as_date(start), as_date(end)
    days = F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY")))
    tasks = warehouses.sparkSession.sparkContext.defaultParallelism
    places = (warehouses.where(F.col("is_active") == F.lit(True)).select("warehouse_id").distinct()
              .select("warehouse_id", days.alias("snapshot_date"))
              .repartition(tasks, "warehouse_id", "snapshot_date"))
    skus = checked_broadcast(products.where(F.col("is_active") == F.lit(True)).select("sku").distinct())
    grid = places.crossJoin(skus)
    sums = (stock.select(strict_date("snapshot_date").alias("snapshot_date"),
                         "warehouse_id", "sku", "available_qty", "reserved_qty")
            .where(F.col("snapshot_date").between(F.lit(s), F.lit(e)))
            .groupBy("snapshot_date", "warehouse_id", "sku")
            .agg(F.sum("available_qty").cast("long").alias("available_qty"),
                 F.sum("reserved_qty").cast("long").alias("reserved_qty")))
    return (grid.join(sums, ["snapshot_date", "warehouse_id", "sku"], "left")
            .select("snapshot_date", "warehouse_id", "sku",
                    F.coalesce("available_qty", F.lit(0)).cast("long").alias("available_qty"),
                    F.coalesce("reserved_qty", F.lit(0)).cast("long").alias("reserved_qty")))


def warehouse_stock_alerts(stock: DataFrame, safety_stocks: DataFrame) -> DataFrame:
    """Per date, warehouse and SKU with a stock policy: summed available stock
    checked against the warehouse's safety stock, reorder point and maximum.

    One row per alert: ``BELOW_SAFETY_STOCK`` (stock < safety stock),
    ``BELOW_REORDER_POINT`` (stock < reorder point) and ``ABOVE_MAX_STOCK``
    (stock > maximum), all strict; unset limits and all-null stock never
    fire.  Policy copies are collapsed first; stock is aggregated before the
    join, which then pairs one row per key on each side.
    """
    policy = (safety_stocks.select("sku", "warehouse_id", "safety_stock_qty", "reorder_point",
                                   "max_stock_qty").dropDuplicates(["sku", "warehouse_id"]))
    sums = (stock.select(strict_date("snapshot_date").alias("business_date"), "warehouse_id",
                         "sku", "available_qty")
            .where(F.col("business_date").isNotNull())
            .groupBy("business_date", "warehouse_id", "sku")
            .agg(F.sum("available_qty").cast("long").alias("available_qty")))
    q = F.col("available_qty")
    checks = F.array(
        F.when(q < F.col("safety_stock_qty"), F.lit("BELOW_SAFETY_STOCK")),
        F.when(q < F.col("reorder_point"), F.lit("BELOW_REORDER_POINT")),
        F.when(q > F.col("max_stock_qty"), F.lit("ABOVE_MAX_STOCK")))
    return (sums.join(policy, ["warehouse_id", "sku"], "inner")
            .select("business_date", "warehouse_id", "sku", "available_qty", "safety_stock_qty",
                    "reorder_point", "max_stock_qty",
                    F.explode(F.filter(checks, lambda a: a.isNotNull())).alias("alert")))
