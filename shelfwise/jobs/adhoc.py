"""Analyst SQL over the lake and master tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.sql_blocks import ORDER_LINES
from shelfwise.operators.orders import flatten_orders
from shelfwise.plans.catalog import register_views, run_sql
from shelfwise.sources import Tables

MASTER_AND_RAW = ["pos_orders", "stock_snapshots", "products", "suppliers", "warehouses",
                  "safety_stocks"]

# Units and till value sold per date and product category, with the number
# of stores selling and the share of lines whose product is unknown.
CATEGORY_SALES_QUERY = """
SELECT l.business_date, coalesce(p.category, 'UNKNOWN') AS category,
       count(DISTINCT l.store_id) AS stores,
       sum(l.quantity) AS units,
       sum(CAST(l.quantity AS DOUBLE) * l.unit_price) AS till_value,
       avg(CAST(CASE WHEN p.sku IS NULL THEN 1 ELSE 0 END AS DOUBLE)) AS unknown_share
FROM order_lines l LEFT JOIN products p ON p.sku = l.sku
WHERE l.business_date BETWEEN :start AND :end
GROUP BY l.business_date, coalesce(p.category, 'UNKNOWN')
"""


def lake_views(spark: SparkSession, root: str) -> list[str]:
    """Register the raw, master and order-line views analysts query."""
    t = Tables(spark, root)
    frames = {name: t.read(name) for name in MASTER_AND_RAW}
    frames["order_lines"] = flatten_orders(frames["pos_orders"])
    return register_views(spark, frames)


def adhoc_sql(spark: SparkSession, root: str, query: str = CATEGORY_SALES_QUERY,
              args: dict | None = None) -> DataFrame:
    """Run ``query`` with bound parameters over the registered views
    (default: category sales over every business date)."""
    lake_views(spark, root)
    args = args if args is not None else {"start": dt.date(1900, 1, 1),
                                          "end": dt.date(9999, 12, 31)}
    return run_sql(spark, query, args)


CATEGORY_SALES_SQL = f"""
WITH {ORDER_LINES}
SELECT l.business_date, coalesce(p.category, 'UNKNOWN') AS category,
       count(DISTINCT l.store_id) AS stores, CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(CAST(l.quantity AS DOUBLE) * l.unit_price) AS till_value,
       avg(CAST(CASE WHEN p.sku IS NULL THEN 1 ELSE 0 END AS DOUBLE)) AS unknown_share
FROM order_lines l LEFT JOIN products p ON p.sku = l.sku
GROUP BY l.business_date, coalesce(p.category, 'UNKNOWN')"""
