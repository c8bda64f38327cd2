"""Audits of the intake, the stock policy and the purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.purchasing import SUPPLIER_TOTALS, plan_and_lines
from shelfwise.jobs.sql_blocks import (ORDER_LINES, PLAN_CTES, PURCHASE_LINES, STRICT_AS_OF_DATE,
                                       STRICT_SNAPSHOT_DATE)
from shelfwise.operators import demand
from shelfwise.operators import orders as order_ops
from shelfwise.operators import purchasing
from shelfwise.operators import sales as sales_ops
from shelfwise.operators import stock as stock_ops
from shelfwise.session import checked_broadcast
from shelfwise.sources import Tables


def purchase_orders_below_minimum(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders below their supplier's minimum order value."""
    t = Tables(spark, root)
    _, lines, suppliers = plan_and_lines(t)
    return purchasing.below_minimum_order_value(purchasing.supplier_totals(lines), suppliers)


BELOW_MINIMUM_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}, {SUPPLIER_TOTALS}
SELECT t.business_date, t.supplier_id, t.supplier_name, t.lines, t.total_value,
       s.min_order_value, CAST(s.min_order_value - t.total_value AS DECIMAL(38,2)) AS shortfall
FROM supplier_totals t JOIN suppliers s ON s.supplier_id = t.supplier_id
WHERE s.min_order_value IS NOT NULL AND t.total_value < s.min_order_value"""


def warehouse_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stock against each warehouse's safety stock, reorder point and maximum."""
    t = Tables(spark, root)
    return stock_ops.warehouse_stock_alerts(t.stock_snapshots, t.safety_stocks)


WAREHOUSE_STOCK_ALERTS_SQL = f"""
WITH sums AS (
  SELECT {STRICT_SNAPSHOT_DATE} AS business_date, warehouse_id, sku,
         CAST(sum(available_qty) AS BIGINT) AS available_qty
  FROM stock_snapshots GROUP BY ALL
),
policy AS (SELECT DISTINCT sku, warehouse_id, safety_stock_qty, reorder_point, max_stock_qty
           FROM safety_stocks),
j AS (SELECT s.*, p.safety_stock_qty, p.reorder_point, p.max_stock_qty
      FROM sums s JOIN policy p ON p.sku = s.sku AND p.warehouse_id = s.warehouse_id
      WHERE s.business_date IS NOT NULL)
SELECT business_date, warehouse_id, sku, available_qty, safety_stock_qty, reorder_point,
       max_stock_qty, 'BELOW_SAFETY_STOCK' AS alert FROM j WHERE available_qty < safety_stock_qty
UNION ALL
SELECT business_date, warehouse_id, sku, available_qty, safety_stock_qty, reorder_point,
       max_stock_qty, 'BELOW_REORDER_POINT' FROM j WHERE available_qty < reorder_point
UNION ALL
SELECT business_date, warehouse_id, sku, available_qty, safety_stock_qty, reorder_point,
       max_stock_qty, 'ABOVE_MAX_STOCK' FROM j WHERE available_qty > max_stock_qty"""


def price_deviation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Till prices that differ from the master price, per date and SKU."""
    t = Tables(spark, root)
    return order_ops.price_deviation_audit(
        order_ops.flatten_orders(t.pos_orders),
        checked_broadcast(t.products.select("sku", "unit_price")))


PRICE_DEVIATION_SQL = f"""
WITH {ORDER_LINES}
SELECT l.business_date, l.sku, p.unit_price AS master_price, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(l.unit_price) AS BIGINT) AS priced_lines,
       CAST(count(*) FILTER (WHERE l.unit_price IS NOT NULL
             AND abs(l.unit_price - CAST(p.unit_price AS DOUBLE)) > 0.005) AS BIGINT)
         AS off_price_lines,
       min(l.unit_price) AS min_pos_price, max(l.unit_price) AS max_pos_price
FROM order_lines l JOIN products p ON p.sku = l.sku
GROUP BY l.business_date, l.sku, p.unit_price
HAVING off_price_lines > 0"""


def sku_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys that match no catalogue SKU exactly, with the reason."""
    t = Tables(spark, root)
    return order_ops.sku_key_audit(order_ops.flatten_orders(t.pos_orders),
                                   checked_broadcast(t.products.select("sku")))


SKU_KEY_AUDIT_SQL = f"""
WITH {ORDER_LINES},
per_key AS (SELECT business_date, sku, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
            FROM order_lines GROUP BY ALL),
norm AS (SELECT upper(trim(sku)) AS norm, min(sku) AS catalogue_sku FROM products GROUP BY 1)
SELECT k.business_date, k.sku,
       CASE WHEN k.sku = '' THEN 'empty' WHEN n.catalogue_sku IS NOT NULL THEN 'case_or_space'
            ELSE 'unknown' END AS reason,
       CASE WHEN k.sku <> '' THEN n.catalogue_sku END AS catalogue_sku,
       CAST(k.lines AS BIGINT) AS lines, k.quantity
FROM per_key k LEFT JOIN norm n ON n.norm = upper(trim(k.sku))
WHERE k.sku NOT IN (SELECT sku FROM products)"""


def store_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per business date and store: orders, lines, units and till value."""
    return sales_ops.store_sales(order_ops.flatten_orders(Tables(spark, root).pos_orders))


STORE_SALES_SQL = f"""
WITH {ORDER_LINES}
SELECT business_date, store_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(quantity AS DOUBLE) * unit_price) AS till_value
FROM order_lines GROUP BY business_date, store_id"""


def stock_days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days the summed stock of each SKU lasts at its trailing 7-day sales."""
    t = Tables(spark, root)
    sales = sales_ops.sales_quantity_by_sku(order_ops.flatten_orders(t.pos_orders))
    return sales_ops.days_of_cover(sales, stock_ops.stock_quantity_by_sku(t.stock_snapshots))


DAYS_OF_COVER_SQL = f"""
WITH {ORDER_LINES},
sales AS (SELECT business_date, sku, CAST(sum(quantity) AS BIGINT) AS total_quantity
          FROM order_lines GROUP BY ALL),
stock AS (SELECT {STRICT_SNAPSHOT_DATE} AS business_date, sku,
                 CAST(sum(available_qty) AS BIGINT) AS current_stock
          FROM stock_snapshots GROUP BY ALL),
daily AS (
  SELECT coalesce(k.business_date, s.business_date) AS business_date,
         coalesce(k.sku, s.sku) AS sku, k.current_stock, s.total_quantity
  FROM stock k FULL OUTER JOIN sales s ON s.business_date = k.business_date AND s.sku = k.sku
  WHERE coalesce(k.business_date, s.business_date) IS NOT NULL
),
windowed AS (
  SELECT *, coalesce(sum(total_quantity) OVER (PARTITION BY sku ORDER BY business_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW), 0) / CAST(7 AS DOUBLE)
           AS avg_daily_sales
  FROM daily
)
SELECT business_date, sku, current_stock, avg_daily_sales,
       CASE WHEN avg_daily_sales > 0 THEN CAST(current_stock AS DOUBLE) / avg_daily_sales END
         AS days_of_cover
FROM windowed WHERE current_stock IS NOT NULL"""



def safety_stock_by_warehouse_plan(spark: SparkSession, root: str) -> DataFrame:
    """The reorder plan of the warehouse network under two safety-stock policies."""
    t = Tables(spark, root)
    inputs = demand.demand_inputs(
        sales_ops.sales_quantity_by_sku(order_ops.flatten_orders(t.pos_orders)),
        stock_ops.stock_quantity_by_sku(t.network_stock),
        checked_broadcast(t.products.select(*demand.PRODUCT_PLAN_COLUMNS)))
    return demand.compare_safety_policies(inputs, t.network_safety_stocks)


SAFETY_POLICIES_SQL = f"""
WITH {PLAN_CTES.replace("FROM stock_snapshots", "FROM network_stock")},
summed AS (SELECT sku, sum(safety_stock_qty) AS qty FROM network_safety_stocks GROUP BY sku),
both_policies AS (
  SELECT i.*, CAST(coalesce(w.qty, 50) AS BIGINT) AS warehouse_safety_stock,
         greatest(daily_demand - current_stock + safety_stock_qty, 0) AS master_net,
         greatest(daily_demand - current_stock + coalesce(w.qty, 50), 0) AS warehouse_net
  FROM plan_inputs i LEFT JOIN summed w ON w.sku = i.sku
),
quantities AS (
  SELECT *, CAST((master_net + 5) // 10 * 10 AS BIGINT) AS master_qty,
         CAST((warehouse_net + 5) // 10 * 10 AS BIGINT) AS warehouse_qty
  FROM both_policies
)
SELECT business_date, sku, daily_demand, current_stock, CAST(safety_stock_qty AS BIGINT) AS master_safety_stock,
       warehouse_safety_stock, master_qty AS master_order_qty, warehouse_qty AS warehouse_order_qty,
       CAST(master_qty * unit_price AS DECIMAL(38,2)) AS master_order_value,
       CAST(warehouse_qty * unit_price AS DECIMAL(38,2)) AS warehouse_order_value
FROM quantities WHERE master_qty > 0 OR warehouse_qty > 0"""


def delivery_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order lines still open after their supplier's lead time."""
    t = Tables(spark, root)
    return purchasing.delivery_delay_alerts(t.open_orders, checked_broadcast(t.suppliers))


DELIVERY_DELAYS_SQL = f"""
WITH days AS (
  SELECT {STRICT_AS_OF_DATE} AS as_of_date, po_line_id, sku, supplier_id, max(open_qty) AS open_qty
  FROM open_orders GROUP BY ALL
),
first_days AS (
  SELECT po_line_id, sku, supplier_id, min(as_of_date) AS ordered_on FROM days GROUP BY ALL
),
due AS (
  SELECT f.*, CAST(ordered_on + coalesce(s.lead_time_days, 2) AS DATE) AS due_date
  FROM first_days f LEFT JOIN suppliers s ON s.supplier_id = f.supplier_id
)
SELECT d.as_of_date, d.po_line_id, d.sku, d.supplier_id, d.open_qty, u.ordered_on, u.due_date,
       CAST(d.as_of_date - u.due_date AS INTEGER) AS days_late
FROM days d JOIN due u ON u.po_line_id = d.po_line_id AND u.sku = d.sku AND u.supplier_id = d.supplier_id
WHERE d.as_of_date > u.due_date AND (d.open_qty IS NULL OR d.open_qty > 0)"""
