"""Jobs that compute the reorder plan and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.sql_blocks import PLAN_CTES, STRICT_AS_OF_DATE, STRICT_SNAPSHOT_DATE
from shelfwise.operators import demand
from shelfwise.operators import orders as order_ops
from shelfwise.operators import sales as sales_ops
from shelfwise.operators import stock as stock_ops
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.session import checked_broadcast
from shelfwise.sources import Tables


def plan_inputs(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sold SKUs per date with summed stock and product master values."""
    lines = order_ops.flatten_orders(t.pos_orders)
    products = checked_broadcast(t.products.select(*demand.PRODUCT_PLAN_COLUMNS))
    return demand.demand_inputs(sales_ops.sales_quantity_by_sku(lines),
                                stock_ops.stock_quantity_by_sku(t.stock_snapshots),
                                products, policy)


def calculate_reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per business date and sold SKU: what to reorder and its value."""
    return demand.reorder_plan(plan_inputs(Tables(spark, root)))


REORDER_PLAN_SQL = f"WITH {PLAN_CTES} SELECT * FROM plan"


def net_demand_all_skus(spark: SparkSession, root: str) -> DataFrame:
    """The plan for every sold SKU, with the reason a row drops."""
    return demand.net_demand_all_skus(plan_inputs(Tables(spark, root)))


NET_DEMAND_ALL_SKUS_SQL = f"""
WITH {PLAN_CTES}
SELECT *, CASE WHEN final_order_qty > 0 THEN NULL
               WHEN net_demand = 0 THEN 'covered' ELSE 'rounded_to_zero' END AS dropped_reason
FROM plan_all"""


def rank_plan(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each plan line within its date by order value."""
    return demand.rank_plan(calculate_reorder_plan(spark, root))


RANK_PLAN_SQL = f"""
WITH {PLAN_CTES}
SELECT business_date, sku, order_value,
       CAST(row_number() OVER (PARTITION BY business_date ORDER BY order_value DESC, sku)
            AS INTEGER) AS plan_rank
FROM plan"""


def plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: SKUs to order, quantity, value and distinct suppliers."""
    return demand.plan_summary(calculate_reorder_plan(spark, root))


PLAN_SUMMARY_SQL = f"""
WITH {PLAN_CTES}
SELECT business_date, CAST(count(*) AS BIGINT) AS skus,
       CAST(sum(final_order_qty) AS BIGINT) AS total_quantity,
       CAST(sum(order_value) AS DECIMAL(38,2)) AS total_value,
       CAST(count(DISTINCT supplier_id) AS BIGINT) AS suppliers
FROM plan GROUP BY business_date"""


def reorder_plan_pack_moq(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in plan in whole packs and at least the MOQ."""
    t = Tables(spark, root)
    terms = checked_broadcast(t.products.select("sku", "pack_size", "moq", "is_active"))
    return demand.reorder_plan_pack_moq(plan_inputs(t), terms)


REORDER_PLAN_PACK_MOQ_SQL = f"""
WITH {PLAN_CTES},
terms AS (
  SELECT n.business_date, n.sku, n.supplier_id, n.net_demand, n.unit_price,
         CAST(coalesce(CASE WHEN p.is_active THEN p.pack_size END, 1) AS INTEGER) AS pack_size,
         CAST(coalesce(CASE WHEN p.is_active THEN p.moq END, 1) AS INTEGER) AS moq
  FROM plan_net n LEFT JOIN products p ON p.sku = n.sku
),
packed AS (
  SELECT *, CAST(CASE WHEN net_demand = 0 THEN 0
              ELSE CAST(ceil(greatest(net_demand, moq) / pack_size) AS BIGINT) * pack_size END
              AS BIGINT) AS final_order_qty
  FROM terms WHERE pack_size > 0
)
SELECT business_date, sku, supplier_id, net_demand, pack_size, moq, final_order_qty, unit_price,
       CAST(final_order_qty * unit_price AS DECIMAL(38,2)) AS order_value
FROM packed WHERE final_order_qty > 0"""


def reorder_plan_net_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in plan that subtracts the quantity already on order."""
    t = Tables(spark, root)
    return demand.reorder_plan_net_open_orders(
        plan_inputs(t), demand.open_quantity_by_sku(t.open_orders))


REORDER_PLAN_NET_OPEN_ORDERS_SQL = f"""
WITH {PLAN_CTES},
open_by_date AS (
  SELECT {STRICT_AS_OF_DATE} AS business_date, sku, CAST(sum(open_qty) AS BIGINT) AS open_qty
  FROM open_orders GROUP BY ALL
),
netted AS (
  SELECT i.*, CAST(coalesce(o.open_qty, 0) AS BIGINT) AS open_qty,
         CAST(greatest(i.daily_demand - i.current_stock - coalesce(o.open_qty, 0)
                       + i.safety_stock_qty, 0) AS BIGINT) AS net_demand
  FROM plan_inputs i LEFT JOIN open_by_date o ON o.business_date = i.business_date AND o.sku = i.sku
),
rounded AS (
  SELECT *, CAST(greatest(net_demand + 5 - ((net_demand + 5) % 10), 0) AS BIGINT) AS final_order_qty
  FROM netted
)
SELECT business_date, sku, daily_demand, current_stock, open_qty, safety_stock_qty, net_demand,
       final_order_qty, unit_price, CAST(final_order_qty * unit_price AS DECIMAL(38,2)) AS order_value
FROM rounded WHERE final_order_qty > 0"""


def stock_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Summed available stock per date and SKU over all warehouses."""
    return stock_ops.stock_by_sku(Tables(spark, root).stock_snapshots)


STOCK_BY_SKU_SQL = f"""
SELECT {STRICT_SNAPSHOT_DATE} AS snapshot_date, sku,
       CAST(sum(available_qty) AS BIGINT) AS current_stock,
       CAST(count(DISTINCT warehouse_id) AS BIGINT) AS warehouses
FROM stock_snapshots GROUP BY ALL"""


def stock_grid(spark: SparkSession, root: str, start="2026-02-02", end="2026-03-01") -> DataFrame:
    """Dense grid of active warehouses and products from ``start`` to ``end``."""
    t = Tables(spark, root)
    return stock_ops.stock_grid(t.stock_snapshots, t.warehouses, t.products, start, end)


STOCK_GRID_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM (SELECT {STRICT_SNAPSHOT_DATE} AS d FROM stock_snapshots)
),
grid AS (
  SELECT d.snapshot_date, w.warehouse_id, p.sku
  FROM days d, (SELECT DISTINCT warehouse_id FROM warehouses WHERE is_active) w,
       (SELECT DISTINCT sku FROM products WHERE is_active) p
),
sums AS (
  SELECT {STRICT_SNAPSHOT_DATE} AS snapshot_date, warehouse_id, sku,
         sum(available_qty) AS available_qty, sum(reserved_qty) AS reserved_qty
  FROM stock_snapshots GROUP BY ALL
)
SELECT g.snapshot_date, g.warehouse_id, g.sku,
       CAST(coalesce(s.available_qty, 0) AS BIGINT) AS available_qty,
       CAST(coalesce(s.reserved_qty, 0) AS BIGINT) AS reserved_qty
FROM grid g LEFT JOIN sums s
  ON s.snapshot_date = g.snapshot_date AND s.warehouse_id = g.warehouse_id AND s.sku = g.sku"""
