"""Jobs that look ahead of the plan: transfers, stock reconciliation, forecast and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.sql_blocks import ORDER_LINES, SALES, STRICT_AS_OF_DATE, STRICT_SNAPSHOT_DATE
from shelfwise.operators import balance, forecast, replay
from shelfwise.operators.orders import flatten_orders
from shelfwise.operators.sales import sales_quantity_by_sku
from shelfwise.operators.stock import stock_quantity_by_sku
from shelfwise.sources import Tables


def plan_warehouse_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that cover missing safety stock from other warehouses' surplus."""
    t = Tables(spark, root)
    return balance.warehouse_transfers(t.network_stock, t.network_warehouses, t.network_safety_stocks)


TRANSFERS_SQL = f"""
WITH stock AS (
  SELECT {STRICT_SNAPSHOT_DATE} AS snapshot_date, sku, warehouse_id, sum(available_qty) AS stock
  FROM network_stock GROUP BY ALL HAVING sum(available_qty) IS NOT NULL),
sides AS (
  SELECT snapshot_date, sku, warehouse_id, greatest(safety_stock_qty - stock, 0) AS missing,
         CASE WHEN stock >= safety_stock_qty THEN greatest(stock - max_stock_qty, 0) END AS spare
  FROM stock JOIN network_safety_stocks USING (sku, warehouse_id) JOIN network_warehouses USING (warehouse_id)
  WHERE is_active AND snapshot_date IS NOT NULL),
givers AS (
  SELECT *, sum(spare) OVER (PARTITION BY snapshot_date, sku ORDER BY spare DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS up_to
  FROM sides WHERE spare > 0),
takers AS (
  SELECT *, sum(missing) OVER (PARTITION BY snapshot_date, sku ORDER BY missing DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS up_to
  FROM sides WHERE missing > 0)
SELECT g.snapshot_date, g.sku, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       CAST(least(g.up_to, t.up_to) - greatest(g.up_to - g.spare, t.up_to - t.missing) AS BIGINT) AS quantity
FROM givers g JOIN takers t ON g.snapshot_date = t.snapshot_date AND g.sku = t.sku
WHERE least(g.up_to, t.up_to) > greatest(g.up_to - g.spare, t.up_to - t.missing)"""


def reconcile_stock(spark: SparkSession, root: str, start="2026-02-03", end="2026-03-01") -> DataFrame:
    """Each day's counted stock against the day before, less sales, plus deliveries."""
    t = Tables(spark, root)
    return balance.reconcile_stock(t.stock_snapshots, sales_quantity_by_sku(flatten_orders(t.pos_orders)),
                                   balance.received_quantities(t.open_orders), start, end)


RECONCILED_STOCK_SQL = f"""
WITH {ORDER_LINES}, {SALES},
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-02', DATE '2026-03-01', INTERVAL 1 DAY)) AS DATE) AS d),
counts AS (
  SELECT {STRICT_SNAPSHOT_DATE} AS counted_on, warehouse_id, sku, sum(available_qty) AS units
  FROM stock_snapshots GROUP BY ALL HAVING sum(available_qty) IS NOT NULL),
standing AS (
  SELECT d, warehouse_id, sku, arg_max(units, counted_on) AS units FROM days JOIN counts ON counted_on <= d GROUP BY ALL),
known AS (SELECT d, sku, CAST(sum(units) AS BIGINT) AS units FROM standing GROUP BY ALL),
open AS (
  SELECT po_line_id, sku, supplier_id, {STRICT_AS_OF_DATE} AS d, max(open_qty) AS units
  FROM open_orders GROUP BY ALL HAVING max(open_qty) IS NOT NULL AND d IS NOT NULL),
steps AS (
  SELECT *, lag(units) OVER line AS earlier, lead(d) OVER line AS later
  FROM open WINDOW line AS (PARTITION BY po_line_id, sku, supplier_id ORDER BY d)),
received AS (
  SELECT d, sku, CAST(sum(units) AS BIGINT) AS units FROM (
    SELECT d, sku, earlier - units AS units FROM steps WHERE earlier > units
    UNION ALL SELECT CAST(d + 1 AS DATE), sku, units FROM steps WHERE later IS NULL AND units > 0) GROUP BY ALL)
SELECT k.d AS business_date, k.sku, p.units AS previous_stock, coalesce(s.total_quantity, 0) AS sold,
       coalesce(r.units, 0) AS received, p.units - sold + received AS expected_stock,
       k.units AS counted_stock, k.units - expected_stock AS difference
FROM known k JOIN known p ON p.sku = k.sku AND p.d = k.d - 1
LEFT JOIN sales s ON s.business_date = k.d AND s.sku = k.sku
LEFT JOIN received r ON r.d = k.d AND r.sku = k.sku"""


def forecast_demand(spark: SparkSession, root: str, last_day="2026-02-22") -> DataFrame:
    """Each product's expected demand on the seven days after ``last_day``, beside what came."""
    t = Tables(spark, root)
    return forecast.forecast_demand(t.pos_orders, t.products, last_day)


def simulate_replenishment(spark: SparkSession, root: str, start="2026-02-02", end="2026-03-01") -> DataFrame:
    """Replay the past weeks under the reorder rules, to see which products they leave short."""
    t = Tables(spark, root)
    return replay.simulate_replenishment(sales_quantity_by_sku(flatten_orders(t.pos_orders)),
                                         stock_quantity_by_sku(t.stock_snapshots), t.products, t.suppliers, start, end)
