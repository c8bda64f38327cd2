"""Reusable SQL fragments (standard SQL as DuckDB runs it) that state the
expected rows of the jobs independently of the Spark code."""

# Strict business date: only exactly YYYY-MM-DD with a real calendar day.
STRICT_ORDER_DATE = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")
STRICT_SNAPSHOT_DATE = STRICT_ORDER_DATE.replace("order_date", "snapshot_date")
STRICT_AS_OF_DATE = STRICT_ORDER_DATE.replace("order_date", "as_of_date")

# One row per item of every order with a valid business date.
ORDER_LINES = f"""
order_lines AS (
  SELECT order_id, store_id, business_date,
         coalesce(i.sku, i.product_id, '') AS sku,
         i.quantity AS quantity, i.unit_price AS unit_price
  FROM (SELECT order_id, store_id, {STRICT_ORDER_DATE} AS business_date,
               unnest(items) AS i
        FROM pos_orders)
  WHERE business_date IS NOT NULL
)"""

SALES = """
sales AS (
  SELECT business_date, sku,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(count(DISTINCT order_id) AS BIGINT) AS num_orders,
         CAST(count(DISTINCT store_id) AS BIGINT) AS num_stores,
         avg(quantity) AS avg_quantity_per_order,
         sum(CAST(quantity AS DOUBLE) * unit_price) AS total_value
  FROM order_lines
  GROUP BY business_date, sku
)"""

STOCK_BY_DATE = f"""
stock_by_date AS (
  SELECT {STRICT_SNAPSHOT_DATE} AS business_date, sku,
         CAST(sum(available_qty) AS BIGINT) AS current_stock
  FROM stock_snapshots
  GROUP BY ALL
)"""

# Every sold SKU with the plan's figures, zero rows included.
PLAN_ALL = """
plan_inputs AS (
  SELECT s.business_date, s.sku, p.product_name, p.category, p.supplier_id,
         CAST(coalesce(s.total_quantity, 0) AS BIGINT) AS daily_demand,
         CAST(coalesce(k.current_stock, 0) AS BIGINT) AS current_stock,
         CAST(coalesce(p.safety_stock_qty, 50) AS INTEGER) AS safety_stock_qty,
         CAST(coalesce(p.unit_price, 100.00) AS DECIMAL(10,2)) AS unit_price
  FROM sales s
  LEFT JOIN stock_by_date k ON k.business_date = s.business_date AND k.sku = s.sku
  LEFT JOIN products p ON p.sku = s.sku
),
plan_net AS (
  SELECT *, CAST(greatest(daily_demand - current_stock + safety_stock_qty, 0) AS BIGINT) AS net_demand
  FROM plan_inputs
),
plan_all AS (
  SELECT business_date, sku, product_name, category, supplier_id, daily_demand,
         current_stock, safety_stock_qty, net_demand,
         CAST(net_demand + 5 - ((net_demand + 5) % 10) AS BIGINT) AS rounded_demand,
         CAST(greatest(net_demand + 5 - ((net_demand + 5) % 10), 0) AS BIGINT) AS final_order_qty,
         unit_price,
         CAST(greatest(net_demand + 5 - ((net_demand + 5) % 10), 0) * unit_price AS DECIMAL(38,2))
           AS order_value
  FROM plan_net
),
plan AS (SELECT * FROM plan_all WHERE final_order_qty > 0)"""

PLAN_CTES = ",".join([ORDER_LINES, SALES, STOCK_BY_DATE, PLAN_ALL])

# Purchase-order lines: plan lines whose supplier is active.
PURCHASE_LINES = """
purchase_lines AS (
  SELECT pl.business_date, pl.supplier_id, su.supplier_name, pl.sku, pl.product_name,
         pl.category, pl.final_order_qty AS quantity_ordered,
         CAST(coalesce(ap.pack_size, 1) AS INTEGER) AS pack_size,
         CAST(coalesce(ap.moq, 1) AS INTEGER) AS moq,
         pl.unit_price, pl.order_value AS line_total,
         coalesce(ap.unit_of_measure, 'pièce') AS unit_of_measure
  FROM plan pl
  JOIN suppliers su ON su.supplier_id = pl.supplier_id AND su.is_active
  LEFT JOIN (SELECT * FROM products WHERE is_active) ap ON ap.sku = pl.sku
)"""
