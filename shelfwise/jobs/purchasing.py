"""Jobs that turn the reorder plan into purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.demand import plan_inputs
from shelfwise.jobs.sql_blocks import PLAN_CTES, PURCHASE_LINES
from shelfwise.operators import demand
from shelfwise.operators import orders as order_ops
from shelfwise.operators import purchasing as ops
from shelfwise.session import checked_broadcast
from shelfwise.sources import Tables


def plan_and_lines(t: Tables):
    """The reorder plan and its purchase lines over the same inputs."""
    plan = demand.reorder_plan(plan_inputs(t))
    products = checked_broadcast(t.products.select("sku", "pack_size", "moq",
                                                   "unit_of_measure", "is_active"))
    suppliers = checked_broadcast(t.suppliers)
    return plan, ops.purchase_order_lines(plan, products, suppliers), suppliers


def generate_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order lines per supplier and date."""
    return plan_and_lines(Tables(spark, root))[1]


PURCHASE_LINES_SQL = f"WITH {PLAN_CTES}, {PURCHASE_LINES} SELECT * FROM purchase_lines"

def purchase_order_trace(spark: SparkSession, root: str) -> DataFrame:
    """The store orders behind each purchase-order line."""
    t = Tables(spark, root)
    return ops.purchase_order_trace(plan_and_lines(t)[1], order_ops.flatten_orders(t.pos_orders))


PURCHASE_ORDER_TRACE_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}
SELECT p.business_date, p.supplier_id, p.sku, p.quantity_ordered, o.order_id, o.store_id,
       count(*) AS order_lines, CAST(sum(o.quantity) AS BIGINT) AS quantity_sold
FROM purchase_lines p JOIN order_lines o ON o.business_date = p.business_date AND o.sku = p.sku
GROUP BY ALL"""


UNROUTABLE = """
unroutable AS (
  SELECT pl.business_date, pl.sku, pl.supplier_id, pl.final_order_qty, pl.order_value,
         CASE WHEN pl.supplier_id IS NULL THEN 'no_supplier'
              WHEN su.supplier_id IS NULL THEN 'unknown_supplier'
              ELSE 'inactive_supplier' END AS reason
  FROM plan pl LEFT JOIN suppliers su ON su.supplier_id = pl.supplier_id
  WHERE su.is_active IS NULL OR NOT su.is_active
)"""


def unroutable_plan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines without an active supplier, with the reason."""
    t = Tables(spark, root)
    plan = demand.reorder_plan(plan_inputs(t))
    return ops.unroutable_plan_lines(plan, checked_broadcast(t.suppliers))


UNROUTABLE_SQL = f"WITH {PLAN_CTES}, {UNROUTABLE} SELECT * FROM unroutable"


def supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date and supplier: lines, quantity and value."""
    return ops.supplier_totals(generate_purchase_orders(spark, root))


SUPPLIER_TOTALS = """
supplier_totals AS (
  SELECT business_date, supplier_id, supplier_name, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(quantity_ordered) AS BIGINT) AS total_quantity,
         CAST(sum(line_total) AS DECIMAL(38,2)) AS total_value
  FROM purchase_lines GROUP BY business_date, supplier_id, supplier_name
)"""

SUPPLIER_TOTALS_SQL = f"WITH {PLAN_CTES}, {PURCHASE_LINES}, {SUPPLIER_TOTALS} SELECT * FROM supplier_totals"


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: purchase orders, lines and total value."""
    return ops.purchase_summary(supplier_totals(spark, root))


PURCHASE_SUMMARY_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}, {SUPPLIER_TOTALS}
SELECT business_date, CAST(count(*) AS BIGINT) AS purchase_orders,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(total_value) AS DECIMAL(38,2)) AS total_value
FROM supplier_totals GROUP BY business_date"""


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested purchase-order document per supplier and date."""
    t = Tables(spark, root)
    _, lines, suppliers = plan_and_lines(t)
    return ops.order_documents(lines, suppliers)


ORDER_DOCUMENTS_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}
SELECT l.business_date, l.supplier_id, any_value(su.supplier_name) AS supplier_name,
       any_value(su.contact_email) AS contact_email, any_value(su.contact_phone) AS contact_phone,
       any_value(su.lead_time_days) AS lead_time_days,
       list({{'sku': l.sku, 'product_name': l.product_name, 'category': l.category,
             'quantity_ordered': l.quantity_ordered, 'unit_price': l.unit_price,
             'pack_size': l.pack_size, 'total_price': l.line_total}} ORDER BY l.sku) AS items,
       {{'total_items': CAST(count(*) AS BIGINT),
        'total_quantity': CAST(sum(l.quantity_ordered) AS BIGINT),
        'total_value': CAST(sum(l.line_total) AS DECIMAL(38,2)), 'currency': 'MAD'}} AS summary
FROM purchase_lines l JOIN suppliers su ON su.supplier_id = l.supplier_id
GROUP BY l.business_date, l.supplier_id"""


def expected_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in expected delivery date per purchase order."""
    _, lines, suppliers = plan_and_lines(Tables(spark, root))
    return ops.expected_delivery_dates(lines, suppliers)


EXPECTED_DELIVERY_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}
SELECT DISTINCT l.business_date, l.supplier_id, su.lead_time_days,
       CAST(l.business_date + su.lead_time_days AS DATE) AS expected_delivery
FROM purchase_lines l JOIN suppliers su ON su.supplier_id = l.supplier_id"""


def placeholder_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Fallback supplier master invented from the plan."""
    return ops.placeholder_suppliers(demand.reorder_plan(plan_inputs(Tables(spark, root))))


PLACEHOLDER_SUPPLIERS_SQL = f"""
WITH {PLAN_CTES},
per_sup AS (SELECT business_date, supplier_id, max(order_value) AS top_value
            FROM plan WHERE supplier_id IS NOT NULL GROUP BY ALL)
SELECT business_date, supplier_id,
       'Fournisseur ' || CAST(row_number() OVER (PARTITION BY business_date
           ORDER BY top_value DESC, supplier_id) - 1 AS VARCHAR) AS supplier_name,
       2 AS lead_time_days, 1 AS pack_size, 1 AS moq, 'pièce' AS unit_of_measure
FROM per_sup"""


def plan_vs_purchase_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per date, plan lines against purchase and unroutable lines."""
    t = Tables(spark, root)
    plan, lines, suppliers = plan_and_lines(t)
    return ops.plan_vs_purchase_reconciliation(
        plan, lines, ops.unroutable_plan_lines(plan, suppliers))


RECONCILIATION_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}, {UNROUTABLE},
p AS (SELECT business_date, count(*) AS plan_rows, sum(final_order_qty) AS plan_quantity,
             sum(order_value) AS plan_value FROM plan GROUP BY 1),
q AS (SELECT business_date, count(*) AS n, sum(quantity_ordered) AS qty, sum(line_total) AS val
      FROM purchase_lines GROUP BY 1),
u AS (SELECT business_date, count(*) AS n, sum(order_value) AS val FROM unroutable GROUP BY 1)
SELECT p.business_date, CAST(plan_rows AS BIGINT) AS plan_rows,
       CAST(plan_quantity AS BIGINT) AS plan_quantity,
       CAST(plan_value AS DECIMAL(38,2)) AS plan_value,
       CAST(coalesce(q.n, 0) AS BIGINT) AS purchase_lines,
       CAST(coalesce(q.qty, 0) AS BIGINT) AS purchase_quantity,
       CAST(coalesce(q.val, 0) AS DECIMAL(38,2)) AS purchase_value,
       CAST(coalesce(u.n, 0) AS BIGINT) AS unroutable_rows,
       CAST(coalesce(u.val, 0) AS DECIMAL(38,2)) AS unroutable_value,
       plan_rows = coalesce(q.n, 0) + coalesce(u.n, 0)
         AND plan_value = coalesce(q.val, 0) + coalesce(u.val, 0) AS balanced
FROM p LEFT JOIN q ON q.business_date = p.business_date
       LEFT JOIN u ON u.business_date = p.business_date"""
