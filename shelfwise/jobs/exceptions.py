"""Jobs that flag exceptions in the reorder plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.demand import plan_inputs
from shelfwise.jobs.sql_blocks import PLAN_CTES
from shelfwise.operators import demand
from shelfwise.operators import exceptions as ops
from shelfwise.sources import Tables


def _plan(spark, root):
    return demand.reorder_plan(plan_inputs(Tables(spark, root)))


def check_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """All exception records of the plan."""
    return ops.exception_records(_plan(spark, root))


def large_orders(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines ordering more than 1,000 units."""
    return ops.rule_records(_plan(spark, root), "LARGE_ORDER")


def high_value_orders(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines worth more than 50,000 MAD."""
    return ops.rule_records(_plan(spark, root), "HIGH_VALUE")


def stock_outs(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines whose summed stock is negative."""
    return ops.rule_records(_plan(spark, root), "STOCK_OUT")


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Plan lines whose positive stock is under half the safety stock."""
    return ops.rule_records(_plan(spark, root), "LOW_STOCK")


def exception_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date: exception count overall and by severity."""
    return ops.exception_summary(check_exceptions(spark, root))


def exception_report(spark: SparkSession, root: str) -> DataFrame:
    """The day's exception report as one nested record per date."""
    return ops.exception_report(ops.detect_exceptions(_plan(spark, root)))


RECORDS = """
records AS (
  SELECT business_date, 0 AS rule_order, order_value, 'LARGE_ORDER' AS type,
         'WARNING' AS severity, sku, product_name,
         CAST(final_order_qty AS BIGINT) AS quantity, CAST(NULL AS DECIMAL(38,2)) AS value,
         CAST(NULL AS BIGINT) AS current_stock, CAST(NULL AS INTEGER) AS safety_stock,
         'Commande volumineuse: ' || format('{:,}', final_order_qty) || ' unités' AS message
  FROM plan WHERE final_order_qty > 1000
  UNION ALL
  SELECT business_date, 1, order_value, 'HIGH_VALUE', 'WARNING', sku, product_name,
         NULL, order_value, NULL, NULL,
         'Valeur élevée: ' || format('{:,.2f}', CAST(order_value AS DOUBLE)) || ' MAD'
  FROM plan WHERE order_value > 50000
  UNION ALL
  SELECT business_date, 2, order_value, 'STOCK_OUT', 'CRITICAL', sku, product_name,
         NULL, NULL, current_stock, NULL,
         'Rupture de stock: ' || format('{:,}', current_stock) || ' unités'
  FROM plan WHERE current_stock < 0
  UNION ALL
  SELECT business_date, 3, order_value, 'LOW_STOCK', 'WARNING', sku, product_name,
         NULL, NULL, current_stock, safety_stock_qty,
         'Stock bas: ' || format('{:,}', current_stock) || ' unités (sécurité: '
           || format('{:,}', safety_stock_qty) || ')'
  FROM plan WHERE current_stock > 0 AND current_stock * 2 < safety_stock_qty
)"""

EXCEPTION_RECORDS_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, type, severity, sku, product_name, quantity, value, current_stock,
       safety_stock, message FROM records"""

LARGE_ORDERS_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, type, severity, sku, product_name, quantity, message
FROM records WHERE type = 'LARGE_ORDER'"""

HIGH_VALUE_ORDERS_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, type, severity, sku, product_name, value, message
FROM records WHERE type = 'HIGH_VALUE'"""

STOCK_OUTS_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, type, severity, sku, product_name, current_stock, message
FROM records WHERE type = 'STOCK_OUT'"""

LOW_STOCK_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, type, severity, sku, product_name, current_stock, safety_stock, message
FROM records WHERE type = 'LOW_STOCK'"""

EXCEPTION_SUMMARY_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE severity = 'WARNING') AS BIGINT) AS warning
FROM records GROUP BY business_date"""

EXCEPTION_REPORT_SQL = f"""
WITH {PLAN_CTES}, {RECORDS}
SELECT business_date AS date, CAST(count(*) AS BIGINT) AS total_exceptions,
       list({{'type': type, 'severity': severity, 'sku': sku, 'product_name': product_name,
             'quantity': quantity, 'value': value, 'current_stock': current_stock,
             'safety_stock': safety_stock, 'message': message}}
            ORDER BY rule_order, order_value DESC, sku) AS exceptions
FROM records GROUP BY business_date"""
