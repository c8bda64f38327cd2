"""Exception rules over the reorder plan.

Four rules read each plan line; every comparison is strict and one line
may fire several rules.  The rules run in one pass: each line builds an
array of its (up to four) records, which ``inline`` turns into rows, so the
plan is scanned once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import thousands
from shelfwise.policy import DEFAULT_POLICY, Policy

RULES = ["LARGE_ORDER", "HIGH_VALUE", "STOCK_OUT", "LOW_STOCK"]

RECORD_FIELDS = ["type", "severity", "sku", "product_name", "quantity", "value",
                 "current_stock", "safety_stock", "message"]


def _record(rule: str, severity: str, message: F.Column, quantity=None, value=None,
            current_stock=None, safety_stock=None) -> F.Column:
    def opt(c, t):
        return (c if c is not None else F.lit(None)).cast(t)
    return F.struct(
        F.lit(RULES.index(rule)).alias("rule_order"),
        F.lit(rule).alias("type"), F.lit(severity).alias("severity"),
        F.col("sku").alias("sku"), F.col("product_name").alias("product_name"),
        opt(quantity, "bigint").alias("quantity"),
        opt(value, "decimal(38,2)").alias("value"),
        opt(current_stock, "bigint").alias("current_stock"),
        opt(safety_stock, "int").alias("safety_stock"),
        message.alias("message"))


def detect_exceptions(plan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All exception records of the plan, with ``rule_order`` and the plan
    line's ``order_value`` kept for ordering reports."""
    qty, value = F.col("final_order_qty"), F.col("order_value")
    stock, safety = F.col("current_stock"), F.col("safety_stock_qty")
    low_limit = safety.cast("decimal(20,0)") * F.lit(policy.low_stock_ratio)
    records = F.array(
        F.when(qty > F.lit(policy.large_order_qty), _record(
            "LARGE_ORDER", "WARNING",
            F.concat(F.lit("Commande volumineuse: "), thousands(qty, 0), F.lit(" unités")),
            quantity=qty)),
        F.when(value > F.lit(policy.high_value_amount), _record(
            "HIGH_VALUE", "WARNING",
            F.concat(F.lit("Valeur élevée: "), thousands(value, 2), F.lit(f" {policy.currency}")),
            value=value)),
        F.when(stock < 0, _record(
            "STOCK_OUT", "CRITICAL",
            F.concat(F.lit("Rupture de stock: "), thousands(stock, 0), F.lit(" unités")),
            current_stock=stock)),
        F.when((stock > 0) & (stock.cast("decimal(20,0)") < low_limit), _record(
            "LOW_STOCK", "WARNING",
            F.concat(F.lit("Stock bas: "), thousands(stock, 0), F.lit(" unités (sécurité: "),
                     thousands(safety, 0), F.lit(")")),
            current_stock=stock, safety_stock=safety)),
    )
    return (plan.select("business_date", "order_value",
                        F.inline(F.filter(records, lambda r: r.isNotNull())))
            .select("business_date", *RECORD_FIELDS, "rule_order", "order_value"))


def exception_records(plan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The day's exception records (the published columns only)."""
    return detect_exceptions(plan, policy).select("business_date", *RECORD_FIELDS)


def rule_records(plan: DataFrame, rule: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Records of one rule, with the fields that rule sets."""
    fields = {
        "LARGE_ORDER": ["quantity"],
        "HIGH_VALUE": ["value"],
        "STOCK_OUT": ["current_stock"],
        "LOW_STOCK": ["current_stock", "safety_stock"],
    }[rule]
    return (detect_exceptions(plan, policy).where(F.col("type") == rule)
            .select("business_date", "type", "severity", "sku", "product_name", *fields,
                    "message"))


def exception_summary(records: DataFrame) -> DataFrame:
    """Per date with records: total, critical and warning counts."""
    return (records.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
                 F.count_if(F.col("severity") == "WARNING").alias("warning")))


def exception_report(detected: DataFrame) -> DataFrame:
    """The day's report as one nested record: date, count and records
    ordered by rule, then the plan line's value descending, then SKU.

    ``detected`` is the output of ``detect_exceptions``.  A report holds at
    most four records per SKU planned that day, so the per-date array is
    bounded by the catalogue, not by order volume.
    """
    key = F.struct(
        F.col("rule_order"), (-F.col("order_value")).alias("neg_value"), F.col("sku"),
        F.struct(*RECORD_FIELDS).alias("record"))
    return (detected.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("total_exceptions"),
                 F.array_sort(F.collect_list(key)).alias("sorted"))
            .select(F.col("business_date").alias("date"), "total_exceptions",
                    F.transform("sorted", lambda k: k["record"]).alias("exceptions")))
