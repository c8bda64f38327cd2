"""From the reorder plan to purchase orders per supplier and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.session import spread

LINE_COLUMNS = [
    "business_date", "supplier_id", "supplier_name", "sku", "product_name", "category",
    "quantity_ordered", "pack_size", "moq", "unit_price", "line_total", "unit_of_measure",
]


def _supplier_keys(suppliers: DataFrame) -> list[str]:
    # Placeholder suppliers are per date; the real master is not.
    return (["business_date", "supplier_id"] if "business_date" in suppliers.columns
            else ["supplier_id"])


def active(df: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is true (false and null are not active)."""
    return df.where(F.col("is_active") == F.lit(True))


def order_terms(products: DataFrame) -> DataFrame:
    """Pack size, MOQ and unit of the active products."""
    return active(products).select("sku", F.col("pack_size").alias("t_pack"),
                                   F.col("moq").alias("t_moq"),
                                   F.col("unit_of_measure").alias("t_unit"))


def purchase_order_lines(plan: DataFrame, products: DataFrame, suppliers: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One purchase line per plan line whose supplier is active.

    Order terms come from the active product with the same SKU, else the
    policy defaults; a null unit also takes the default.  Quantities are the
    plan's, not changed by pack or MOQ.  Both master sides are small and
    keyed, so the caller may broadcast them; the plan is never shuffled.
    """
    keys = _supplier_keys(suppliers)
    sup = active(suppliers).select(*keys, "supplier_name")
    return (plan.join(sup, keys, "inner")
            .join(order_terms(products), "sku", "left")
            .select("business_date", "supplier_id", "supplier_name", "sku", "product_name",
                    "category",
                    F.col("final_order_qty").cast("long").alias("quantity_ordered"),
                    F.coalesce("t_pack", F.lit(policy.default_pack_size)).cast("int").alias("pack_size"),
                    F.coalesce("t_moq", F.lit(policy.default_moq)).cast("int").alias("moq"),
                    "unit_price",
                    F.col("order_value").cast("decimal(38,2)").alias("line_total"),
                    F.coalesce("t_unit", F.lit(policy.default_unit)).alias("unit_of_measure")))


def unroutable_plan_lines(plan: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Plan lines that get no purchase order, with the reason.

    ``no_supplier`` (null supplier, an unknown SKU), ``unknown_supplier``
    (no such supplier) or ``inactive_supplier`` (``is_active`` false or null).
    Together with ``purchase_order_lines`` these are exactly the plan lines.
    """
    keys = _supplier_keys(suppliers)
    sup = suppliers.select(*keys, F.col("is_active").alias("s_active"),
                           F.lit(True).alias("s_known"))
    reason = (F.when(F.col("supplier_id").isNull(), "no_supplier")
              .when(F.col("s_known").isNull(), "unknown_supplier")
              .otherwise("inactive_supplier"))
    return (plan.join(sup, keys, "left")
            .where(F.col("s_active").isNull() | (F.col("s_active") == F.lit(False)))
            .select("business_date", "sku", "supplier_id", "final_order_qty", "order_value",
                    reason.alias("reason")))


def supplier_totals(lines: DataFrame) -> DataFrame:
    """Per date and supplier: line count, quantity and value."""
    return (lines.groupBy("business_date", "supplier_id", "supplier_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity_ordered").cast("long").alias("total_quantity"),
                 F.sum("line_total").cast("decimal(38,2)").alias("total_value")))


# Each purchase line meets its order lines in this many parts.
TRACE_PARTS = 16


def purchase_order_trace(lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The store orders behind each purchase line: those that sold its SKU that day.

    A SKU that most orders hold is spread over many tasks by the order: every
    purchase line is sent to a few parts, each order to one of them.  Order lines
    are shuffled once, for adding up those of an order and for the join, and the
    number of tasks follows that of the lines.
    """
    keys = ["business_date", "sku"]
    part = F.pmod(F.xxhash64("order_id"), F.lit(TRACE_PARTS)).cast("int")
    sold = (spread(order_lines.select(*keys, "order_id", "store_id", "quantity", part.alias("part")), *keys, "part")
            .groupBy(*keys, "part", "order_id", "store_id")
            .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").cast("long").alias("quantity_sold")))
    ordered = lines.select(*keys, "supplier_id", "quantity_ordered",
                           F.explode(F.sequence(F.lit(0), F.lit(TRACE_PARTS - 1))).alias("part"))
    return (sold.join(ordered, [*keys, "part"])
            .select("business_date", "supplier_id", "sku", "quantity_ordered", "order_id", "store_id",
                    "order_lines", "quantity_sold"))


def purchase_summary(totals: DataFrame) -> DataFrame:
    """Per date: number of purchase orders, their lines and total value."""
    return (totals.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("purchase_orders"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.sum("total_value").cast("decimal(38,2)").alias("total_value")))


def order_documents(lines: DataFrame, suppliers: DataFrame, currency: str = "MAD") -> DataFrame:
    """One nested purchase-order document per date and supplier.

    Supplier header, ``items`` in SKU order and a ``summary``.  A document
    holds one supplier's lines of one day, at most one per catalogue SKU of
    that supplier, so the collected array is bounded by the catalogue.
    """
    item = F.struct(
        "sku", "product_name", "category", "quantity_ordered", "unit_price", "pack_size",
        F.col("line_total").alias("total_price"))
    docs = (lines.groupBy("business_date", "supplier_id")
            .agg(F.array_sort(F.collect_list(item)).alias("items"),
                 F.count(F.lit(1)).alias("total_items"),
                 F.sum("quantity_ordered").cast("long").alias("total_quantity"),
                 F.sum("line_total").cast("decimal(38,2)").alias("total_value")))
    header = suppliers.select("supplier_id", "supplier_name", "contact_email",
                              "contact_phone", "lead_time_days")
    return (docs.join(header, "supplier_id", "left")
            .select("business_date", "supplier_id", "supplier_name", "contact_email",
                    "contact_phone", "lead_time_days", "items",
                    F.struct("total_items", "total_quantity", "total_value",
                             F.lit(currency).alias("currency")).alias("summary")))


def expected_delivery_dates(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Opt-in: each purchase order's expected delivery, the business date
    plus the supplier's lead time in calendar days."""
    orders = lines.select("business_date", "supplier_id").distinct()
    return (orders.join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
            .select("business_date", "supplier_id", "lead_time_days",
                    F.date_add("business_date", F.col("lead_time_days")).alias("expected_delivery")))


def placeholder_suppliers(plan: DataFrame, policy: Policy = DEFAULT_POLICY,
                          lead_time_days: int = 2) -> DataFrame:
    """Fallback supplier master invented from the plan when the real one is
    unavailable: ``Fournisseur {i}`` numbered from 0 within the date by the
    supplier's largest order value, ties by supplier id.  Opt-in only."""
    per_sup = (plan.where(F.col("supplier_id").isNotNull())
               .groupBy("business_date", "supplier_id")
               .agg(F.max("order_value").alias("top_value")))
    order = Window.partitionBy("business_date").orderBy(F.col("top_value").desc(),
                                                        F.col("supplier_id").asc())
    return per_sup.select(
        "business_date", "supplier_id",
        F.concat(F.lit("Fournisseur "), (F.row_number().over(order) - 1).cast("string"))
        .alias("supplier_name"),
        F.lit(lead_time_days).cast("int").alias("lead_time_days"),
        F.lit(policy.default_pack_size).cast("int").alias("pack_size"),
        F.lit(policy.default_moq).cast("int").alias("moq"),
        F.lit(policy.default_unit).alias("unit_of_measure"))


def plan_vs_purchase_reconciliation(plan: DataFrame, lines: DataFrame,
                                    unroutable: DataFrame) -> DataFrame:
    """Per date: plan, purchase and unroutable counts and sums, and whether
    every planned line is accounted for."""
    zero = F.lit(0).cast("decimal(38,2)")
    p = plan.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("plan_rows"),
        F.sum("final_order_qty").cast("long").alias("plan_quantity"),
        F.sum("order_value").cast("decimal(38,2)").alias("plan_value"))
    q = lines.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("purchase_lines"),
        F.sum("quantity_ordered").cast("long").alias("purchase_quantity"),
        F.sum("line_total").cast("decimal(38,2)").alias("purchase_value"))
    u = unroutable.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("unroutable_rows"),
        F.sum("order_value").cast("decimal(38,2)").alias("unroutable_value"))
    out = (p.join(q, "business_date", "left").join(u, "business_date", "left")
           .select("business_date", "plan_rows", "plan_quantity", "plan_value",
                   F.coalesce("purchase_lines", F.lit(0)).cast("long").alias("purchase_lines"),
                   F.coalesce("purchase_quantity", F.lit(0)).cast("long").alias("purchase_quantity"),
                   F.coalesce("purchase_value", zero).alias("purchase_value"),
                   F.coalesce("unroutable_rows", F.lit(0)).cast("long").alias("unroutable_rows"),
                   F.coalesce("unroutable_value", zero).alias("unroutable_value")))
    return out.withColumn(
        "balanced",
        (F.col("plan_rows") == F.col("purchase_lines") + F.col("unroutable_rows"))
        & (F.col("plan_value") == F.col("purchase_value") + F.col("unroutable_value")))


def below_minimum_order_value(totals: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchase orders whose value is below the supplier's minimum order value.

    ``totals`` is ``supplier_totals`` output.  Suppliers without a minimum
    are never flagged; ``shortfall`` is what the order lacks.
    """
    mins = suppliers.select("supplier_id", "min_order_value").where(
        F.col("min_order_value").isNotNull())
    return (totals.join(mins, "supplier_id", "inner")
            .where(F.col("total_value") < F.col("min_order_value"))
            .select("business_date", "supplier_id", "supplier_name", "lines", "total_value",
                    F.col("min_order_value").cast("decimal(10,2)").alias("min_order_value"),
                    (F.col("min_order_value") - F.col("total_value")).cast("decimal(38,2)")
                    .alias("shortfall")))


def delivery_delay_alerts(open_orders: DataFrame, suppliers: DataFrame,
                          default_lead_days: int = 2) -> DataFrame:
    """Purchase-order lines still open after their supplier's lead time.

    A line counts as ordered on the first day it appears.  Each later day on
    which it is still open past the due date gives one row; repeated input
    rows change nothing.  Suppliers missing from the master take
    ``default_lead_days``.
    """
    line = ["po_line_id", "sku", "supplier_id"]
    days = (open_orders.select(strict_date("as_of_date").alias("as_of_date"), *line, "open_qty")
            .where(F.col("as_of_date").isNotNull())
            .groupBy("as_of_date", *line).agg(F.max("open_qty").alias("open_qty"))
            .withColumn("ordered_on", F.min("as_of_date").over(Window.partitionBy(*line))))
    due = F.date_add("ordered_on", F.coalesce("lead_time_days", F.lit(default_lead_days)))
    return (days.join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id", "left")
            .withColumn("due_date", due)
            .where((F.col("as_of_date") > F.col("due_date"))
                   & (F.col("open_qty").isNull() | (F.col("open_qty") > 0)))
            .select("as_of_date", *line, "open_qty", "ordered_on", "due_date",
                    F.datediff("as_of_date", "due_date").alias("days_late")))
