"""The reorder plan: net demand per business date and sold SKU.

    net_demand      = max(0, daily_demand - current_stock + safety_stock_qty)
    rounded_demand  = nearest multiple of ten, halves up
    final_order_qty = max(rounded_demand, 0)
    order_value     = final_order_qty * master unit price

The plan starts from the sales, so an unsold SKU is never reordered.  Every
product joins, inactive ones included; an unknown SKU keeps null name,
category and supplier and takes the default safety stock and price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.functions.numeric import ceil_to_multiple, round_half_up_to
from shelfwise.policy import DEFAULT_POLICY, Policy

PLAN_COLUMNS = [
    "business_date", "sku", "product_name", "category", "supplier_id",
    "daily_demand", "current_stock", "safety_stock_qty", "net_demand",
    "rounded_demand", "final_order_qty", "unit_price", "order_value",
]

PRODUCT_PLAN_COLUMNS = ["sku", "product_name", "category", "supplier_id",
                        "unit_price", "safety_stock_qty"]


def demand_inputs(sales_qty: DataFrame, stock_qty: DataFrame, products: DataFrame,
                  policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales joined to summed stock and to the product master, defaults filled.

    ``sales_qty`` and ``stock_qty`` are both keyed (business_date, sku) and
    come out of aggregates hash-partitioned on those keys, so their join
    reuses that partitioning.  ``products`` is expected to be small (the
    caller decides whether to broadcast it).  ``keep`` names further columns
    of ``sales_qty`` to carry along.
    """
    # Placeholder products are per date; the real master is not.
    keys = ["business_date", "sku"] if "business_date" in products.columns else ["sku"]
    joined = (sales_qty.select("business_date", "sku", "total_quantity", *keep)
              .join(stock_qty.select("business_date", "sku", "current_stock"),
                    ["business_date", "sku"], "left")
              .join(products.select(*dict.fromkeys(keys + PRODUCT_PLAN_COLUMNS)), keys, "left"))
    return joined.select(
        "business_date", "sku", "product_name", "category", "supplier_id",
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("daily_demand"),
        F.coalesce("current_stock", F.lit(policy.default_stock)).cast("long").alias("current_stock"),
        F.coalesce("safety_stock_qty", F.lit(policy.default_safety_stock)).cast("int")
        .alias("safety_stock_qty"),
        F.coalesce("unit_price", F.lit(policy.default_unit_price)).cast("decimal(10,2)")
        .alias("unit_price"), *keep)


def _net(df: DataFrame, extra: F.Column | None = None) -> F.Column:
    need = F.col("daily_demand") - F.col("current_stock") + F.col("safety_stock_qty")
    if extra is not None:
        need = need - extra
    return F.greatest(need, F.lit(0)).cast("long")


def _value(qty: str = "final_order_qty") -> F.Column:
    return (F.col(qty) * F.col("unit_price")).cast("decimal(38,2)")


def net_demand_all_skus(inputs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The plan computation for every sold SKU, before the zero rows drop.

    ``dropped_reason`` is null when something is ordered, ``covered`` when
    the net demand is 0 and ``rounded_to_zero`` when rounding removed it.
    """
    rounded = round_half_up_to(F.col("net_demand"), policy.rounding_multiple)
    df = (inputs.withColumn("net_demand", _net(inputs))
          .withColumn("rounded_demand", rounded.cast("long"))
          .withColumn("final_order_qty", F.greatest("rounded_demand", F.lit(0)).cast("long"))
          .withColumn("order_value", _value()))
    reason = (F.when(F.col("final_order_qty") > 0, F.lit(None).cast("string"))
              .when(F.col("net_demand") == 0, "covered")
              .otherwise("rounded_to_zero"))
    return df.select(*PLAN_COLUMNS, reason.alias("dropped_reason"))


def reorder_plan(inputs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """SKUs to reorder per business date: rows with ``final_order_qty > 0``."""
    return (net_demand_all_skus(inputs, policy)
            .where(F.col("final_order_qty") > 0)
            .select(*PLAN_COLUMNS))


def _pack_moq_base(inputs: DataFrame, products: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    terms = products.select(
        "sku",
        F.when(F.col("is_active") == F.lit(True), F.col("pack_size")).alias("p_pack"),
        F.when(F.col("is_active") == F.lit(True), F.col("moq")).alias("p_moq"))
    return (inputs.join(terms, "sku", "left")
            .withColumn("net_demand", _net(inputs))
            .withColumn("pack_size", F.coalesce("p_pack", F.lit(policy.default_pack_size)).cast("int"))
            .withColumn("moq", F.coalesce("p_moq", F.lit(policy.default_moq)).cast("int")))


PACK_MOQ_COLUMNS = ["business_date", "sku", "supplier_id", "net_demand", "pack_size",
                    "moq", "final_order_qty", "unit_price", "order_value"]


def reorder_plan_pack_moq(inputs: DataFrame, products: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Opt-in plan that orders whole packs and at least the MOQ.

    ``final_order_qty`` is 0 when nothing is needed, else the smallest
    multiple of the pack size that is at least ``max(net_demand, moq)``.
    Rows whose pack size is 0 or less are left to ``pack_moq_rejects``.
    """
    base = _pack_moq_base(inputs, products, policy).where(F.col("pack_size") > 0)
    qty = F.when(F.col("net_demand") == 0, F.lit(0).cast("long")).otherwise(
        ceil_to_multiple(F.greatest("net_demand", F.col("moq").cast("long")), F.col("pack_size")))
    return (base.withColumn("final_order_qty", qty.cast("long"))
            .where(F.col("final_order_qty") > 0)
            .withColumn("order_value", _value())
            .select(*PACK_MOQ_COLUMNS))


def pack_moq_rejects(inputs: DataFrame, products: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan rows that cannot be packed because their pack size is 0 or less."""
    return (_pack_moq_base(inputs, products, policy).where(F.col("pack_size") <= 0)
            .select("business_date", "sku", "supplier_id", "net_demand", "pack_size", "moq"))


def open_quantity_by_sku(open_orders: DataFrame) -> DataFrame:
    """Quantity still on order per date and SKU (repeated rows count)."""
    return (open_orders.select(strict_date("as_of_date").alias("business_date"), "sku", "open_qty")
            .where(F.col("business_date").isNotNull())
            .groupBy("business_date", "sku")
            .agg(F.sum("open_qty").cast("long").alias("open_qty")))


def reorder_plan_net_open_orders(inputs: DataFrame, open_qty: DataFrame,
                                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Opt-in plan that subtracts the quantity already on order before
    clipping at zero; with nothing on order it equals ``reorder_plan``."""
    df = (inputs.join(open_qty, ["business_date", "sku"], "left")
          .withColumn("open_qty", F.coalesce("open_qty", F.lit(0)).cast("long")))
    rounded = round_half_up_to(F.col("net_demand"), policy.rounding_multiple)
    return (df.withColumn("net_demand", _net(df, F.col("open_qty")))
            .withColumn("final_order_qty", F.greatest(rounded, F.lit(0)).cast("long"))
            .where(F.col("final_order_qty") > 0)
            .withColumn("order_value", _value())
            .select("business_date", "sku", "daily_demand", "current_stock", "open_qty",
                    "safety_stock_qty", "net_demand", "final_order_qty", "unit_price",
                    "order_value"))


def plan_order() -> Window:
    """Order of a date's plan lines: value descending, then SKU."""
    return Window.partitionBy("business_date").orderBy(
        F.col("order_value").desc(), F.col("sku").asc())


def rank_plan(plan: DataFrame) -> DataFrame:
    """Position of each plan line within its date (1..n, no gaps)."""
    return plan.select("business_date", "sku", "order_value",
                       F.row_number().over(plan_order()).cast("int").alias("plan_rank"))


def plan_summary(plan: DataFrame) -> DataFrame:
    """Per date: lines to order, their quantity and value, distinct suppliers."""
    return (plan.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("skus"),
                 F.sum("final_order_qty").cast("long").alias("total_quantity"),
                 F.sum("order_value").cast("decimal(38,2)").alias("total_value"),
                 F.countDistinct("supplier_id").alias("suppliers")))


def late_order_changes(inputs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What late orders change in the plan: SKUs whose order quantity differs.

    ``inputs`` carries, beside the demand of all orders, ``sent_quantity`` and
    ``sent_lines``: the demand and the lines of those that had arrived when
    the plan was sent.  A SKU without such lines was not in that plan.
    """
    def order_qty(demand: F.Column) -> F.Column:
        need = F.greatest(demand - F.col("current_stock") + F.col("safety_stock_qty"), F.lit(0))
        return F.greatest(round_half_up_to(need, policy.rounding_multiple), F.lit(0)).cast("long")

    sent = F.when(F.col("sent_lines") > 0, order_qty(F.coalesce("sent_quantity", F.lit(0)))).otherwise(0)
    return (inputs.withColumns({"sent_qty": sent.cast("long"), "rerun_qty": order_qty(F.col("daily_demand"))})
            .where(F.col("sent_qty") != F.col("rerun_qty"))
            .select("business_date", "sku", "supplier_id", "sent_qty", "rerun_qty",
                    ((F.col("rerun_qty") - F.col("sent_qty")) * F.col("unit_price"))
                    .cast("decimal(38,2)").alias("value_change")))


def compare_safety_policies(inputs: DataFrame, safety_stocks: DataFrame,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the plan orders with the product master's safety stock and with
    the warehouses' own safety stocks, summed per SKU.

    Rows that neither policy orders are left out.  A SKU without any
    warehouse policy takes the default; a sum of 0 stays 0.
    """
    summed = (safety_stocks.groupBy("sku")
              .agg(F.sum("safety_stock_qty").alias("warehouse_safety_stock")))

    def order_qty(safety: str) -> F.Column:
        need = F.greatest(F.col("daily_demand") - F.col("current_stock") + F.col(safety), F.lit(0))
        return F.greatest(round_half_up_to(need, policy.rounding_multiple), F.lit(0)).cast("long")

    return (inputs.withColumn("master_safety_stock", F.col("safety_stock_qty").cast("long"))
            .join(summed, "sku", "left")
            .withColumn("warehouse_safety_stock", F.coalesce(
                "warehouse_safety_stock", F.lit(policy.default_safety_stock)).cast("long"))
            .withColumn("master_order_qty", order_qty("master_safety_stock"))
            .withColumn("warehouse_order_qty", order_qty("warehouse_safety_stock"))
            .where((F.col("master_order_qty") > 0) | (F.col("warehouse_order_qty") > 0))
            .select("business_date", "sku", "daily_demand", "current_stock",
                    "master_safety_stock", "warehouse_safety_stock",
                    "master_order_qty", "warehouse_order_qty",
                    _value("master_order_qty").alias("master_order_value"),
                    _value("warehouse_order_qty").alias("warehouse_order_value")))
