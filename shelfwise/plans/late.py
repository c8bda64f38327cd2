"""Rerun the business dates that late orders changed.

Orders may reach the lake days after their business date, when its plan and
purchase orders have long been sent.  The rerun replaces the outputs of those
dates, and the comparison with what was sent tells buyers which orders to correct.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import on_dates, strict_date
from shelfwise.operators import demand
from shelfwise.operators import orders as order_ops
from shelfwise.operators import sales as sales_ops
from shelfwise.operators import stock as stock_ops
from shelfwise.plans import daily
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.session import checked_broadcast
from shelfwise.sinks.files import present_dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LateRerun:
    """The plan lines that changed, the dates run again, and late dates without stock."""

    changes: DataFrame
    dates: list
    missing: list


def late_dates(orders: DataFrame) -> list:
    """Business dates with orders that arrived after the day (one row per date reaches the driver)."""
    return sorted(present_dates(orders.where(order_ops.is_late())
                                .select(strict_date("order_date").alias("business_date"))))


def plan_changes(inputs: daily.Inputs, dates, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan lines of ``dates`` whose order quantity late orders change, from one scan of the orders."""
    orders = inputs.orders.where(on_dates("order_date", dates)).withColumn("late", order_ops.is_late())
    sales = sales_ops.sales_quantity_when_sent(order_ops.flatten_orders(orders, keep=("late",)))
    stock = stock_ops.stock_quantity_by_sku(inputs.stock.where(on_dates("snapshot_date", dates)))
    products = checked_broadcast(inputs.products.select(*demand.PRODUCT_PLAN_COLUMNS))
    return demand.late_order_changes(
        demand.demand_inputs(sales, stock, products, policy, keep=("sent_quantity", "sent_lines")), policy)


def rerun_late_dates(spark: SparkSession, inputs: daily.Inputs, lake_root: str,
                     policy: Policy = DEFAULT_POLICY) -> LateRerun:
    """Run the daily job again for every date with late orders and stock.

    Outputs of all other dates stay as they are.  Late dates without stock
    are not run; they are logged and returned as ``missing``.
    """
    late = late_dates(inputs.orders)
    stocked = set(daily.stock_dates(inputs.stock))
    dates, missing = [d for d in late if d in stocked], [d for d in late if d not in stocked]
    for day in missing:
        log.warning("late orders for %s, which has no stock; it is not run again", day)
    if dates:
        # Late orders may hold no line, so a date may still lack order lines.
        daily.run_replenishment(spark, inputs, lake_root, dates, policy, on_missing="report")
    return LateRerun(plan_changes(inputs, dates, policy), dates, missing)
