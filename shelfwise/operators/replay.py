"""Replay past weeks under the reorder rules, deliveries included."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, for_dates
from shelfwise.policy import DEFAULT_POLICY, Policy

FIGURES = ["opening_stock", "sold_qty", "lost_qty", "days_short", "ordered_qty", "received_qty", "closing_stock"]


def replay(opening: np.ndarray, demand: np.ndarray, orders_on: np.ndarray, safety: np.ndarray,
           lead_days: np.ndarray, multiple: int) -> dict[str, np.ndarray]:
    """Follow many products day by day, all at once; rows are products, columns days.

    ``orders_on`` marks the days on which a product may be ordered.  What is due
    arrives first, then demand is served or lost, then the shelf is reordered.
    """
    n, days = demand.shape
    due = np.zeros((n, days + int(lead_days.max(initial=1))), np.int64)
    stock, on_order = opening.copy(), np.zeros(n, np.int64)
    total = {name: np.zeros(n, np.int64) for name in FIGURES} | {"opening_stock": opening}
    for day in range(days):
        stock += due[:, day]
        on_order -= due[:, day]
        sold = np.minimum(stock, demand[:, day])
        lost = demand[:, day] - sold
        stock -= sold
        need = np.where(orders_on[:, day], np.maximum(demand[:, day] - stock - on_order + safety, 0), 0)
        ordered = (need + multiple // 2) // multiple * multiple
        due[np.arange(n), day + lead_days] += ordered
        on_order += ordered
        for name, units in (("sold_qty", sold), ("lost_qty", lost), ("days_short", lost > 0),
                            ("ordered_qty", ordered), ("received_qty", due[:, day])):
            total[name] += units
    return total | {"closing_stock": stock}


def simulate_replenishment(sales: DataFrame, stock: DataFrame, products: DataFrame, suppliers: DataFrame,
                           start, end, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each sold product would have sold and lost from ``start`` to ``end``.

    ``sales`` has ``total_quantity`` and ``stock`` has ``current_stock``, per date
    and SKU.  A product is reordered on days with sales while its supplier is
    active; orders take the supplier's lead time, one day at least.  Every day
    depends on the one before, which joins and windows cannot express, so each
    product becomes one row with its days and a batch of rows is replayed at once.
    """
    first, days = as_date(start), (as_date(end) - as_date(start)).days + 1
    units = F.greatest(F.coalesce("total_quantity", F.lit(0)), F.lit(0)).cast("long")
    demand = (for_dates(sales, start, end)
              .select("sku", F.struct(F.date_diff("business_date", F.lit(first)).alias("day"), units.alias("units")).alias("sold"))
              .groupBy("sku").agg(F.collect_list("sold").alias("sold")))
    opening = for_dates(stock, start).select("sku", F.greatest("current_stock", F.lit(0)).alias("opening"))
    terms = suppliers.select("supplier_id", "lead_time_days", "is_active")
    rows = (products.select("sku", "supplier_id", "safety_stock_qty").join(terms, "supplier_id", "left")
            .join(demand, "sku").join(opening, "sku", "left")
            .select("sku", F.col("sold.day").alias("days"), F.col("sold.units").alias("units"),
                    F.coalesce("opening", F.lit(max(policy.default_stock, 0))).cast("long").alias("opening"),
                    F.coalesce("safety_stock_qty", F.lit(policy.default_safety_stock)).cast("long").alias("safety"),
                    F.greatest(F.coalesce("lead_time_days", F.lit(1)), F.lit(1)).cast("long").alias("lead_days"),
                    F.coalesce("is_active", F.lit(False)).alias("orderable")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            at = np.repeat(np.arange(len(batch)), batch["days"].map(len)), np.concatenate(batch["days"].to_list())
            wanted, sold_on = np.zeros((len(batch), days), np.int64), np.zeros((len(batch), days), bool)
            wanted[at], sold_on[at] = np.concatenate(batch["units"].to_list()), True
            found = replay(batch["opening"].to_numpy(np.int64), wanted, sold_on & batch["orderable"].to_numpy(bool)[:, None],
                           batch["safety"].to_numpy(np.int64), batch["lead_days"].to_numpy(np.int64), policy.rounding_multiple)
            yield pd.DataFrame({"sku": batch["sku"], **found})

    return rows.mapInPandas(run, "sku string, " + ", ".join(f"{name} long" for name in FIGURES))
