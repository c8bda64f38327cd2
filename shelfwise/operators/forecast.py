"""A demand forecast for the days until the next delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, for_dates
from shelfwise.operators.orders import flatten_orders


def forecast_demand(orders: DataFrame, products: DataFrame, last_day, weeks: int = 3, days: int = 7) -> DataFrame:
    """Expected units per product and day for up to seven days after ``last_day``.

    A product's average week over the last ``weeks`` is shared out by how the
    sales of all products fall on weekdays; days without sales count as none.
    Only orders that had arrived by the end of ``last_day`` matter.  Beside the
    forecast stand the demand of the same weekday before it and, from all
    orders, the real one.
    """
    if not 1 <= days <= 7:
        raise ValueError("a forecast reaches one to seven days")
    last = as_date(last_day)
    in_time = F.to_date("received_at") <= F.lit(last)
    lines = flatten_orders(orders.withColumn("in_time", F.coalesce(in_time, F.lit(False))), keep=("in_time",))
    past = F.col("business_date") <= F.lit(last)
    sales = (for_dates(lines, last - dt.timedelta(7 * weeks - 1), last + dt.timedelta(days))
             .groupBy("business_date", "sku")
             .agg(F.sum("quantity").alias("quantity"),
                  F.sum(F.when(F.col("in_time"), F.col("quantity"))).alias("known"))).checkpoint()
    weekly = sales.where(past).groupBy("sku").agg((F.greatest(F.sum("known"), F.lit(0)) / weeks).alias("week"))
    # Seven rows at most, one for each weekday.
    weekdays = {r["day"]: max(r["units"] or 0, 0) for r in
                sales.where(past).groupBy(F.weekday("business_date").alias("day")).agg(F.sum("known").alias("units")).collect()}
    total = sum(weekdays.values()) or 1
    shares = F.array(*(F.lit(weekdays.get(day, 0) / total) for day in range(7)))
    beside = (sales.select(F.when(past, F.date_add("business_date", 7)).otherwise(F.col("business_date")).alias("business_date"),
                           "sku", F.when(past, F.col("known")).alias("before"), F.when(~past, F.col("quantity")).alias("real"))
              .groupBy("business_date", "sku").agg(F.sum("before").alias("before"), F.sum("real").alias("real")))
    coming = F.explode(F.array(*(F.lit(last + dt.timedelta(n)) for n in range(1, days + 1))))
    return (products.select("sku", coming.alias("business_date")).join(weekly, "sku", "left")
            .join(beside, ["business_date", "sku"], "left")
            .select("business_date", "sku",
                    (F.coalesce("week", F.lit(0.0)) * F.get(shares, F.weekday("business_date"))).alias("forecast_quantity"),
                    F.coalesce("before", F.lit(0)).cast("long").alias("last_week_quantity"),
                    F.coalesce("real", F.lit(0)).cast("long").alias("actual_quantity")))
