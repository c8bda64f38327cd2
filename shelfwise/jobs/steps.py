"""Single steps of the daily job, each with its files.

Each job computes one result over the tables, writes it the way the daily job
does and returns it read back.  ``dates`` limits a job to some business dates,
which must then have their input; by default all dates with order lines take
part.  ``lake_root`` names the lake to write to, by default a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import on_dates
from shelfwise.jobs.demand import plan_inputs
from shelfwise.jobs.lake import ensure_lake_namespace, inputs_of
from shelfwise.operators import demand
from shelfwise.operators import orders as order_ops
from shelfwise.plans import catalog, daily
from shelfwise.plans.lake import Lake
from shelfwise.policy import DEFAULT_POLICY
from shelfwise.session import checked_broadcast, new_run_dir
from shelfwise.sinks.files import replace_dates, write_csv_by_date
from shelfwise.sources import Tables

SALES_TABLE = "daily_sales"


def _lake(spark: SparkSession, lake_root: str | None) -> Lake:
    return Lake(lake_root or new_run_dir(spark, "step"))


def aggregate_daily_sales(spark: SparkSession, root: str, dates=None, lake_root: str | None = None) -> DataFrame:
    """Order lines and the sales aggregate by date, registered as a table."""
    inputs, lake = inputs_of(Tables(spark, root)), _lake(spark, lake_root)
    known = daily.order_line_dates(inputs.orders)
    days = daily.validate_dates(dates) if dates is not None else known
    if missing := sorted(set(days) - set(known)):
        raise ValueError(f"no order lines for {', '.join(map(str, missing))}")
    daily.step_aggregate(spark, inputs, lake, days)
    name = f"{ensure_lake_namespace(spark)}.{SALES_TABLE}"
    catalog.register_table(spark, name, lake.sales, "parquet", schemas.SALES, replace=True, partition_by=["business_date"])
    catalog.discover_partitions(spark, name)
    return lake.read_sales(spark, days)


def _requested(t: Tables, dates) -> tuple[list, DataFrame]:
    """The dates to plan and the plan's inputs; requested dates without orders or stock fail."""
    if dates is None:
        return daily.order_line_dates(t.pos_orders), plan_inputs(t)
    days = daily.validate_dates(dates)
    orders, stock = t.pos_orders.where(on_dates("order_date", days)), t.stock_snapshots.where(on_dates("snapshot_date", days))
    requested = t.spark.createDataFrame([(d,) for d in days], "business_date date")
    order_ops.assert_inputs_ok(order_ops.check_inputs(requested, orders, stock))
    return days, plan_inputs(t).where(F.col("business_date").isin(days))


def calculate_reorder_plan(spark: SparkSession, root: str, dates=None, lake_root: str | None = None) -> DataFrame:
    """The reorder plan as one CSV per date, by value descending, then SKU."""
    lake = _lake(spark, lake_root)
    days, inputs = _requested(Tables(spark, root), dates)
    write_csv_by_date(demand.reorder_plan(inputs), lake.plan, days, sort=[F.col("order_value").desc(), "sku"])
    return lake.read_plan(spark, days)


def generate_purchase_orders(spark: SparkSession, root: str, dates=None, lake_root: str | None = None) -> DataFrame:
    """Purchase-order lines as one named CSV per supplier and date; plan lines without a supplier are logged."""
    t, lake = Tables(spark, root), _lake(spark, lake_root)
    days = daily.validate_dates(dates) if dates is not None else daily.order_line_dates(t.pos_orders)
    calculate_reorder_plan(spark, root, dates, lake.root)
    daily.step_purchase_orders(spark, inputs_of(t), lake, days, DEFAULT_POLICY)
    return lake.read_purchase_lines(spark, days)


def report_exceptions(spark: SparkSession, lake: Lake, dates) -> DataFrame:
    """One report per date from the plan in ``lake``, which must exist; returns the records read back."""
    if missing := lake.has(spark, lake.plan, dates):
        raise FileNotFoundError(f"no reorder plan for {', '.join(map(str, missing))}")
    replaced = daily.validate_dates(dates)
    daily.step_exceptions(spark, None, lake, replaced, DEFAULT_POLICY)
    return lake.read_exception_reports(spark, replaced).select(F.col("date").alias("business_date"), F.inline("exceptions"))


def check_exceptions(spark: SparkSession, root: str, dates=None, lake_root: str | None = None) -> DataFrame:
    """The exception records of the plan, written as one report per date."""
    lake = _lake(spark, lake_root)
    days = daily.validate_dates(dates) if dates is not None else daily.order_line_dates(Tables(spark, root).pos_orders)
    calculate_reorder_plan(spark, root, dates, lake.root)
    return report_exceptions(spark, lake, days)


def reorder_plan_pack_moq(spark: SparkSession, root: str, dates=None, lake_root: str | None = None) -> DataFrame:
    """The plan in whole packs; rows whose pack size is 0 or less are set apart in the lake."""
    t, lake = Tables(spark, root), _lake(spark, lake_root)
    days, inputs = _requested(t, dates)
    terms = checked_broadcast(t.products.select("sku", "pack_size", "moq", "is_active"))
    replace_dates(demand.pack_moq_rejects(inputs, terms), lake.plan_rejected, "parquet", days, one_file_per_date=True)
    return demand.reorder_plan_pack_moq(inputs, terms)
