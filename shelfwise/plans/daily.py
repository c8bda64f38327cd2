"""The daily replenishment job, for one business date or a whole range.

Five steps run in order, each reading what the previous one wrote:

    aggregate        order lines and the sales aggregate per date and SKU
    publish          raw orders landed for audit; sales as Parquet and JSON tables
    plan             the reorder plan, as CSV per date
    purchase_orders  one CSV per supplier and date, plus a manifest
    exceptions       one JSON exception report per date

Every written output is partitioned by business date and each run replaces
the requested dates whole, so a rerun is idempotent and a backfill equals
the union of single-date runs.  Handing over through written tables also
cuts the lineage between steps and lets a stopped run resume at any step.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import as_date, on_dates, strict_date
from shelfwise.functions.text import order_file_name
from shelfwise.operators import deliveries, demand, exceptions, purchasing
from shelfwise.operators import orders as order_ops
from shelfwise.operators import sales as sales_ops
from shelfwise.operators import stock as stock_ops
from shelfwise.plans import catalog
from shelfwise.plans.lake import Lake, PACKED_JSON_OPTIONS, RAW_JSON_OPTIONS
from shelfwise.policy import DEFAULT_POLICY, Policy
from shelfwise.session import checked_broadcast, work_root
from shelfwise.sinks.files import (
    CSV_OPTIONS, name_files, present_dates, replace_dates, replace_dates_nested, write_csv_by_date,
)

log = logging.getLogger(__name__)

STEPS = ("aggregate", "publish", "plan", "purchase_orders", "exceptions")

SUMMARY_COLUMNS = ["business_date", "sales_skus", "plan_rows", "plan_quantity", "plan_value",
                   "purchase_orders", "purchase_lines", "purchase_value", "exceptions"]


class StepFailed(RuntimeError):
    """A step of the daily job failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step!r} failed: {cause}")
        self.step = step
        self.cause = cause


@dataclass(frozen=True)
class Inputs:
    """The input tables of a run."""

    orders: DataFrame
    stock: DataFrame
    products: DataFrame
    suppliers: DataFrame


@dataclass
class RunResult:
    summary: DataFrame
    missing_inputs: DataFrame
    dates: list
    lake: Lake
    publish_status: DataFrame | None = None


def validate_dates(dates) -> list:
    """Distinct, sorted ``datetime.date`` values; fails on bad or no dates."""
    if dates is None:
        raise ValueError("no business dates given")
    parsed = sorted({as_date(d) for d in dates})
    if not parsed:
        raise ValueError("no business dates given")
    return parsed


def _date_frame(spark: SparkSession, dates) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "business_date date")


@dataclass(frozen=True)
class Replenishment:
    """The lazily planned results of one run (nothing is computed yet)."""

    lines: DataFrame
    sales: DataFrame
    plan: DataFrame
    purchase_lines: DataFrame
    unroutable: DataFrame
    exceptions: DataFrame


def replenish(inputs: Inputs, dates, policy: Policy = DEFAULT_POLICY,
              fallback_masters: bool = False) -> Replenishment:
    """The daily data flow as DataFrames, without writing anything.

    Sales, reorder plan, purchase lines, unroutable lines and exception
    records for ``dates``.  With ``fallback_masters`` a missing (None)
    product or supplier master is replaced by placeholders built from the
    sales and the plan; otherwise a missing master is an error.
    """
    dates = validate_dates(dates)
    orders = inputs.orders.where(on_dates("order_date", dates))
    lines = order_ops.flatten_orders(orders)
    sales = sales_ops.sales_by_sku(lines)
    stock = stock_ops.stock_quantity_by_sku(inputs.stock.where(on_dates("snapshot_date", dates)))
    products = _products_or_placeholders(inputs.products, sales, fallback_masters)
    plan = demand.reorder_plan(
        demand.demand_inputs(sales.select("business_date", "sku", "total_quantity"), stock,
                             products, policy), policy)
    terms, suppliers = _terms_and_suppliers(inputs, plan, fallback_masters, policy)
    return Replenishment(
        lines=lines, sales=sales, plan=plan,
        purchase_lines=purchasing.purchase_order_lines(plan, terms, suppliers, policy),
        unroutable=purchasing.unroutable_plan_lines(plan, suppliers),
        exceptions=exceptions.exception_records(plan, policy))


class MissingMasterError(RuntimeError):
    """A master table is unavailable and no fallback was asked for."""


def _products_or_placeholders(products, sales, fallback: bool) -> DataFrame:
    if products is not None:
        return checked_broadcast(products.select(*demand.PRODUCT_PLAN_COLUMNS))
    if not fallback:
        raise MissingMasterError("the product master is unavailable")
    log.warning("product master unavailable: using placeholder products")
    placeholders = sales_ops.placeholder_products(
        sales.select("business_date", "sku", "total_quantity"))
    # Placeholders are per date, so the plan joins them on (date, sku).
    return placeholders


def _terms_and_suppliers(inputs: Inputs, plan: DataFrame, fallback: bool, policy: Policy):
    if inputs.suppliers is not None:
        suppliers = checked_broadcast(inputs.suppliers)
    elif fallback:
        log.warning("supplier master unavailable: using placeholder suppliers")
        suppliers = (purchasing.placeholder_suppliers(plan, policy)
                     .select("business_date", "supplier_id", "supplier_name", "lead_time_days",
                             F.lit(True).alias("is_active")))
    else:
        raise MissingMasterError("the supplier master is unavailable")
    if inputs.products is not None and inputs.suppliers is not None:
        terms = inputs.products.select("sku", "pack_size", "moq", "unit_of_measure", "is_active")
    else:
        # Placeholder runs order with the default terms (pack 1, MOQ 1).
        terms = plan.sparkSession.createDataFrame(
            [], "sku string, pack_size int, moq int, unit_of_measure string, is_active boolean")
    return checked_broadcast(terms), suppliers


# Steps -------------------------------------------------------------------

def step_aggregate(spark, inputs: Inputs, lake: Lake, dates) -> None:
    """Order lines as Parquet by date, and the sales aggregate of the same orders.

    Lines are written as they are read.  Dates without order lines get empty outputs, so what an earlier run
    wrote for them is cleared."""
    orders = inputs.orders.where(on_dates("order_date", dates))
    lines = order_ops.flatten_orders(orders)
    replace_dates(lines, lake.order_lines, "parquet", dates, gather=False)
    sales = deliveries.exact_sales(orders)
    # The aggregate holds at most one row per SKU and date: one file per date.
    replace_dates(sales, lake.sales, "parquet", dates, one_file_per_date=True, sort=["sku"])
    written = lake.read_sales(spark, dates)
    out = written.repartition("business_date").sortWithinPartitions(
        "business_date", F.col("total_quantity").desc_nulls_last(), "sku")
    replace_dates(out, lake.sales_csv, "csv", dates, options=CSV_OPTIONS)


def land_raw_orders(orders: DataFrame, lake: Lake, dates=None, packed: bool = False) -> None:
    """Keep the raw nested orders as JSON Lines by business date, and rows
    without a valid date in the rejected folder by arrival date.

    With ``dates``, only orders of those business dates are landed, and only
    rejected rows that arrived on them; both filters reach the scan.  A run
    replaces only the arrival dates that it brings, so the orders rejected on
    other days stay.

    The files are plain text, which readers can split anywhere.  ``packed``
    compresses them to about a tenth; each file then holds at most as many
    orders as a task reads at once, so large dates are still read in parallel."""
    options = PACKED_JSON_OPTIONS if packed else RAW_JSON_OPTIONS
    arrived = orders
    if dates:
        dates = validate_dates(dates)
        first, last = min(dates), max(dates) + dt.timedelta(days=1)
        arrived = orders.where((F.col("received_at") >= F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz"))
                               & (F.col("received_at") < F.lit(dt.datetime.combine(last, dt.time())).cast("timestamp_ntz"))
                               & F.to_date("received_at").isin(list(dates)))
    dated = arrived.withColumn("business_date", strict_date("order_date"))
    valid = (orders.where(on_dates("order_date", dates)) if dates else orders).withColumn(
        "business_date", strict_date("order_date")).where(F.col("business_date").isNotNull())
    replace_dates(valid, lake.raw_orders, "json", dates, options=options, gather=False)
    rejected = (dated.where(F.col("business_date").isNull()).drop("business_date")
                .withColumn("arrival_date", F.to_date("received_at")))
    replace_dates(rejected, lake.raw_orders_rejected, "json", date_col="arrival_date",
                  options=options)


def step_publish(spark, inputs: Inputs, lake: Lake, dates,
                 namespace: str | None = None) -> DataFrame:
    """Land raw orders; publish the aggregate as Parquet and JSON tables.

    The Parquet table is required; a failure of the JSON copy is reported
    in the status and logged, not raised.
    """
    land_raw_orders(inputs.orders, lake, dates, packed=True)
    sales = lake.read_sales(spark, dates)
    rows = []
    names = {"parquet": "aggregated_orders_parquet", "json": "aggregated_orders_json"}
    if namespace:
        catalog.ensure_database(spark, namespace, f"{work_root(spark)}/catalog/{namespace}.db")
        names = {k: f"{namespace}.{v}" for k, v in names.items()}
    # The Parquet aggregate was written by the aggregate step.
    try:
        if namespace:
            catalog.register_table(spark, names["parquet"], lake.sales, "parquet",
                                   schemas.SALES, replace=True, partition_by=["business_date"])
            catalog.discover_partitions(spark, names["parquet"])
        rows.append(("parquet", names["parquet"], "ok"))
    except Exception as exc:  # a Parquet failure stops the run
        raise StepFailed("publish", exc) from exc
    try:
        replace_dates(sales, lake.sales_json, "json", dates, one_file_per_date=True)
        if namespace:
            catalog.register_table(spark, names["json"], lake.sales_json, "json",
                                   schemas.SALES, replace=True, partition_by=["business_date"])
            catalog.discover_partitions(spark, names["json"])
        rows.append(("json", names["json"], "ok"))
    except Exception as exc:  # the JSON copy is optional
        log.warning("JSON publication of the sales aggregate failed: %s", exc)
        rows.append(("json", names["json"], "failed"))
    return spark.createDataFrame(rows, "format string, table_name string, status string")


def step_plan(spark, inputs: Inputs, lake: Lake, dates, policy: Policy,
              fallback_masters: bool = False, runnable=None) -> None:
    """The reorder plan from the written sales, as CSV per date ordered by
    value descending, then SKU.

    Dates outside ``runnable`` (sales without stock in a backfill) get no
    plan, and so no purchase orders and exceptions either."""
    sales = lake.read_sales(spark, dates).select("business_date", "sku", "total_quantity")
    if runnable is not None:
        sales = sales.where(F.col("business_date").isin(list(runnable)))
    stock = stock_ops.stock_quantity_by_sku(inputs.stock.where(on_dates("snapshot_date", dates)))
    products = _products_or_placeholders(inputs.products, sales, fallback_masters)
    plan = demand.reorder_plan(demand.demand_inputs(sales, stock, products, policy), policy)
    write_csv_by_date(plan, lake.plan, dates, sort=[F.col("order_value").desc(), "sku"])


def step_purchase_orders(spark, inputs: Inputs, lake: Lake, dates, policy: Policy,
                         fallback_masters: bool = False) -> None:
    """Purchase-order files per supplier and date, and their manifest."""
    # The plan feeds three consumers here (unroutable report, files and
    # manifest); it is at most one row per SKU and date, so it is kept
    # for the step instead of parsing the CSV three times.
    plan = lake.read_plan(spark, dates).persist()
    try:
        products, suppliers = _terms_and_suppliers(inputs, plan, fallback_masters, policy)
        unroutable = purchasing.unroutable_plan_lines(plan, suppliers)
        for r in unroutable.groupBy("reason").count().collect():
            if r.reason != "no_supplier":
                log.warning("%d plan lines have no purchase order: %s", r["count"], r.reason)
        lines = purchasing.purchase_order_lines(plan, products, suppliers, policy)
        write_purchase_order_files(lines, lake, dates)
    finally:
        plan.unpersist()


def write_purchase_order_files(lines: DataFrame, lake: Lake, dates) -> DataFrame:
    """One CSV per supplier and date, lines by value descending then SKU,
    replacing each date whole; writes and returns the manifest, whose names
    the files get."""
    replace_dates_nested(lines, lake.purchase_orders, "csv", dates, "supplier_id",
                         sort=[F.col("line_total").desc(), "sku"], options=CSV_OPTIONS)
    replace_dates(purchase_manifest(lines), lake.purchase_manifest, "parquet", dates,
                  one_file_per_date=True)
    spark = lines.sparkSession
    manifest = lake.read_manifest(spark, dates)
    # One name for each supplier and date reaches the driver, which renames the files.
    names = {(r.business_date, r.supplier_id): r.file_name
             for r in manifest.select("business_date", "supplier_id", "file_name").collect()}
    name_files(spark, lake.purchase_orders, names, "supplier_id")
    return manifest


def purchase_manifest(lines: DataFrame) -> DataFrame:
    """One row per purchase-order file: its name, lines, quantity and value."""
    totals = purchasing.supplier_totals(lines)
    return totals.select(
        "business_date", "supplier_id",
        order_file_name(F.col("supplier_id"), F.col("supplier_name"), F.col("business_date"))
        .alias("file_name"),
        "lines", "total_quantity", "total_value")


def step_exceptions(spark, inputs: Inputs, lake: Lake, dates, policy: Policy) -> None:
    """One JSON exception report per date; none when nothing fired."""
    plan = lake.read_plan(spark, dates)
    report = exceptions.exception_report(exceptions.detect_exceptions(plan, policy))
    write_exception_reports(report, lake, dates)


def write_exception_reports(report: DataFrame, lake: Lake, dates) -> None:
    """Each report row as one JSON document in its date's folder; dates
    without a report are cleared, so a stale report disappears."""
    docs = report.withColumn("business_date", F.col("date"))
    replace_dates(docs, lake.exceptions, "json", dates, one_file_per_date=True)


# Summary -----------------------------------------------------------------

def summarise(spark: SparkSession, lake: Lake, dates) -> DataFrame:
    """Per date: figures of the written sales, plan, purchase orders and
    exception reports (sums over no rows are 0)."""
    zero = F.lit(0).cast("decimal(38,2)")
    sales = lake.read_sales(spark, dates).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("sales_skus"))
    plan = lake.read_plan(spark, dates).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("plan_rows"),
        F.sum("final_order_qty").cast("long").alias("plan_quantity"),
        F.sum("order_value").cast("decimal(38,2)").alias("plan_value"))
    po = lake.read_manifest(spark, dates).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("purchase_orders"),
        F.sum("lines").cast("long").alias("purchase_lines"),
        F.sum("total_value").cast("decimal(38,2)").alias("purchase_value"))
    exc = (lake.read_exception_reports(spark, dates)
           .select(F.col("date").alias("business_date"), "total_exceptions"))
    out = reduce(lambda a, b: a.join(b, "business_date", "left"),
                 [_date_frame(spark, dates), sales, plan, po, exc])
    return out.select(
        "business_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["sales_skus", "plan_rows", "plan_quantity"]],
        F.coalesce("plan_value", zero).alias("plan_value"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["purchase_orders", "purchase_lines"]],
        F.coalesce("purchase_value", zero).alias("purchase_value"),
        F.coalesce("total_exceptions", F.lit(0)).cast("long").alias("exceptions"))


# Running the steps ----------------------------------------------------------

def run_replenishment(spark: SparkSession, inputs: Inputs, lake_root: str, dates,
                      policy: Policy = DEFAULT_POLICY, start_at: str = "aggregate",
                      on_missing: str = "fail", namespace: str | None = None,
                      fallback_masters: bool = False) -> RunResult:
    """Run the daily job for ``dates`` into the lake at ``lake_root``.

    ``start_at`` resumes a stopped run: earlier steps are not recomputed and
    their written outputs must exist.  ``on_missing='fail'`` fails when a
    date lacks orders, order lines or stock; ``'report'`` (backfills) runs
    the other dates and returns the missing ones in ``missing_inputs``.
    Those keep the sales of their order lines, if any; their other outputs
    are cleared.  ``fallback_masters`` allows placeholder
    masters when a master table is None.  Only per-date figures reach the
    driver.
    """
    if start_at not in STEPS:
        raise ValueError(f"unknown step {start_at!r}; steps are {STEPS}")
    if on_missing not in ("fail", "report"):
        raise ValueError("on_missing must be 'fail' or 'report'")
    dates = validate_dates(dates)
    lake = Lake(lake_root)
    report = order_ops.check_inputs(_date_frame(spark, dates),
                                    inputs.orders.where(on_dates("order_date", dates)),
                                    inputs.stock.where(on_dates("snapshot_date", dates)))
    missing = report.where(~F.col("ok"))
    if on_missing == "fail":
        order_ops.assert_inputs_ok(report)
        runnable = dates
    else:
        bad = {r.business_date for r in missing.select("business_date").collect()}
        for d in sorted(bad):
            log.warning("missing input for %s; it gets no plan", d)
        runnable = [d for d in dates if d not in bad]

    first = STEPS.index(start_at)
    # The JSON copy of the sales is optional, so the landed orders stand for that step.
    earlier = {"aggregate": lake.sales, "publish": lake.raw_orders, "plan": lake.plan,
               "purchase_orders": lake.purchase_manifest}
    for step in STEPS[:first]:
        if step in earlier and lake.has(spark, earlier[step], runnable):
            raise StepFailed(start_at, FileNotFoundError(
                f"output of earlier step {step!r} is missing for some dates"))

    status = run_steps(spark, inputs, lake, dates, STEPS[first:], runnable, policy, namespace,
                       fallback_masters)
    summary = summarise(spark, lake, runnable) if runnable else None
    if summary is None:
        summary = spark.createDataFrame([], summarise_schema())
    return RunResult(summary=summary, missing_inputs=missing, dates=dates, lake=lake,
                     publish_status=status)


def run_steps(spark: SparkSession, inputs: Inputs, lake: Lake, dates, steps,
              runnable=None, policy: Policy = DEFAULT_POLICY, namespace: str | None = None,
              fallback_masters: bool = False) -> DataFrame | None:
    """Run ``steps`` in order, stopping at the first failure (``StepFailed``
    names it).  Returns the publication status when ``publish`` ran."""
    status = None
    for step in steps:
        started = time.perf_counter()
        try:
            if step == "aggregate":
                step_aggregate(spark, inputs, lake, dates)
            elif step == "publish":
                status = step_publish(spark, inputs, lake, dates, namespace)
            elif step == "plan":
                step_plan(spark, inputs, lake, dates, policy, fallback_masters, runnable)
            elif step == "purchase_orders":
                step_purchase_orders(spark, inputs, lake, dates, policy, fallback_masters)
            elif step == "exceptions":
                step_exceptions(spark, inputs, lake, dates, policy)
            else:
                raise ValueError(f"unknown step {step!r}; steps are {STEPS}")
        except StepFailed:
            raise
        except Exception as exc:
            raise StepFailed(step, exc) from exc
        log.info("step %s done in %.1f s for %d date(s)", step, time.perf_counter() - started,
                 len(dates))
    return status


def summarise_schema() -> str:
    return ("business_date date, sales_skus bigint, plan_rows bigint, plan_quantity bigint, "
            "plan_value decimal(38,2), purchase_orders bigint, purchase_lines bigint, "
            "purchase_value decimal(38,2), exceptions bigint")


def order_line_dates(orders: DataFrame) -> list:
    """Business dates that have at least one order line (one row per date
    reaches the driver).  An order has lines exactly when its ``items`` is
    non-empty, so no line is materialised."""
    with_lines = (orders.where(order_ops.item_count() > 0)
                  .select(strict_date("order_date").alias("business_date")))
    return sorted(present_dates(with_lines))


def stock_dates(stock: DataFrame) -> list:
    """Business dates that have at least one stock row."""
    return sorted(present_dates(stock.select(strict_date("snapshot_date").alias("business_date"))))


def complete_dates(inputs: Inputs) -> list:
    """Business dates with both order lines and stock: those the daily job can run."""
    stocked = set(stock_dates(inputs.stock))
    return [d for d in order_line_dates(inputs.orders) if d in stocked]
