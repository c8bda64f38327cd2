"""Jobs that write the lake: landing, dated outputs, the catalog and the
whole daily job.  Each run writes under a fresh folder of the session's
work root and returns what it wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.jobs.demand import plan_inputs
from shelfwise.jobs.exceptions import RECORDS
from shelfwise.jobs.purchasing import SUPPLIER_TOTALS
from shelfwise.jobs.sales import SALES_BY_SKU_SQL
from shelfwise.jobs.sql_blocks import (
    ORDER_LINES, PLAN_CTES, PURCHASE_LINES, STRICT_ORDER_DATE, STRICT_SNAPSHOT_DATE,
)
from shelfwise.operators import deliveries, demand, exceptions, purchasing
from shelfwise.operators import orders as order_ops
from shelfwise.plans import catalog, daily, late
from shelfwise.plans.lake import Lake
from shelfwise.session import new_run_dir, work_root
from shelfwise.sinks.files import replace_dates, replace_dates_nested, write_csv_by_date
from shelfwise.sources import Tables
from shelfwise.sources.stock import CSV_OPTIONS, CSV_READ_OPTIONS, read_stock_csv

LAKE_NAMESPACE = "lake"


def ensure_lake_namespace(spark: SparkSession, name: str = LAKE_NAMESPACE) -> str:
    """Create the lake namespace with its folder under the work root."""
    catalog.ensure_database(spark, name, f"{work_root(spark)}/catalog/{name}.db")
    return name


def inputs_of(t: Tables) -> daily.Inputs:
    return daily.Inputs(orders=t.pos_orders, stock=t.stock_snapshots, products=t.products,
                        suppliers=t.suppliers)


def land_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land every order as JSON Lines by business date (rows without a
    valid date in the rejected folder) and read the landing back."""
    lake = Lake(new_run_dir(spark, "landing"))
    daily.land_raw_orders(Tables(spark, root).pos_orders, lake)
    return read_landed(spark, lake)


def read_landed(spark: SparkSession, lake: Lake, streamed: bool = False) -> DataFrame:
    """The landed orders read back, with ``rejected`` for the quarantine."""
    valid_folder, rejected_folder = (
        (lake.streamed_orders, lake.streamed_orders_rejected) if streamed
        else (lake.raw_orders, lake.raw_orders_rejected))
    cols = ["business_date", "order_id", "store_id", "items", "received_at"]
    dated = (spark.read.schema(schemas.LANDED_ORDERS).json(valid_folder)
             .select(*cols).withColumn("rejected", F.lit(False)))
    rejected_schema = T.StructType([f for f in schemas.LANDED_ORDERS.fields
                                    if f.name != "business_date"])
    rejected = (spark.read.schema(rejected_schema).json(rejected_folder)
                .select(F.lit(None).cast("date").alias("business_date"), *cols[1:])
                .withColumn("rejected", F.lit(True)))
    return dated.unionByName(rejected)


LANDED_ORDERS_SQL = """
SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS business_date,
       order_id, store_id, items, received_at,
       NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) AS rejected
FROM pos_orders"""


def write_order_lines(spark: SparkSession, root: str, rerun_date="2026-02-10") -> DataFrame:
    """Order lines as Parquet by date: all dates, then a rerun of one date
    from the same input; everything under the target read back."""
    lake = Lake(new_run_dir(spark, "order-lines"))
    lines = order_ops.flatten_orders(Tables(spark, root).pos_orders)
    dates = daily.order_line_dates(Tables(spark, root).pos_orders)
    replace_dates(lines, lake.order_lines, "parquet", dates)
    day = dt.date.fromisoformat(rerun_date)
    replace_dates(lines.where(F.col("business_date") == F.lit(day)), lake.order_lines,
                  "parquet", [day])
    return lake.read_lines(spark)


def write_reorder_plan_csv(spark: SparkSession, root: str) -> DataFrame:
    """The reorder plan written as CSV per date and read back."""
    lake = Lake(new_run_dir(spark, "plan-csv"))
    plan = demand.reorder_plan(plan_inputs(Tables(spark, root)))
    write_csv_by_date(plan, lake.plan, sort=[F.col("order_value").desc(), "sku"])
    return lake.read_plan(spark)


def write_purchase_order_files(spark: SparkSession, root: str) -> DataFrame:
    """One purchase-order CSV per supplier and date; returns the manifest."""
    from shelfwise.jobs.purchasing import plan_and_lines

    lake = Lake(new_run_dir(spark, "purchase-orders"))
    t = Tables(spark, root)
    _, lines, _ = plan_and_lines(t)
    dates = daily.order_line_dates(t.pos_orders)
    daily.write_purchase_order_files(lines, lake, dates)
    return lake.read_manifest(spark)


PURCHASE_MANIFEST_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}, {SUPPLIER_TOTALS}
SELECT business_date, supplier_id,
       'ORDER_' || supplier_id || '_' || replace(replace(supplier_name, ' ', '_'), '/', '_')
         || '_' || strftime(business_date, '%Y-%m-%d') || '.csv' AS file_name,
       lines, total_quantity, total_value
FROM supplier_totals"""


def write_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON purchase-order document per supplier and date, read back."""
    from shelfwise.jobs.purchasing import plan_and_lines

    lake = Lake(new_run_dir(spark, "order-documents"))
    t = Tables(spark, root)
    _, lines, suppliers = plan_and_lines(t)
    docs = purchasing.order_documents(lines, suppliers)
    dates = daily.order_line_dates(t.pos_orders)
    # Folders take the partition columns out of a document, which must name its
    # supplier and date itself.
    docs = docs.withColumns({"supplier": F.col("supplier_id"), "order_date": F.col("business_date")})
    replace_dates_nested(docs, lake.order_documents, "json", dates, "supplier")
    return read_order_documents(spark, lake)


def read_order_documents(spark: SparkSession, lake: Lake) -> DataFrame:
    fields = [f for f in schemas.ORDER_DOCUMENT.fields]
    df = spark.read.schema(T.StructType(fields)).json(lake.order_documents)
    return df.select(*[f.name for f in fields])


def write_exception_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily exception reports written as JSON per date and read back."""
    lake = Lake(new_run_dir(spark, "exception-reports"))
    t = Tables(spark, root)
    plan = demand.reorder_plan(plan_inputs(t))
    report = exceptions.exception_report(exceptions.detect_exceptions(plan))
    daily.write_exception_reports(report, lake, daily.order_line_dates(t.pos_orders))
    return lake.read_exception_reports(spark)


def read_stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows written as CSV per date folder without the date inside the
    files, read back through the folder names."""
    folder = new_run_dir(spark, "stock-csv")
    stock = Tables(spark, root).stock_snapshots
    (stock.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("snapshot_date")
     .csv(folder))
    return read_stock_csv(spark, folder)


READ_STOCK_SNAPSHOTS_SQL = """
SELECT CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
       warehouse_id, sku, available_qty, reserved_qty
FROM stock_snapshots"""


WRITE_ORDER_LINES_SQL = f"WITH {ORDER_LINES} SELECT * FROM order_lines"


# Catalog -------------------------------------------------------------------

def _sales_lake(spark: SparkSession, root: str) -> tuple[Lake, list]:
    """Write the sales aggregate of all dates as Parquet and JSON Lines."""
    lake = Lake(new_run_dir(spark, "sales-tables"))
    t = Tables(spark, root)
    sales = deliveries.exact_sales(t.pos_orders)
    replace_dates(sales, lake.sales, "parquet")
    replace_dates(lake.read_sales(spark), lake.sales_json, "json")
    return lake, daily.order_line_dates(t.pos_orders)


def register_external_table(spark: SparkSession, root: str) -> DataFrame:
    """Register the sales aggregate's Parquet and JSON folders as tables,
    first replacing, then again without replace (a no-op)."""
    lake, _ = _sales_lake(spark, root)
    ensure_lake_namespace(spark)
    tables = {"parquet": (f"{LAKE_NAMESPACE}.sales_external_parquet", lake.sales),
              "json": (f"{LAKE_NAMESPACE}.sales_external_json", lake.sales_json)}
    rows = []
    for fmt, (name, path) in tables.items():
        for replace in (True, False):
            catalog.register_table(spark, name, path, fmt, schemas.SALES, replace=replace,
                                   partition_by=["business_date"])
        catalog.discover_partitions(spark, name)
        n = spark.table(name).count()
        for col in spark.catalog.listColumns(name):
            rows.append((name, fmt, col.name, col.dataType, n))
    return spark.createDataFrame(
        rows, "table_name string, format string, column_name string, data_type string, "
              "row_count bigint")


def publish_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land raw orders and publish the sales aggregate as Parquet and JSON
    Lines tables; one status row per format."""
    t = Tables(spark, root)
    lake = Lake(new_run_dir(spark, "publish"))
    inputs = inputs_of(t)
    dates = daily.order_line_dates(t.pos_orders)
    daily.step_aggregate(spark, inputs, lake, dates)
    status = daily.step_publish(spark, inputs, lake, dates, LAKE_NAMESPACE)
    stats = catalog.table_stats(spark, [r.table_name for r in status.collect()])
    return (status.join(stats, "table_name")
            .select("format", "table_name", "exists", "row_count", "status"))


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and existence of the published tables and of a missing one."""
    published = publish_sales_tables(spark, root)
    names = [r.table_name for r in published.select("table_name").collect()]
    return catalog.table_stats(spark, names + [f"{LAKE_NAMESPACE}.no_such_table"])


def register_history_tables(spark: SparkSession, root: str,
                            start="2026-02-09", end="2026-02-15") -> DataFrame:
    """Register the dated sales history as a partitioned table, discover its
    partitions and read only the requested dates."""
    lake, _ = _sales_lake(spark, root)
    ensure_lake_namespace(spark)
    name = f"{LAKE_NAMESPACE}.aggregated_orders_history"
    catalog.register_table(spark, name, lake.sales, "parquet", schemas.SALES, replace=True,
                           partition_by=["business_date"])
    if spark.table(name).limit(1).count() != 0:
        raise RuntimeError("a partitioned table must be empty before discovery")
    catalog.discover_partitions(spark, name)
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return (spark.table(name).where(F.col("business_date").between(F.lit(s), F.lit(e)))
            .select(*[f.name for f in schemas.SALES.fields]))


HISTORY_RANGE_SQL = f"""
SELECT * FROM ({SALES_BY_SKU_SQL})
WHERE business_date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'"""


def init_lake_catalog(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Create the lake namespace and its four dated history tables over a
    lake written by the backfill, discovering existing partitions."""
    if lake is None:
        t = Tables(spark, root)
        lake = Lake(new_run_dir(spark, "lake"))
        dates = daily.order_line_dates(t.pos_orders)
        daily.run_replenishment(spark, inputs_of(t), lake.root, dates, on_missing="report")
        write_raw_stock(t.stock_snapshots, lake)
    return register_lake(spark, lake)


def write_raw_stock(stock: DataFrame, lake: Lake) -> None:
    """Land the stock snapshots as CSV per business date."""
    from shelfwise.functions.dates import strict_date

    dated = (stock.withColumn("business_date", strict_date("snapshot_date"))
             .where(F.col("business_date").isNotNull()).drop("snapshot_date"))
    replace_dates(dated, lake.raw_stock, "csv", options=CSV_OPTIONS)


HISTORY_TABLES = {
    "raw_orders": ("raw_orders", "json", schemas.LANDED_ORDERS, None),
    "raw_stock": ("raw_stock", "csv", T.StructType(
        [f for f in schemas.STOCK_SNAPSHOTS.fields if f.name != "snapshot_date"]
        + [T.StructField("business_date", T.DateType())]), CSV_READ_OPTIONS),
    "aggregated_orders": ("sales", "parquet", schemas.SALES, None),
    # Product names may hold line breaks.
    "net_demand": ("plan", "csv", schemas.PLAN, {**CSV_READ_OPTIONS, "multiLine": "true"}),
}


def register_lake(spark: SparkSession, lake: Lake, namespace: str = LAKE_NAMESPACE) -> DataFrame:
    """Register the four dated history tables and report partitions and rows."""
    ensure_lake_namespace(spark, namespace)
    rows = []
    for table, (attr, fmt, schema, options) in HISTORY_TABLES.items():
        name = f"{namespace}.{table}"
        opts = {k: v for k, v in (options or {}).items() if k != "mode"}
        catalog.register_table(spark, name, getattr(lake, attr), fmt, schema, replace=True,
                               partition_by=["business_date"], options=opts)
        catalog.discover_partitions(spark, name)
        rows.append((table, catalog.partition_count(spark, name), spark.table(name).count()))
    return spark.createDataFrame(rows, "table_name string, partitions bigint, row_count bigint")


def describe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every table in the lake namespace, after initialising it."""
    init_lake_catalog(spark, root)
    return catalog.describe_catalog(spark, LAKE_NAMESPACE)


def today_views(spark: SparkSession, root: str, as_of="2026-02-14") -> DataFrame:
    """The orders view of one business date (the stock view is created too)."""
    orders_view, _ = catalog.today_views(spark, Tables(spark, root), as_of)
    return spark.table(orders_view)


TODAY_ORDERS_SQL = """
SELECT order_id, store_id, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count, received_at
FROM pos_orders WHERE order_date = '2026-02-14'"""


# The whole job -------------------------------------------------------------

def daily_replenishment(spark: SparkSession, root: str) -> DataFrame:
    """The daily job for every date that has order lines and stock; one
    summary row per date."""
    inputs = inputs_of(Tables(spark, root))
    result = daily.run_replenishment(spark, inputs, new_run_dir(spark, "daily"),
                                     daily.complete_dates(inputs))
    return result.summary


def backfill_replenishment(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The daily job over a whole date range in one pass (default: the span
    of the order dates); dates without input are reported and get no plan."""
    t = Tables(spark, root)
    if start is None or end is None:
        known = daily.order_line_dates(t.pos_orders)
        start, end = start or known[0], end or known[-1]
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    dates = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    result = daily.run_replenishment(spark, inputs_of(t), new_run_dir(spark, "backfill"),
                                     dates, on_missing="report")
    return result.summary


def resume_replenishment(spark: SparkSession, root: str, step: str = "plan") -> DataFrame:
    """A run stopped after its earlier steps, restarted at ``step``: the
    earlier outputs are read back, the rest is recomputed."""
    inputs = inputs_of(Tables(spark, root))
    dates = daily.complete_dates(inputs)
    folder = new_run_dir(spark, "resume")
    done = daily.STEPS[:daily.STEPS.index(step)]
    # The interrupted run: only the steps before ``step`` completed.
    daily.run_steps(spark, inputs, Lake(folder), dates, done)
    return daily.run_replenishment(spark, inputs, folder, dates, start_at=step).summary


def rerun_late_dates(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Run the dates with late orders again and list the plan lines that change."""
    inputs = inputs_of(Tables(spark, root))
    return late.rerun_late_dates(spark, inputs, lake_root or new_run_dir(spark, "late")).changes


# The plan of all orders against the plan of those that arrived on their business date.
LATE_CHANGES_SQL = f"""
WITH {PLAN_CTES},
arrived AS (
  SELECT {STRICT_ORDER_DATE} AS business_date, items,
         CAST(received_at AS DATE) > {STRICT_ORDER_DATE} AS late
  FROM pos_orders
),
sent_sales AS (
  SELECT business_date, coalesce(i.sku, i.product_id, '') AS sku, sum(i.quantity) AS quantity
  FROM (SELECT business_date, unnest(items) AS i FROM arrived WHERE NOT late) GROUP BY ALL
),
quantities AS (
  SELECT p.business_date, p.sku, p.supplier_id, p.unit_price, p.final_order_qty AS rerun_qty,
         CAST(CASE WHEN s.sku IS NULL THEN 0 ELSE
              greatest(coalesce(s.quantity, 0) - p.current_stock + p.safety_stock_qty, 0) END AS BIGINT) AS need
  FROM plan_all p LEFT JOIN sent_sales s ON s.business_date = p.business_date AND s.sku = p.sku
  WHERE p.business_date IN (SELECT business_date FROM arrived WHERE late)
    AND p.business_date IN (SELECT {STRICT_SNAPSHOT_DATE} FROM stock_snapshots)
)
SELECT business_date, sku, supplier_id, (need + 5) // 10 * 10 AS sent_qty, rerun_qty,
       CAST((rerun_qty - (need + 5) // 10 * 10) * unit_price AS DECIMAL(38,2)) AS value_change
FROM quantities WHERE rerun_qty <> (need + 5) // 10 * 10"""


# Per date with order lines and stock: the figures of the whole daily job.
DAILY_SUMMARY_SQL = f"""
WITH {PLAN_CTES}, {PURCHASE_LINES}, {RECORDS},
runnable AS (
  SELECT DISTINCT business_date FROM order_lines
  WHERE business_date IN (SELECT {STRICT_SNAPSHOT_DATE} FROM stock_snapshots)
),
s AS (SELECT business_date, count(*) AS n FROM sales GROUP BY 1),
p AS (SELECT business_date, count(*) AS n, sum(final_order_qty) AS q, sum(order_value) AS v
      FROM plan GROUP BY 1),
o AS (SELECT business_date, count(DISTINCT supplier_id) AS n, count(*) AS l, sum(line_total) AS v
      FROM purchase_lines GROUP BY 1),
e AS (SELECT business_date, count(*) AS n FROM records GROUP BY 1)
SELECT r.business_date,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sales_skus,
       CAST(coalesce(p.n, 0) AS BIGINT) AS plan_rows,
       CAST(coalesce(p.q, 0) AS BIGINT) AS plan_quantity,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS plan_value,
       CAST(coalesce(o.n, 0) AS BIGINT) AS purchase_orders,
       CAST(coalesce(o.l, 0) AS BIGINT) AS purchase_lines,
       CAST(coalesce(o.v, 0) AS DECIMAL(38,2)) AS purchase_value,
       CAST(coalesce(e.n, 0) AS BIGINT) AS exceptions
FROM runnable r
LEFT JOIN s ON s.business_date = r.business_date
LEFT JOIN p ON p.business_date = r.business_date
LEFT JOIN o ON o.business_date = r.business_date
LEFT JOIN e ON e.business_date = r.business_date"""
