"""Round trips of the lake writers and the whole daily job."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import demand, exceptions, lake, purchasing, sales
from shelfwise.plans import daily
from shelfwise.plans.lake import Lake
from shelfwise.sinks.files import replace_dates, replace_dates_nested
from shelfwise.sources import Tables
from shelfwise.jobs.sql_blocks import PLAN_CTES, STRICT_SNAPSHOT_DATE
from tests.oracle import assert_same

ROUND_TRIPS = [
    (lake.land_raw_orders, lake.LANDED_ORDERS_SQL),
    (lake.write_order_lines, lake.WRITE_ORDER_LINES_SQL),
    (lake.write_reorder_plan_csv, demand.REORDER_PLAN_SQL),
    (lake.write_purchase_order_files, lake.PURCHASE_MANIFEST_SQL),
    (lake.write_order_documents, purchasing.ORDER_DOCUMENTS_SQL),
    (lake.write_exception_report, exceptions.EXCEPTION_REPORT_SQL),
    (lake.read_stock_snapshots, lake.READ_STOCK_SNAPSHOTS_SQL),
    (lake.register_history_tables, lake.HISTORY_RANGE_SQL),
    (lake.today_views, lake.TODAY_ORDERS_SQL),
    (lake.backfill_replenishment, lake.DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", ROUND_TRIPS, ids=[c[0].__name__ for c in ROUND_TRIPS])
def test_written_data_reads_back_unchanged(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def test_publish_reports_both_formats(spark, root):
    rows = {r.format: r for r in lake.publish_sales_tables(spark, root).collect()}
    n = sales.aggregate_daily_sales(spark, root).count()
    assert set(rows) == {"parquet", "json"}
    assert all(r.exists and r.status == "ok" and r.row_count == n for r in rows.values())


def test_table_stats_reports_missing_table(spark, root):
    rows = {r.table_name: r for r in lake.table_stats(spark, root).collect()}
    missing = [r for r in rows.values() if not r.exists]
    assert len(rows) == 3 and len(missing) == 1 and missing[0].row_count == 0


def test_register_external_table_is_repeatable(spark, root):
    rows = lake.register_external_table(spark, root).collect()
    n = sales.aggregate_daily_sales(spark, root).count()
    assert {r.format for r in rows} == {"parquet", "json"}
    assert all(r.row_count == n for r in rows)
    assert {r.column_name for r in rows} >= {"business_date", "sku", "total_value"}


def test_init_catalog_then_describe(spark, root):
    counts = {r.table_name: r for r in lake.init_lake_catalog(spark, root).collect()}
    assert set(counts) == {"raw_orders", "raw_stock", "aggregated_orders", "net_demand"}
    assert counts["aggregated_orders"].row_count > 0 and counts["net_demand"].partitions > 0
    described = lake.catalog.describe_catalog(spark, lake.LAKE_NAMESPACE).collect()
    tables = {r.table_name for r in described}
    assert {"raw_orders", "raw_stock", "aggregated_orders", "net_demand"} <= tables
    assert any(r.column_name == "business_date" and r.is_partition for r in described)


def test_daily_job_fails_on_a_date_without_stock(spark, root):
    t = Tables(spark, root)
    with pytest.raises(Exception, match="no stock"):
        daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"),
                                ["2026-02-12"])


def test_resume_equals_uninterrupted_run(spark, root):
    t = Tables(spark, root)
    dates = ["2026-02-03", "2026-02-04"]
    whole = daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"), dates)
    expected = sorted(whole.summary.collect())
    for step in ("publish", "plan", "purchase_orders", "exceptions"):
        resumed = daily.run_replenishment(spark, lake.inputs_of(t), whole.lake.root, dates,
                                          start_at=step)
        assert sorted(resumed.summary.collect()) == expected


def test_resume_fails_without_earlier_outputs(spark, root):
    t = Tables(spark, root)
    with pytest.raises(daily.StepFailed):
        daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"),
                                ["2026-02-03"], start_at="plan")


def test_backfill_equals_single_date_runs(spark, root):
    t = Tables(spark, root)
    dates = ["2026-02-05", "2026-02-06", "2026-02-07"]
    together = daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"),
                                       dates).summary.collect()
    alone = [daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"),
                                     [d]).summary.collect()[0] for d in dates]
    assert sorted(together) == sorted(alone)


def _files(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)
                  if os.path.getsize(p) > 0)


def test_rerun_removes_stale_supplier_files_and_reports(spark, scratch):
    out = Lake(scratch)
    day = dt.date(2026, 2, 3)
    # Made-up purchase lines: two suppliers on one day, one on the next.
    rows = spark.createDataFrame(
        [(day, "SUP-1", "a", 10), (day, "SUP-2", "b", 20), (dt.date(2026, 2, 4), "SUP-1", "c", 5)],
        "business_date date, supplier_id string, sku string, qty int")
    replace_dates_nested(rows, out.purchase_orders, "csv", [day, dt.date(2026, 2, 4)],
                         "supplier_id", sort=["sku"])
    assert len(_files(os.path.join(out.purchase_orders, "business_date=2026-02-03"))) == 2
    replace_dates_nested(rows.where(F.col("supplier_id") == "SUP-1")
                         .where(F.col("business_date") == F.lit(day)),
                         out.purchase_orders, "csv", [day], "supplier_id", sort=["sku"])
    left = _files(os.path.join(out.purchase_orders, "business_date=2026-02-03"))
    assert len(left) == 1 and "supplier_id=SUP-1" in left[0]
    assert len(_files(os.path.join(out.purchase_orders, "business_date=2026-02-04"))) == 1
    # A date whose new result is empty is cleared, other dates stay.
    replace_dates(rows.limit(0), out.exceptions, "json", [day])
    replace_dates(rows, out.exceptions, "json", [day, dt.date(2026, 2, 4)])
    replace_dates(rows.where(F.col("business_date") != F.lit(day)), out.exceptions, "json", [day])
    assert _files(os.path.join(out.exceptions, "business_date=2026-02-03")) == []
    assert len(_files(os.path.join(out.exceptions, "business_date=2026-02-04"))) >= 1


def test_history_tables_read_back_the_outputs(spark, root):
    lake.init_lake_catalog(spark, root)
    runnable = f"""
        SELECT * FROM plan WHERE business_date IN (
          SELECT {STRICT_SNAPSHOT_DATE} FROM stock_snapshots)"""
    plan = spark.table(f"{lake.LAKE_NAMESPACE}.net_demand").select(
        *[f.name for f in lake.schemas.PLAN.fields])
    assert_same(plan, root, f"WITH {PLAN_CTES} {runnable}")


def test_publish_json_failure_only_warns(spark, root, scratch):
    t = Tables(spark, root)
    out = Lake(scratch)
    dates = ["2026-02-03"]
    daily.step_aggregate(spark, lake.inputs_of(t), out, dates)
    os.makedirs(os.path.dirname(out.sales_json), exist_ok=True)
    with open(out.sales_json, "w") as blocker:
        blocker.write("a file where the JSON folder should be")
    status = {r.format: r.status for r in
              daily.step_publish(spark, lake.inputs_of(t), out, dates).collect()}
    assert status == {"parquet": "ok", "json": "failed"}


def test_bounded_outputs_are_one_file_per_date(spark, scratch):
    rows = spark.range(0, 3000).selectExpr(
        "date_add(DATE'2026-02-01', CAST(id % 3 AS INT)) AS business_date",
        "CAST(id AS STRING) AS sku").repartition(7)
    replace_dates(rows, scratch, "parquet", one_file_per_date=True, sort=["sku"])
    for day in ("2026-02-01", "2026-02-02", "2026-02-03"):
        assert len(_files(os.path.join(scratch, f"business_date={day}"))) == 1
