"""What the daily job leaves in the lake: file names, row order, dates without stock, names with line breaks."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.jobs import lake as jobs
from shelfwise.jobs import masters
from shelfwise.plans import daily
from shelfwise.plans.lake import Lake

STAMP = dt.datetime(2026, 2, 2, 8)


def made_up_inputs(spark, quantities=(("A", 400), ("B", 300), ("C", 900), ("D", 300))):
    """Two suppliers and four products; 2 and 3 February have orders, 2 February has stock."""
    items = [(sku, None, None, n, 1.0) for sku, n in quantities]
    orders = [(f"o{day}", "shop", f"2026-02-0{day}", items, STAMP) for day in (2, 3)]
    names = {"A": "Thé, \"vert\"\nen vrac", "B": "Lait", "C": "Riz", "D": "Sel"}
    products = [(sku, name, "DRINKS", "S1" if sku in "ABD" else "S2", 2, 1, 1, None, 10, True, STAMP)
                for sku, name in names.items()]
    suppliers = [("S1", "Épices & Fils / Rabat", None, None, 2, None, True, STAMP), ("S2", "Riz", None, None, 2, None, True, STAMP)]
    return daily.Inputs(
        orders=spark.createDataFrame(orders, schemas.POS_ORDERS),
        stock=spark.createDataFrame([("2026-02-02", "W", "A", 5, 0)], schemas.STOCK_SNAPSHOTS),
        products=spark.createDataFrame(products, "sku string, product_name string, category string, supplier_id string, "
                                       "unit_price int, pack_size int, moq int, unit_of_measure string, "
                                       "safety_stock_qty int, is_active boolean, created_at timestamp_ntz"),
        suppliers=spark.createDataFrame(suppliers, schemas.SUPPLIERS))


def data_files(folder):
    return {os.path.relpath(p, folder) for p in glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True)}


def test_purchase_order_files_have_the_names_of_the_manifest(spark, scratch):
    lake, days = Lake(scratch), ["2026-02-02"]
    daily.run_replenishment(spark, made_up_inputs(spark), scratch, days)
    folder = "business_date=2026-02-02/supplier_id="
    first = {f"{folder}S1/ORDER_S1_Épices_&_Fils___Rabat_2026-02-02.csv", f"{folder}S2/ORDER_S2_Riz_2026-02-02.csv"}
    assert data_files(lake.purchase_orders) == first
    assert {r.file_name for r in lake.read_manifest(spark).collect()} == {os.path.basename(p) for p in first}
    # The second supplier has no lines in the rerun, so its file goes.
    daily.run_replenishment(spark, made_up_inputs(spark, [("A", 400), ("B", 10)]), scratch, days)
    assert data_files(lake.purchase_orders) == {p for p in first if "S1" in p}
    assert lake.read_purchase_lines(spark).count() == 2


def test_plan_rows_stand_in_order_of_value_and_keep_line_breaks(spark, scratch):
    lake = Lake(scratch)
    daily.run_replenishment(spark, made_up_inputs(spark), scratch, ["2026-02-02"])
    assert [r.sku for r in lake.read_plan(spark).coalesce(1).collect()] == ["C", "A", "B", "D"]
    jobs.write_raw_stock(made_up_inputs(spark).stock, lake)
    counts = {r.table_name: r.row_count for r in jobs.register_lake(spark, lake, "line_breaks").collect()}
    assert counts["net_demand"] == 4
    assert spark.table("line_breaks.net_demand").where(F.col("product_name").contains("\n")).count() == 1


def test_a_date_without_stock_keeps_its_sales_only(spark, scratch):
    lake, inputs = Lake(scratch), made_up_inputs(spark)
    assert daily.complete_dates(inputs) == [dt.date(2026, 2, 2)]
    stocked = daily.Inputs(inputs.orders, inputs.stock.withColumn("snapshot_date", F.lit("2026-02-03")), inputs.products,
                           inputs.suppliers)
    days = ["2026-02-02", "2026-02-03", "2026-02-04"]
    late = dt.date(2026, 2, 3)
    daily.run_replenishment(spark, stocked, scratch, [late])
    result = daily.run_replenishment(spark, inputs, scratch, days, on_missing="report")
    assert [r.business_date for r in result.summary.collect()] == [dt.date(2026, 2, 2)]
    assert sorted(r.business_date.day for r in result.missing_inputs.collect()) == [3, 4]
    assert lake.read_sales(spark, [late]).count() == 4 and lake.read_lines(spark, [late]).count() == 4
    for read in (lake.read_plan, lake.read_manifest, lake.read_purchase_lines, lake.read_exception_reports):
        assert read(spark, [late]).count() == 0


def test_a_run_resumes_after_a_failed_json_copy(spark, scratch):
    inputs, days = made_up_inputs(spark), ["2026-02-02"]
    lake = Lake(scratch)
    daily.run_steps(spark, inputs, lake, daily.validate_dates(days), ["aggregate"])
    with open(lake.sales_json, "w") as blocker:
        blocker.write("a file where the folder of the copy should be")
    daily.run_steps(spark, inputs, lake, daily.validate_dates(days), ["publish"])
    assert daily.run_replenishment(spark, inputs, scratch, days, start_at="plan").summary.first().plan_rows == 4


def test_the_migration_adds_an_absent_safety_stock(spark, scratch):
    spark.createDataFrame([("A", "DAIRY"), ("B", "dairy")], "sku string, category string").write.parquet(f"{scratch}/products.parquet")
    assert {tuple(r) for r in masters.migrate_safety_stock(spark, scratch).collect()} == {("A", "DAIRY", 100), ("B", "dairy", 100)}
