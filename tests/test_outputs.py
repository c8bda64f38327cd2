"""Dated outputs and raw landing under reruns, later deliveries and session settings."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.jobs.lake import read_landed
from shelfwise.operators import masters, sales, stock
from shelfwise.plans import daily
from shelfwise.plans.lake import Lake
from shelfwise.schemas import MASTER_DEFAULTS
from shelfwise.sinks.files import replace_dates
from shelfwise.sources import Tables


def order(order_id, day, arrived):
    items = [("SKU-1", None, None, 2, 1.5)]
    return order_id, "STORE-1", day, items, arrived


def test_rejected_orders_and_microseconds_survive_the_next_delivery(spark, scratch):
    lake = Lake(scratch)
    first = [order("a", "2026-02-02", dt.datetime(2026, 2, 2, 8, 0, 0, 123456)),
             order("b", "02/02/2026", dt.datetime(2026, 2, 2, 9, 0, 0, 5)),
             order("c", None, dt.datetime(2026, 2, 2, 9, 30))]
    second = [order("d", "2026-02-03", dt.datetime(2026, 2, 3, 8)),
              order("e", "soon", dt.datetime(2026, 2, 3, 9))]
    for rows in (first, second, second):
        daily.land_raw_orders(spark.createDataFrame(rows, schemas.POS_ORDERS), lake)
    landed = {r.order_id: r for r in read_landed(spark, lake).collect()}
    assert sorted(landed) == ["a", "b", "c", "d", "e"]
    assert {k for k, r in landed.items() if r.rejected} == {"b", "c", "e"}
    assert landed["a"].received_at.microsecond == 123456
    assert landed["b"].received_at.microsecond == 5


def test_a_daily_landing_takes_one_day_of_arrivals(spark, scratch):
    lake, day = Lake(scratch), dt.date(2026, 2, 3)
    rows = [order("a", "2026-02-03", dt.datetime(2026, 2, 5, 8)), order("b", "soon", dt.datetime(2026, 2, 3, 23, 59)),
            order("c", "soon", dt.datetime(2026, 2, 4)), order("d", "2026-02-02", dt.datetime(2026, 2, 3))]
    orders = spark.createDataFrame(rows, schemas.POS_ORDERS)
    daily.land_raw_orders(orders, lake, [day])
    assert {(r.order_id, r.rejected) for r in read_landed(spark, lake).collect()} == {("a", False), ("b", True)}
    daily.land_raw_orders(orders, lake, [dt.date(2026, 2, 4)])
    assert {r.order_id for r in read_landed(spark, lake).collect()} == {"a", "b", "c"}


def test_rows_of_a_date_share_a_file(spark, scratch):
    rows = spark.range(9000).selectExpr("date_add(DATE'2026-02-01', CAST(id % 3 AS INT)) AS business_date", "id").repartition(8)
    replace_dates(rows, scratch, "parquet")
    assert len(spark.read.parquet(scratch).inputFiles()) == 3


def test_a_date_is_cleared_whatever_the_overwrite_mode_of_the_session(spark, scratch):
    days = [dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
    rows = spark.createDataFrame([(d, "x", 1) for d in days], "business_date date, sku string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_dates(rows, scratch, "parquet", days)
        replace_dates(rows.where(F.col("business_date") == days[0]), scratch, "parquet", days)
        left = spark.read.schema(rows.schema).parquet(scratch).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.business_date for r in left] == days[:1]


def test_incoming_masters_get_defaults_for_absent_columns_and_are_cast(spark, scratch):
    spark.createDataFrame([("S1", "Milk", "12"), ("S2", "Rusk", None)], "sku string, product_name string, moq string") \
        .write.parquet(f"{scratch}/products.parquet")
    rows = masters.conform_master(Tables(spark, scratch).read_incoming("products"), schemas.PRODUCTS,
                                  MASTER_DEFAULTS["products"]).orderBy("sku").collect()
    assert [(r.pack_size, r.safety_stock_qty, r.is_active, r.moq) for r in rows] == [(1, 100, True, 12), (1, 100, True, None)]


def test_the_stock_grid_of_several_warehouses(spark):
    houses = spark.createDataFrame([("W1", True), ("W2", True), ("W3", False), ("W4", None)],
                                   "warehouse_id string, is_active boolean")
    products = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "sku string, is_active boolean")
    rows = [("2026-02-02", "W1", "A", 5, 1), ("2026-02-02", "W1", "A", 2, None), ("2026-02-03", "W2", "B", -1, 0),
            ("2026-02-02", "W3", "A", 9, 9), ("2026-02-02", "W1", "Z", 9, 9)]
    snapshots = spark.createDataFrame(
        rows, "snapshot_date string, warehouse_id string, sku string, available_qty int, reserved_qty int")
    grid = {(r.snapshot_date.day, r.warehouse_id, r.sku): (r.available_qty, r.reserved_qty) for r in stock.stock_grid(
        snapshots, houses, products, "2026-02-02", "2026-02-03").collect()}
    assert len(grid) == 2 * 2 * 2
    assert {k: v for k, v in grid.items() if v != (0, 0)} == {(2, "W1", "A"): (7, 1), (3, "W2", "B"): (-1, 0)}


def test_small_approximate_counts_are_exact(spark):
    lines = spark.range(2000).select(
        F.lit("2026-02-02").cast("date").alias("business_date"), F.concat(F.lit("S"), F.floor(F.col("id") / 5)).alias("sku"),
        F.col("id").cast("string").alias("order_id"), F.lit("shop").alias("store_id"), F.lit(1).alias("quantity"),
        F.lit(1.0).alias("unit_price"))
    counts = {(r.num_orders, r.num_stores) for r in sales.sales_by_sku_approx(lines).collect()}
    assert counts == {(5, 1)}


def test_raw_orders_are_written_where_they_are_read(spark, scratch):
    # Made-up orders of two dates in three parts: each part writes its own files, without a shuffle.
    rows = [(f"o{i}", "shop", f"2026-02-0{2 + i % 2}", None, dt.datetime(2026, 2, 3, 9)) for i in range(60)]
    orders = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schemas.POS_ORDERS)
    daily.land_raw_orders(orders, Lake(scratch))
    files = glob.glob(f"{Lake(scratch).raw_orders}/business_date=*/part-*")
    assert len(files) == 6
    assert spark.read.json(Lake(scratch).raw_orders).count() == 60


def test_packed_orders_take_less_room_and_stay_readable_in_parallel(spark, scratch):
    # Made-up orders of one date in one part, more than one packed file may hold.
    orders = spark.range(0, 200_001, 1, 1).select(
        F.col("id").cast("string").alias("order_id"), F.lit("shop").alias("store_id"), F.lit("2026-02-02").alias("order_date"),
        F.lit(None).cast(schemas.POS_ORDERS["items"].dataType).alias("items"),
        F.lit("2026-02-02 09:00:00.000005").cast("timestamp_ntz").alias("received_at"))
    plain, packed = Lake(f"{scratch}/plain"), Lake(f"{scratch}/packed")
    daily.land_raw_orders(orders, plain)
    daily.land_raw_orders(orders, packed, packed=True)
    size = {lake: [os.path.getsize(f) for f in glob.glob(f"{lake.raw_orders}/business_date=*/part-*")]
            for lake in (plain, packed)}
    assert len(size[packed]) == 2 and 5 * sum(size[packed]) < sum(size[plain])
    landed = read_landed(spark, packed)
    assert landed.count() == 200_001 and landed.exceptAll(read_landed(spark, plain)).isEmpty()


def test_publishing_sales_lands_packed_orders(spark, scratch):
    # A made-up order.
    orders = spark.createDataFrame([order("a", "2026-02-02", dt.datetime(2026, 2, 2, 8))], schemas.POS_ORDERS)
    inputs, lake, dates = daily.Inputs(orders, None, None, None), Lake(scratch), [dt.date(2026, 2, 2)]
    daily.run_steps(spark, inputs, lake, dates, ["aggregate", "publish"])
    files = glob.glob(f"{lake.raw_orders}/business_date=*/part-*")
    assert files and all(name.endswith(".json.gz") for name in files)
    assert [r.order_id for r in spark.read.json(lake.raw_orders).collect()] == ["a"]
