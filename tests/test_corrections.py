"""Late orders, purchase traces and product versions: hand-worked rows, and SQL over the test tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.jobs import lake, masters, purchasing
from shelfwise.operators import masters as ops
from shelfwise.plans import daily, late
from shelfwise.plans.lake import Lake
from shelfwise.sinks.masters import MasterStore
from tests.conftest import data_dir
from tests.oracle import assert_same

DAY = "2026-02-02"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(purchasing.purchase_order_trace, purchasing.PURCHASE_ORDER_TRACE_SQL),
                                     (masters.update_product_master, masters.PRODUCT_VERSIONS_SQL)])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_changes_match_sql(spark, scale):
    inputs = lake.inputs_of(lake.Tables(spark, data_dir(scale)))
    stocked = set(daily.stock_dates(inputs.stock))
    dates = [d for d in late.late_dates(inputs.orders) if d in stocked]
    assert_same(late.plan_changes(inputs, dates), data_dir(scale), lake.LATE_CHANGES_SQL)


def late_inputs(spark, with_late):
    """Made-up orders: on 2 February one arrives in time and one the day after; 4 February has no stock."""
    def order(name, day, arrived, *items):
        return name, "shop", day, [(sku, None, None, n, 1.0) for sku, n in items], dt.datetime.fromisoformat(arrived)

    orders = [order("a", DAY, "2026-02-02T23:59:59", ("A", 100), ("B", 20)), order("b", "2026-02-03", "2026-02-03T08:00:00", ("A", 50))]
    if with_late:
        orders += [order("c", DAY, "2026-02-03T00:00:00", ("A", 31), ("B", 1), ("new", None)),
                   order("d", "2026-02-04", "2026-02-05T00:00:00", ("A", 10))]
    products = [(sku, sku, "DRINKS", "S", None, 1, 1, None, 0, True, dt.datetime(2026, 1, 1)) for sku in "AB"]
    return daily.Inputs(
        orders=spark.createDataFrame(orders, schemas.POS_ORDERS),
        stock=spark.createDataFrame([(day, "W", "A", 10, 0) for day in (DAY, "2026-02-03")], schemas.STOCK_SNAPSHOTS),
        products=spark.createDataFrame(products, schemas.PRODUCTS).withColumn("unit_price", F.lit(2).cast("decimal(10,2)")),
        suppliers=spark.createDataFrame([("S", "Sel", None, None, 2, None, True, None)], schemas.SUPPLIERS))


def test_a_rerun_replaces_the_dates_of_late_orders_only(spark, scratch):
    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/**/*2026-02-03/**/*.*", recursive=True)}

    out = Lake(scratch)
    daily.run_replenishment(spark, late_inputs(spark, False), scratch, [DAY, "2026-02-03"])
    others, before = files(), {r.sku: r.final_order_qty for r in out.read_plan(spark, [DAY]).collect()}
    found = late.rerun_late_dates(spark, late_inputs(spark, True), scratch)
    assert (found.dates, found.missing) == ([dt.date(2026, 2, 2)], [dt.date(2026, 2, 4)])
    # A: 100 - 10 -> 90, then 131 - 10 = 121 -> 120; B stays at 20; the unknown SKU takes the default safety stock and price.
    assert {tuple(r)[1:] for r in found.changes.collect()} == {("A", "S", 90, 120, 60), ("new", None, 0, 50, 5000)}
    after = {r.sku: r.final_order_qty for r in out.read_plan(spark, [DAY]).collect()}
    assert (before, after) == ({"A": 90, "B": 20}, {"A": 120, "B": 20, "new": 50})
    assert others and files() == others


def test_versions_follow_the_feed_and_a_second_application_changes_nothing(spark, scratch):
    def row(sku, stamp, name="tea", safety=5, price="1.00", moq=None):
        return sku, name, "DRINKS", "S", price, 1, moq, None, safety, True, dt.datetime(2026, 1, stamp)

    kinds = ", ".join(f"{f.name} {'string' if f.name == 'unit_price' else f.dataType.simpleString()}" for f in schemas.PRODUCTS)
    products = [row("A", 5), row("B", 5)]
    feed = [row("A", 7), row("A", 8, price="2.00"), row("A", 8, price="2.00"), row("A", 9, price="2.00"), row("A", 3, "old tea"),
            row("B", 5, "later at the same time"), row("B", 6, None), row("B", 7, safety=None),
            row("B", 8, moq=None), row("B", 8, moq=3), row("A ", 9)]
    spark.createDataFrame(products, kinds).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)")) \
        .write.parquet(f"{scratch}/in/products.parquet")
    (spark.createDataFrame(feed, kinds).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
     .withColumnRenamed("created_at", "feed_ts").write.parquet(f"{scratch}/in/product_feed.parquet"))
    store = MasterStore(path=f"{scratch}/store")
    got = {(r.sku, r.version): (r.product_name, str(r.unit_price), r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in masters.update_product_master(spark, f"{scratch}/in", store).collect()}
    assert got == {("A", 1): ("old tea", "1.00", 3, 5), ("A", 2): ("tea", "1.00", 5, 8), ("A", 3): ("tea", "2.00", 8, None),
                   ("B", 1): ("tea", "1.00", 5, 5), ("B", 2): ("later at the same time", "1.00", 5, None),
                   ("A ", 1): ("tea", "1.00", 9, None)}
    reasons = [r.reason for r in store.read(spark, "rejected_product_feed").collect()]
    assert sorted(reasons) == ["conflict"] * 2 + ["missing_value"] * 2
    latest = store.read(spark, "products", schemas.PRODUCTS)
    accepted, _ = ops.split_product_feed(spark.read.parquet(f"{scratch}/in/product_feed.parquet"))
    again = ops.product_versions(latest, accepted).where("latest")
    assert sorted(again.select(*ops.PRODUCT_COLUMNS[:-1]).collect()) == sorted(latest.drop("created_at").collect())
