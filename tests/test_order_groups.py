"""Grouping order lines: exact counts, and one shuffle whose tasks follow the number of lines."""

import datetime as dt

from shelfwise import schemas
from shelfwise.operators import deliveries, orders, purchasing, sales
from shelfwise.session import spread


def item(sku, quantity=1, price=2.5, product_id=None):
    return (sku, product_id, "name", quantity, price)


def made_up_orders(spark):
    at = dt.datetime(2026, 2, 2, 9)
    rows = [
        ("A", "S1", "2026-02-02", [item("x"), item("x", 3), item("y", None), item(None, 2, None, "y")], at),
        ("A", "S1", "2026-02-02", [item("x"), item("z")], at),  # sent again with other lines
        ("A", "S2", "2026-02-03", [item("x", -1)], at),
        ("B", "S2", "2026-02-02", [item("x"), item(None, 4), item("X")], at),
        ("C", "S2", "2026-02-02", [item(None, 0), item("q", None, None)], at),
        ("D", "S3", "2026-2-2", [item("x")], at),
        ("D", "S3", "2026-02-02", [], at),
        ("E", "S3", "2026-02-02", None, at),
        (None, "S4", "2026-02-02", [item("x")], at),
        ("F", None, "2026-02-02", [item("x"), item("y")], at)]
    return spark.createDataFrame(rows * 2, schemas.POS_ORDERS)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_orders_are_counted_exactly_without_keeping_their_ids_apart(spark):
    rows = made_up_orders(spark)
    got = deliveries.exact_sales(rows)
    want = sales.sales_by_sku(orders.flatten_orders(rows))
    assert got.dtypes == want.dtypes
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    counts = {(str(r.business_date), r.sku): (r.num_orders, r.num_stores) for r in got.collect()}
    assert counts["2026-02-02", "x"] == (3, 3) and counts["2026-02-02", "y"] == (2, 1)


def test_tasks_follow_the_number_of_rows(spark):
    assert spread(spark.range(1000), "id", rows_a_task=10).rdd.getNumPartitions() == 100


def test_orders_are_nested_after_one_shuffle(spark):
    assert shuffles(orders.nest_orders(orders.flatten_orders(made_up_orders(spark)))) == 1


def test_order_lines_are_traced_after_one_shuffle(spark):
    bought = spark.createDataFrame([(dt.date(2026, 2, 2), "x", "SUP", 10)],
                                   "business_date date, sku string, supplier_id string, quantity_ordered long")
    traced = purchasing.purchase_order_trace(bought, orders.flatten_orders(made_up_orders(spark)).hint("merge"))
    # One for the order lines, one for the purchase lines.
    assert shuffles(traced) == 2
    assert sorted((r.order_id or "", r.order_lines, r.quantity_sold) for r in traced.collect()) == [
        ("", 2, 2), ("A", 6, 10), ("B", 2, 2), ("F", 2, 2)]
