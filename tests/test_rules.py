"""Hand-worked cases of the reorder and exception rules, and planted
master-data violations."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import demand, exceptions, masters
from shelfwise.operators import orders as order_ops

D = dt.date(2026, 2, 3)

# (case, sold, stock or None for no stock row, safety, price, net, final, value,
#  exception types, pack-and-MOQ quantity with pack 6 and MOQ 12)
CASES = [
    ("half_rounds_up", 25, 100, 100, "2", 25, 30, "60", set(), 30),
    ("rounds_to_zero", 4, 100, 100, "2", 4, 0, "0", set(), 12),
    ("overstocked", 10, 500, 100, "2", 0, 0, "0", set(), 0),
    ("on_both_thresholds", 1000, 100, 100, "50", 1000, 1000, "50000", set(), 1002),
    ("over_both_thresholds", 1005, 100, 100, "50", 1005, 1010, "50500",
     {"LARGE_ORDER", "HIGH_VALUE"}, 1008),
    ("negative_stock", 10, -5, 100, "2", 115, 120, "240", {"STOCK_OUT"}, 120),
    ("no_stock_row", 10, None, 100, "2", 110, 110, "220", set(), 114),
    ("odd_safety_stock", 10, 50, 101, "2", 61, 60, "120", {"LOW_STOCK"}, 66),
    ("exactly_half_of_safety", 10, 50, 100, "2", 60, 60, "120", set(), 60),
]


@pytest.fixture()
def inputs(spark):
    sales = spark.createDataFrame(
        [(D, c[0], c[1]) for c in CASES] + [(D, "unknown", 600)],
        "business_date date, sku string, total_quantity bigint")
    stock = spark.createDataFrame(
        [(D, c[0], c[2]) for c in CASES if c[2] is not None] + [(D, "unknown", 100)],
        "business_date date, sku string, current_stock bigint")
    products = spark.createDataFrame(
        [(c[0], f"name {c[0]}", "DAIRY", "SUP-1", Decimal(c[4]), c[3], 6, 12, True)
         for c in CASES],
        "sku string, product_name string, category string, supplier_id string, "
        "unit_price decimal(10,2), safety_stock_qty int, pack_size int, moq int, is_active boolean")
    return demand.demand_inputs(sales, stock, products), products


def test_net_demand_rounding_and_value(inputs):
    plan_inputs, _ = inputs
    rows = {r.sku: r for r in demand.net_demand_all_skus(plan_inputs).collect()}
    for case, _, _, _, _, net, final, value, _, _ in CASES:
        r = rows[case]
        assert (r.net_demand, r.final_order_qty, r.order_value) == (net, final, Decimal(value)), case
    unknown = rows["unknown"]
    assert (unknown.safety_stock_qty, unknown.unit_price, unknown.net_demand,
            unknown.final_order_qty, unknown.order_value) == (50, Decimal("100.00"), 550, 550,
                                                              Decimal("55000.00"))
    assert unknown.product_name is None and unknown.supplier_id is None
    assert rows["rounds_to_zero"].dropped_reason == "rounded_to_zero"
    assert rows["overstocked"].dropped_reason == "covered"


def test_exception_rules(inputs):
    plan_inputs, _ = inputs
    plan = demand.reorder_plan(plan_inputs)
    fired = {}
    for r in exceptions.exception_records(plan).collect():
        fired.setdefault(r.sku, set()).add(r.type)
    for case, *_, types, _ in CASES:
        assert fired.get(case, set()) == types, case
    assert fired["unknown"] == {"HIGH_VALUE"}
    msgs = {(r.sku, r.type): r.message for r in exceptions.exception_records(plan).collect()}
    assert msgs[("over_both_thresholds", "LARGE_ORDER")] == "Commande volumineuse: 1,010 unités"
    assert msgs[("over_both_thresholds", "HIGH_VALUE")] == "Valeur élevée: 50,500.00 MAD"
    assert msgs[("negative_stock", "STOCK_OUT")] == "Rupture de stock: -5 unités"
    assert msgs[("odd_safety_stock", "LOW_STOCK")] == "Stock bas: 50 unités (sécurité: 101)"


def test_report_orders_by_rule_then_value(inputs):
    plan_inputs, _ = inputs
    plan = demand.reorder_plan(plan_inputs)
    report = exceptions.exception_report(exceptions.detect_exceptions(plan)).collect()
    assert len(report) == 1 and report[0].total_exceptions == 5
    kinds = [(e.type, e.sku) for e in report[0].exceptions]
    assert kinds == [("LARGE_ORDER", "over_both_thresholds"), ("HIGH_VALUE", "unknown"),
                     ("HIGH_VALUE", "over_both_thresholds"), ("STOCK_OUT", "negative_stock"),
                     ("LOW_STOCK", "odd_safety_stock")]


def test_pack_and_moq(inputs):
    plan_inputs, products = inputs
    rows = {r.sku: r for r in demand.reorder_plan_pack_moq(plan_inputs, products).collect()}
    for case, *_, packed in CASES:
        assert (rows[case].final_order_qty if case in rows else 0) == packed, case
    assert rows["unknown"].final_order_qty == 550


def test_pack_size_zero_is_quarantined(spark):
    sales = spark.createDataFrame([(D, "a", 10)], "business_date date, sku string, total_quantity bigint")
    stock = spark.createDataFrame([], "business_date date, sku string, current_stock bigint")
    products = spark.createDataFrame(
        [("a", "n", "DAIRY", "S", Decimal("1"), 5, 0, 1, True)],
        "sku string, product_name string, category string, supplier_id string, "
        "unit_price decimal(10,2), safety_stock_qty int, pack_size int, moq int, is_active boolean")
    inputs = demand.demand_inputs(sales, stock, products)
    assert demand.reorder_plan_pack_moq(inputs, products).count() == 0
    assert demand.pack_moq_rejects(inputs, products).count() == 1


def test_flatten_key_fallback_and_nest_round_trip(spark):
    # Made-up orders: an empty order, an item keyed only by product_id, an
    # item with no key, a SKU repeated in one order, a bad date form.
    orders = spark.createDataFrame([
        ("o1", "s1", "2026-02-03", [("A", None, None, 2, 1.5), (None, "B", None, 1, None),
                                     (None, None, None, None, 2.0), ("A", None, None, 2, 1.5)], None),
        ("o2", "s1", "2026-02-03", [], None),
        ("o3", "s2", "03/02/2026", [("A", None, None, 1, 1.0)], None),
        ("o4", "s2", "2026-02-30", [("A", None, None, 1, 1.0)], None),
    ], "order_id string, store_id string, order_date string, items array<struct<sku:string,"
       "product_id:string,product_name:string,quantity:int,unit_price:double>>, "
       "received_at timestamp_ntz")
    lines = order_ops.flatten_orders(orders)
    got = sorted((r.sku, r.quantity) for r in lines.collect())
    assert got == sorted([("A", 2), ("B", 1), ("", None), ("A", 2)])
    back = order_ops.flatten_nested(order_ops.nest_orders(lines))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def test_planted_master_violations(spark):
    # Made-up master rows with one violation of each kind.
    products = spark.createDataFrame([
        ("P1", "ok", "DAIRY", "S1", Decimal("1"), 1, 1, "piece", 10, True, None),
        ("P1", "dup", "DAIRY", "S1", Decimal("1"), 1, 1, "piece", 10, True, None),
        ("P2", "x" * 201, "DAIRY", "S9", Decimal("1"), 1, 1, "piece", None, True, None),
    ], masters.schemas.PRODUCTS)
    suppliers = spark.createDataFrame([("S1", "sup", None, None, 2, None, True, None)],
                                      masters.schemas.SUPPLIERS)
    warehouses = spark.createDataFrame([("W1", "w", "c", None, None, None, True, None)],
                                       masters.schemas.WAREHOUSES)
    safety = spark.createDataFrame([("P3", "W1", 5, None, None, None)], masters.schemas.SAFETY_STOCKS)
    found = {(r.table_name, r.rule, r.column_name, r.key_value)
             for r in masters.constraint_violations({
                 "products": products, "suppliers": suppliers, "warehouses": warehouses,
                 "safety_stocks": safety}).collect()}
    assert found == {
        ("products", "pk", "sku", "P1"),
        ("products", "length", "product_name", "P2"),
        ("products", "not_null", "safety_stock_qty", "P2"),
        ("products", "fk", "supplier_id", "P2"),
        ("safety_stocks", "fk", "sku", "P3|W1"),
    }


def test_insert_if_absent_keeps_existing_and_first_arrival(spark):
    products = spark.createDataFrame(
        [("A", "old", "DAIRY", "S", Decimal("1"), 1, 1, None, 1, True, None)], masters.schemas.PRODUCTS)
    feed = spark.createDataFrame([
        ("A", "new", "DAIRY", "S", Decimal("2"), 1, 1, None, 1, True, dt.datetime(2026, 1, 1)),
        ("B", "late", "DAIRY", "S", Decimal("2"), 1, 1, None, 1, True, dt.datetime(2026, 1, 2)),
        ("B", "early", "DAIRY", "S", Decimal("2"), 1, 1, None, 1, True, dt.datetime(2026, 1, 1)),
        ("B ", "space", "DAIRY", "S", Decimal("2"), 1, 1, None, 1, True, dt.datetime(2026, 1, 1)),
    ], masters.schemas.PRODUCT_FEED)
    merged = {r.sku: r for r in masters.insert_products_if_absent(products, feed).collect()}
    assert merged["A"].product_name == "old" and not merged["A"].inserted
    assert merged["B"].product_name == "early" and merged["B"].inserted
    assert "B " in merged
    again = masters.insert_products_if_absent(
        masters.insert_products_if_absent(products, feed).drop("inserted"), feed)
    assert again.where("inserted").count() == 0


def test_fallback_masters_only_when_asked(spark, root):
    from shelfwise.plans import daily
    from shelfwise.sources import Tables

    t = Tables(spark, root)
    no_masters = daily.Inputs(orders=t.pos_orders, stock=t.stock_snapshots, products=None,
                              suppliers=None)
    with pytest.raises(daily.MissingMasterError):
        daily.replenish(no_masters, ["2026-02-03"])
    run = daily.replenish(no_masters, ["2026-02-03"], fallback_masters=True)
    plan = run.plan.collect()
    assert plan and all(r.supplier_id == "SUP_001" and r.category == "Catégorie A" for r in plan)
    lines = run.purchase_lines.collect()
    assert len(lines) == len(plan)
    assert {r.supplier_name for r in lines} == {"Fournisseur 0"}
    assert all((r.pack_size, r.moq, r.unit_of_measure) == (1, 1, "pièce") for r in lines)


def test_replenish_matches_the_written_run(spark, root):
    from shelfwise.jobs import lake
    from shelfwise.plans import daily
    from shelfwise.sources import Tables

    t = Tables(spark, root)
    dates = ["2026-02-03", "2026-02-04"]
    lazy = daily.replenish(lake.inputs_of(t), dates)
    written = daily.run_replenishment(spark, lake.inputs_of(t), lake.new_run_dir(spark, "t"), dates)
    per_date = {r.business_date: r for r in written.summary.collect()}
    plan = {r.business_date: r for r in lazy.plan.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v")).collect()}
    for d, r in per_date.items():
        assert (r.plan_rows, r.plan_value) == (plan[d].n, plan[d].v)
    assert lazy.exceptions.count() == sum(r.exceptions for r in per_date.values())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=3000),
                          st.integers(min_value=-2000, max_value=2000),
                          st.integers(min_value=0, max_value=400),
                          st.integers(min_value=1, max_value=10000)),
                min_size=1, max_size=60))
def test_rules_match_their_thresholds(spark, rows):
    plan = spark.createDataFrame(
        [(D, f"S{i}", None, qty, stock, safety, Decimal(cents) / 100 * qty)
         for i, (qty, stock, safety, cents) in enumerate(rows)],
        "business_date date, sku string, product_name string, final_order_qty bigint, "
        "current_stock bigint, safety_stock_qty int, order_value decimal(38,2)")
    got = {(r.sku, r.type): r.message for r in exceptions.exception_records(plan).collect()}
    want = {}
    for i, (qty, stock, safety, cents) in enumerate(rows):
        value = Decimal(cents) / 100 * qty
        if qty > 1000:
            want[(f"S{i}", "LARGE_ORDER")] = f"Commande volumineuse: {qty:,} unités"
        if value > 50000:
            want[(f"S{i}", "HIGH_VALUE")] = f"Valeur élevée: {value:,.2f} MAD"
        if stock < 0:
            want[(f"S{i}", "STOCK_OUT")] = f"Rupture de stock: {stock:,} unités"
        if 0 < stock and 2 * stock < safety:
            want[(f"S{i}", "LOW_STOCK")] = f"Stock bas: {stock:,} unités (sécurité: {safety:,})"
    assert got == want


def test_policy_overrides_reach_the_rules(inputs):
    from dataclasses import replace

    from shelfwise.policy import DEFAULT_POLICY

    plan_inputs, _ = inputs
    policy = replace(DEFAULT_POLICY, rounding_multiple=5, large_order_qty=100)
    rows = {r.sku: r for r in demand.net_demand_all_skus(plan_inputs, policy).collect()}
    assert rows["rounds_to_zero"].final_order_qty == 5
    assert rows["odd_safety_stock"].final_order_qty == 60
    plan = demand.reorder_plan(plan_inputs, policy)
    large = {r.sku for r in exceptions.rule_records(plan, "LARGE_ORDER", policy).collect()}
    assert large == {"no_stock_row", "negative_stock", "on_both_thresholds",
                     "over_both_thresholds", "unknown"}
