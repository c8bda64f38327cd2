"""Transfers, reconciliation, forecast, settled orders and the compacted history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.jobs import history, stock_control
from shelfwise.operators import balance, deliveries, forecast
from shelfwise.operators.orders import flatten_orders
from shelfwise.operators.sales import sales_quantity_by_sku
from shelfwise.operators.stock import stock_quantity_by_sku
from shelfwise.sinks.history import DatedHistory
from shelfwise.sources import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (stock_control.plan_warehouse_transfers, stock_control.TRANSFERS_SQL),
    (stock_control.reconcile_stock, stock_control.RECONCILED_STOCK_SQL),
    (history.settle_resent_orders, history.SETTLED_SALES_SQL),
    (history.compact_order_history, history.COMPACTED_HISTORY_SQL)])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_spare_units_meet_missing_ones_in_line(spark):
    day = "2026-02-02"
    stock = spark.createDataFrame([(day, w, "A", n, 0) for w, n in
                                   [("g1", 30), ("g2", 25), ("t1", 0), ("t2", 2), ("off", 99), ("none", None)]], schemas.STOCK_SNAPSHOTS)
    places = spark.createDataFrame([(w, w != "off") for w in ("g1", "g2", "t1", "t2", "off", "none")], "warehouse_id string, is_active boolean")
    terms = spark.createDataFrame([(w, "A", 10, 20) for w in ("g1", "g2", "t1", "t2", "off", "none")],
                                  "warehouse_id string, sku string, safety_stock_qty int, max_stock_qty int")
    # g1 spares 10 and g2 5; t1 misses 10 and t2 8.
    got = {tuple(r)[2:] for r in balance.warehouse_transfers(stock, places, terms).collect()}
    assert got == {("g1", "t1", 10), ("g2", "t2", 5)}


def test_the_forecast_beats_last_week_and_ignores_later_orders(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = stock_control.forecast_demand(spark, t.root).collect()
    assert len(rows) == 7 * t.products.count() and min(r.forecast_quantity for r in rows) >= 0
    real = sum(r.actual_quantity for r in rows)
    assert sum(abs(r.forecast_quantity - r.actual_quantity) for r in rows) < sum(
        abs(r.last_week_quantity - r.actual_quantity) for r in rows)
    assert abs(sum(r.forecast_quantity for r in rows) - real) < 0.25 * real
    known = t.pos_orders.where(F.to_date("received_at") <= "2026-02-22")
    again = {(r.business_date, r.sku): r.forecast_quantity for r in forecast.forecast_demand(known, t.products, "2026-02-22").collect()}
    assert again == {(r.business_date, r.sku): r.forecast_quantity for r in rows}


def test_orders_that_contradict_each_other_are_set_apart(spark):
    at = [dt.datetime(2026, 2, 2, hour) for hour in range(4)]
    item = lambda n: [("A", None, None, n, 1.0)]
    rows = [("once", "s", "2026-02-02", item(1), at[0]), ("copied", "s", "2026-02-02", item(2), at[1]),
            ("copied", "s", "2026-02-02", item(2), at[1]), ("changed", "s", "2026-02-02", item(3), at[0]),
            ("changed", "s", "2026-02-02", None, at[2]), ("unclear", "s", "2026-02-02", item(4), at[0]),
            ("unclear", "s", "2026-02-02", item(5), at[3]), ("unclear", None, "2026-02-02", item(5), at[3])]
    orders = spark.createDataFrame(rows, schemas.POS_ORDERS)
    marked = deliveries.with_delivery_state(orders, deliveries.repeated_orders(orders))
    assert sorted((r.order_id, r.state) for r in marked.collect()) == [
        ("changed", "latest"), ("changed", "replaced"), ("copied", "latest"), ("copied", "latest"), ("once", "single"),
        ("unclear", "replaced"), ("unclear", "unresolved"), ("unclear", "unresolved")]
    assert sorted((r.order_id, r["items"] is None) for r in deliveries.settled_orders(marked).collect()) == [
        ("changed", True), ("copied", False), ("once", False)]


def test_readers_of_a_history_see_the_old_files_or_the_new_ones(spark, scratch, monkeypatch):
    lines = flatten_orders(Tables(spark, data_dir("sf0.001")).pos_orders.withColumn("arrival_day", F.to_date("received_at")),
                           keep=("arrival_day",))
    want = lines.drop("arrival_day")
    store = DatedHistory(spark, scratch, schemas.ORDER_LINES)
    assert store.read().count() == 0 and store.compact() == []
    store.append(lines, "arrival_day")

    def whole(found, expected=want):
        return not found.exceptAll(expected).count() and not expected.exceptAll(found).count()

    with monkeypatch.context() as patch:
        def stop(*_):
            raise KeyboardInterrupt

        patch.setattr(DatedHistory, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.compact()
    reader = DatedHistory(spark, scratch, schemas.ORDER_LINES)
    old = reader.read()
    assert whole(old)
    assert len(store.compact(file_bytes=4096)) == 28 and whole(old) and whole(reader.read())
    assert min(r.files for r in reader.file_counts().collect()) > 1
    assert store.compact() == [] and reader.compact() == []
    one_day = lines.where("business_date = '2026-02-05'")
    reader.append(one_day, "arrival_day")
    assert reader.compact() == ["2026-02-05"] and whole(reader.read(), want.unionByName(one_day.drop("arrival_day")))
    # The reader leaves what another writer made; the writer removes its own.
    assert len(reader.remove_replaced()) == 1 and store.remove_replaced() == []
    assert reader.read(["2026-02-06"]).select("business_date").distinct().count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_replay_equals_following_each_product_alone(spark, scale):
    t = Tables(spark, data_dir(scale))
    sales, stock = {}, {}
    for r in sales_quantity_by_sku(flatten_orders(t.pos_orders)).collect():
        sales.setdefault(r.sku, {})[r.business_date] = max(r.total_quantity or 0, 0)
    for r in stock_quantity_by_sku(t.stock_snapshots).where("business_date = '2026-02-02'").collect():
        stock[r.sku] = max(r.current_stock or 0, 0)
    suppliers = {r.supplier_id: r for r in t.suppliers.collect()}
    days = [dt.date(2026, 2, 2) + dt.timedelta(n) for n in range(28)]
    want = {}
    for p in t.products.collect():
        sold_on = sales.get(p.sku, {})
        if not set(sold_on) & set(days):
            continue
        supplier, shelf, coming = suppliers.get(p.supplier_id), stock.get(p.sku, 0), []
        opening, sold, lost, short, ordered, received = shelf, 0, 0, 0, 0, 0
        for day in days:
            arrived = sum(n for due, n in coming if due == day)
            coming = [(due, n) for due, n in coming if due != day]
            units = sold_on.get(day, 0)
            served = min(shelf + arrived, units)
            shelf += arrived - served
            received, sold, lost, short = received + arrived, sold + served, lost + units - served, short + (units > served)
            if day in sold_on and supplier and supplier.is_active:
                safety = 50 if p.safety_stock_qty is None else p.safety_stock_qty
                need = max(0, units - shelf - sum(n for _, n in coming) + safety)
                need = (need + 5) // 10 * 10
                ordered += need
                coming.append((day + dt.timedelta(max(1, supplier.lead_time_days)), need))
        assert opening + received == sold + shelf
        want[p.sku] = (opening, sold, lost, short, ordered, received, shelf)
    got = {r.sku: tuple(r)[1:] for r in stock_control.simulate_replenishment(spark, t.root).collect()}
    assert got == want and any(figures[3] for figures in want.values())


def test_only_orders_that_came_again_are_compared(spark):
    # Made-up orders: "b" came twice.
    orders = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("c", 4)], "order_id string, n int")
    several, single = deliveries.split_repeated(orders, deliveries.repeated_hashes(orders))
    assert sorted(r.n for r in several.collect()) == [2, 3]
    assert sorted(r.n for r in single.collect()) == [1, 4]
