"""Readers: nested orders as a JSON array file, stock CSV in every layout."""

import json
import os

from pyspark.sql import functions as F

from shelfwise.sinks.files import replace_dates
from shelfwise.sources import Tables, read_orders_json, read_stock_csv, read_stock_snapshots
from shelfwise.sources.stock import CSV_OPTIONS


def test_orders_json_array_file(spark, scratch):
    # Made-up orders in the till's export form: one JSON array per file.
    orders = [
        {"order_id": "ORD-1", "store_id": "S1", "order_date": "2026-02-03",
         "items": [{"sku": "SKU-1", "quantity": 2, "unit_price": 1.5},
                   {"product_id": "SKU-2", "product_name": "Thé à la menthe, \"extra\" & co",
                    "quantity": 1, "unit_price": None}],
         "received_at": "2026-02-03T10:00:00"},
        {"order_id": "ORD-2", "store_id": "S2", "order_date": "03/02/2026", "items": [],
         "received_at": "2026-02-04T09:00:00"},
    ]
    path = os.path.join(scratch, "orders.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(orders, f, ensure_ascii=False, indent=2)
    df = read_orders_json(spark, path, multiline=True)
    rows = {r.order_id: r for r in df.collect()}
    assert set(rows) == {"ORD-1", "ORD-2"}
    assert rows["ORD-1"].items[1].product_id == "SKU-2"
    assert rows["ORD-1"].items[1].product_name == "Thé à la menthe, \"extra\" & co"
    assert rows["ORD-2"].items == []


def _stock_rows(spark, root):
    return sorted(map(tuple, read_stock_snapshots(Tables(spark, root).stock_snapshots).collect()),
                  key=repr)


def test_stock_csv_layouts_read_the_same_rows(spark, root, scratch):
    stock = Tables(spark, root).stock_snapshots
    want = _stock_rows(spark, root)
    flat = os.path.join(scratch, "flat")
    stock.write.options(**CSV_OPTIONS).csv(flat)
    by_folder = os.path.join(scratch, "by_folder")
    stock.write.options(**CSV_OPTIONS).partitionBy("snapshot_date").csv(by_folder)
    both = os.path.join(scratch, "both")
    replace_dates(stock.withColumn("day", F.col("snapshot_date")), both, "csv",
                  date_col="day", options=CSV_OPTIONS)
    for layout in (flat, by_folder):
        got = sorted(map(tuple, read_stock_csv(spark, layout).collect()), key=repr)
        assert got == want, layout
    inside = read_stock_csv(spark, both)
    assert sorted(map(tuple, inside.collect()), key=repr) == want


def test_csv_by_date_reads_back_per_date(spark, scratch):
    import datetime as dt

    from shelfwise import schemas
    from shelfwise.sinks.files import read_dated, write_csv_by_date
    from shelfwise.sources.stock import CSV_READ_OPTIONS

    # Made-up plan lines with a comma, quotes, an accent, an empty key and a null name.
    rows = [(dt.date(2026, 2, 3), "", None, "DAIRY", None, 5, 0, 50, 55, 60, 60, "1.00", "60.00"),
            (dt.date(2026, 2, 3), "SKU-1", 'Thé "vert", 1kg & co', "DRINKS", "SUP-1", 9, 1, 50, 58,
             60, 60, "2.50", "150.00"),
            (dt.date(2026, 2, 4), "SKU-2", "  spaced  ", "SWEETS", "SUP-2", 1, 0, 50, 51, 50, 50,
             "3.00", "150.00")]
    df = spark.createDataFrame(rows, "business_date date, sku string, product_name string, "
                               "category string, supplier_id string, daily_demand bigint, "
                               "current_stock bigint, safety_stock_qty int, net_demand bigint, "
                               "rounded_demand bigint, final_order_qty bigint, unit_price string, "
                               "order_value string")
    df = df.select(*[df[f.name].cast(f.dataType) for f in schemas.PLAN.fields])
    write_csv_by_date(df, scratch, sort=["sku"])
    back = read_dated(spark, scratch, "csv", schemas.PLAN, options=CSV_READ_OPTIONS,
                      dates=[dt.date(2026, 2, 3)]).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, df.where("business_date = DATE'2026-02-03'").collect()), key=repr)
