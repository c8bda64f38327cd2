"""The streaming intake: restarts, replays and late orders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.orders import flatten_orders
from shelfwise.operators.sales import sales_by_sku
from shelfwise.plans.lake import Lake
from shelfwise.streaming.landing import land_orders_stream
from shelfwise.streaming.sales import (
    StreamPaths, _process_batch, read_rerun_marks, read_stream_sales, refresh_sales, sales_stream,
)


def _orders(spark):
    # Made-up orders: a re-sent order, a late order for an earlier date, an
    # order in another date form, and one with null items.
    ts = dt.datetime
    rows = [
        ("O1", "S1", "2026-02-03", [("A", None, None, 2, 1.5), ("B", None, None, 1, 2.0)],
         ts(2026, 2, 3, 9)),
        ("O1", "S1", "2026-02-03", [("A", None, None, 2, 1.5), ("B", None, None, 1, 2.0)],
         ts(2026, 2, 3, 9)),
        ("O2", "S2", "2026-02-03", [("A", None, None, 5, None)], ts(2026, 2, 3, 18)),
        ("O3", "S1", "2026-02-04", [(None, "C", None, 3, 1.0)], ts(2026, 2, 4, 8)),
        ("O4", "S3", "2026-02-03", [("A", None, None, 7, 1.5)], ts(2026, 2, 5, 7)),
        ("O5", "S3", "04/02/2026", [("A", None, None, 1, 1.5)], ts(2026, 2, 5, 8)),
        ("O6", "S2", "2026-02-05", None, ts(2026, 2, 5, 9)),
    ]
    return spark.createDataFrame(rows, schemas.POS_ORDERS)


def _write_wave(df, folder):
    df.repartition(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restarted_stream_equals_batch_and_marks_late_dates(spark, scratch):
    orders = _orders(spark)
    source, state, ckpt = (os.path.join(scratch, x) for x in ("in", "state", "ckpt"))
    early = orders.where(F.col("received_at") < F.lit(dt.datetime(2026, 2, 5)))
    late = orders.where(F.col("received_at") >= F.lit(dt.datetime(2026, 2, 5)))
    _write_wave(early, source)
    sales_stream(spark, source, state, ckpt, max_files_per_trigger=1)
    _write_wave(late, source)
    sales_stream(spark, source, state, ckpt, max_files_per_trigger=1)
    sales_stream(spark, source, state, ckpt, max_files_per_trigger=1)  # nothing new
    want = _sorted(sales_by_sku(flatten_orders(orders)))
    assert _sorted(read_stream_sales(spark, state)) == want
    marks = read_rerun_marks(spark, state).collect()
    assert {r.business_date for r in marks} == {dt.date(2026, 2, 3)}


def test_replayed_batch_does_not_count_twice(spark, scratch):
    orders = _orders(spark)
    paths = StreamPaths(os.path.join(scratch, "state"))
    _process_batch(paths, orders, 0)
    _process_batch(paths, orders, 0)
    refresh_sales(spark, paths.root)
    assert _sorted(read_stream_sales(spark, paths.root)) == _sorted(sales_by_sku(flatten_orders(orders)))


def test_a_date_is_refreshed_once_for_all_its_batches_also_after_a_stop(spark, scratch):
    orders, days = _orders(spark), [dt.date(2026, 2, 3), dt.date(2026, 2, 4)]
    paths = StreamPaths(scratch)
    for batch, names in enumerate((["O1"], ["O2", "O3"])):  # stopped before the refresh
        _process_batch(paths, orders.where(F.col("order_id").isin(names)), batch)
    assert refresh_sales(spark, scratch) == days
    _process_batch(paths, orders.where("order_id = 'O4'"), 2)
    assert (refresh_sales(spark, scratch), refresh_sales(spark, scratch)) == (days[:1], [])
    assert _sorted(read_stream_sales(spark, scratch)) == _sorted(sales_by_sku(flatten_orders(orders)))


def test_streamed_landing_keeps_every_row_once(spark, scratch):
    orders = _orders(spark)
    source, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    lake = Lake(os.path.join(scratch, "lake"))
    first = F.col("order_id").isin("O1", "O2")
    _write_wave(orders.where(first), source)
    land_orders_stream(spark, source, lake, ckpt)
    _write_wave(orders.where(~first), source)
    land_orders_stream(spark, source, lake, ckpt)
    land_orders_stream(spark, source, lake, ckpt)  # nothing new
    valid = spark.read.schema(schemas.LANDED_ORDERS).json(lake.streamed_orders)
    rejected = spark.read.schema(schemas.POS_ORDERS).json(lake.streamed_orders_rejected)
    assert [r.order_id for r in rejected.collect()] == ["O5"]
    assert sorted(r.order_id for r in valid.collect()) == ["O1", "O1", "O2", "O3", "O4", "O6"]
