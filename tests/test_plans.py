"""Physical-plan checks: the work stays in the JVM, reads are pruned."""

import datetime as dt

import pytest

from shelfwise.jobs import demand, exceptions, lake, purchasing, sales
from shelfwise.plans import daily
from shelfwise.plans.lake import Lake
from shelfwise.sources import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.aggregate_daily_sales, demand.calculate_reorder_plan,
                                 purchasing.generate_purchase_orders,
                                 exceptions.exception_report, sales.nest_orders,
                                 demand.stock_grid])
def test_no_python_in_the_plan(spark, root, job):
    text = plan_text(job(spark, root))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in text


def test_order_scan_skips_unused_item_fields(spark, root):
    text = plan_text(sales.flatten_orders(spark, root))
    assert "product_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dated_reads_prune_partitions(spark, root):
    t = Tables(spark, root)
    out = Lake(lake.new_run_dir(spark, "plan-check"))
    dates = [dt.date(2026, 2, 3), dt.date(2026, 2, 4)]
    daily.step_aggregate(spark, lake.inputs_of(t), out, dates)
    text = plan_text(out.read_sales(spark, [dt.date(2026, 2, 3)]))
    assert "PartitionFilters: [isnotnull(business_date" in text
    assert "2026-02-03" in text.split("PartitionFilters:")[1].split("]")[0]


def test_plan_joins_reuse_the_aggregate_partitioning(spark, root):
    """Sales and stock are aggregated on (business_date, sku) before they meet,
    and the product master never causes a shuffle of the sales."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(demand.calculate_reorder_plan(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [ln for ln in text.split("\n") if "Exchange hashpartitioning" in ln]
    assert all("business_date" in ln and "sku" in ln for ln in exchanges), exchanges
    assert "BroadcastHashJoin" in text


def test_large_master_is_not_broadcast(spark, root):
    from shelfwise.session import checked_broadcast

    products = Tables(spark, root).products
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan_text(products.join(checked_broadcast(products.select("sku")), "sku"))
        large = plan_text(products.join(checked_broadcast(products.select("sku"), max_rows=10),
                                        "sku"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
