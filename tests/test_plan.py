import os

import pytest

from shelfwise.jobs import demand, exceptions, purchasing, sales
from tests.oracle import assert_same

CASES = [
    (sales.read_pos_orders, sales.READ_POS_ORDERS_SQL),
    (sales.flatten_orders, sales.FLATTEN_ORDERS_SQL),
    (sales.aggregate_daily_sales, sales.SALES_BY_SKU_SQL),
    (sales.rank_sales, sales.RANK_SALES_SQL),
    (sales.sales_summary, sales.SALES_SUMMARY_SQL),
    (sales.placeholder_products, sales.PLACEHOLDER_PRODUCTS_SQL),
    (sales.nest_orders, sales.NEST_ORDERS_SQL),
    (sales.intake_stats, sales.INTAKE_STATS_SQL),
    (sales.late_order_dates, sales.LATE_ORDER_DATES_SQL),
    (sales.check_inputs, sales.CHECK_INPUTS_SQL),
    (sales.duplicate_order_audit, sales.DUPLICATE_ORDER_AUDIT_SQL),
    (demand.calculate_reorder_plan, demand.REORDER_PLAN_SQL),
    (demand.net_demand_all_skus, demand.NET_DEMAND_ALL_SKUS_SQL),
    (demand.rank_plan, demand.RANK_PLAN_SQL),
    (demand.plan_summary, demand.PLAN_SUMMARY_SQL),
    (demand.reorder_plan_pack_moq, demand.REORDER_PLAN_PACK_MOQ_SQL),
    (demand.reorder_plan_net_open_orders, demand.REORDER_PLAN_NET_OPEN_ORDERS_SQL),
    (demand.stock_by_sku, demand.STOCK_BY_SKU_SQL),
    (demand.stock_grid, demand.STOCK_GRID_SQL),
]




MORE = [
    (purchasing.generate_purchase_orders, purchasing.PURCHASE_LINES_SQL),
    (purchasing.unroutable_plan_lines, purchasing.UNROUTABLE_SQL),
    (purchasing.supplier_totals, purchasing.SUPPLIER_TOTALS_SQL),
    (purchasing.purchase_summary, purchasing.PURCHASE_SUMMARY_SQL),
    (purchasing.order_documents, purchasing.ORDER_DOCUMENTS_SQL),
    (purchasing.expected_delivery_dates, purchasing.EXPECTED_DELIVERY_SQL),
    (purchasing.placeholder_suppliers, purchasing.PLACEHOLDER_SUPPLIERS_SQL),
    (purchasing.plan_vs_purchase_reconciliation, purchasing.RECONCILIATION_SQL),
    (exceptions.check_exceptions, exceptions.EXCEPTION_RECORDS_SQL),
    (exceptions.large_orders, exceptions.LARGE_ORDERS_SQL),
    (exceptions.high_value_orders, exceptions.HIGH_VALUE_ORDERS_SQL),
    (exceptions.stock_outs, exceptions.STOCK_OUTS_SQL),
    (exceptions.low_stock, exceptions.LOW_STOCK_SQL),
    (exceptions.exception_summary, exceptions.EXCEPTION_SUMMARY_SQL),
    (exceptions.exception_report, exceptions.EXCEPTION_REPORT_SQL),
]


ALL = CASES + MORE


@pytest.mark.parametrize("job,sql", ALL, ids=[c[0].__name__ for c in ALL])
def test_job_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", ALL, ids=[c[0].__name__ for c in ALL])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


def test_approximate_counts_stay_close(spark, root):
    exact = {(r.business_date, r.sku): r for r in sales.aggregate_daily_sales(spark, root).collect()}
    approx = {(r.business_date, r.sku): r for r in sales.sales_by_sku_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_quantity, a.total_value is None) == (e.total_quantity, e.total_value is None)
        for got, want in ((a.num_orders, e.num_orders), (a.num_stores, e.num_stores)):
            if want == 1:
                assert got == 1
            assert abs(got - want) <= 0.10 * want
            within += abs(got - want) <= 0.05 * want
    assert within >= 0.95 * 2 * len(exact)


def test_every_planned_line_is_routed_or_explained(spark, root):
    rows = purchasing.plan_vs_purchase_reconciliation(spark, root).collect()
    assert rows and all(r.balanced for r in rows)


def test_nesting_then_flattening_gives_the_lines_back(spark, root):
    from shelfwise.operators import orders as ops
    from shelfwise.sources import Tables

    lines = ops.flatten_orders(Tables(spark, root).pos_orders)
    back = ops.flatten_nested(ops.nest_orders(lines))
    assert lines.exceptAll(back).count() == 0 and back.exceptAll(lines).count() == 0
