"""The single steps write what the daily job writes, and fail without their input."""

import glob

import pytest

from shelfwise.jobs import demand, exceptions, purchasing, sales, steps
from shelfwise.plans.lake import Lake
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (steps.aggregate_daily_sales, sales.SALES_BY_SKU_SQL), (steps.calculate_reorder_plan, demand.REORDER_PLAN_SQL),
    (steps.generate_purchase_orders, purchasing.PURCHASE_LINES_SQL), (steps.check_exceptions, exceptions.EXCEPTION_RECORDS_SQL),
    (steps.reorder_plan_pack_moq, demand.REORDER_PLAN_PACK_MOQ_SQL)])
def test_what_a_step_writes_reads_back_as_computed(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def test_steps_fail_for_requested_dates_without_input(spark, root, scratch):
    with pytest.raises(ValueError, match="no order lines for 2020-01-01"):
        steps.aggregate_daily_sales(spark, root, ["2026-02-03", "2020-01-01"], scratch)
    for job in (steps.calculate_reorder_plan, steps.check_exceptions, steps.reorder_plan_pack_moq):
        with pytest.raises(Exception, match="2026-02-12"):  # has orders, but no stock
            job(spark, root, ["2026-02-12"], scratch)
    with pytest.raises(FileNotFoundError, match="no reorder plan"):
        steps.report_exceptions(spark, Lake(scratch), ["2026-02-03"])


def test_a_step_registers_its_table_and_sets_rejected_rows_apart(spark, root, scratch):
    rows = steps.aggregate_daily_sales(spark, root, ["2026-02-03"], scratch).count()
    assert rows and spark.table(f"lake.{steps.SALES_TABLE}").count() == rows
    steps.reorder_plan_pack_moq(spark, root, None, scratch)
    lake = Lake(scratch)
    if glob.glob(f"{lake.plan_rejected}/**/*.parquet", recursive=True):
        assert spark.read.parquet(lake.plan_rejected).where("pack_size > 0").count() == 0
