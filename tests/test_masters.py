import os

import pytest

from shelfwise.jobs import masters
from tests.oracle import assert_same

CASES = [
    (masters.active_products, masters.ACTIVE_PRODUCTS_SQL),
    (masters.active_suppliers, masters.ACTIVE_SUPPLIERS_SQL),
    (masters.safety_stock_policy, masters.SAFETY_STOCK_POLICY_SQL),
    (masters.product_details, masters.PRODUCT_DETAILS_SQL),
    (masters.active_warehouses, masters.ACTIVE_WAREHOUSES_SQL),
    (masters.list_master, masters.LIST_MASTER_SQL),
    (masters.master_counts, masters.MASTER_COUNTS_SQL),
    (masters.conform_master, masters.CONFORM_MASTER_SQL),
    (masters.safety_stock_by_category, masters.SAFETY_STOCK_BY_CATEGORY_SQL),
    (masters.insert_products_if_absent, masters.INSERT_PRODUCTS_IF_ABSENT_SQL),
    (masters.constraint_violations, masters.CONSTRAINT_VIOLATIONS_SQL),
    (masters.migrate_safety_stock, masters.SAFETY_STOCK_BY_CATEGORY_SQL),
    (masters.load_master_data, masters.LOAD_MASTER_DATA_SQL),
    (masters.write_master_table, masters.WRITE_MASTER_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_master_job_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), root, sql)


def test_adhoc_sql_binds_parameters(spark, root):
    import datetime as dt

    from shelfwise.jobs import adhoc

    assert_same(adhoc.adhoc_sql(spark, root), root, adhoc.CATEGORY_SALES_SQL)
    one_day = adhoc.adhoc_sql(spark, root, args={"start": dt.date(2026, 2, 3),
                                                 "end": dt.date(2026, 2, 3)})
    assert {r.business_date for r in one_day.collect()} == {dt.date(2026, 2, 3)}


def test_conform_twice_changes_nothing(spark, root):
    from shelfwise import schemas
    from shelfwise.operators import masters as ops
    from shelfwise.sources import Tables

    feed = Tables(spark, root).product_feed
    once = ops.conform_master(feed, schemas.PRODUCTS)
    twice = ops.conform_master(once, schemas.PRODUCTS)
    assert once.schema == twice.schema
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.where("created_at IS NOT NULL").count() == 0


def test_today_views_default_and_given_date(spark, root):
    import datetime as dt

    from pyspark.sql import functions as F

    from shelfwise.plans import catalog
    from shelfwise.sources import Tables

    t = Tables(spark, root)
    orders_view, stock_view = catalog.today_views(spark, t, "2026-02-14")
    assert spark.table(orders_view).count() == t.pos_orders.where(
        F.col("order_date") == "2026-02-14").count()
    assert spark.table(stock_view).count() == t.stock_snapshots.where(
        F.col("snapshot_date") == "2026-02-14").count()
    catalog.today_views(spark, t)
    today = dt.date.today().isoformat()
    assert spark.table(stock_view).count() == t.stock_snapshots.where(
        F.col("snapshot_date") == today).count()
