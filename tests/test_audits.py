import os

import pytest

from shelfwise.jobs import audits
from tests.oracle import assert_same

CASES = [
    (audits.purchase_orders_below_minimum, audits.BELOW_MINIMUM_SQL),
    (audits.warehouse_stock_alerts, audits.WAREHOUSE_STOCK_ALERTS_SQL),
    (audits.price_deviation_audit, audits.PRICE_DEVIATION_SQL),
    (audits.sku_key_audit, audits.SKU_KEY_AUDIT_SQL),
    (audits.store_sales_daily, audits.STORE_SALES_SQL),
    (audits.stock_days_of_cover, audits.DAYS_OF_COVER_SQL),
    (audits.safety_stock_by_warehouse_plan, audits.SAFETY_POLICIES_SQL),
    (audits.delivery_delay_alerts, audits.DELIVERY_DELAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = job(spark, root)
    assert_same(df, root, sql)
