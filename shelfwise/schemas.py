"""Declared schemas of the inputs and master tables.

Every read uses an explicit schema rather than inference, so a drifted file
fails fast instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
])

POS_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("received_at", T.TimestampNTZType()),
])

STOCK_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("available_qty", T.IntegerType()),
    T.StructField("reserved_qty", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("moq", T.IntegerType()),
    T.StructField("unit_of_measure", T.StringType()),
    T.StructField("safety_stock_qty", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("contact_phone", T.StringType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("min_order_value", T.DecimalType(10, 2)),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("capacity_m3", T.DecimalType(10, 2)),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SAFETY_STOCKS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("safety_stock_qty", T.IntegerType()),
    T.StructField("reorder_point", T.IntegerType()),
    T.StructField("max_stock_qty", T.IntegerType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

OPEN_ORDERS = T.StructType([
    T.StructField("po_line_id", T.LongType()),
    T.StructField("as_of_date", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("open_qty", T.IntegerType()),
])

PRODUCT_FEED = T.StructType(
    [f for f in PRODUCTS.fields if f.name != "created_at"]
    + [T.StructField("feed_ts", T.TimestampNTZType())]
)

TABLES = {
    "pos_orders": POS_ORDERS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "warehouses": WAREHOUSES,
    "safety_stocks": SAFETY_STOCKS,
    "open_orders": OPEN_ORDERS,
    "product_feed": PRODUCT_FEED,
    "network_stock": STOCK_SNAPSHOTS,
    "network_safety_stocks": SAFETY_STOCKS,
    "network_warehouses": WAREHOUSES,
}

# Declared column defaults of the master store (absent columns get these).
MASTER_DEFAULTS = {
    "products": {"pack_size": 1, "moq": 1, "unit_of_measure": "piece",
                 "safety_stock_qty": 100, "is_active": True},
    "suppliers": {"lead_time_days": 2, "min_order_value": "0.00", "is_active": True},
    "warehouses": {"is_active": True},
    "safety_stocks": {"safety_stock_qty": 0},
}

# Declared primary keys, not-null columns, foreign keys and text length
# limits (in characters) of the master store.
MASTER_KEYS = {
    "products": ["sku"],
    "suppliers": ["supplier_id"],
    "warehouses": ["warehouse_id"],
    "safety_stocks": ["sku", "warehouse_id"],
}
MASTER_NOT_NULL = {
    "products": ["sku", "product_name", "category", "supplier_id", "unit_price",
                 "pack_size", "moq", "safety_stock_qty"],
    "suppliers": ["supplier_id", "supplier_name", "lead_time_days"],
    "warehouses": ["warehouse_id", "warehouse_name", "city"],
    "safety_stocks": ["sku", "warehouse_id", "safety_stock_qty"],
}
MASTER_FOREIGN_KEYS = [
    # (child table, child column, parent table, parent column)
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("safety_stocks", "sku", "products", "sku"),
    ("safety_stocks", "warehouse_id", "warehouses", "warehouse_id"),
]
TEXT_LIMITS = {
    "sku": 50, "supplier_id": 50, "warehouse_id": 50,
    "product_name": 200, "supplier_name": 200, "warehouse_name": 200,
    "category": 100, "city": 100, "contact_email": 100,
    "contact_phone": 20, "unit_of_measure": 20,
}

# Outputs of the daily job, as written and read back.
ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
])

SALES = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("num_orders", T.LongType()),
    T.StructField("num_stores", T.LongType()),
    T.StructField("avg_quantity_per_order", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()),
])

PLAN = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("daily_demand", T.LongType()),
    T.StructField("current_stock", T.LongType()),
    T.StructField("safety_stock_qty", T.IntegerType()),
    T.StructField("net_demand", T.LongType()),
    T.StructField("rounded_demand", T.LongType()),
    T.StructField("final_order_qty", T.LongType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("order_value", T.DecimalType(38, 2)),
])

PURCHASE_LINES = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity_ordered", T.LongType()),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("moq", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("line_total", T.DecimalType(38, 2)),
    T.StructField("unit_of_measure", T.StringType()),
])

MANIFEST = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_value", T.DecimalType(38, 2)),
])

EXCEPTION_RECORD = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("value", T.DecimalType(38, 2)),
    T.StructField("current_stock", T.LongType()),
    T.StructField("safety_stock", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

EXCEPTION_REPORT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("total_exceptions", T.LongType()),
    T.StructField("exceptions", T.ArrayType(EXCEPTION_RECORD)),
])

ORDER_DOCUMENT = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("contact_phone", T.StringType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity_ordered", T.LongType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("pack_size", T.IntegerType()),
        T.StructField("total_price", T.DecimalType(38, 2)),
    ]))),
    T.StructField("summary", T.StructType([
        T.StructField("total_items", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_value", T.DecimalType(38, 2)),
        T.StructField("currency", T.StringType()),
    ])),
])

LANDED_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("business_date", T.DateType()),
])
