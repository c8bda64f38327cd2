"""Jobs over the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import masters as ops
from shelfwise.session import new_run_dir
from shelfwise.sinks.masters import MasterStore
from shelfwise.sources import Tables

MASTER_TABLES = ["products", "suppliers", "warehouses", "safety_stocks"]


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products in SKU order."""
    return ops.active_products(Tables(spark, root).products)


ACTIVE_PRODUCTS_SQL = """
SELECT sku, product_name, category, supplier_id, unit_price, pack_size, moq, unit_of_measure,
       safety_stock_qty, CAST(row_number() OVER (ORDER BY sku) AS INTEGER) AS rank
FROM products WHERE is_active"""


def active_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Active suppliers in key order."""
    return ops.active_suppliers(Tables(spark, root).suppliers)


ACTIVE_SUPPLIERS_SQL = """
SELECT supplier_id, supplier_name, contact_email, contact_phone, lead_time_days,
       min_order_value, CAST(row_number() OVER (ORDER BY supplier_id) AS INTEGER) AS rank
FROM suppliers WHERE is_active"""


def safety_stock_policy(spark: SparkSession, root: str) -> DataFrame:
    """Safety stock, reorder point and maximum stock per SKU and warehouse."""
    return ops.safety_stock_policy(Tables(spark, root).safety_stocks)


SAFETY_STOCK_POLICY_SQL = """
SELECT sku, warehouse_id, safety_stock_qty, reorder_point, max_stock_qty,
       CAST(row_number() OVER (ORDER BY sku, warehouse_id) AS INTEGER) AS rank
FROM safety_stocks"""


def product_details(spark: SparkSession, root: str) -> DataFrame:
    """Active products with their supplier's terms."""
    t = Tables(spark, root)
    return ops.product_details(t.products, t.suppliers)


PRODUCT_DETAILS_SQL = """
SELECT p.sku, p.product_name, p.category, p.unit_price, p.pack_size, p.moq, p.safety_stock_qty,
       p.supplier_id, s.supplier_name, s.lead_time_days, s.min_order_value
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.is_active"""


def active_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Active warehouses of the network in key order."""
    return ops.active_warehouses(Tables(spark, root).read("network_warehouses"))


ACTIVE_WAREHOUSES_SQL = """
SELECT warehouse_id, warehouse_name, city, address, capacity_m3,
       CAST(row_number() OVER (ORDER BY warehouse_id) AS INTEGER) AS rank
FROM network_warehouses WHERE is_active"""


def list_master(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse in key order, inactive ones included."""
    return ops.list_master(Tables(spark, root).warehouses, ["warehouse_id"],
                           ["warehouse_id", "warehouse_name", "city", "region", "capacity_m3",
                            "is_active"])


LIST_MASTER_SQL = """
SELECT warehouse_id, warehouse_name, city, region, capacity_m3, is_active,
       CAST(row_number() OVER (ORDER BY warehouse_id) AS INTEGER) AS rank
FROM warehouses"""


def master_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count per master table and products with a safety stock."""
    t = Tables(spark, root)
    return ops.master_counts({name: t.read(name) for name in MASTER_TABLES})


MASTER_COUNTS_SQL = """
SELECT 'products' AS label, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'safety_stocks', count(*) FROM safety_stocks
UNION ALL SELECT 'products_with_safety_stock', count(safety_stock_qty) FROM products"""


def conform_master(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue feed cast to the declared product schema."""
    return ops.conform_master(Tables(spark, root).read_incoming("product_feed"), schemas.PRODUCTS,
                              schemas.MASTER_DEFAULTS["products"])


CONFORM_MASTER_SQL = """
SELECT sku, product_name, category, supplier_id, CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(pack_size AS INTEGER) AS pack_size, CAST(moq AS INTEGER) AS moq, unit_of_measure,
       CAST(safety_stock_qty AS INTEGER) AS safety_stock_qty, is_active,
       CAST(NULL AS TIMESTAMP) AS created_at
FROM product_feed"""


def safety_stock_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Every product's safety stock set from its category."""
    return ops.safety_stock_by_category(Tables(spark, root).products).select(
        "sku", "category", "safety_stock_qty")


SAFETY_STOCK_BY_CATEGORY_SQL = """
SELECT sku, category,
       CAST(CASE category WHEN 'DAIRY' THEN 100 WHEN 'BISCUITS' THEN 200
            WHEN 'GROCERY' THEN 150 WHEN 'CANNED' THEN 300 WHEN 'DRINKS' THEN 120
            WHEN 'HYGIENE' THEN 180 WHEN 'SWEETS' THEN 150 ELSE 100 END AS INTEGER)
         AS safety_stock_qty
FROM products"""


def insert_products_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The product master after inserting feed rows for new SKUs, written to
    a new location and read back."""
    t = Tables(spark, root)
    merged = ops.insert_products_if_absent(t.products, t.product_feed)
    target = new_run_dir(spark, "products_merged")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


INSERT_PRODUCTS_IF_ABSENT_SQL = """
WITH fresh AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.sku ORDER BY f.feed_ts, f.product_name NULLS FIRST,
           f.category NULLS FIRST, f.supplier_id NULLS FIRST, f.unit_price NULLS FIRST,
           f.pack_size NULLS FIRST, f.moq NULLS FIRST, f.unit_of_measure NULLS FIRST,
           f.safety_stock_qty NULLS FIRST, f.is_active NULLS FIRST) AS pick
  FROM product_feed f WHERE f.sku NOT IN (SELECT sku FROM products)
)
SELECT *, false AS inserted FROM products
UNION ALL
SELECT sku, product_name, category, supplier_id, unit_price, pack_size, moq, unit_of_measure,
       safety_stock_qty, is_active, CAST(NULL AS TIMESTAMP), true
FROM fresh WHERE pick = 1"""


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, reference, not-null and length violations of the master tables."""
    t = Tables(spark, root)
    return ops.constraint_violations({name: t.read(name) for name in MASTER_TABLES})


def _constraint_violations_sql() -> str:
    parts = []
    for table, keys in schemas.MASTER_KEYS.items():
        key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        cols = [f.name for f in schemas.TABLES[table].fields]
        parts.append(
            f"SELECT '{table}', 'pk', '{','.join(keys)}', {key_text}, {key_text} "
            f"FROM {table} WHERE {' AND '.join(k + ' IS NOT NULL' for k in keys)} "
            f"GROUP BY {', '.join(keys)} HAVING count(*) > 1")
        for c in schemas.MASTER_NOT_NULL[table]:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', {key_text}, NULL "
                         f"FROM {table} WHERE {c} IS NULL")
        for c, limit in schemas.TEXT_LIMITS.items():
            if c in cols:
                parts.append(f"SELECT '{table}', 'length', '{c}', {key_text}, {c} "
                             f"FROM {table} WHERE length({c}) > {limit}")
    for child, col, parent, pcol in schemas.MASTER_FOREIGN_KEYS:
        key_text = " || '|' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in schemas.MASTER_KEYS[child])
        parts.append(f"SELECT '{child}', 'fk', '{col}', {key_text}, c.{col} FROM {child} c "
                     f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT * FROM (" + body + ") AS v(table_name, rule, column_name, key_value, detail)")


# Violations of the declared master-store constraints, one SELECT per rule.
CONSTRAINT_VIOLATIONS_SQL = _constraint_violations_sql()


def migrate_safety_stock(spark: SparkSession, root: str) -> DataFrame:
    """Add safety stock if absent, set it from category, write the new
    product master to a new location and verify it."""
    products = Tables(spark, root).read_incoming("products")
    migrated = ops.safety_stock_by_category(
        ops.add_column_if_absent(products, "safety_stock_qty", ops.DEFAULT_CATEGORY_SAFETY_STOCK,
                                 "int"))
    target = new_run_dir(spark, "products_migrated")
    migrated.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    missing = written.where(F.col("safety_stock_qty").isNull()).count()
    if missing:
        raise RuntimeError(f"{missing} products have no safety stock after the migration")
    return written.select("sku", "category", "safety_stock_qty")


def update_product_master(spark: SparkSession, root: str, store: MasterStore | None = None) -> DataFrame:
    """Apply the catalogue feed: keep every product's versions, replace the
    master by the latest ones and set rejected feed rows apart."""
    t = Tables(spark, root)
    store = store or MasterStore(path=new_run_dir(spark, "master"))
    accepted, rejected = ops.split_product_feed(t.product_feed)
    store.write(rejected, "rejected_product_feed", "overwrite")
    store.write(ops.product_versions(t.products, accepted), "product_versions", "overwrite")
    versions = store.read(spark, "product_versions")
    latest = versions.where("latest").withColumnRenamed("valid_from", "created_at")
    store.write(latest.select(*ops.PRODUCT_COLUMNS), "products", "overwrite")
    return versions.drop("latest")


PRODUCT_VERSIONS_SQL = """
WITH complete AS (
  SELECT DISTINCT * FROM product_feed WHERE product_name IS NOT NULL AND safety_stock_qty IS NOT NULL
),
accepted AS (SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY sku, feed_ts) = 1),
rows AS (
  SELECT * RENAME (created_at AS valid_from), 0 AS from_feed FROM products
  UNION ALL BY NAME SELECT * RENAME (feed_ts AS valid_from), 1 AS from_feed FROM accepted
),
compared AS (
  SELECT *, row(product_name, category, supplier_id, unit_price, pack_size, moq, unit_of_measure, safety_stock_qty,
                is_active) AS state
  FROM rows
),
changed AS (
  SELECT * FROM compared
  WINDOW by_time AS (PARTITION BY sku ORDER BY valid_from, from_feed)
  QUALIFY row_number() OVER by_time = 1 OR state IS DISTINCT FROM lag(state) OVER by_time
)
SELECT sku, CAST(row_number() OVER by_time AS INTEGER) AS version, product_name, category, supplier_id,
       unit_price, pack_size, moq, unit_of_measure, safety_stock_qty, is_active, valid_from,
       lead(valid_from) OVER by_time AS valid_to
FROM changed WINDOW by_time AS (PARTITION BY sku ORDER BY valid_from, from_feed)"""


def load_master_data(spark: SparkSession, root: str, store: MasterStore | None = None) -> DataFrame:
    """Conform each master table, replace it in the master store and report
    the rows read back."""
    t = Tables(spark, root)
    store = store or MasterStore(path=new_run_dir(spark, "master"))
    declared = {"products": schemas.PRODUCTS, "suppliers": schemas.SUPPLIERS,
                "warehouses": schemas.WAREHOUSES, "safety_stocks": schemas.SAFETY_STOCKS}
    counts = []
    for name in MASTER_TABLES:
        source = t.read_incoming(name)
        store.write(ops.conform_master(source, declared[name], schemas.MASTER_DEFAULTS[name]),
                    name, "overwrite")
        back = store.read(spark, name, declared[name]).count()
        expected = source.count()
        if back != expected:
            raise RuntimeError(f"{name}: {back} rows read back, {expected} loaded")
        counts.append((name, back))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


LOAD_MASTER_DATA_SQL = """
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'safety_stocks', count(*) FROM safety_stocks"""


def write_master_table(spark: SparkSession, root: str, store: MasterStore | None = None) -> DataFrame:
    """Replace the product table in the master store, then append the feed's
    new SKUs (latest version each), and read the table back."""
    t = Tables(spark, root)
    store = store or MasterStore(path=new_run_dir(spark, "master"))
    products = t.products
    store.write(products, "products", "overwrite")
    store.write(ops.latest_new_products(products, t.product_feed), "products", "append")
    return store.read(spark, "products", schemas.PRODUCTS)


WRITE_MASTER_TABLE_SQL = """
WITH fresh AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.sku ORDER BY f.feed_ts DESC,
           f.product_name DESC NULLS LAST, f.category DESC NULLS LAST,
           f.supplier_id DESC NULLS LAST, f.unit_price DESC NULLS LAST,
           f.pack_size DESC NULLS LAST, f.moq DESC NULLS LAST,
           f.unit_of_measure DESC NULLS LAST, f.safety_stock_qty DESC NULLS LAST,
           f.is_active DESC NULLS LAST) AS pick
  FROM product_feed f WHERE f.sku NOT IN (SELECT sku FROM products)
)
SELECT * FROM products
UNION ALL
SELECT sku, product_name, category, supplier_id, unit_price, pack_size, moq, unit_of_measure,
       safety_stock_qty, is_active, CAST(NULL AS TIMESTAMP)
FROM fresh WHERE pick = 1"""
