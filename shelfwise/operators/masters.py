"""Master data: listings, conformance, migrations, inserts and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.functions.ranking import sorted_position

PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCTS.fields]


def _active(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_active") == F.lit(True))


def active_products(products: DataFrame) -> DataFrame:
    """Active products with their business columns and position in SKU order."""
    cols = ["sku", "product_name", "category", "supplier_id", "unit_price", "pack_size",
            "moq", "unit_of_measure", "safety_stock_qty"]
    return sorted_position(_active(products).select(*cols), ["sku"])


def active_suppliers(suppliers: DataFrame) -> DataFrame:
    """Active suppliers with contacts, lead time and minimum order value."""
    cols = ["supplier_id", "supplier_name", "contact_email", "contact_phone",
            "lead_time_days", "min_order_value"]
    return sorted_position(_active(suppliers).select(*cols), ["supplier_id"])


def active_warehouses(warehouses: DataFrame) -> DataFrame:
    """Active warehouses in key order."""
    cols = ["warehouse_id", "warehouse_name", "city", "address", "capacity_m3"]
    return sorted_position(_active(warehouses).select(*cols), ["warehouse_id"])


def safety_stock_policy(safety_stocks: DataFrame) -> DataFrame:
    """Per-warehouse safety stock, reorder point and maximum stock per SKU."""
    return sorted_position(
        safety_stocks.select("sku", "warehouse_id", "safety_stock_qty", "reorder_point",
                             "max_stock_qty"),
        ["sku", "warehouse_id"])


def list_master(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """A master table listed in key order, inactive rows included."""
    return sorted_position(df.select(*columns), keys)


def product_details(products: DataFrame, suppliers: DataFrame, sku: str | None = None) -> DataFrame:
    """Active products with their supplier's name, lead time and minimum
    order value; the supplier may be inactive, a missing one drops the row."""
    p = _active(products)
    if sku is not None:
        p = p.where(F.col("sku") == F.lit(sku))
    return (p.join(suppliers.select("supplier_id", "supplier_name", "lead_time_days",
                                    "min_order_value"), "supplier_id", "inner")
            .select("sku", "product_name", "category", "unit_price", "pack_size", "moq",
                    "safety_stock_qty", "supplier_id", "supplier_name", "lead_time_days",
                    "min_order_value"))


def master_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per master table, plus products with a set safety stock."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("label"),
                                                                 "row_count")
             for name, df in tables.items()]
    if "products" in tables:
        parts.append(tables["products"].agg(F.count("safety_stock_qty").alias("row_count"))
                     .select(F.lit("products_with_safety_stock").alias("label"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def conform_master(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast a batch to the declared ``schema``.

    Present columns are cast (values unchanged, nulls kept); absent columns
    take their declared default from ``defaults``, else null.  Extra columns
    are dropped.  Applying it twice changes nothing.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_column_if_absent(df: DataFrame, name: str, default, data_type: str) -> DataFrame:
    """Add ``name`` filled with ``default`` unless the column exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default).cast(data_type))


# Safety stock per product category, in units; any other category text gets
# the default.
CATEGORY_SAFETY_STOCK = {
    "DAIRY": 100,
    "BISCUITS": 200,
    "GROCERY": 150,
    "CANNED": 300,
    "DRINKS": 120,
    "HYGIENE": 180,
    "SWEETS": 150,
}
DEFAULT_CATEGORY_SAFETY_STOCK = 100


def safety_stock_by_category(products: DataFrame, mapping: dict[str, int] | None = None,
                             default: int = DEFAULT_CATEGORY_SAFETY_STOCK) -> DataFrame:
    """Products with ``safety_stock_qty`` set from the exact category text."""
    mapping = CATEGORY_SAFETY_STOCK if mapping is None else mapping
    value = F.lit(default)
    for category, qty in reversed(list(mapping.items())):
        value = F.when(F.col("category") == F.lit(category), F.lit(qty)).otherwise(value)
    return products.withColumn("safety_stock_qty", value.cast("int"))


def pick_per_key(df: DataFrame, key: str, by: str, latest: bool) -> DataFrame:
    """One row per ``key``: the row with the earliest (or latest) ``by``.

    Ties are broken by the remaining columns, so a rerun picks the same
    row.  Done as a ``min``/``max`` over a struct, an aggregate that
    combines map-side, so a key repeated many times never gathers all its
    rows in one task.
    """
    others = [c for c in df.columns if c not in (key, by)]
    packed = F.struct(F.col(by), *[F.col(c) for c in others]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return (df.groupBy(key).agg(agg.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in [by] + others]))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str, by: str,
                     latest: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not in ``existing`` (exact
    text), one per key chosen by ``pick_per_key``.  Existing rows always win."""
    fresh = incoming.join(existing.select(key), key, "left_anti")
    return pick_per_key(fresh, key, by, latest)


def insert_products_if_absent(products: DataFrame, feed: DataFrame) -> DataFrame:
    """The product master after inserting feed rows for new SKUs only.

    When the feed holds a new SKU several times, the earliest ``feed_ts``
    wins, as later conflicting inserts would do nothing.  Inserted rows
    have null ``created_at`` and ``inserted`` true.
    """
    new = insert_if_absent(products, feed, "sku", "feed_ts", latest=False)
    new_rows = conform_master(new, schemas.PRODUCTS).withColumn("inserted", F.lit(True))
    old_rows = products.select(*PRODUCT_COLUMNS).withColumn("inserted", F.lit(False))
    return old_rows.unionByName(new_rows)


def latest_new_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows for SKUs absent from ``products``, exact duplicates removed,
    the latest ``feed_ts`` kept per SKU; in product columns (null created_at)."""
    new = insert_if_absent(products, feed.dropDuplicates(), "sku", "feed_ts", latest=True)
    return conform_master(new, schemas.PRODUCTS)


def split_product_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed rows that may change the master, and the others with their ``reason``.

    Rejected are rows without a name or safety stock (``missing_value``), and
    rows that give one SKU different values at the same time (``conflict``).
    Of exact copies one is accepted.
    """
    values = F.struct(*[c for c in feed.columns if c not in ("sku", "feed_ts")])
    complete = F.col("product_name").isNotNull() & F.col("safety_stock_qty").isNotNull()
    # Rows with missing values do not take part in the comparison.
    same_time = Window.partitionBy("sku", "feed_ts", complete)
    one = F.min(values).over(same_time).eqNullSafe(F.max(values).over(same_time))
    marked = feed.withColumn("reason", F.when(~complete, "missing_value").when(~one, "conflict"))
    return (marked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(),
            marked.where(F.col("reason").isNotNull()))


def product_versions(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Every product's dated versions, from the master and accepted feed rows.

    ``version`` counts from 1 within a SKU; a version holds from ``valid_from``
    until ``valid_to``, the start of the next one, null for the latest.  Rows that change
    nothing make no version.  The master's row comes first at equal times.
    """
    values = [c for c in PRODUCT_COLUMNS if c not in ("sku", "created_at")]
    rows = (products.select("sku", *values, F.col("created_at").alias("valid_from"), F.lit(0).alias("_from_feed"))
            .unionByName(feed.select("sku", *values, F.col("feed_ts").alias("valid_from"), F.lit(1).alias("_from_feed"))))
    order = Window.partitionBy("sku").orderBy("valid_from", "_from_feed")
    state = F.struct(*values)
    return (rows.withColumns({"_before": F.lag(state).over(order), "_first": F.row_number().over(order) == 1})
            .where(F.col("_first") | ~state.eqNullSafe(F.col("_before")))
            .select("sku", F.row_number().over(order).alias("version"), *values, "valid_from",
                    F.lead("valid_from").over(order).alias("valid_to"),
                    F.lead(F.lit(1)).over(order).isNull().alias("latest")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key, not-null and length violations.

    One row per violating row and rule: ``table_name``, ``rule``,
    ``column_name`` (``a,b`` for composite keys), ``key_value`` (the row's
    key as text, ``|`` between parts) and ``detail`` (the offending value as
    text, null for nulls).  All column rules of a table are checked in one pass,
    key duplicates with one aggregate per table, and foreign keys with anti
    joins against the parent keys.
    """
    parts: list[DataFrame] = []

    def key_text(table):
        return F.concat_ws("|", *[F.col(k).cast("string") for k in schemas.MASTER_KEYS[table]])

    def emit(df, table, rule, column, detail):
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         F.lit(column).alias("column_name"),
                         key_text(table).alias("key_value"),
                         detail.cast("string").alias("detail"))

    for table, df in tables.items():
        keys = schemas.MASTER_KEYS[table]
        dup = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
        parts.append(emit(dup, table, "pk", ",".join(keys), key_text(table)))
        rules = [("not_null", c, F.col(c).isNull()) for c in schemas.MASTER_NOT_NULL[table] if c in df.columns]
        rules += [("length", c, F.char_length(c) > limit) for c, limit in schemas.TEXT_LIMITS.items() if c in df.columns]
        broken = F.array_compact(F.array(*(F.when(fails, F.struct(
            F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("detail")))
            for rule, c, fails in rules)))
        parts.append(df.select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"), F.inline(broken))
                     .select("table_name", "rule", "column_name", "key_value", "detail"))
    for child, col, parent, pcol in schemas.MASTER_FOREIGN_KEYS:
        if child in tables and parent in tables:
            parents = tables[parent].select(F.col(pcol).alias(col)).distinct()
            orphans = tables[child].where(F.col(col).isNotNull()).join(parents, col, "left_anti")
            parts.append(emit(orphans, child, "fk", col, F.col(col)))
    return reduce(DataFrame.unionByName, parts)
