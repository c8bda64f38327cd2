"""Order-level operators: flatten and nest orders, intake checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.session import spread

LINE_COLUMNS = ["order_id", "store_id", "business_date", "sku", "quantity", "unit_price"]


def line_sku(item) -> F.Column:
    """The line's key: the item SKU, else the older till's ``product_id``,
    else the empty string.  Text is kept exactly (no trim, no case fold)."""
    return F.coalesce(item["sku"], item["product_id"], F.lit(""))


def line_items(items: str = "items") -> F.Column:
    """The item fields a line needs, zipped back into structs.

    Selecting ``items.sku`` and friends lets the Parquet reader skip the
    other nested fields (the long product names), which pruning cannot do
    through an ``explode`` of the whole struct.
    """
    return F.arrays_zip(*[F.col(f"{items}.{f}") for f in ("sku", "product_id", "quantity",
                                                          "unit_price")])


def flatten_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of every order with a valid business date.

    Repeated orders give their lines again; an order with null or empty
    ``items`` gives no line.  A narrow transformation: no shuffle.  The
    date is parsed once per order, before the items are exploded.  Lines
    also carry the columns of the order that ``keep`` names.
    """
    dated = (orders.select("order_id", "store_id", *keep,
                           strict_date("order_date").alias("business_date"),
                           line_items().alias("items"))
             .where(F.col("business_date").isNotNull()))
    return (dated.select("order_id", "store_id", "business_date", *keep,
                         F.explode("items").alias("item"))
            .select("order_id", "store_id", "business_date",
                    line_sku(F.col("item")).alias("sku"),
                    F.col("item.quantity").alias("quantity"),
                    F.col("item.unit_price").alias("unit_price"), *keep))


def order_skus(items: str = "items") -> F.Column:
    """The SKU of each line of an order."""
    return F.transform(F.arrays_zip(F.col(f"{items}.sku"), F.col(f"{items}.product_id")),
                       lambda item: F.coalesce(item["sku"], item["product_id"], F.lit("")))


def is_late() -> F.Column:
    """Whether an order with a valid business date arrived after that day."""
    return F.coalesce(F.to_date("received_at") > strict_date("order_date"), F.lit(False))


def nest_orders(lines: DataFrame) -> DataFrame:
    """Order documents from flat lines, the inverse of ``flatten_orders``.

    One row per (order_id, store_id, business_date) with its lines sorted by
    sku, quantity, unit_price (nulls first).  All lines of an order go to one
    task, and the number of tasks follows that of the lines.  Identical lines
    are first counted, so an order re-sent many times holds one row per distinct
    line plus a count instead of every copy; the copies are restored with
    ``array_repeat`` after the group is formed.
    """
    keys = ["order_id", "store_id", "business_date"]
    counted = spread(lines, "order_id").groupBy(*keys, "sku", "quantity", "unit_price").count()
    nested = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("sku", "quantity", "unit_price", "count")))
        .alias("counted"))
    return nested.select(*keys, F.flatten(F.transform(
        "counted",
        lambda x: F.array_repeat(
            F.struct(x["sku"].alias("sku"), x["quantity"].alias("quantity"),
                     x["unit_price"].alias("unit_price")),
            x["count"].cast("int")))).alias("items"))


def flatten_nested(nested: DataFrame) -> DataFrame:
    """Flatten documents built by ``nest_orders`` back to lines."""
    return nested.select("order_id", "store_id", "business_date",
                         F.inline("items")).select(*LINE_COLUMNS)


def item_count(items: str = "items") -> F.Column:
    """Number of items of an order, 0 for null or empty ``items``.

    Counted on one leaf field, so the Parquet reader decodes that field
    only, not the whole nested array.
    """
    return F.greatest(F.coalesce(F.size(f"{items}.quantity"), F.lit(0)), F.lit(0))


def order_value(items: str = "items") -> F.Column:
    """Sum of quantity * unit_price over items where both are set; null if none."""
    pairs = F.arrays_zip(F.col(f"{items}.quantity"), F.col(f"{items}.unit_price"))
    priced = F.filter(pairs, lambda i: i["quantity"].isNotNull() & i["unit_price"].isNotNull())
    return F.when(F.size(priced) > 0, F.aggregate(
        priced, F.lit(0.0).cast("double"),
        lambda acc, i: acc + i["quantity"].cast("double") * i["unit_price"]))


def intake_stats(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per business date with orders: orders, distinct stores, items, stock
    rows of that date (0 if none) and total value of priced items."""
    per_day = (orders
               .select(strict_date("order_date").alias("business_date"), "store_id",
                       item_count().alias("n_items"),
                       order_value("items").alias("value"))
               .where(F.col("business_date").isNotNull())
               .groupBy("business_date")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.countDistinct("store_id").alias("stores"),
                    F.sum("n_items").cast("long").alias("items"),
                    F.sum("value").alias("total_value")))
    stock_rows = (stock.select(strict_date("snapshot_date").alias("business_date"))
                  .where(F.col("business_date").isNotNull())
                  .groupBy("business_date").agg(F.count(F.lit(1)).alias("stock_rows")))
    return (per_day.join(stock_rows, "business_date", "left")
            .select("business_date", "orders", "stores", "items",
                    F.coalesce("stock_rows", F.lit(0)).cast("long").alias("stock_rows"),
                    "total_value"))


def check_inputs(dates: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per requested date: orders, order lines and stock rows, whether the
    date can run and the first reason it cannot.

    ``dates`` has one ``business_date`` column.  The counts are aggregated
    per date before the join, so the join side is one row per date.
    """
    order_counts = (orders
                    .select(strict_date("order_date").alias("business_date"),
                            item_count().alias("n"))
                    .where(F.col("business_date").isNotNull())
                    .groupBy("business_date")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").cast("long").alias("lines")))
    stock_counts = (stock.select(strict_date("snapshot_date").alias("business_date"))
                    .where(F.col("business_date").isNotNull())
                    .groupBy("business_date").agg(F.count(F.lit(1)).alias("stock_rows")))
    out = (dates.join(order_counts, "business_date", "left")
           .join(stock_counts, "business_date", "left")
           .select("business_date",
                   F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                   F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                   F.coalesce("stock_rows", F.lit(0)).cast("long").alias("stock_rows")))
    reason = (F.when(F.col("orders") == 0, "no orders")
              .when(F.col("lines") == 0, "no order lines")
              .when(F.col("stock_rows") == 0, "no stock"))
    return out.withColumn("ok", reason.isNull()).withColumn("reason", reason)


class MissingInputError(RuntimeError):
    """A requested business date lacks orders, order lines or stock."""


def assert_inputs_ok(report: DataFrame) -> None:
    """Fail when any date of a ``check_inputs`` report is not ok.

    Only the failing dates (at most one row per requested date) reach the
    driver.
    """
    bad = report.where(~F.col("ok")).select("business_date", "reason").collect()
    if bad:
        detail = ", ".join(f"{r.business_date}: {r.reason}" for r in sorted(bad))
        raise MissingInputError(f"missing input for {len(bad)} date(s): {detail}")


def late_order_dates(orders: DataFrame) -> DataFrame:
    """Business dates that received orders after their day ended.

    A row is late when ``received_at`` falls on a later calendar day than
    its business date.  These dates need a rerun.
    """
    late = (orders
            .select(strict_date("order_date").alias("business_date"), "received_at",
                    item_count().alias("n"))
            .where(F.col("business_date").isNotNull()
                   & (F.to_date("received_at") > F.col("business_date"))))
    return (late.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("late_orders"),
                 F.sum("n").cast("long").alias("late_lines"),
                 F.max("received_at").alias("last_received_at"))
            .withColumn("days_late_max",
                        F.datediff(F.to_date("last_received_at"), "business_date").cast("int")))


def duplicate_order_audit(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once, exact re-sends told from
    conflicting versions.

    First collapses identical rows (one partial aggregate, so a hot order id
    with many exact copies shuffles a handful of rows), then counts copies,
    versions and distinct contents per order id.  ``conflicting`` ignores
    ``received_at``: a re-send at another time is not a conflict.  Items are
    replaced by a digest before anything is shuffled.
    """
    items = F.sha2(F.to_json("items", {"ignoreNullFields": "false"}), 256)
    versions = (orders.withColumn("items", items)
                .groupBy("order_id", "store_id", "order_date", "items", "received_at")
                .agg(F.count(F.lit(1)).alias("copies")))
    per_content = (versions.groupBy("order_id", "store_id", "order_date", "items")
                   .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                        F.min("received_at").alias("first_received_at"),
                        F.max("received_at").alias("last_received_at")))
    return (per_content.groupBy("order_id")
            .agg(F.sum("copies").cast("long").alias("copies"),
                 F.sum("versions").cast("long").alias("versions"),
                 (F.count(F.lit(1)) > 1).alias("conflicting"),
                 F.min("first_received_at").alias("first_received_at"),
                 F.max("last_received_at").alias("last_received_at"))
            .where(F.col("copies") > 1))


def today_orders(orders: DataFrame, as_of) -> DataFrame:
    """Orders whose ``order_date`` text equals the date exactly."""
    return (orders.where(F.col("order_date") == F.date_format(F.lit(as_of), "yyyy-MM-dd"))
            .select("order_id", "store_id",
                    item_count().cast("int").alias("item_count"),
                    "received_at"))


def price_deviation_audit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Dates and catalogue SKUs with lines priced at the till differently
    from the master price (promotions or errors), and how many there were.

    A line is off-price when its till price is set and differs from the
    master price by more than half a cent.
    """
    master = products.select("sku", F.col("unit_price").alias("master_price"))
    pos = F.col("unit_price")
    off = pos.isNotNull() & (F.abs(pos - F.col("master_price").cast("double")) > 0.005)
    return (lines.join(master, "sku", "inner")
            .groupBy("business_date", "sku", "master_price")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(pos).alias("priced_lines"),
                 F.count_if(off).alias("off_price_lines"),
                 F.min(pos).alias("min_pos_price"),
                 F.max(pos).alias("max_pos_price"))
            .where(F.col("off_price_lines") > 0))


def sku_key_audit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line keys that match no catalogue SKU exactly, per date.

    ``reason``: ``empty`` (the line had no key at all), ``case_or_space``
    (it matches a catalogue SKU once trimmed and upper-cased; that SKU is
    given in ``catalogue_sku``) or ``unknown``.  Such lines are planned
    under their raw key and never reach a supplier, so they are worth
    correcting at the till.  Lines are counted per key before the joins.
    """
    per_key = (lines.groupBy("business_date", "sku")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("quantity").cast("long").alias("quantity")))
    exact = products.select("sku")
    normalised = (products.select(F.upper(F.trim("sku")).alias("norm"), "sku")
                  .groupBy("norm").agg(F.min("sku").alias("catalogue_sku")))
    misses = per_key.join(exact, "sku", "left_anti")
    return (misses.join(normalised, F.upper(F.trim(misses["sku"])) == normalised["norm"], "left")
            .select("business_date", "sku",
                    F.when(F.col("sku") == "", "empty")
                    .when(F.col("catalogue_sku").isNotNull(), "case_or_space")
                    .otherwise("unknown").alias("reason"),
                    F.when(F.col("sku") != "", F.col("catalogue_sku")).alias("catalogue_sku"),
                    "lines", "quantity"))
