"""Stock that moves: transfers between warehouses, and counts checked against movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, strict_date


def warehouse_stock(stock: DataFrame) -> DataFrame:
    """``stock`` per valid ``snapshot_date``, warehouse and SKU; rows without any known quantity drop."""
    return (stock.select(strict_date("snapshot_date").alias("snapshot_date"), "warehouse_id", "sku", "available_qty")
            .where("snapshot_date IS NOT NULL AND available_qty IS NOT NULL")
            .groupBy("snapshot_date", "warehouse_id", "sku")
            .agg(F.sum("available_qty").cast("long").alias("stock")))


def warehouse_transfers(stock: DataFrame, warehouses: DataFrame, policies: DataFrame) -> DataFrame:
    """Units to move from warehouses above their maximum to those below their safety stock.

    Per date and SKU the spare units of all givers are lined up, the largest
    surplus first, and so are the missing units of all takers; units at the same
    place meet.  Both lines are cut where a warehouse's units end.  Between two
    cuts there is one giver and one taker, found by looking ahead, so warehouses
    are never paired with each other.  A window holds the warehouses of one SKU
    and date.
    """
    active = warehouses.where("is_active").select("warehouse_id")
    terms = (policies.join(active, "warehouse_id", "left_semi")
             .select("warehouse_id", "sku", "safety_stock_qty", "max_stock_qty"))
    known = warehouse_stock(stock).join(terms, ["warehouse_id", "sku"])
    missing = F.greatest(F.col("safety_stock_qty") - F.col("stock"), F.lit(0))
    spare = F.when(missing == 0, F.greatest(F.col("stock") - F.col("max_stock_qty"), F.lit(0)))
    sided = (known.withColumn("gives", missing == 0).withColumn("units", F.when(missing > 0, missing).otherwise(spare))
             .where("units > 0"))

    place = Window.partitionBy("snapshot_date", "sku")
    line = (Window.partitionBy("snapshot_date", "sku", "gives").orderBy(F.desc("units"), "warehouse_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = place.orderBy("cut", "gives")
    ahead = cuts.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def next_one(gives: bool) -> Column:
        return F.first(F.when(F.col("gives") == F.lit(gives), F.col("warehouse_id")), ignorenulls=True).over(ahead)

    return (sided.withColumn("cut", F.sum("units").over(line))
            .select("snapshot_date", "sku", next_one(True).alias("from_warehouse_id"),
                    next_one(False).alias("to_warehouse_id"),
                    (F.col("cut") - F.lag("cut", 1, 0).over(cuts)).cast("long").alias("quantity"))
            .where("quantity > 0 AND from_warehouse_id IS NOT NULL AND to_warehouse_id IS NOT NULL"))


def received_quantities(open_orders: DataFrame) -> DataFrame:
    """Units received per ``business_date`` and SKU, read from how open purchase lines shrink.

    A fall since the line's previous known date arrived on the later date.  What
    is open when a line is last seen arrived the day after.
    """
    keys = ["po_line_id", "sku", "supplier_id"]
    known = (open_orders.select(*keys, strict_date("as_of_date").alias("day"), "open_qty")
             .where("day IS NOT NULL AND open_qty IS NOT NULL")
             .groupBy(*keys, "day").agg(F.max("open_qty").cast("long").alias("open")))
    line = Window.partitionBy(*keys).orderBy("day")
    arrivals = known.select("sku", F.array(
        F.struct(F.col("day").alias("business_date"), (F.lag("open").over(line) - F.col("open")).alias("received")),
        F.struct(F.date_add("day", 1).alias("business_date"),
                 F.when(F.lead("day").over(line).isNull(), F.col("open")).alias("received"))).alias("arrivals"))
    return (arrivals.select("sku", F.inline("arrivals")).where("received > 0")
            .groupBy("business_date", "sku").agg(F.sum("received").alias("received")))


def reconcile_stock(stock: DataFrame, sales: DataFrame, received: DataFrame, start, end) -> DataFrame:
    """Counted stock against the day before, less sales, plus deliveries.

    One row per day from ``start`` to ``end`` and SKU whose stock was known by
    the day before.  A warehouse without a count keeps its last one.  So only the
    change between two counts of a warehouse is kept, and a running sum of all
    changes gives the stock of each day: no warehouse is filled up day by day.
    ``sales`` has ``total_quantity`` and ``received`` its units, each per date and SKU.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    before = F.date_sub(first, 1)
    counts = Window.partitionBy("warehouse_id", "sku").orderBy("snapshot_date")
    changes = (warehouse_stock(stock).where(F.col("snapshot_date") <= last)
               .select(F.greatest("snapshot_date", before).alias("business_date"), "sku",
                       (F.col("stock") - F.lag("stock", 1, 0).over(counts)).alias("change"))
               .groupBy("business_date", "sku").agg(F.sum("change").alias("change")))
    days = (changes.groupBy("sku").agg(F.min("business_date").alias("known"))
            .select("sku", F.explode(F.sequence("known", last)).alias("business_date")))
    zero = F.lit(0).cast("long")

    def part(rows: DataFrame, **filled: Column) -> DataFrame:
        return rows.select("business_date", "sku", *(filled.get(name, zero).alias(name)
                                                     for name in ("change", "sold", "received", "listed")))

    moves = (part(days, listed=F.lit(1).cast("long")).unionByName(part(changes, change=F.col("change")))
             .unionByName(part(sales, sold=F.coalesce("total_quantity", zero)))
             .unionByName(part(received, received=F.col("received")))
             .groupBy("business_date", "sku")
             .agg(*(F.sum(name).alias(name) for name in ("change", "sold", "received", "listed"))).where("listed > 0"))
    so_far = (Window.partitionBy("sku").orderBy("business_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    expected = F.col("previous_stock") - F.col("sold") + F.col("received")
    return (moves.withColumn("counted_stock", F.sum("change").over(so_far))
            .withColumn("previous_stock", F.lag("counted_stock").over(Window.partitionBy("sku").orderBy("business_date")))
            .where((F.col("business_date") >= first) & F.col("previous_stock").isNotNull())
            .select("business_date", "sku", "previous_stock", "sold", "received", expected.alias("expected_stock"),
                    "counted_stock", (F.col("counted_stock") - expected).alias("difference")))
