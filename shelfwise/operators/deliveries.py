"""Repeated deliveries of store orders: which one counts, and which are set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sales import SALES_KEYS, sales_of_orders, sales_value_by_sku
from shelfwise.session import checked_broadcast, ensure_checkpoint_dir

# A hash takes some 30 bytes in a broadcast.
MOST_HASHES = 5_000_000

_HEX, _TURNED = "0123456789abcdef", "fedcba9876543210"


def repeated_orders(orders: DataFrame) -> DataFrame:
    """Orders delivered more than once: when last, and whether that leaves one content.

    Returns ``order_id, last_received_at, resolved``.  Only a digest of each
    order's content is shuffled; ``orders`` may leave out orders that came once.  The greatest digest at the last time and the
    greatest one with its digits turned round, which is the smallest, are equal
    when all rows of that time say the same.
    """
    content = F.sha2(F.to_json(F.struct("store_id", "order_date", "items"), {"ignoreNullFields": "false"}), 256)
    found = (orders.select("order_id", "received_at", content.alias("content"))
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("deliveries"),
                  F.max(F.struct("received_at", "content")).alias("high"),
                  F.max(F.struct("received_at", F.translate("content", _HEX, _TURNED).alias("turned"))).alias("low")))
    return found.where("deliveries > 1").select(
        "order_id", F.col("high.received_at").alias("last_received_at"),
        (F.col("high.content") == F.translate("low.turned", _HEX, _TURNED)).alias("resolved"))


def repeated_hashes(orders: DataFrame) -> DataFrame:
    """``order_hash`` of every order id that stands on more than one row.

    Two ids may share a hash, so a few single orders can be among them.
    """
    return (orders.groupBy(F.xxhash64("order_id").alias("order_hash")).agg(F.count(F.lit(1)).alias("deliveries"))
            .where("deliveries > 1").select("order_hash"))


def split_repeated(orders: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders whose id is among ``hashes``, and all others."""
    found = F.xxhash64("order_id") == F.col("order_hash")
    return orders.join(hashes, found, "left_semi"), orders.join(hashes, found, "left_anti")


def exact_sales(orders: DataFrame) -> DataFrame:
    """``sales_by_sku`` of the lines of ``orders``; finds at once which ids stand on several rows."""
    ensure_checkpoint_dir(orders.sparkSession)
    hashes = checked_broadcast(repeated_hashes(orders).checkpoint(), MOST_HASHES)
    return sales_of_orders(orders, split_repeated(orders, hashes)[0])


def with_delivery_state(orders: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``state`` to each delivery: ``single``, ``latest``, ``replaced`` or ``unresolved``.

    An order is unresolved when its last deliveries came at one time and
    differ; earlier ones of it are replaced all the same.
    """
    state = (F.when(F.col("last_received_at").isNull(), "single")
             .when(F.col("received_at") < F.col("last_received_at"), "replaced")
             .when(F.col("resolved"), "latest").otherwise("unresolved"))
    return orders.join(repeated, "order_id", "left").select(*orders.columns, state.alias("state"))


def settled_orders(marked: DataFrame) -> DataFrame:
    """Every resolved order once, in its latest version."""
    latest = marked.where("state = 'latest'").dropDuplicates(["order_id"])
    return marked.where("state = 'single'").unionByName(latest).drop("state")


def compare_settled_sales(delivered_lines: DataFrame, settled_lines: DataFrame) -> DataFrame:
    """Sales of all deliveries beside those of settled orders, per date and SKU."""
    delivered = sales_value_by_sku(delivered_lines).withColumnsRenamed(
        {"total_quantity": "delivered_quantity", "total_value": "delivered_value"})
    settled = sales_value_by_sku(settled_lines).withColumnsRenamed(
        {"total_quantity": "settled_quantity", "total_value": "settled_value"})
    return delivered.join(settled, SALES_KEYS, "left").select(
        *SALES_KEYS, "delivered_quantity", "settled_quantity", "delivered_value", "settled_value")
