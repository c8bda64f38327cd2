"""Catalog operations: namespaces, external tables, dated history tables,
views of one business date, and table statistics.

Tables are registered in the session catalog over files in the lake, so
analysts query them by name and Spark prunes the date partitions.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import as_date
from shelfwise.operators.orders import item_count

log = logging.getLogger(__name__)


def quote(name: str) -> str:
    """Quote a (possibly qualified) identifier for SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist.

    ``location`` places the namespace's folder explicitly; without it the
    session's warehouse folder is used.  Tables registered by the lake are
    external, so nothing but the namespace folder is written there.
    """
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def _literal(value) -> str:
    """A SQL string literal whose content reaches Spark unchanged."""
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, fmt: str,
                   schema: T.StructType, replace: bool = False,
                   partition_by: list[str] | None = None, options: dict | None = None) -> bool:
    """Register files at ``path`` as table ``name`` with the declared schema.

    Creates the table when absent; with ``replace`` drops and recreates it.
    Returns whether a table was created.  Partitioned tables start with no
    known partitions until ``discover_partitions`` runs.
    """
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        return False
    if exists:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_literal(k)} {_literal(v)}"
                                        for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {quote(name)} ({_ddl(schema)}) USING {fmt}{opts}{parts} "
              f"LOCATION {_literal(path)}")
    return True


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Add the partitions already on storage to the catalog."""
    spark.catalog.recoverPartitions(name)


def partition_count(spark: SparkSession, name: str) -> int:
    """Number of partitions the catalog knows for a table."""
    return spark.sql(f"SHOW PARTITIONS {quote(name)}").count()


def today_views(spark: SparkSession, tables, as_of=None,
                names=("vw_orders_today", "vw_stock_today")):
    """Views of one business date's orders and stock (default: today).

    The orders view holds orders whose ``order_date`` text is the date
    exactly, with their item count; the stock view holds the stock rows of
    that date.  Returns the two view names.
    """
    # Without a date the view itself asks for the current one on each use.
    text = F.date_format(F.lit(as_date(as_of)) if as_of is not None else F.current_date(), "yyyy-MM-dd")
    orders = (tables.pos_orders.where(F.col("order_date") == text)
              .select("order_id", "store_id", item_count().cast("int").alias("item_count"),
                      "received_at"))
    stock = tables.stock_snapshots.where(F.col("snapshot_date") == text)
    orders.createOrReplaceTempView(names[0])
    stock.createOrReplaceTempView(names[1])
    return names


def describe_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per column of every table in ``namespace``: table, column,
    type as the catalog reports it, and whether it is a partition column.

    Reads catalog metadata only; the listing is bounded by the number of
    tables and columns, not by data.
    """
    rows = []
    for table in spark.catalog.listTables(namespace):
        if table.isTemporary:
            continue
        for col in spark.catalog.listColumns(f"{namespace}.{table.name}"):
            rows.append((namespace, table.name, col.name, col.dataType, bool(col.isPartition)))
    schema = ("namespace string, table_name string, column_name string, data_type string, "
              "is_partition boolean")
    return spark.createDataFrame(rows, schema)


def table_stats(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count and existence per requested table; a missing table gives 0
    and false.  The counts run as one union of aggregates."""
    parts = []
    for name in names:
        if spark.catalog.tableExists(name):
            parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count",
                                 F.lit(True).alias("exists")))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(0).cast("long").alias("row_count"),
                                               F.lit(False).alias("exists")))
    return reduce(DataFrame.unionByName, parts)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to SQL as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL with bound parameters (``:name`` markers).

    Values travel as typed literals, never pasted into the text, so a date
    or a SKU cannot change the statement, and Catalyst folds them like any
    constant (partition pruning included).
    """
    return spark.sql(query, args=args or {})
