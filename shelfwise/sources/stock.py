"""Warehouse stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.dates import strict_date

STOCK_COLUMNS = ["snapshot_date", "warehouse_id", "sku", "available_qty", "reserved_qty"]

# CSV dialect of every CSV the lake writes: header row, quotes escaped by
# doubling, surrounding spaces are data.  A null is written as an empty
# unquoted field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: only an empty unquoted field is null (the marker never occurs in
# the files), so "" comes back as the empty string; bad records fail.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N", "mode": "FAILFAST"}


def stock_with_date(stock: DataFrame) -> DataFrame:
    """Stock rows with ``snapshot_date`` parsed to a DATE."""
    return stock.withColumn("snapshot_date", strict_date("snapshot_date"))


def read_stock_snapshots(stock: DataFrame) -> DataFrame:
    """Stock rows as stored (duplicates and nulls kept), date parsed."""
    return stock_with_date(stock).select(*STOCK_COLUMNS)


def read_stock_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read stock CSV files with header, whether the date is inside the rows
    or only in a ``snapshot_date=YYYY-MM-DD`` folder name.

    Columns are matched by header name, read as text and cast to the
    declared types (a malformed number fails the read).  When the date is
    both in the folder name and in the file, the folder wins, as Spark's
    partition discovery decides.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [c for c in STOCK_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"stock files at {path} lack columns {missing}")
    typed = raw.select(*[
        F.col(f.name).cast("string" if f.name == "snapshot_date" else f.dataType).alias(f.name)
        for f in schemas.STOCK_SNAPSHOTS.fields
    ])
    return read_stock_snapshots(typed)
