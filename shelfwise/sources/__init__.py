"""Readers for the lake's raw feeds and master tables."""

from shelfwise.sources.files import read_csv, read_jsonl, read_parquet
from shelfwise.sources.orders import read_pos_orders, read_orders_json, with_business_date
from shelfwise.sources.stock import read_stock_csv, read_stock_snapshots, stock_with_date
from shelfwise.sources.tables import Tables

__all__ = [
    "Tables", "read_csv", "read_jsonl", "read_parquet", "read_pos_orders", "read_orders_json", "with_business_date",
    "read_stock_csv", "read_stock_snapshots", "stock_with_date",
]
