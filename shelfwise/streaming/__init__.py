"""Structured Streaming versions of the intake: orders as they arrive."""

from shelfwise.streaming.landing import land_orders_stream
from shelfwise.streaming.sales import sales_stream

__all__ = ["land_orders_stream", "sales_stream"]
