"""shelfwise: retail replenishment on Spark.

From point-of-sale orders, warehouse stock snapshots and product and
supplier master data, shelfwise aggregates sales per SKU and business
date, works out what to reorder, turns the reorder plan into purchase
orders per supplier and flags large orders, high-value orders, stock-outs
and low stock.  Every step is a DataFrame-to-DataFrame function, so one
plan handles a single day or a whole backfill, and the I/O sits at the
edges (``shelfwise.sources`` and ``shelfwise.sinks``).
"""

__version__ = "0.1.0"
