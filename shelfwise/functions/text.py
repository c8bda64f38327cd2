"""Text formatting for messages and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(col: Column, decimals: int = 0) -> Column:
    """Comma thousands separators with a fixed number of decimals.

    ``1270 -> '1,270'``, ``-1250 -> '-1,250'``, ``82550 -> '82,550.00'`` with
    two decimals.  Decimal input keeps its exact digits.
    """
    return F.format_number(col, decimals)


def order_file_name(supplier_id: Column, supplier_name: Column, date: Column) -> Column:
    """``ORDER_{supplier}_{name}_{YYYY-MM-DD}.csv``.

    Only spaces and ``/`` in the name become ``_``; ``&`` and accents stay.
    """
    return F.concat(
        F.lit("ORDER_"), supplier_id, F.lit("_"),
        F.translate(supplier_name, " /", "__"), F.lit("_"),
        F.date_format(date, "yyyy-MM-dd"), F.lit(".csv"),
    )
