"""Exact integer rounding used by the reorder rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_to(n: Column, multiple: int) -> Column:
    """Nearest multiple of ``multiple``, halves up (4 -> 0, 5 -> 10, 25 -> 30).

    Integer arithmetic only: ``(n + m/2) - pmod(n + m/2, m)``, so large
    quantities never pass through floating point.
    """
    if multiple <= 0:
        raise ValueError("rounding multiple must be positive")
    shifted = n + F.lit(multiple // 2)
    return shifted - F.pmod(shifted, F.lit(multiple))


def ceil_to_multiple(n: Column, multiple: Column) -> Column:
    """Smallest multiple of ``multiple`` (> 0) that is at least ``n``."""
    return n + F.pmod(-n, multiple.cast("long"))
