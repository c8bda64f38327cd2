"""Business-date parsing.

Raw feeds carry dates as text.  Only the exact form ``YYYY-MM-DD`` with a
real calendar date is accepted; other forms (``dd/mm/yyyy``, a trailing
``T00:00:00``) are not guessed and give null, so such rows belong to no
business date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(col: Column | str) -> Column:
    """Parse ``col`` as a date when it is exactly ``YYYY-MM-DD``, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def business_date(col: Column | str = "order_date") -> Column:
    """The business date of a raw order row (alias ``business_date``)."""
    return strict_date(col).alias("business_date")


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or a ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(spark, start, end, name: str = "business_date"):
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Built on the executors with ``sequence``; only the two bounds travel
    from the driver.
    """
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"date range ends before it starts: {s} .. {e}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def on_dates(col: str, dates) -> Column:
    """Rows whose raw date text is one of ``dates`` exactly.

    For text in the strict form this is the same as comparing the parsed
    date, but it is a plain ``IN`` on the stored column, so the Parquet
    reader can skip row groups and files by their statistics.
    """
    return F.col(col).isin([as_date(d).isoformat() for d in dates])


def for_dates(df, start, end=None, col: str = "business_date"):
    """Rows whose ``col`` date lies from ``start`` to ``end`` inclusive (one
    day when ``end`` is omitted); on a date-partitioned table this prunes
    partitions."""
    s = as_date(start)
    e = as_date(end) if end is not None else s
    return df.where(F.col(col).between(F.lit(s), F.lit(e)))
