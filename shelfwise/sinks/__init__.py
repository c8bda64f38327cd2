"""Writers for the lake's dated outputs and the master store."""

from shelfwise.sinks.files import (
    CSV_OPTIONS, read_dated, replace_dates, replace_dates_nested, write_csv_by_date,
)

__all__ = ["CSV_OPTIONS", "read_dated", "replace_dates", "replace_dates_nested",
           "write_csv_by_date"]
