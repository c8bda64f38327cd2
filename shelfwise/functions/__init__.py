"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shelfwise.functions.dates import business_date, date_range, strict_date
from shelfwise.functions.numeric import ceil_to_multiple, round_half_up_to
from shelfwise.functions.text import order_file_name, thousands

__all__ = [
    "business_date", "date_range", "strict_date", "ceil_to_multiple",
    "round_half_up_to", "order_file_name", "thousands",
]
