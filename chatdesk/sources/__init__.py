"""Reading the inputs and storing the mart."""

from chatdesk.sources.tables import (
    day_range,
    read_table,
    scan_days,
    scan_orders_lookback,
    scan_tags,
    shift_day,
    span_of_days,
)

__all__ = [
    "day_range",
    "read_table",
    "scan_days",
    "scan_orders_lookback",
    "scan_tags",
    "shift_day",
    "span_of_days",
]
