"""Column -> Column helpers built only from Spark SQL built-ins."""

from chatdesk.functions.bands import duration_band, value_band
from chatdesk.functions.codes import decode
from chatdesk.functions.text import csat_score, normalized
from chatdesk.functions.time import (
    add_minutes,
    add_seconds,
    day_start,
    later_of,
    micros_since_epoch,
    seconds_between,
)

__all__ = [
    "add_minutes",
    "add_seconds",
    "csat_score",
    "day_start",
    "decode",
    "duration_band",
    "later_of",
    "micros_since_epoch",
    "normalized",
    "seconds_between",
    "value_band",
]
