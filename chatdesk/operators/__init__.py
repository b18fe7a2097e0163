"""Generic DataFrame operators that know nothing about food delivery."""

from chatdesk.operators.asof import AsOf, asof_join
from chatdesk.operators.dedup import count_copies
from chatdesk.operators.latest import latest_by
from chatdesk.operators.ordered import Carry, carry_last, previous_value
from chatdesk.operators.sessions import sessionize

__all__ = [
    "AsOf",
    "Carry",
    "asof_join",
    "carry_last",
    "count_copies",
    "latest_by",
    "previous_value",
    "sessionize",
]
