"""Chatbot steps: the previous step per user, and the steps that are intents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.operators import previous_value

# Order of one user's steps: time (NULL last), then the other columns so
# that steps sharing a timestamp still have one repeatable order.
STEP_ORDER = ("created_at", "node", "tab_id", "user_selected_option")


def previous_node(events: DataFrame, *within: str, rows: int = 0) -> DataFrame:
    """Add `prev_node`: the node of the same user's step just before, across
    orders and without a time limit.  NULL users form one group, as does the
    logged-out user 0; such large groups are split by time, not serialised.
    Only steps that agree in the columns `within` follow each other; `rows` says
    how many steps to expect, if they may be many."""
    return previous_value(events, ["user_id", *within], STEP_ORDER, "node", "prev_node", rows=rows)


def is_handoff(node="node", prev="prev_node", option="user_selected_option"):
    """A request for a human agent through the order-help menu."""
    return (
        (F.col(node) == C.CHAT_WITH_US)
        & (F.col(prev) == C.HELP_WITH_ORDER)
        & (F.col(option) == C.CONNECT_TO_AGENT)
    )


def filter_intents(steps: DataFrame, nodes: Sequence[str] = C.INTENT_NODES) -> DataFrame:
    """Keep intent steps and agent handoffs; rename the "another issue" node.

    Expects `prev_node`.  Keeps every input column, with `node` normalised.
    """
    kept = steps.where(F.col("node").isin(list(nodes)) | is_handoff())
    return kept.withColumn(
        "node",
        F.when(F.col("node") == C.ANOTHER_ISSUE_NODE, F.lit(C.CHAT_WITH_US)).otherwise(F.col("node")),
    )
