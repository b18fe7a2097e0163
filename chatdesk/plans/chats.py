"""Chat selection: leave out automated and excluded chats, collapse copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.schemas import CHAT_HISTORY


def filter_chats(chats: DataFrame, rule: C.ChatFilter = C.ChatFilter()) -> DataFrame:
    """Chats not handled by the automated responder and not in the excluded
    status.  A NULL agent or status drops the row (both tests are unknown)."""
    return chats.where(
        (F.col("agent_id") != rule.bot_agent_id) & (F.col("status") != rule.excluded_status)
    )


def dedup_chats(chats: DataFrame) -> DataFrame:
    """One copy of each distinct chat row over the 26 chat columns."""
    return chats.select(*CHAT_HISTORY.fieldNames()).distinct()
