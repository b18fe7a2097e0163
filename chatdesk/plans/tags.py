"""Issue tags: one row per map entry, decoded by the tag dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.functions import decode
from chatdesk.operators import latest_by


def explode_tags(tab_meta: DataFrame, labels: Mapping[str, str] = C.TAG_LABELS) -> DataFrame:
    """`(tab_id, code, added_on, label)` per entry; NULL and empty maps give none.

    Codes outside the dictionary keep their row with a NULL label.
    """
    entries = tab_meta.select("tab_id", F.explode("tag_map").alias("code", "entry"))
    return entries.select(
        "tab_id",
        "code",
        F.col("entry.added_on").alias("added_on"),
        decode(F.col("code"), labels).alias("label"),
    )


def latest_tag_per_order(tags: DataFrame) -> DataFrame:
    """Per order, the label of its most recently added tag (NULL if unmapped)."""
    return latest_by(tags, ["tab_id"], "added_on", "label", "label", ts_out="latest_added_on")
