"""Current state of re-stated orders, kept by upsert.

The state has two parts: `seen`, the distinct order rows so far, and `latest`,
one row per order id with the version from its greatest `dt` and the number of
distinct versions.  `upsert_latest` folds a batch of order rows into the state
and counts only rows not seen before, so applying the same rows twice, or the
table partition by partition, ends in the same state as one pass over
everything.  Rows are compared column by column, NULLs being equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderState:
    latest: DataFrame
    seen: DataFrame


def _latest(rows: DataFrame, versions) -> DataFrame:
    best = F.max(F.struct("dt", "status", "created_at")).alias("_b")
    return rows.groupBy("tab_id").agg(best, versions.alias("versions")).select("tab_id", "_b.*", "versions")


def latest_versions(distinct_orders: DataFrame) -> DataFrame:
    """Per order id, its row from the greatest `dt` and its number of rows."""
    return _latest(distinct_orders, F.count(F.lit(1)))


def upsert_latest(state: OrderState | None, batch: DataFrame) -> OrderState:
    """Fold `batch` (order_history rows) into `state` (None: empty state)."""
    incoming = batch.where(F.col("tab_id").isNotNull()).distinct()
    if state is None:
        return OrderState(latest_versions(incoming), incoming)
    fresh = incoming.subtract(state.seen)
    latest = _latest(state.latest.unionByName(latest_versions(fresh)), F.sum("versions"))
    return OrderState(latest, state.seen.unionByName(fresh))
