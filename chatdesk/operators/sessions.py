"""Gap-based sessions of per-key event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk.functions.time import micros_between
from chatdesk.operators.ordered import SLICE_SECONDS, Carry, carry_last, previous_value


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add `session_start`: a new session starts when more than `gap_seconds`
    pass since the key's previous event.  Rows need a non-NULL `ts`.

    Built from `previous_value` and `carry_last`, which split every key into
    time slices, so a key with a large share of the events is many tasks.
    """
    with_prev = previous_value(df, key, [ts], ts, "_prev_ts", slice_seconds)
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("_prev_ts").isNull()
            | (micros_between(F.col("_prev_ts"), F.col(ts)) > gap_seconds * 1_000_000),
            F.col(ts),
        ),
    )
    # Among rows at the same time, the one opening a session sorts first.
    starts = starts.withColumn("_not_start", F.col("_start").isNull())
    carried = carry_last(
        starts, key, [Carry([ts, "_not_start"], "_start", "session_start")], slice_seconds
    )
    return carried.drop("_prev_ts", "_start", "_not_start")
