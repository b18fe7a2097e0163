"""Shared plumbing of the jobs: table loading and default windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.functions.time import micros_between
from chatdesk.plans.refresh import Inputs
from chatdesk.schemas import CHAT_KEY
from chatdesk.sources.tables import read_table, span_of_days


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        chats=read_table(spark, data_dir, "chat_history"),
        orders=read_table(spark, data_dir, "order_history"),
        tab_meta=read_table(spark, data_dir, "tab_meta"),
        bot_events=read_table(spark, data_dir, "bot_events"),
    )


def window(start: str | None, end: str | None, *frames: DataFrame) -> tuple[str, str]:
    """The given window, or the first and last day the frames hold."""
    if start is not None and end is not None:
        return start, end
    lo, hi = span_of_days(*frames)
    return start or lo, end or hi


def seconds_from(start: Column, end: Column) -> Column:
    """Elapsed seconds from `start` to `end`, with fractions, negative if earlier."""
    return micros_between(start, end) / 1_000_000


def chat_count() -> Column:
    """Distinct chats: (user_id, session_id, assigned_at) tuples with no NULL part."""
    return F.count_distinct(*[F.col(c) for c in CHAT_KEY])


def share(cond: Column) -> Column:
    """Fraction of rows where `cond` holds (NULL counts as not holding)."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
