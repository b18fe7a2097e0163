"""Daily data-quality report on the stored mart.

One grouped aggregate per day gives the profile (row count, distinct chat
keys, latest assignment and rating, rows with an order).  Four flags follow:
0 passes, 1 fails, and an unknown comparison fails.  A day without rows has
no report row, so a total outage raises nothing here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.functions import add_seconds, day_start


def daily_profile(mart: DataFrame) -> DataFrame:
    """Per `dt`: total_count, distinct_chat_count, chat_assigned_at,
    chat_rated_at and orders_count.

    Distinct chats count the (user_id, session_id, assigned_at) tuple and
    skip tuples with a NULL part; the tuple is not concatenated, so (1, "23")
    and (12, "3") stay apart.  The distinct count plans as two aggregates,
    the first on the chat key, so no single day's keys go to one task.
    """
    return mart.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_distinct("user_id", "session_id", "assigned_at").alias("distinct_chat_count"),
        F.max("assigned_at").alias("chat_assigned_at"),
        F.max("rated_at").alias("chat_rated_at"),
        F.count("clubbing_flag").alias("orders_count"),
    )


def _flag(passes: Column) -> Column:
    return F.when(passes, F.lit(0)).otherwise(F.lit(1)).cast("int")


def quality_flags(profile: DataFrame, rules: C.QualityRules = C.QualityRules()) -> DataFrame:
    """The four flags from a daily profile, ordered by `dt`."""
    c = F.col
    cutoff = add_seconds(day_start(c("dt")), rules.freshness_cutoff_s)

    def fresh(latest: Column, within_s: int) -> Column:
        return cutoff.between(latest, add_seconds(latest, within_s))

    missing = c("total_count") - c("orders_count")
    return profile.select(
        "dt",
        _flag(c("total_count") <= c("distinct_chat_count") + rules.duplicate_tolerance).alias("duplicates_flag"),
        _flag(fresh(c("chat_assigned_at"), rules.chat_within_s)).alias("chat_freshness_flag"),
        _flag(fresh(c("chat_rated_at"), rules.rating_within_s)).alias("rating_freshness_flag"),
        _flag(missing * 100 < c("total_count") * rules.max_missing_pct).alias("order_coverage_flag"),
    ).orderBy("dt")


def validate(mart: DataFrame, rules: C.QualityRules = C.QualityRules()) -> DataFrame:
    """Quality report of the mart rows given (already limited to a window)."""
    return quality_flags(daily_profile(mart), rules)
