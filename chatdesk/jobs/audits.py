"""Audits of the raw inputs: copies, re-stated and late rows, orphans,
unknown codes and out-of-order milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.jobs.common import inputs, window
from chatdesk.jobs.steps import kept_chats
from chatdesk.operators import count_copies
from chatdesk.plans.chats import dedup_chats
from chatdesk.plans.orders import MILESTONE_FALLBACKS, prepared_orders
from chatdesk.plans.tags import explode_tags
from chatdesk.schemas import CHAT_KEY
from chatdesk.sources.tables import scan_orders_lookback


def _count(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _day_of(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyyMMdd")


def unmatched_chats_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day, distinct kept chats without an order id or without an order
    row in the lookback."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    chats = dedup_chats(kept_chats(spark, data_dir, start, end))
    known = scan_orders_lookback(t.orders, start, end).select("tab_id").distinct().withColumn("_known", F.lit(True))
    keyed = chats.where(F.col("tab_id").isNotNull()).join(known, "tab_id", "left")
    rows = keyed.unionByName(chats.where(F.col("tab_id").isNull()), allowMissingColumns=True)
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_chats"),
        _count(F.col("tab_id").isNull()).alias("n_null_tab"),
        _count(F.col("tab_id").isNotNull() & F.col("_known").isNull()).alias("n_no_order"),
        _count(F.col("_known")).alias("n_matched"),
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on more than one row: rows, distinct versions, partitions."""
    versions = count_copies(inputs(spark, data_dir).orders, out="_copies")
    return (
        versions.groupBy("tab_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("dt").alias("n_partitions"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .where(F.col("n_rows") > 1)
    )


def late_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, order rows filed after (or before) their creation day."""
    orders = inputs(spark, data_dir).orders
    created_day = _day_of("created_at")
    lag_days = F.datediff(F.to_date(F.col("dt"), "yyyyMMdd"), F.to_date(F.col("created_at")))
    return orders.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count(created_day < F.col("dt")).alias("n_late"),
        _count(created_day > F.col("dt")).alias("n_early"),
        _count(F.col("created_at").isNull()).alias("n_no_created"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
    )


def unknown_tag_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag codes the dictionary does not label, exactly as stored."""
    tags = explode_tags(inputs(spark, data_dir).tab_meta).where(F.col("label").isNull())
    return tags.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("tab_id").alias("n_orders"),
        F.max("added_on").alias("last_added"),
    )


def orphan_tag_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged orders with no order row at all."""
    t = inputs(spark, data_dir)
    orphans = t.tab_meta.join(t.orders.select("tab_id"), "tab_id", "left_anti")
    return orphans.select(
        "tab_id", F.when(F.col("tag_map").isNotNull(), F.size("tag_map")).cast("int").alias("n_tags")
    )


# Milestone pairs that should be in time order, as (name, earlier, later).
MILESTONE_PAIRS = (
    ("accept_before_create", "created_at", "linked_at"),
    ("rider_before_accept", "linked_at", "rider_at"),
    ("arrive_before_rider", "rider_at", "arrived"),
    ("pick_before_arrive", "arrived", "picked"),
    ("deliver_before_pick", "picked", "delivered"),
)


def milestone_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose milestones are out of order; the first such pair."""
    rows = prepared_orders(inputs(spark, data_dir).orders)
    broken = [(name, F.coalesce(F.col(a) > F.col(b), F.lit(False))) for name, a, b in MILESTONE_PAIRS]
    first = None
    for name, cond in broken:
        first = F.when(cond, F.lit(name)) if first is None else first.when(cond, F.lit(name))
    n = sum((cond.cast("int") for _, cond in broken[1:]), broken[0][1].cast("int"))
    return rows.select("tab_id", "dt", first.alias("first_violation"), n.alias("n_violations")).where(
        F.col("n_violations") > 0
    )


def fallback_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, milestones known only from their fallback column."""
    orders = inputs(spark, data_dir).orders
    names = {"rider_at": "rider_fb", "arrived": "arrived_fb", "picked": "picked_fb", "delivered": "delivered_fb"}
    return orders.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            _count(F.col(main).isNull() & F.col(fallback).isNotNull()).alias(names[out])
            for out, (main, fallback) in MILESTONE_FALLBACKS.items()
        ],
    )


def chat_duplicate_rows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, exact chat copies and chat keys held by different rows."""
    rows = count_copies(inputs(spark, data_dir).chats, out="_copies")
    per_day = rows.groupBy("dt").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    full_key = F.col(CHAT_KEY[0]).isNotNull()
    for k in CHAT_KEY[1:]:
        full_key = full_key & F.col(k).isNotNull()
    conflicts = (
        rows.where(full_key)
        .groupBy("dt", *CHAT_KEY)
        .count()
        .where(F.col("count") >= 2)
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("n_conflicting_keys"))
    )
    return per_day.join(conflicts, "dt", "left").select(
        "dt",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_copies"),
        F.coalesce(F.col("n_conflicting_keys"), F.lit(0)).cast("long").alias("n_conflicting_keys"),
    )


def agent_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents seen with several emails, compared trimmed and lower-cased."""
    chats = inputs(spark, data_dir).chats.where(F.col("agent_id").isNotNull() & F.col("agent_email").isNotNull())
    emails = chats.select("agent_id", F.lower(F.trim("agent_email")).alias("email"))
    return (
        emails.groupBy("agent_id")
        .agg(F.count_distinct("email").alias("n_emails"), F.min("email").alias("first_email"))
        .where(F.col("n_emails") >= 2)
    )


def bot_event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, bot events without order or user, copies, late filings."""
    rows = count_copies(inputs(spark, data_dir).bot_events, out="_copies")
    weight = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, weight).otherwise(F.lit(0)))

    return rows.groupBy("dt").agg(
        F.sum(weight).alias("n_rows"),
        weighted(F.col("tab_id").isNull()).alias("n_null_tab"),
        weighted(F.col("user_id") == 0).alias("n_logged_out"),
        weighted(F.col("user_id").isNull()).alias("n_null_user"),
        (F.sum(weight) - F.count(F.lit(1))).alias("n_copies"),
        weighted(_day_of("created_at") < F.col("dt")).alias("n_late"),
    )
