"""Jobs that expose one step of the mart on its own: scans, filters,
lookups and order rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.jobs.common import inputs, window
from chatdesk.operators import AsOf, asof_join, count_copies
from chatdesk.plans import mart as M
from chatdesk.plans.chats import dedup_chats as distinct_chats
from chatdesk.plans.intents import filter_intents as keep_intents
from chatdesk.plans.intents import previous_node as with_previous_node
from chatdesk.plans.orders import prepared_orders, sla_breach as breach_of
from chatdesk.plans.orders import order_stage as stage_rule
from chatdesk.plans.tags import explode_tags as entries_of
from chatdesk.plans.tags import latest_tag_per_order as latest_tags
from chatdesk.functions import value_band
from chatdesk.schemas import CHAT_HISTORY
from chatdesk.sources.tables import scan_days, scan_orders_lookback as lookback, scan_tags


def scan_chats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chat rows of [start, end] with the 26 declared columns."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    return scan_days(t.chats, start, end).select(*CHAT_HISTORY.fieldNames())


def scan_orders_lookback(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Order rows of the chat window and the 60 days before it."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    return lookback(t.orders, start, end).select(
        "tab_id", "status", "user_id", "logistics_partner_id", "created_at", "linked_at",
        "rejected_at", "user_paid_amount", "dt",
    )


def scan_bot_events(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bot events of [start, end], without lookback."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.bot_events)
    return scan_days(t.bot_events, start, end)


def scan_tab_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag snapshot's orders with a map, and the number of entries."""
    t = inputs(spark, data_dir)
    return scan_tags(t.tab_meta).select("tab_id", F.size("tag_map").cast("int").alias("n_tags"))


def kept_chats(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    return M.chats_in_window(t.chats, start, end)


def filter_chats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chats of the window without the automated responder and excluded status."""
    return kept_chats(spark, data_dir, start, end).select(
        "user_id", "session_id", "assigned_at", "agent_id", "status", "tab_id", "dt"
    )


def dedup_chats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct kept chat rows and how many copies each had."""
    rows = count_copies(kept_chats(spark, data_dir, start, end))
    return rows.select("user_id", "session_id", "landed_at", "assigned_at", "agent_id", "tab_id", "dt", "n_copies")


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: milestones with fallbacks and the estimated deadlines."""
    t = inputs(spark, data_dir)
    return prepared_orders(t.orders).select(
        "tab_id", "dt", "created_at", "linked_at", "rejected_at", "rider_at", "arrived", "picked",
        "delivered", "est_arrival_time", "est_kitchen_prep_time", "est_ddt", "est_del_time",
    )


def pickup_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: the pickup deadline."""
    t = inputs(spark, data_dir)
    return prepared_orders(t.orders).select("tab_id", "dt", "est_pickup_time")


def order_value_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: the paid-amount band."""
    t = inputs(spark, data_dir)
    return t.orders.select(
        "tab_id", "dt", "user_paid_amount", value_band(F.col("user_paid_amount")).alias("order_value_bucket")
    )


def sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: first missed SLA, seconds late and delay band."""
    t = inputs(spark, data_dir)
    return breach_of(prepared_orders(t.orders)).select("tab_id", "dt", "breach", "breach_seconds", "breach_time")


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag-map entry with its dictionary label."""
    return entries_of(inputs(spark, data_dir).tab_meta)


def latest_tag_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged order, the label of its latest tag."""
    return latest_tags(entries_of(inputs(spark, data_dir).tab_meta))


def _chats_with_lookups(spark, data_dir, start, end, want_tags: bool, want_node: bool) -> DataFrame:
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    chats = M.chats_in_window(t.chats, start, end)
    tags = M.tag_entries(t.tab_meta)
    lookups = []
    if want_tags:
        lookups.append(AsOf(tags, "added_on", "label", "resolved_at", "tags"))
    if want_node:
        lookups.append(AsOf(M.intent_steps(t.bot_events, start, end), "created_at", "node", "assigned_at", "node"))
    return asof_join(chats, "tab_id", lookups, slice_seconds=None).distinct()


def chats_with_tags(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    """Distinct kept chats (all 26 columns) with the as-of tag label."""
    return _chats_with_lookups(spark, data_dir, start, end, True, False)


def asof_tag(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each distinct kept chat with its order's latest tag at resolution time."""
    rows = _chats_with_lookups(spark, data_dir, start, end, True, False)
    return rows.select("user_id", "session_id", "assigned_at", "resolved_at", "tab_id", "dt", "tags")


def previous_node(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bot events of the window with the user's previous node."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.bot_events)
    return with_previous_node(scan_days(t.bot_events, start, end))


def filter_intents(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Kept bot intents of the window."""
    return keep_intents(previous_node(spark, data_dir, start, end)).select("tab_id", "node", "created_at")


def asof_intent(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each distinct kept chat with its order's last intent at assignment time."""
    rows = _chats_with_lookups(spark, data_dir, start, end, False, True)
    return rows.select("user_id", "session_id", "assigned_at", "tab_id", "dt", "node")


def chat_order_pairs(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    """Distinct kept chats joined to every order row of the lookback, classified."""
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    chats = distinct_chats(M.chats_in_window(t.chats, start, end))
    return M.attach_orders(chats, M.order_side(t.orders, start, end))


def enrich_orders(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chat and order pairs with the customer and order classification."""
    return chat_order_pairs(spark, data_dir, start, end).select(
        "session_id", "assigned_at", "tab_id", "dt", "order_status", "karma_score", "ps_segment",
        "driver_partner", "fe_assigned_flag", "order_acceptance_flag",
    )


def staged_pairs(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    pairs = chat_order_pairs(spark, data_dir, start, end)
    return pairs.withColumn("order_stage", stage_rule(F.col("assigned_at")))


def order_stage(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Where each chat's order stood when an agent took the chat."""
    return staged_pairs(spark, data_dir, start, end).select("session_id", "assigned_at", "tab_id", "dt", "order_stage")
