"""The support-chat mart: each kept chat with its latest issue tag, last bot
intent, order attributes, order stage and first missed SLA.

Plan shape (one lazy plan):

* chats of the window, filtered; chats without an order id take a side path
  with no lookups and no join, so they never pile up on one task;
* tag entries and intent steps are unioned with the chats and both as-of
  lookups run over one hash partitioning on `tab_id` (an order has only a few
  chats, tags and steps, so it is looked up whole, not in time slices);
* exact copies of chats lie next to each other in the order of the last lookup
  and collapse there, so only the columns that are read later are shuffled;
* the order rows of the window and its lookback join on `tab_id`; repeated
  order rows repeat the chat.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.operators import AsOf, asof_join
from chatdesk.plans.chats import dedup_chats, filter_chats
from chatdesk.plans.intents import filter_intents, previous_node
from chatdesk.functions import duration_band
from chatdesk.plans.orders import (
    breach_label,
    breach_seconds,
    classification_columns,
    classify_chat_orders,
    order_stage,
    prepared_orders,
)
from chatdesk.plans.tags import explode_tags
from chatdesk.schemas import CHAT_HISTORY, MART
from chatdesk.sources.tables import scan_days, scan_orders_lookback, scan_tags

CHAT_COLUMNS = CHAT_HISTORY.fieldNames()

# Order attributes that pass into the mart unchanged.
ORDER_PASSTHROUGH = (
    "reject_message_name", "city_name", "country_name", "res_name", "res_id", "platform",
    "clubbing_flag", "paytm_flag", "hybrid_flag", "otof_flag", "new_user_flag", "rpf_flag",
    "gold_order_flag", "payment_method_type", "single_serve_flag", "nps", "user_paid_amount",
)
# Order columns the derived mart columns read.
ORDER_RULE_INPUTS = (
    "user_karma_score", "logistics_partner_id", "created_at", "linked_at", "rejected_at",
    "rider_at", "arrived", "picked", "delivered", "est_ddt", "est_del_time", "est_pickup_time",
)


def chats_in_window(chats: DataFrame, start: str, end: str, cfg: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Kept chat rows of [start, end], copies not yet collapsed."""
    return filter_chats(scan_days(chats, start, end), cfg.chats).select(*CHAT_COLUMNS)


def order_side(
    orders: DataFrame, start: str, end: str, cfg: C.JobConfig = C.DEFAULT_JOB, keys: DataFrame | None = None
) -> DataFrame:
    """Order rows of the window and lookback, ready to join to chats.

    The order's `status`, `user_id` and `ps_segment` are renamed so they do
    not clash with the chat's, and `_matched` marks a joined row.  With
    `keys` (distinct `tab_id`s), only those orders are kept before any work.
    """
    rows = scan_orders_lookback(orders, start, end, cfg.lookback_days)
    if keys is not None:
        rows = rows.join(keys, "tab_id", "left_semi")
    return order_columns(rows, cfg)


def order_columns(order_rows: DataFrame, cfg: C.JobConfig = C.DEFAULT_JOB, *keep: str) -> DataFrame:
    """Prepared order rows in the shape `order_side` returns, plus `keep`."""
    rows = prepared_orders(order_rows, cfg.orders)
    return rows.select(
        *keep,
        "tab_id",
        F.col("status").alias("order_status"),
        F.col("user_id").alias("order_user_id"),
        F.col("ps_segment").alias("_ps_segment"),
        *ORDER_PASSTHROUGH,
        *ORDER_RULE_INPUTS,
        F.lit(True).alias("_matched"),
    )


def intent_steps(
    bot_events: DataFrame, start: str, end: str, rows: int = 0
) -> DataFrame:
    """Kept bot intents of the window: `(tab_id, node, created_at)`."""
    steps = previous_node(scan_days(bot_events, start, end), rows=rows)
    return filter_intents(steps).select("tab_id", "node", "created_at")


def tag_entries(tab_meta: DataFrame, cfg: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return explode_tags(scan_tags(tab_meta)).select("tab_id", "added_on", "label")


def attach_orders(chats: DataFrame, orders: DataFrame, cfg: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Left join on `tab_id` and the classification columns of each pair.

    Chats with a NULL `tab_id` bypass the join (they cannot match), so they
    do not all hash to one reducer.
    """
    keyed = chats.where(F.col("tab_id").isNotNull())
    unkeyed = chats.where(F.col("tab_id").isNull())
    joined = keyed.join(orders, "tab_id", "left").unionByName(unkeyed, allowMissingColumns=True)
    return classify_chat_orders(joined, cfg.values)


def conform(rows: DataFrame) -> DataFrame:
    """The 56 declared columns, by name, in declared order and types; others are left out."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART.fields])


def derive_columns(
    joined: DataFrame, cfg: C.JobConfig = C.DEFAULT_JOB, computed_at: datetime | None = None
) -> DataFrame:
    """Joined chats and orders with all mart columns, in no set order or type.

    Classification, stage and breach come first, breach seconds next (they
    read the breach), then the delay band and the time of computation.
    """
    derived = classification_columns(cfg.values)
    derived["order_stage"] = order_stage(F.col("assigned_at"), cfg.orders)
    derived["breach"] = breach_label(cfg.orders)
    first = joined.select("*", *[col.alias(name) for name, col in derived.items()])
    second = first.select("*", breach_seconds(cfg.orders).alias("breach_seconds"))
    stamp = F.lit(computed_at).cast("timestamp_ntz") if computed_at else F.localtimestamp()
    return second.select(
        stamp.alias("row_computed_at"),
        "*",
        duration_band(F.col("breach_seconds"), cfg.delays.step_s, cfg.delays.bands).alias("breach_time"),
    )


def unconformed_rows(
    chats: DataFrame,
    orders: DataFrame,
    tab_meta: DataFrame,
    bot_events: DataFrame,
    start: str,
    end: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Mart rows of [start, end] as the rules leave them: helper columns included, not sorted."""
    kept = chats_in_window(chats, start, end, cfg)
    n_chats, n_steps = kept.count(), scan_days(bot_events, start, end).count()
    tags = tag_entries(tab_meta, cfg)
    keyed = kept.where(F.col("tab_id").isNotNull())
    # Only orders chatted about in the window matter; the tag snapshot and the
    # order lookback span far more, so both are cut to the chatted orders first.
    chat_keys = keyed.select("tab_id").distinct()
    tags = tags.join(chat_keys, "tab_id", "left_semi")
    unkeyed = dedup_chats(kept.where(F.col("tab_id").isNull())).select(
        *CHAT_COLUMNS, F.lit(None).cast("string").alias("tags"), F.lit(None).cast("string").alias("node")
    )
    looked_up = asof_join(
        keyed,
        "tab_id",
        [
            AsOf(tags, "added_on", "label", "resolved_at", "tags"),
            AsOf(intent_steps(bot_events, start, end, n_steps), "created_at", "node", "assigned_at", "node"),
        ],
        keep_null_keys=False,
        slice_seconds=None,
        drop_copies=True,
        rows=2 * n_chats + n_steps,  # a chatted order has about one tag
    )
    joined = looked_up.join(order_side(orders, start, end, cfg, chat_keys), "tab_id", "left")
    return derive_columns(joined.unionByName(unkeyed, allowMissingColumns=True), cfg, computed_at)


def mart_rows(
    chats: DataFrame,
    orders: DataFrame,
    tab_meta: DataFrame,
    bot_events: DataFrame,
    start: str,
    end: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Mart rows of [start, end] in declared columns, not sorted."""
    return conform(unconformed_rows(chats, orders, tab_meta, bot_events, start, end, cfg, computed_at=computed_at))


def build_mart(
    chats: DataFrame,
    orders: DataFrame,
    tab_meta: DataFrame,
    bot_events: DataFrame,
    start: str,
    end: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    computed_at: datetime | None = None,
) -> DataFrame:
    """The mart of [start, end], ordered by the chat's `assigned_at`, NULLs last."""
    rows = mart_rows(chats, orders, tab_meta, bot_events, start, end, cfg, computed_at=computed_at)
    return rows.orderBy(F.asc_nulls_last("assigned_at"))
