"""Jobs that follow orders and customers over several tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.functions import add_seconds
from chatdesk.jobs.common import inputs
from chatdesk.jobs.reports import user_sessions
from chatdesk.operators import AsOf, asof_join
from chatdesk.operators.linked import linked_groups
from chatdesk.plans.chats import filter_chats
from chatdesk.plans.orders import prepared_orders, sla_breach
from chatdesk.plans.tags import explode_tags

DAY = 86_400
SIGNED_IN = "user_id is not null and user_id != 0"


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that happened around each order, in order of time.

    Milestones, bot steps, issue tags and agent chats come as one log; what
    happened at the same moment shares a step number.  Orders without an order row
    have a log too.
    """
    t = inputs(spark, data_dir)

    def events(rows: DataFrame, times: dict[str, str], detail: str | None) -> DataFrame:
        """One row per time of a row, named for what happened then."""
        moments = F.array(*[F.struct(F.col(at).alias("event_at"), F.lit(name).alias("event")) for name, at in times.items()])
        what = F.col(detail) if detail else F.lit(None).cast("string")
        return rows.select("tab_id", what.alias("detail"), F.explode(moments).alias("e")).select("tab_id", "e.event_at", "e.event", "detail")

    milestones = {
        "created": "created_at", "accepted": "linked_at", "rider_assigned": "rider_at", "rider_arrived": "arrived",
        "picked_up": "picked", "delivered": "delivered", "rejected": "rejected_at",
    }
    chat_times = {f"chat_{name}": f"{name}_at" for name in ("landed", "assigned", "resolved", "rated")}
    tags = explode_tags(t.tab_meta).withColumn("tag", F.coalesce("label", "code"))
    log = reduce(DataFrame.unionByName, [
        events(prepared_orders(t.orders), milestones, None),
        events(t.bot_events, {"bot_step": "created_at"}, "node"),
        events(tags, {"tag_added": "added_on"}, "tag"),
        events(filter_chats(t.chats), chat_times, "session_id"),
    ])
    log = log.where("tab_id is not null and event_at is not null").distinct()
    step = F.rank().over(Window.partitionBy("tab_id").orderBy("event_at"))
    return log.select("tab_id", "event_at", "event", "detail", step.cast("long").alias("step"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts that are connected through orders they share, however long the chain.

    An order links each of its accounts to the least of them, so many accounts on
    one order make a star and not all pairs.  Logged-out users link nothing.
    """
    t = inputs(spark, data_dir)
    seen = reduce(DataFrame.unionAll, [table.select("tab_id", "user_id") for table in (t.orders, t.chats, t.bot_events)])
    seen = seen.where(f"tab_id is not null and {SIGNED_IN}").distinct()
    shared = seen.groupBy("tab_id").agg(F.min("user_id").alias("least"), F.max("user_id").alias("most")).where("least != most")
    beside = seen.join(shared.select("tab_id", "least"), "tab_id")
    groups = linked_groups(beside, "user_id", "least").withColumnRenamed("id", "user_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    orders = beside.groupBy("user_id").agg(F.count("*").alias("n_shared_orders"))
    return groups.join(sizes, "group_id").join(orders, "user_id").select("user_id", "group_id", "group_size", "n_shared_orders")


def reorder_after_contact(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """How many customers order again, by the SLA an order missed and whether they contacted support.

    An order counts as contacted if a chat about it lands within a day, and the
    customer as returned if another order follows after that day and within
    `within_days`.  Orders too recent to tell are left out.  Each question is one
    lookup of the latest time before a limit, so no pairs of orders are built.
    """
    t = inputs(spark, data_dir)
    newest = t.orders.agg(F.max("created_at")).first()[0]
    rows = sla_breach(prepared_orders(t.orders.where(SIGNED_IN + " and tab_id is not null")))
    orders = rows.groupBy("user_id", "tab_id").agg(
        F.min("created_at").alias("t"), F.collect_set(F.struct("breach")).alias("breaches")  # six values at most
    ).where("t is not null")
    a_day_later, too_late = add_seconds(F.col("t"), DAY), add_seconds(F.col("t"), within_days * DAY)
    counted = orders.select("*", a_day_later.alias("day_after"), too_late.alias("until")).where(F.col("until") <= F.lit(newest))
    others = orders.select("user_id", "t", F.col("t").alias("at"))
    chats = filter_chats(t.chats).select("tab_id", "landed_at", F.col("landed_at").alias("at"))
    known = asof_join(counted, "user_id", [AsOf(others, "t", "at", "until", "last_order")])
    known = asof_join(known, "tab_id", [AsOf(chats, "landed_at", "at", "day_after", "last_chat")])
    return (
        known.select(
            F.explode("breaches.breach").alias("breach"),
            F.coalesce(F.col("last_chat") >= F.col("t"), F.lit(False)).alias("contacted"),
            (F.col("last_order") > F.col("day_after")).alias("returned"),
        )
        .groupBy("breach", "contacted")
        .agg(F.count("*").alias("n_orders"), F.count(F.when(F.col("returned"), 1)).alias("n_returned"))
        .withColumn("return_share", F.col("n_returned") / F.col("n_orders"))
    )


def bot_containment_by_intent(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per customer intent, the bot sessions with it and how many of them needed no agent.

    A session is contained if none of the user's chats lands between its start and
    `gap_minutes` after its end.
    """
    t = inputs(spark, data_dir)
    intent = F.when(F.col("node") == C.ANOTHER_ISSUE_NODE, C.CHAT_WITH_US).when(F.col("node").isin(*C.INTENT_NODES), F.col("node"))
    sessions = user_sessions(t.bot_events, gap_minutes).groupBy("user_id", "session_start").agg(
        add_seconds(F.max("created_at"), gap_minutes * 60).alias("until"), F.collect_set(intent).alias("nodes")
    ).where(F.size("nodes") > 0)
    chats = filter_chats(t.chats).select("user_id", "landed_at", F.col("landed_at").alias("at"))
    known = asof_join(sessions, "user_id", [AsOf(chats, "landed_at", "at", "until", "last_chat")])
    contained = F.coalesce(F.col("last_chat") < F.col("session_start"), F.lit(True))
    return (
        known.select(F.explode("nodes").alias("node"), contained.alias("contained")).groupBy("node")
        .agg(F.count("*").alias("n_sessions"), F.count(F.when(F.col("contained"), 1)).alias("n_contained"))
        .withColumn("containment_rate", F.col("n_contained") / F.col("n_sessions"))
    )
