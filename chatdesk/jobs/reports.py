"""Operational reports over the mart, its steps and the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.functions import csat_score, normalized
from chatdesk.jobs.common import chat_count, inputs, ratio, seconds_from, share
from chatdesk.jobs.mart_jobs import mart_rows
from chatdesk.jobs.steps import asof_tag, chat_order_pairs, chats_with_tags, kept_chats, previous_node, staged_pairs
from chatdesk.operators import sessionize
from chatdesk.plans.chats import dedup_chats, filter_chats
from chatdesk.plans.intents import filter_intents, is_handoff
from chatdesk.plans.orders import prepared_orders, sla_breach
from chatdesk.schemas import CHAT_KEY


def _count(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def distinct_kept_chats(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> DataFrame:
    """Distinct kept chat rows of the window (all 26 columns)."""
    return dedup_chats(kept_chats(spark, data_dir, start, end))


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, orders that reached each fulfilment milestone."""
    rows = prepared_orders(inputs(spark, data_dir).orders)
    milestones = ("linked_at", "rider_at", "arrived", "picked", "delivered", "rejected_at")
    per_order = rows.groupBy("tab_id").agg(
        F.min("created_at").alias("_first_created"),
        *[F.max(F.col(m).isNotNull()).alias(f"_has_{m}") for m in milestones],
    )
    names = ("n_linked", "n_rider", "n_arrived", "n_picked", "n_delivered", "n_rejected")
    return (
        per_order.where(F.col("_first_created").isNotNull())
        .groupBy(F.to_date("_first_created").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            *[_count(F.col(f"_has_{m}")).alias(n) for m, n in zip(milestones, names)],
        )
    )


def _distinct_prepared_orders(spark, data_dir) -> DataFrame:
    return sla_breach(prepared_orders(inputs(spark, data_dir).orders.distinct()))


def partner_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery partner: rider arrival and pickup against the pickup deadline."""
    rows = _distinct_prepared_orders(spark, data_dir).where(F.col("logistics_partner_id") > 0)
    return rows.groupBy("logistics_partner_id").agg(
        F.count_distinct("tab_id").alias("n_orders"),
        F.avg(seconds_from(F.col("est_pickup_time"), F.col("arrived"))).alias("avg_arrival_s"),
        F.avg(seconds_from(F.col("est_pickup_time"), F.col("picked"))).alias("avg_pickup_s"),
        share(F.col("breach") == C.FE_ARRIVAL_BREACH).alias("arrival_breach_share"),
    )


def kitchen_delay_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant: how late food is picked up against the pickup deadline."""
    rows = prepared_orders(inputs(spark, data_dir).orders.distinct()).where(
        F.col("res_id").isNotNull() & F.col("picked").isNotNull() & F.col("est_pickup_time").isNotNull()
    )
    return rows.groupBy("res_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(seconds_from(F.col("est_pickup_time"), F.col("picked"))).alias("avg_delay_s"),
        share(F.col("picked") >= F.col("est_pickup_time")).alias("late_share"),
    )


def acceptance_at_landing_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day, share of matched chats whose order was accepted / had a rider at landing."""
    rows = chat_order_pairs(spark, data_dir, start, end).where(F.col("_matched"))
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("order_acceptance_flag").alias("accepted_share"),
        F.avg("fe_assigned_flag").alias("rider_share"),
    )


def value_bucket_contacts(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mart rows per paid-amount band of their order."""
    return mart_rows(spark, data_dir, start, end).groupBy("order_value_bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tab_id").alias("n_orders"),
        F.avg("user_paid_amount").alias("avg_paid"),
    )


def repeat_contacts(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Orders with two or more distinct chats in the window."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("tab_id").isNotNull())
    return (
        rows.groupBy("tab_id")
        .agg(
            F.count_distinct(F.struct(*CHAT_KEY)).alias("n_chats"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.count_distinct("agent_id").alias("n_agents"),
        )
        .where(F.col("n_chats") >= 2)
    )


def session_transfers(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chat sessions with more than one assignment."""
    rows = distinct_kept_chats(spark, data_dir, start, end)
    return (
        rows.groupBy("session_id")
        .agg(
            F.count_distinct(F.struct("assigned_at")).alias("n_assignments"),
            F.count_distinct("agent_id").alias("n_agents"),
            F.min("assigned_at").alias("first_assigned"),
            F.max("resolved_at").alias("last_resolved"),
        )
        .where(F.col("n_assignments") > 1)
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group, for each q the smallest value v with at least q of the
    group's values <= v.

    Values are first counted per (group, value), so the per-group window
    runs over distinct values only, never over a whole large group's rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*keys)
    cum = counts.select(
        *keys, value, F.sum("_n").over(w).alias("_cum"), F.sum("_n").over(totals).alias("_total")
    )
    aggs = [F.max("_total").alias("n")]
    for name, q in qs.items():
        reached = F.col("_cum") >= F.ceil(F.col("_total") * q)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def first_response_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Exact first-response-time median and 90th percentile per day."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("frt").isNotNull())
    q = exact_quantiles(rows, ["dt"], "frt", {"p50": 0.5, "p90": 0.9})
    top = rows.groupBy("dt").agg(F.max("frt").alias("max_frt"))
    return q.join(top, "dt").select("dt", F.col("n").cast("long"), "p50", "p90", "max_frt")


def rated_share_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day, rated chats and usable ratings."""
    rows = distinct_kept_chats(spark, data_dir, start, end)
    score = csat_score(F.col("csat"))
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.count("rated_at").alias("n_rated"),
        F.count(score).alias("n_valid_csat"),
        _count(F.col("csat").isNotNull() & score.isNull()).alias("n_bad_csat"),
    )


def bot_handoff_rate_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day, share of signed-in bot users who asked for an agent."""
    rows = previous_node(spark, data_dir, start, end)
    signed_in = F.col("user_id").isNotNull() & (F.col("user_id") != 0)
    handoff = is_handoff()
    per_day = rows.groupBy("dt").agg(
        F.count_distinct(F.when(signed_in, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(signed_in & handoff, F.col("user_id"))).alias("n_handoff_users"),
        _count(handoff).alias("n_handoffs"),
    )
    return per_day.withColumn("handoff_rate", ratio(F.col("n_handoff_users"), F.col("n_users")))


def stage_breach_matrix(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mart rows per (order stage, missed SLA)."""
    return mart_rows(spark, data_dir, start, end).groupBy("order_stage", "breach").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tab_id").alias("n_orders")
    )


def intent_counts_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Kept bot intents per day and node."""
    rows = filter_intents(previous_node(spark, data_dir, start, end))
    return rows.groupBy("dt", "node").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("tab_id").alias("n_orders")
    )


def resolution_by_tag(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chats per latest issue tag and normalised resolution."""
    rows = chats_with_tags(spark, data_dir, start, end)
    resolution = F.regexp_replace(normalized(F.col("resolution_tag")), " ", "_")
    return rows.groupBy("tags", resolution.alias("resolution")).agg(F.count(F.lit(1)).alias("n_chats"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected orders per normalised reason and city."""
    rows = inputs(spark, data_dir).orders.where(F.col("rejected_at").isNotNull()).distinct()
    return rows.groupBy(normalized(F.col("reject_message_name")).alias("reason"), "city_name").agg(
        F.count_distinct("tab_id").alias("n_orders"),
        F.count_distinct(F.when(F.col("status") == 7, F.col("tab_id"))).alias("n_status7"),
    )


def _latest_order_view(orders: DataFrame) -> DataFrame:
    """Per order id, city and creation day on its row with the greatest dt."""
    best = F.max(F.struct("dt", "city_name", "created_at"))
    return orders.groupBy("tab_id").agg(best.alias("_b")).select(
        "tab_id", F.col("_b.city_name").alias("city_name"), F.to_date(F.col("_b.created_at")).alias("day")
    )


def city_daily_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support chats per hundred orders, per city and order day."""
    t = inputs(spark, data_dir)
    orders = _latest_order_view(t.orders).where(F.col("city_name").isNotNull() & F.col("day").isNotNull())
    chats = filter_chats(t.chats).select("tab_id", *CHAT_KEY)
    per_order = orders.groupBy("city_name", "day").agg(F.count(F.lit(1)).alias("n_orders"))
    per_chat = (
        chats.join(orders, "tab_id").groupBy("city_name", "day").agg(chat_count().alias("n_chats"))
    )
    return per_order.join(per_chat, ["city_name", "day"], "left").select(
        "city_name",
        "day",
        "n_orders",
        F.coalesce(F.col("n_chats"), F.lit(0)).cast("long").alias("n_chats"),
        (F.lit(100.0) * F.coalesce(F.col("n_chats"), F.lit(0)) / F.col("n_orders")).alias("chats_per_100"),
    )


def karma_mix_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day, chats per customer karma group."""
    rows = chat_order_pairs(spark, data_dir, start, end)
    return rows.groupBy("dt", "karma_score").agg(F.count(F.lit(1)).alias("n_rows"), chat_count().alias("n_chats"))


def stage_counts_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """At which order stage do customers reach an agent, per day."""
    rows = staged_pairs(spark, data_dir, start, end)
    return rows.groupBy("dt", "order_stage").agg(F.count(F.lit(1)).alias("n_rows"), chat_count().alias("n_chats"))


def breach_counts_by_city(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mart rows per city and missed SLA."""
    return mart_rows(spark, data_dir, start, end).groupBy("city_name", "breach").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tab_id").alias("n_orders")
    )


def breach_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order rows per missed SLA and delay band."""
    rows = _distinct_prepared_orders(spark, data_dir).where(F.col("breach").isNotNull())
    return rows.groupBy("breach", "breach_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tab_id").alias("n_orders"),
        F.avg("breach_seconds").alias("avg_seconds"),
    )


def agent_daily_stats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per agent and day: chats, handling time, ratings."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("agent_id").isNotNull())
    return rows.groupBy("dt", "agent_id").agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.avg("aht").alias("avg_aht"),
        F.count("rated_at").alias("n_rated"),
        F.avg(csat_score(F.col("csat"))).alias("avg_csat"),
    )


def team_lead_daily_stats(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per team lead and day: chats, active agents, handling and response time."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("tl_email").isNotNull())
    return rows.groupBy("dt", normalized(F.col("tl_email")).alias("tl_email")).agg(
        F.count(F.lit(1)).alias("n_chats"),
        F.count_distinct("agent_id").alias("n_agents"),
        F.avg("aht").alias("avg_aht"),
        F.avg("frt").alias("avg_frt"),
    )


def csat_by_stage(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Customer rating by order stage at contact."""
    rows = mart_rows(spark, data_dir, start, end).withColumn("_score", csat_score(F.col("csat")))
    return rows.where(F.col("_score").isNotNull()).groupBy("order_stage").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.avg("_score").alias("avg_csat"),
        share(F.col("_score") <= 2).alias("low_share"),
    )


def tag_counts_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct chats per day and latest issue tag."""
    return asof_tag(spark, data_dir, start, end).groupBy("dt", "tags").agg(F.count(F.lit(1)).alias("n_chats"))


def intent_tag_matrix(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mart rows per (bot intent, issue tag)."""
    return mart_rows(spark, data_dir, start, end).groupBy("node", "tags").agg(
        F.count(F.lit(1)).alias("n_rows"), chat_count().alias("n_chats")
    )


def restaurant_chats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(restaurant, order) pairs and the kept chat keys of those orders."""
    t = inputs(spark, data_dir)
    pairs = t.orders.where(F.col("res_id").isNotNull()).select("res_id", "tab_id").distinct()
    chats = filter_chats(t.chats).select("tab_id", *CHAT_KEY)
    return pairs, chats.join(pairs, "tab_id")


def restaurant_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support chats per order for each restaurant over all history."""
    pairs, chats = restaurant_chats(spark, data_dir)
    orders = pairs.groupBy("res_id").agg(F.count(F.lit(1)).alias("n_orders"))
    contacts = chats.groupBy("res_id").agg(chat_count().alias("n_chats"))
    return orders.join(contacts, "res_id", "left").select(
        "res_id",
        "n_orders",
        F.coalesce(F.col("n_chats"), F.lit(0)).cast("long").alias("n_chats"),
        (F.coalesce(F.col("n_chats"), F.lit(0)) / F.col("n_orders")).alias("contact_rate"),
    )


def hourly_chat_load(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chats landing per hour of each day and their wait for an agent."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("landed_at").isNotNull())
    return rows.groupBy("dt", F.hour("landed_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_landed"),
        F.count("assigned_at").alias("n_assigned"),
        F.avg(seconds_from(F.col("landed_at"), F.col("assigned_at"))).alias("avg_wait_s"),
    )


def user_sessions(bot_events: DataFrame, gap_minutes: int) -> DataFrame:
    """Distinct bot steps of signed-in users with the start of the session they belong to."""
    steps = bot_events.where(
        F.col("user_id").isNotNull() & (F.col("user_id") != 0) & F.col("created_at").isNotNull()
    ).distinct()
    return sessionize(steps, "user_id", "created_at", gap_minutes * 60)


def bot_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each signed-in user's bot steps grouped into sessions split by inactivity."""
    sessions = user_sessions(inputs(spark, data_dir).bot_events, gap_minutes)
    agent = F.col("node").isin(C.CHAT_WITH_US, C.ANOTHER_ISSUE_NODE)
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_steps"),
        F.coalesce(F.max(agent), F.lit(False)).alias("reached_agent"),
    )


def merge_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per order id: the version from its latest partition."""
    from chatdesk.plans.current_state import upsert_latest

    state = upsert_latest(None, inputs(spark, data_dir).orders)
    return state.latest


def breach_counts_by_partner_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order rows per delivery partner, order day and missed SLA,
    to see which fleets drive acceptance, rider and delivery delays."""
    rows = _distinct_prepared_orders(spark, data_dir).where(F.col("logistics_partner_id") > 0)
    return rows.groupBy("logistics_partner_id", F.to_date("created_at").alias("day"), "breach").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tab_id").alias("n_orders"),
        F.avg("breach_seconds").alias("avg_seconds"),
    )
