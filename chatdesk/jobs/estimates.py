"""Estimates that keep memory per group fixed: HyperLogLog distinct counts,
quantile sketches, a sketch-based top-k and a reproducible hash sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.jobs.common import inputs
from chatdesk.jobs.mart_jobs import mart_rows
from chatdesk.jobs.reports import distinct_kept_chats, restaurant_chats
from chatdesk.jobs.steps import staged_pairs
from chatdesk.plans.orders import prepared_orders, sla_breach
from chatdesk.schemas import CHAT_KEY

# Relative standard deviation of the HyperLogLog counts: 1% keeps a 5%
# error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items that a top-k sketch keeps; its counts are off by at most 3.5 / 10,000 of all rows.
TOP_ITEMS_TRACKED = 10_000


def _chat_key_digest() -> F.Column:
    """64-bit digest of the chat key, NULL when a key part is NULL."""
    complete = F.col(CHAT_KEY[0]).isNotNull()
    for k in CHAT_KEY[1:]:
        complete = complete & F.col(k).isNotNull()
    return F.when(complete, F.xxhash64(*CHAT_KEY))


def approx_distinct_chats_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per mart day: exact rows and estimated distinct chats."""
    return mart_rows(spark, data_dir, start, end).groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.approx_count_distinct(_chat_key_digest(), DISTINCT_RSD).cast("long").alias("est_distinct_chats"),
    )


def _quantiles(df: DataFrame, key: str, value: str, names: dict[str, float]) -> DataFrame:
    qs = list(names.values())
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(key, "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def approx_aht_quantiles(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile of handling time."""
    rows = distinct_kept_chats(spark, data_dir, start, end).where(F.col("aht").isNotNull())
    return _quantiles(rows, "dt", "aht", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_breach_seconds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per missed SLA over all order rows: approximate median and 90th percentile."""
    rows = sla_breach(prepared_orders(inputs(spark, data_dir).orders)).where(F.col("breach_seconds").isNotNull())
    return _quantiles(rows, "breach", "breach_seconds", {"p50": 0.5, "p90": 0.9})


def approx_top_restaurants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k restaurants with the most distinct support chats.

    One sketch of fixed size counts the distinct (restaurant, chat) pairs, so
    memory does not grow with the number of restaurants."""
    _, chats = restaurant_chats(spark, data_dir)
    pairs = chats.dropna(subset=CHAT_KEY).select("res_id", *CHAT_KEY).distinct()
    top = pairs.agg(F.expr(f"approx_top_k(res_id, {k}, {TOP_ITEMS_TRACKED})").alias("_top"))
    return top.select(F.inline("_top").alias("res_id", "est_chats"))


def approx_distinct_bot_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bot-event day: exact events and estimated distinct signed-in users."""
    events = inputs(spark, data_dir).bot_events
    signed_in = F.when(F.col("user_id") != 0, F.col("user_id"))
    return events.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct(signed_in, DISTINCT_RSD).cast("long").alias("est_users"),
    )


def in_sample(seed: int, one_in: int = 20) -> F.Column:
    """A chat is sampled when the hash of its key and the seed falls in one
    of `one_in` buckets; the choice depends on nothing else."""
    return F.pmod(F.xxhash64(*CHAT_KEY, F.lit(seed)), F.lit(one_in)) == 0


def sampled_stage_shares(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None, seed: int = 42
) -> DataFrame:
    """Each order stage's share of chats, estimated from a one-in-twenty sample."""
    rows = staged_pairs(spark, data_dir, start, end).where(in_sample(seed))
    counts = rows.groupBy("order_stage").agg(F.count(F.lit(1)).alias("n_sampled"))
    # At most one row per stage label, so one window over them is small.
    total = F.sum("n_sampled").over(Window.partitionBy())
    return counts.select("order_stage", "n_sampled", (F.col("n_sampled") / total).alias("share"))
