"""Estimates against exact answers, and the order-state merge applied in
pieces against one pass."""

import math

from pyspark.sql import functions as F

from chatdesk.jobs import estimates, mart_jobs, reports, steps
from chatdesk.jobs.reports import distinct_kept_chats
from chatdesk.plans.current_state import upsert_latest
from chatdesk.sources.tables import read_table
from tests.helpers import spark_bag


def test_distinct_chats_estimate_within_bound(spark, sf001):
    est = {r["dt"]: r for r in estimates.approx_distinct_chats_daily(spark, sf001).collect()}
    exact = {r["dt"]: r for r in mart_jobs.daily_profile(spark, sf001).collect()}
    assert set(est) == set(exact)
    for dt, row in exact.items():
        truth = row["distinct_chat_count"]
        assert est[dt]["total_count"] == row["total_count"]
        assert abs(est[dt]["est_distinct_chats"] - truth) <= (2 if truth < 40 else 0.05 * truth)


def test_bot_user_estimate_within_bound(spark, sf001):
    events = read_table(spark, sf001, "bot_events")
    exact = {
        r["dt"]: r
        for r in events.groupBy("dt").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("u")
        ).collect()
    }
    for r in estimates.approx_distinct_bot_users_daily(spark, sf001).collect():
        truth = exact[r["dt"]]["u"]
        assert r["n_events"] == exact[r["dt"]]["n"]
        assert abs(r["est_users"] - truth) <= (2 if truth < 40 else 0.05 * truth)


def _rank_ok(values, got, q):
    """`got` is a value whose ascending rank is within 1% of n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_aht_quantiles_within_rank_bound(spark, sf001):
    rows = distinct_kept_chats(spark, sf001, None, None).where(F.col("aht").isNotNull())
    per_day = {}
    for r in rows.select("dt", "aht").collect():
        per_day.setdefault(r["dt"], []).append(r["aht"])
    for r in estimates.approx_aht_quantiles(spark, sf001).collect():
        values = per_day[r["dt"]]
        assert r["n"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[name], q), (r["dt"], name)


def test_top_restaurants_within_bound(spark, sf001):
    exact = {r["res_id"]: r["n_chats"] for r in reports.restaurant_contact_rate(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["res_id"]: r["est_chats"] for r in estimates.approx_top_restaurants(spark, sf001).collect()}
    assert len(got) <= 20
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for res, n in exact.items():
        if n > 0.01 * total and len([v for v in exact.values() if v > 0.01 * total]) <= 20:
            assert res in got
    for res, est in got.items():
        assert abs(est - exact[res]) <= 0.005 * total
        assert exact[res] >= kth - 0.01 * total


def test_stage_sample_is_repeatable_and_close(spark, sf001):
    a = {r["order_stage"]: r for r in estimates.sampled_stage_shares(spark, sf001, seed=3).collect()}
    b = {r["order_stage"]: r for r in estimates.sampled_stage_shares(spark, sf001, seed=3).collect()}
    assert a == b
    m = sum(r["n_sampled"] for r in a.values())
    full = steps.staged_pairs(spark, sf001, None, None).groupBy("order_stage").count().collect()
    n = sum(r["count"] for r in full)
    for r in full:
        p = r["count"] / n
        got = a.get(r["order_stage"])
        share = got["share"] if got else 0.0
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / m) + 1e-9


def test_merge_in_pieces_equals_one_pass(spark, sf0001):
    orders = read_table(spark, sf0001, "order_history")
    days = sorted(r["dt"] for r in orders.select("dt").distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], "99999999"]
    state = None
    for lo, hi in zip(cuts, cuts[1:]):
        piece = orders.where((F.col("dt") >= lo) & (F.col("dt") < hi))
        state = upsert_latest(state, piece)
        state = type(state)(state.latest.checkpoint(), state.seen.checkpoint())
    again = upsert_latest(state, orders.where(F.col("dt") < cuts[1]))
    one_pass = reports.merge_orders_latest(spark, sf0001)
    assert spark_bag(state.latest) == spark_bag(one_pass, state.latest.columns)
    assert spark_bag(again.latest) == spark_bag(one_pass, state.latest.columns)
