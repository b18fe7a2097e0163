"""Hand-worked cases for tag and intent lookups and the daily quality flags."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatdesk.operators import AsOf, asof_join
from chatdesk.plans.intents import filter_intents, previous_node
from chatdesk.plans.quality import quality_flags
from chatdesk.plans.tags import explode_tags, latest_tag_per_order
from chatdesk.schemas import BOT_EVENTS, TAB_META

T = datetime(2025, 5, 1, 12)


def at(minutes: float) -> datetime:
    return T + timedelta(minutes=minutes)


def test_tag_lookup_takes_latest_even_if_unmapped(spark):
    tags = spark.createDataFrame(
        [(1, {"1": (at(5),), "43": (at(10),), "7": (at(20),)}), (2, None), (3, {})], TAB_META
    )
    entries = explode_tags(tags)
    assert entries.count() == 3
    chats = spark.createDataFrame(
        [(i, 1, ts) for i, ts in enumerate([at(4), at(5), at(15), at(20), None])],
        "id long, tab_id long, resolved_at timestamp_ntz",
    )
    res = asof_join(chats, "tab_id", [AsOf(entries, "added_on", "label", "resolved_at", "tags")])
    got = {r["id"]: r["tags"] for r in res.collect()}
    assert got == {0: None, 1: "Delay", 2: None, 3: "Poor Quality", 4: None}
    latest = latest_tag_per_order(entries).collect()
    assert [(r["tab_id"], r["label"]) for r in latest] == [(1, "Poor Quality")]


def test_codes_outside_dictionary_keep_their_row(spark):
    codes = ["43", "47", "0", " 7", "07", "46"]
    tags = spark.createDataFrame([(1, {c: (at(i),) for i, c in enumerate(codes)})], TAB_META)
    got = {r["code"]: r["label"] for r in explode_tags(tags).collect()}
    assert got == {"43": None, "47": None, "0": None, " 7": None, "07": None,
                   "46": "WRONG ORDER - FOOD AND INVOICE MATCH"}


def _events(spark, rows):
    return spark.createDataFrame(rows, BOT_EVENTS)


def test_handoff_is_kept_across_orders_of_one_user(spark):
    rows = [
        (10, 5, "HELP_WITH_ORDER", None, at(0), "20250501"),
        (11, 5, "CHAT_WITH_US", "Connect to an agent", at(1), "20250501"),
        (12, 6, "HELP_WITH_ORDER", None, at(0), "20250501"),
        (12, 6, "MAIN_MENU", None, at(1), "20250501"),
        (12, 6, "CHAT_WITH_US", "Connect to an agent", at(2), "20250501"),
        (13, 7, "CHAT_WITH_US", "connect to an agent", at(2), "20250501"),
        (14, 7, "CHAT_WITH_US  :-I have another issue", None, at(3), "20250501"),
        (15, 7, "where_is_my_order", None, at(4), "20250501"),
        (16, 7, "WHERE_IS_MY_ORDER ", None, at(5), "20250501"),
        (17, 7, "WHERE_IS_MY_ORDER", None, at(6), "20250501"),
    ]
    kept = filter_intents(previous_node(_events(spark, rows))).collect()
    got = sorted((r["tab_id"], r["node"]) for r in kept)
    assert got == [(11, "CHAT_WITH_US"), (14, "CHAT_WITH_US"), (17, "WHERE_IS_MY_ORDER")]


def test_previous_node_ignores_steps_before_the_window(spark):
    rows = [
        (10, 5, "HELP_WITH_ORDER", None, at(0), "20250430"),
        (11, 5, "CHAT_WITH_US", "Connect to an agent", at(1), "20250501"),
    ]
    window_only = _events(spark, rows).where(F.col("dt") >= "20250501")
    assert filter_intents(previous_node(window_only)).count() == 0


def _profile(spark, rows):
    return spark.createDataFrame(
        rows,
        "dt string, total_count long, distinct_chat_count long, chat_assigned_at timestamp_ntz,"
        " chat_rated_at timestamp_ntz, orders_count long",
    )


def day_time(h, m, s):
    return datetime(2025, 5, 1, h, m, s)


@pytest.mark.parametrize(
    "total,distinct,flag", [(1000, 500, 0), (1001, 500, 1)]
)
def test_duplicates_flag(spark, total, distinct, flag):
    row = quality_flags(_profile(spark, [("20250501", total, distinct, None, None, total)])).first()
    assert row["duplicates_flag"] == flag


@pytest.mark.parametrize(
    "latest,flag",
    [(day_time(22, 59, 47), 1), (day_time(22, 59, 48), 0), (day_time(23, 59, 48), 0), (day_time(23, 59, 49), 1), (None, 1)],
)
def test_chat_freshness_flag(spark, latest, flag):
    row = quality_flags(_profile(spark, [("20250501", 1, 1, latest, None, 1)])).first()
    assert row["chat_freshness_flag"] == flag


@pytest.mark.parametrize("latest,flag", [(day_time(21, 59, 47), 1), (day_time(21, 59, 48), 0), (None, 1)])
def test_rating_freshness_flag(spark, latest, flag):
    row = quality_flags(_profile(spark, [("20250501", 1, 1, None, latest, 1)])).first()
    assert row["rating_freshness_flag"] == flag


@pytest.mark.parametrize("matched,flag", [(61, 0), (60, 1)])
def test_order_coverage_flag(spark, matched, flag):
    row = quality_flags(_profile(spark, [("20250501", 100, 100, None, None, matched)])).first()
    assert row["order_coverage_flag"] == flag
