"""Shape of the physical plans: filters reach the scans, no Python UDFs, no
pairs of rows, and the lookups share one exchange on the order id."""

import re

import pytest

from chatdesk.jobs import audits, estimates, mart_jobs, model_jobs, reports, steps
from chatdesk.jobs.common import inputs
from chatdesk.operators import ordered
from chatdesk.plans import refresh
from chatdesk.plans.backfill import backfill_rows
from chatdesk.plans.mart import mart_rows
from tests.helpers import assert_same, spark_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [mart_jobs.build_mart, mart_jobs.daily_profile, steps.asof_tag, steps.previous_node,
     reports.stage_counts_daily, reports.bot_sessions, audits.duplicate_orders],
)
def test_no_python_or_pairs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_day_filters_reach_the_scans(spark, sf0001):
    plan = _plan(mart_jobs.build_mart(spark, sf0001, "20250501", "20250502"))
    assert "GreaterThanOrEqual(dt,20250501)" in plan
    assert "GreaterThanOrEqual(dt,20250302)" in plan  # the order lookback
    assert "LessThanOrEqual(dt,20250502)" in plan


def test_chats_are_shuffled_once_up_to_the_order_join(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = inputs(spark, sf0001)
        plan = _plan(mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, "20250501", "20250502"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin [tab_id" in line and "LeftOuter" in line)
    # The join's left side is printed first; it ends where the right side begins at the same depth.
    inner = depth(lines[join + 1])
    end = next(i for i in range(join + 2, len(lines)) if depth(lines[i]) <= inner)
    chats = lines[join + 1 : end]
    union = next(i for i, line in enumerate(chats) if line.strip(" :+-").endswith("Union"))
    exchanges = [line for line in chats[:union] if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(tab_id" in exchanges[0]
    assert sum("Window [last(" in line for line in chats[:union]) == 2


@pytest.mark.parametrize("job", [reports.intent_tag_matrix, mart_jobs.daily_profile, estimates.approx_distinct_chats_daily, reports.value_bucket_contacts])
def test_chat_columns_that_nobody_reads_are_not_shuffled(spark, sf0001, job):
    """They only serve to tell copies of a chat apart, which a digest does."""
    lines = _plan(job(spark, sf0001)).splitlines()
    shuffled = [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange hashpartitioning(tab_id" in line]
    windows = [line for line in lines if "Window [" in line and "_copy" in line]
    assert shuffled and windows and not any("agent_email" in line or "aht#" in line for line in windows)


def test_scoring_reads_the_rows_stored_for_training(spark, sf0001):
    plan = _plan(model_jobs.low_csat_model(spark, sf0001, "20250501", "20250520"))
    assert "model-rows" in plan and "Window" not in plan and "Exchange" not in plan


def test_backfill_shuffles_chats_once(spark, sf0001):
    """Both lookups and the order join go by the order id alone."""
    t = inputs(spark, sf0001)
    plan = _plan(backfill_rows(t.chats, t.orders, t.tab_meta, t.bot_events, "20250502", "20250510"))
    assert "Exchange hashpartitioning(tab_id" in plan and "hashpartitioning(_tw" not in plan


@pytest.mark.parametrize("job", [mart_jobs.daily_profile, estimates.approx_distinct_chats_daily, reports.value_bucket_contacts])
def test_more_rows_are_dealt_over_more_tasks(spark, sf0001, job, monkeypatch):
    """Both the steps of a user and the rows of an order, so that no task has more to sort as the tables grow."""
    want = spark_bag(job(spark, sf0001))
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    dealt = job(spark, sf0001)
    tasks = re.findall(r"hashpartitioning\((user_id|tab_id)#[^)]*, (\d+)\), REPARTITION_BY_NUM", _plan(dealt))
    assert {key for key, _ in tasks} == {"user_id", "tab_id"} and all(int(n) > 4 for _, n in tasks)
    assert_same(want, spark_bag(dealt))


def test_a_backfill_of_a_season_reads_the_tags_once(spark, sf0001, tmp_path, monkeypatch):
    made = []
    monkeypatch.setattr(refresh, "backfill_rows", lambda *args: made.append(args[4:6]) or backfill_rows(*args))
    refresh.backfill(spark, inputs(spark, sf0001), f"{tmp_path}/mart", "20250502", "20250710", f"{tmp_path}/done")
    assert made == [("20250502", "20250710")]
