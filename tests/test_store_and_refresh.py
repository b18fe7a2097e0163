"""Storing the mart by day, refreshing a window, the daily job and backfills."""

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from chatdesk.jobs import mart_jobs
from chatdesk.plans import refresh as R
from chatdesk.plans.mart import mart_rows
from chatdesk.sources.mart_store import read_mart, scan_mart, write_days
from chatdesk.sources.storage import fresh_folder, scratch_folder
from chatdesk.schemas import MART
from chatdesk.sources.tables import read_table
from tests.helpers import spark_bag

def _inputs(spark, data_dir):
    return R.Inputs(
        chats=read_table(spark, data_dir, "chat_history"),
        orders=read_table(spark, data_dir, "order_history"),
        tab_meta=read_table(spark, data_dir, "tab_meta"),
        bot_events=read_table(spark, data_dir, "bot_events"),
    )


def _cols(df):
    return [c for c in df.columns if c != "row_computed_at"]


def _build(t, start, end):
    return mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, start, end)


def _files_digest(path, day):
    digest = hashlib.sha256()
    for f in sorted(glob.glob(os.path.join(path, f"dt={day}", "*.parquet"))):
        with open(f, "rb") as fh:
            digest.update(fh.read())
    return digest.hexdigest()


def test_write_and_read_back(spark, sf0001):
    t = _inputs(spark, sf0001)
    rows = _build(t, "20250501", "20250507")
    path = fresh_folder(spark, "test-mart")
    write_days(rows, path)
    back = read_mart(spark, path)
    assert dict(back.dtypes)["dt"] == "string"
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in MART]
    assert spark_bag(back, _cols(rows)) == spark_bag(rows, _cols(rows))
    assert back.select("row_computed_at").distinct().count() == 1
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "dt=*")))
    assert folders == sorted(f"dt={r['dt']}" for r in rows.select("dt").distinct().collect())
    part = scan_mart(spark, path, "20250503", "20250504")
    assert {r["dt"] for r in part.select("dt").distinct().collect()} <= {"20250503", "20250504"}
    assert "PartitionFilters: [isnotnull(dt" in part._jdf.queryExecution().executedPlan().toString()


def test_refresh_replaces_only_the_window(spark, sf0001):
    t = _inputs(spark, sf0001)
    path = fresh_folder(spark, "test-refresh")
    write_days(_build(t, "20250501", "20250510"), path)
    before = {d: _files_digest(path, d) for d in ["20250501", "20250505", "20250508"]}
    R.refresh_window(spark, t, path, "20250510", num_days=2)
    for day, digest in before.items():
        assert _files_digest(path, day) == digest
    window = scan_mart(spark, path, "20250509", "20250510")
    expected = _build(t, "20250509", "20250510")
    assert spark_bag(window, _cols(expected)) == spark_bag(expected, _cols(expected))
    first = spark_bag(read_mart(spark, path), _cols(expected))
    R.refresh_window(spark, t, path, "20250510", num_days=2)
    assert spark_bag(read_mart(spark, path), _cols(expected)) == first


def test_refresh_empties_a_day_that_lost_its_rows(spark, sf0001):
    t = _inputs(spark, sf0001)
    path = fresh_folder(spark, "test-empty")
    write_days(_build(t, "20250508", "20250509"), path)
    assert scan_mart(spark, path, "20250509", "20250509").count() > 0
    without_day = R.Inputs(t.chats.where(F.col("dt") != "20250509"), t.orders, t.tab_meta, t.bot_events)
    filled = R.refresh_window(spark, without_day, path, "20250509", num_days=2)
    assert "20250509" not in filled
    assert scan_mart(spark, path, "20250509", "20250509").count() == 0
    assert scan_mart(spark, path, "20250508", "20250508").count() > 0


def test_daily_job_reports_the_two_days(spark, sf0001):
    t = _inputs(spark, sf0001)
    path = fresh_folder(spark, "test-job")
    report = R.daily_job(spark, t, path, "20250509")
    assert [r["dt"] for r in report.collect()] == ["20250508", "20250509"]
    assert report.columns == ["dt", "duplicates_flag", "chat_freshness_flag", "rating_freshness_flag", "order_coverage_flag"]
    again = R.daily_job(spark, t, path, "20250509")
    assert again.collect() == report.collect()


@pytest.mark.parametrize("chunk_days", [1, 3])
def test_backfill_equals_daily_runs_and_resumes(spark, sf0001, chunk_days):
    t = _inputs(spark, sf0001)
    one_by_one = fresh_folder(spark, "test-daily-runs")
    R.backfill_one_by_one(spark, t, one_by_one, "20250502", "20250507")
    expected = read_mart(spark, one_by_one)

    batched = fresh_folder(spark, "test-backfill")
    progress = batched + "_progress"
    ran = R.backfill(spark, t, batched, "20250502", "20250504", progress, chunk_days=chunk_days)
    assert ran == ["20250502", "20250503", "20250504"]
    ran = R.backfill(spark, t, batched, "20250502", "20250507", progress, chunk_days=chunk_days)
    assert ran == ["20250505", "20250506", "20250507"]
    got = read_mart(spark, batched)
    assert spark_bag(got, _cols(expected)) == spark_bag(expected, _cols(expected))


@pytest.mark.parametrize("ranges", [["02-03", "04-05"], ["04-05", "02-03"]])
def test_backfill_takes_ranges_in_any_order(spark, sf0001, tmp_path, ranges):
    """Two adjacent ranges leave the table that one run over both leaves."""
    t = _inputs(spark, sf0001)
    for days in ranges:
        first, last = (f"202505{d}" for d in days.split("-"))
        assert R.backfill(spark, t, f"{tmp_path}/parts", first, last, f"{tmp_path}/parts-done") == [first, last]
    R.backfill(spark, t, f"{tmp_path}/whole", "20250502", "20250505", f"{tmp_path}/whole-done")
    parts, whole = (read_mart(spark, f"{tmp_path}/{name}").drop("row_computed_at") for name in ("parts", "whole"))
    assert whole.count() and parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


def test_mart_is_sorted_by_assignment_with_nulls_last(spark, sf0001):
    times = [r["assigned_at"] for r in mart_jobs.build_mart(spark, sf0001).select("assigned_at").collect()]
    known = [t for t in times if t is not None]
    assert known and times == sorted(known) + [None] * (len(times) - len(known))


def test_scratch_folders_are_removed(spark):
    with scratch_folder(spark, "test-scratch") as folder:
        spark.range(3).write.parquet(folder)
        assert spark.read.parquet(folder).count() == 3
    assert not os.path.exists(folder.removeprefix("file:"))
