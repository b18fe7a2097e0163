"""Jobs around the mart: build, store, read back, refresh, check, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatdesk import config as C
from chatdesk.jobs.common import inputs, window
from chatdesk.plans import mart as M
from chatdesk.plans import refresh as R
from chatdesk.plans.quality import daily_profile as profile_of
from chatdesk.plans.quality import validate
from chatdesk.plans.repair import repair_days
from chatdesk.sources.mart_store import read_mart, scan_mart as scan_stored, write_days
from chatdesk.sources.storage import fresh_folder
from chatdesk.sources.tables import shift_day


def _mart_window(spark: SparkSession, data_dir: str, start: str | None, end: str | None):
    t = inputs(spark, data_dir)
    return t, window(start, end, t.chats)


def mart_rows(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    t, (start, end) = _mart_window(spark, data_dir, start, end)
    return M.mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, start, end)


def build_mart(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The 56-column mart for [start, end] (default: every chat day), sorted
    by the chat's assignment time with NULLs last."""
    t, (start, end) = _mart_window(spark, data_dir, start, end)
    return M.build_mart(t.chats, t.orders, t.tab_meta, t.bot_events, start, end)


def daily_profile(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per mart day: row count, distinct chats, latest times, rows with an order."""
    return profile_of(mart_rows(spark, data_dir, start, end))


def write_mart_partitions(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store the mart by day in a new folder and read it back with its schema."""
    path = fresh_folder(spark, "mart")
    write_days(mart_rows(spark, data_dir, start, end), path)
    return read_mart(spark, path).select(
        "dt", "user_id", "session_id", "assigned_at", "tab_id", "user_paid_amount", "breach_time"
    )


def scan_mart(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store the mart for every chat day, then read back the days of [start, end]."""
    path = fresh_folder(spark, "mart")
    write_days(mart_rows(spark, data_dir), path)
    t = inputs(spark, data_dir)
    start, end = window(start, end, t.chats)
    return scan_stored(spark, path, start, end).select(
        "dt", "user_id", "session_id", "assigned_at", "rated_at", "clubbing_flag"
    )


def conform_schema(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mart rows as the rules leave them, bound by name into the declared schema."""
    t, (start, end) = _mart_window(spark, data_dir, start, end)
    raw = M.unconformed_rows(t.chats, t.orders, t.tab_meta, t.bot_events, start, end)
    return M.conform(raw).select(
        "user_id", "row_computed_at", "session_id", "fe_assigned_flag", "user_paid_amount", "breach_time", "dt"
    )


def validate_mart(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store the mart for [start, end], read it back and report on each day."""
    t, (start, end) = _mart_window(spark, data_dir, start, end)
    path = fresh_folder(spark, "mart")
    write_days(M.mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, start, end), path)
    return validate(scan_stored(spark, path, start, end))


def refresh_window(spark: SparkSession, data_dir: str, end: str | None = None, num_days: int = 2) -> DataFrame:
    """Fill a new table with the mart up to the day before `end` (default: the
    last chat day), refresh the trailing `num_days` days, return the table."""
    t = inputs(spark, data_dir)
    first, last = window(None, end, t.chats)
    path = fresh_folder(spark, "mart")
    previous_end = shift_day(last, -1)
    if previous_end >= first:
        write_days(M.mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, first, previous_end), path)
    R.refresh_window(spark, t, path, last, num_days)
    return read_mart(spark, path).select(
        "dt", "user_id", "session_id", "assigned_at", "tab_id", "order_stage", "breach", "row_computed_at"
    )


def daily_job(spark: SparkSession, data_dir: str, end: str | None = None) -> DataFrame:
    """The scheduled job for `end` (default: the last chat day) on a new table."""
    t = inputs(spark, data_dir)
    _, last = window(None, end, t.chats)
    path = fresh_folder(spark, C.DEFAULT_JOB.destination)
    return R.daily_job(spark, t, path, last, C.DEFAULT_JOB)


def backfill_days(
    spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None, path: str | None = None
) -> DataFrame:
    """Backfill a table by daily runs over [first, last] (default: every chat
    day after the first, so the first run's window starts on it).  Given the
    `path` of a table that an earlier call began, only missing runs are made."""
    t = inputs(spark, data_dir)
    lo, hi = window(None, None, t.chats)
    first = first or shift_day(lo, 1)
    last = last or hi
    path = path or fresh_folder(spark, C.DEFAULT_JOB.destination)
    R.backfill(spark, t, path, first, last, f"{path}_progress")
    return read_mart(spark, path).select(
        "dt", "user_id", "session_id", "assigned_at", "tab_id", "tags", "node", "order_stage", "breach"
    )


def repair_mart_days(
    spark: SparkSession, data_dir: str, path: str, first: str | None = None, last: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Bring days `first` to `last` (default: every chat day) of the mart at `path`
    up to what was filed until `as_of` (default: the last day filed), and return them."""
    t = inputs(spark, data_dir)
    first, last = window(first, last, t.chats)
    as_of = as_of or max(last, window(None, None, t.orders, t.bot_events)[1])
    repair_days(spark, t, path, first, last, as_of)
    return scan_stored(spark, path, first, last).select(
        "dt", "user_id", "session_id", "assigned_at", "tab_id", "tags", "node", "order_status", "order_stage",
        "breach", "breach_time",
    )
