"""Scheduled refresh of the stored mart, its daily check, and backfills.

`refresh_window` rebuilds the trailing `num_days` days ending at `end` and
replaces exactly those day partitions.  Days that became empty are found from
the kept chats, so the mart is built once.  Re-running a stopped refresh
recomputes and rewrites the same days, so it ends in the same state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatdesk import config as C
from chatdesk.plans.backfill import backfill_rows
from chatdesk.plans.mart import chats_in_window, mart_rows
from chatdesk.plans.quality import validate
from chatdesk.sources.mart_store import clear_days, scan_mart, write_days
from chatdesk.sources.tables import day_range, shift_day


@dataclass(frozen=True)
class Inputs:
    """The four input tables of the mart."""

    chats: DataFrame
    orders: DataFrame
    tab_meta: DataFrame
    bot_events: DataFrame


def window_of(end: str, num_days: int) -> tuple[str, str]:
    """The `num_days` days ending at `end`, as (start, end)."""
    return shift_day(end, -(num_days - 1)), end


def filled_days(chats: DataFrame, start: str, end: str, cfg: C.JobConfig) -> list[str]:
    """Days of [start, end] that have mart rows: those with kept chats."""
    return sorted(r["dt"] for r in chats_in_window(chats, start, end, cfg).select("dt").distinct().collect())


def refresh_window(
    spark: SparkSession,
    inputs: Inputs,
    path: str,
    end: str,
    num_days: int = 2,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    computed_at: datetime | None = None,
) -> list[str]:
    """Replace the window's day partitions of the mart at `path`.

    Returns the window days that now hold rows.  Days of the window without
    rows are emptied; every other day is left as it was.
    """
    start, end = window_of(end, num_days)
    rows = mart_rows(
        inputs.chats, inputs.orders, inputs.tab_meta, inputs.bot_events, start, end, cfg,
        computed_at=computed_at,
    )
    filled = filled_days(inputs.chats, start, end, cfg)
    if filled:
        write_days(rows, path)
    clear_days(spark, path, [d for d in day_range(start, end) if d not in filled])
    return filled


def daily_job(
    spark: SparkSession,
    inputs: Inputs,
    path: str,
    end: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    computed_at: datetime | None = None,
) -> DataFrame:
    """Refresh the trailing `cfg.num_days` days, then report on them.

    The report is read from the written table; raised flags are returned,
    never thrown.
    """
    refresh_window(spark, inputs, path, end, cfg.num_days, cfg, computed_at=computed_at)
    start, end = window_of(end, cfg.num_days)
    return validate(scan_mart(spark, path, start, end), cfg.quality)


_PROGRESS = T.StructType([T.StructField("end_day", T.StringType(), False)])


def finished_days(spark: SparkSession, progress_path: str) -> set[str]:
    """End days already completed by a backfill, from its progress table."""
    try:
        rows = spark.read.schema(_PROGRESS).parquet(progress_path).collect()
    except Exception as err:  # the progress table does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r["end_day"] for r in rows}


def backfill(
    spark: SparkSession,
    inputs: Inputs,
    path: str,
    first: str,
    last: str,
    progress_path: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
    *,
    chunk_days: int = 92,
) -> list[str]:
    """Bring the table at `path` to the state of the scheduled refresh run for
    every end day from `first` to `last`, in order.

    End days are taken in chunks of `chunk_days`; each chunk is one plan
    (`backfill.backfill_rows`) whose result equals the chunk's daily runs in
    order.  Each chunk reads the tags and the order lookback anew, so short ones cost
    more in all, and long ones lose more work at a stop.  After a chunk is stored its end days are appended to the
    progress table, so a restart runs only what is missing, and ranges may be
    filled in any order.  A day is last written by the run that ends on the day
    after it; if that run is finished already, its window is used for the day.
    Returns the end days run by this call.
    """
    if cfg.num_days != 2:
        raise ValueError("a backfill reproduces refreshes of two days each")
    done = finished_days(spark, progress_path)
    todo = [d for d in day_range(first, last) if d not in done]
    chunks: list[list[str]] = []
    for day in todo:
        if chunks and len(chunks[-1]) < chunk_days and shift_day(chunks[-1][-1], 1) == day:
            chunks[-1].append(day)
        else:
            chunks.append([day])
    for chunk in chunks:
        after = shift_day(chunk[-1], 1)
        computed_to = after if after in done else chunk[-1]
        rows = backfill_rows(
            inputs.chats, inputs.orders, inputs.tab_meta, inputs.bot_events, chunk[0], computed_to, cfg
        ).where(F.col("dt") <= chunk[-1])
        filled = filled_days(inputs.chats, shift_day(chunk[0], -1), chunk[-1], cfg)
        if filled:
            write_days(rows, path)
        days = day_range(shift_day(chunk[0], -1), chunk[-1])
        clear_days(spark, path, [d for d in days if d not in filled])
        spark.createDataFrame([(d,) for d in chunk], _PROGRESS).coalesce(1).write.mode("append").parquet(progress_path)
    return todo


def backfill_one_by_one(
    spark: SparkSession,
    inputs: Inputs,
    path: str,
    first: str,
    last: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
) -> None:
    """The literal schedule: one refresh per end day.  Slow; kept as the
    definition `backfill` must agree with."""
    for end in day_range(first, last):
        refresh_window(spark, inputs, path, end, cfg.num_days, cfg)
