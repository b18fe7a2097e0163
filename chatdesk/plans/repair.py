"""Bring stored mart days up to date without rewriting those that already are.

A daily run sees orders and bot steps filed until that day.  Later ones can
change its rows: an order is stated again, or a step arrives late.  A repair works
out once what every day of a range should hold today, keeps that in a folder of its
own, compares it with the stored rows by one digest per day, and rewrites only the
days that differ.  The result
depends on nothing but the inputs, so ranges can be repaired in any order, and a
repair that was stopped can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from chatdesk import config as C
from chatdesk.plans.backfill import as_date, rows_of_windows
from chatdesk.plans.mart import chats_in_window
from chatdesk.plans.refresh import Inputs
from chatdesk.schemas import MART
from chatdesk.sources.mart_store import clear_days, scan_mart, write_days
from chatdesk.sources.storage import scratch_folder
from chatdesk.sources.tables import day_range, scan_days, shift_day

COMPARED = [name for name in MART.fieldNames() if name not in ("dt", "row_computed_at")]


def days_as_of(inputs: Inputs, first: str, last: str, as_of: str, cfg: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Mart rows of days `first` to `last`, each day as a mart of the window from that day to `as_of` has it.

    Every chat belongs to the window that starts on its own day.  Of the bot steps
    in that window only those up to the day's last assignment can matter, so a step
    is copied to the one or two days it is near, not to all days before it.
    """
    kept = chats_in_window(inputs.chats, first, last, cfg).withColumn("_w", as_date(F.col("dt")))
    assigned = kept.groupBy("_w").agg(F.max("assigned_at").alias("_latest")).where("_latest is not null").collect()
    spark = inputs.chats.sparkSession
    latest = spark.createDataFrame([tuple(r) for r in assigned], "_w date, _latest timestamp_ntz")
    reach = max([(r["_latest"].date() - r["_w"]).days for r in assigned], default=0)
    from_day = F.greatest(as_date(first), F.date_sub(F.to_date("created_at"), max(reach, 0)))
    to_day = F.least(as_date(last), as_date(F.col("dt")))
    filed = scan_days(inputs.bot_events, first, as_of)
    steps = (
        filed.withColumn("_w", F.explode(F.when(from_day <= to_day, F.sequence(from_day, to_day))))
        .join(F.broadcast(latest), "_w")  # one row per day
        .where("created_at <= _latest").drop("_latest")
    )
    orders = scan_days(inputs.orders, shift_day(first, -cfg.lookback_days), as_of)
    return rows_of_windows(kept, steps, 2 * filed.count(), orders, inputs.tab_meta, as_date(as_of), cfg)


def day_digests(rows: DataFrame) -> dict[str, tuple]:
    """Per day, the number of rows and two sums of row hashes; equal bags of rows have equal digests.

    The time of computation is left out.
    """
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *COMPARED).cast("decimal(38, 0)"))
    found = rows.groupBy("dt").agg(F.count("*"), total(1), total(2)).collect()
    return {day: tuple(digest) for day, *digest in found}


def repair_days(
    spark: SparkSession, inputs: Inputs, path: str, first: str, last: str, as_of: str, cfg: C.JobConfig = C.DEFAULT_JOB
) -> list[str]:
    """Make the days `first` to `last` of the mart at `path` what they should be as of a later day.

    Missing days are filled and days that should be empty are emptied.  Days that
    are right keep their files, as do all days outside the range.  The table need
    not exist yet.  Returns the days that were rewritten.
    """
    if not first <= last <= as_of:
        raise ValueError("the range must end at or before the day it is brought up to")
    try:
        stored = day_digests(scan_mart(spark, path, first, last))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = {}
    with scratch_folder(spark, "repaired-days") as folder:
        days_as_of(inputs, first, last, as_of, cfg).write.parquet(folder)
        rows = spark.read.schema(MART).parquet(folder)
        wanted = day_digests(rows)
        stale = [day for day in day_range(first, last) if wanted.get(day) != stored.get(day)]
        if filled := [day for day in stale if day in wanted]:
            write_days(rows.where(F.col("dt").isin(filled)), path)
    clear_days(spark, path, [day for day in stale if day not in wanted])
    return stale
