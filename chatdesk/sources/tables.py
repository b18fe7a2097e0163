"""Scans of the four inputs with declared schemas and day-partition filters.

Inputs are Parquet, either one file per table or a folder partitioned by
`dt`.  Filters on `dt` are plain text comparisons on the bare column, so
Spark prunes partitions (or pushes the filter into the Parquet reader when
`dt` is a data column).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk import schemas

DAY_FORMAT = "%Y%m%d"


def table_path(base_dir: str, name: str) -> str:
    """Location of input `name` under `base_dir` (`<base>/<name>.parquet`)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(base_dir, name))


def parse_day(day: str) -> date:
    return datetime.strptime(day, DAY_FORMAT).date()


def shift_day(day: str, days: int) -> str:
    """`day` (yyyyMMdd) moved by `days` calendar days."""
    return (parse_day(day) + timedelta(days=days)).strftime(DAY_FORMAT)


def day_range(start: str, end: str) -> list[str]:
    """Every day from `start` to `end`, both included."""
    first, last = parse_day(start), parse_day(end)
    return [
        (first + timedelta(days=i)).strftime(DAY_FORMAT)
        for i in range((last - first).days + 1)
    ]


def scan_days(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose `dt` lies in [start, end], compared as text."""
    return df.where(F.col("dt").between(F.lit(start), F.lit(end)))


def scan_orders_lookback(
    orders: DataFrame, start: str, end: str, lookback_days: int = 60
) -> DataFrame:
    """Order rows from `lookback_days` before `start` through `end`.

    Chats in the window may be about orders placed weeks earlier, so the
    order scan reaches back; the lower bound is folded to a literal.
    """
    return scan_days(orders, shift_day(start, -lookback_days), end)


def scan_tags(tab_meta: DataFrame) -> DataFrame:
    """The whole tag snapshot, without a date bound, where the map is present."""
    return tab_meta.where(F.col("tag_map").isNotNull())


def span_of_days(*frames: DataFrame) -> tuple[str, str]:
    """First and last `dt` over the given frames, in one aggregate job.

    Jobs that take a day window use this when none is given, so that they
    run over every day the inputs hold.
    """
    spans = None
    for df in frames:
        one = df.select(F.col("dt"))
        spans = one if spans is None else spans.unionByName(one)
    row = spans.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the inputs hold no rows with a dt")
    return row["lo"], row["hi"]
