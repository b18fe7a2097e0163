"""The stored mart: a Parquet table partitioned by `dt`.

Writes replace only the day partitions that receive rows (dynamic partition
overwrite), so older days keep their files untouched.  A day inside a
refresh window that no longer has rows is replaced by an empty partition
through a plain overwrite of that day's folder.  Reads always use the
declared schema, so `dt` comes back as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.schemas import MART
from chatdesk.sources.tables import scan_days

DATA_COLUMNS = [f.name for f in MART.fields if f.name != "dt"]


def write_days(rows: DataFrame, path: str, *, target_file_rows: int = 2_000_000) -> None:
    """Store mart rows under `path/dt=<day>/`, replacing only those days.

    Rows are gathered by day, so a task writes few files instead of one per day;
    adaptive execution splits large days over several tasks.  Each file is
    sorted by the chat's assignment time.
    """
    (
        rows.hint("rebalance", "dt")
        .sortWithinPartitions("dt", F.asc_nulls_last("assigned_at"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", target_file_rows)
        .partitionBy("dt")
        .parquet(path)
    )


def clear_days(spark: SparkSession, path: str, days: Iterable[str]) -> None:
    """Make each of `days` an empty partition of the table at `path`."""
    empty = spark.createDataFrame([], MART).select(*DATA_COLUMNS)
    for day in days:
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/dt={day}")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored mart with its declared 56 columns and types."""
    return spark.read.schema(MART).parquet(path).select(*MART.fieldNames())


def scan_mart(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Stored mart rows of [start, end]; only those partitions are listed and read."""
    return scan_days(read_mart(spark, path), start, end)


def stored_days(spark: SparkSession, path: str, start: str, end: str) -> list[str]:
    """Days of [start, end] that hold at least one stored row."""
    rows = scan_mart(spark, path, start, end).select("dt").distinct().collect()
    return sorted(r["dt"] for r in rows)
