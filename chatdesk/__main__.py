"""Command line: run the scheduled job, a backfill, or build a window.

    python -m chatdesk daily    --data DIR --table PATH --end 20250502
    python -m chatdesk backfill --data DIR --table PATH --first 20250301 --last 20250430
    python -m chatdesk build    --data DIR --out PATH --start 20250501 --end 20250502

Settings such as `spark.checkpoint.dir` come from the usual Spark
configuration (spark-submit --conf, spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chatdesk import config as C
from chatdesk.jobs.common import inputs
from chatdesk.plans import refresh as R
from chatdesk.plans.mart import mart_rows
from chatdesk.sources.mart_store import write_days


def session() -> SparkSession:
    """A session with adaptive execution on: partitions are coalesced to the
    data and skewed join partitions split at run time."""
    return (
        SparkSession.builder.appName("chatdesk")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chatdesk")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="refresh the trailing days and report on them")
    daily.add_argument("--data", required=True)
    daily.add_argument("--table", required=True)
    daily.add_argument("--end", required=True)
    daily.add_argument("--num-days", type=int, default=C.DEFAULT_JOB.num_days)
    back = sub.add_parser("backfill", help="bring the table to the state of daily runs over a range")
    back.add_argument("--data", required=True)
    back.add_argument("--table", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--progress", help="progress table (default: <table>_progress)")
    back.add_argument("--chunk-days", type=int, default=92)
    build = sub.add_parser("build", help="store the mart of one window")
    build.add_argument("--data", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--start", required=True)
    build.add_argument("--end", required=True)
    args = parser.parse_args(argv)

    spark = session()
    t = inputs(spark, args.data)
    if args.command == "daily":
        cfg = C.JobConfig(num_days=args.num_days)
        report = R.daily_job(spark, t, args.table, args.end, cfg)
        report.show(truncate=False)
        return 0
    if args.command == "backfill":
        progress = args.progress or f"{args.table.rstrip('/')}_progress"
        ran = R.backfill(spark, t, args.table, args.first, args.last, progress, chunk_days=args.chunk_days)
        print(f"ran {len(ran)} end days")
        return 0
    write_days(mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, args.start, args.end), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
