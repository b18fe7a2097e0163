"""Results do not depend on the session time zone: inputs carry no zone."""

from datetime import datetime, timedelta

import pytest

from chatdesk.jobs import report_sql, reports, step_sql, steps
from pyspark.sql import functions as F

from chatdesk.functions.time import seconds_between
from chatdesk.operators import previous_value
from tests.helpers import assert_same, duck, spark_bag, sql_bag


@pytest.fixture
def daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.hourly_chat_load, report_sql.HOURLY_CHAT_LOAD),
        (steps.previous_node, step_sql.PREVIOUS_NODE),
    ],
)
def test_same_answer_in_a_daylight_saving_zone(spark, sf0001, daylight_saving_zone, job, sql):
    df = job(spark, sf0001)
    assert_same(spark_bag(df), sql_bag(duck(sf0001), sql, df.columns))


def test_slices_keep_order_across_the_clock_change(spark, daylight_saving_zone):
    # Steps every 10 minutes through the night the clocks go back.
    start = datetime(2025, 11, 2, 0, 0)
    rows = [(i, 1, start + timedelta(minutes=10 * i), f"n{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v string")
    split = previous_value(df, "k", ["ts"], "v", "prev", slice_seconds=1800)
    got = {r["id"]: r["prev"] for r in split.collect()}
    assert got == {i: (f"n{i - 1}" if i else None) for i in range(30)}


def test_elapsed_seconds_across_a_skipped_hour(spark):
    """Clocks in New York skip 02:00 to 03:00 on this day; elapsed time must not."""
    times = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 01:30:00' AS a, TIMESTAMP_NTZ'2025-03-09 02:30:00.5' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = times.select(seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("b"), F.col("a"))).first()
            assert tuple(row) == (3600, -3600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
