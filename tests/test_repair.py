"""Repairing stored days: what is rewritten, what is kept, and that order does not matter."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from chatdesk.jobs.common import inputs
from chatdesk.plans import refresh as R
from chatdesk.plans import repair
from chatdesk.plans.mart import mart_rows
from chatdesk.plans.repair import days_as_of, repair_days
from chatdesk.sources.mart_store import read_mart, scan_mart
from tests.helpers import spark_bag

FIRST, LAST, AS_OF = "20250503", "20250508", "20250515"


def rows_of(df):
    return spark_bag(df.drop("row_computed_at"))


def files(path):
    return {day: sorted(os.path.basename(f) for f in glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{path}/dt=*")}


@pytest.fixture(scope="module")
def late_filings(spark, sf0001):
    """Inputs with one more version of some orders and made-up bot steps, filed days after the order."""
    t = inputs(spark, sf0001)
    chatted = t.chats.where(F.col("dt").between("20250505", "20250506")).select("tab_id").distinct()
    again = t.orders.join(chatted, "tab_id", "left_semi").withColumn("status", F.lit(8).cast("long")).withColumn("dt", F.lit("20250512"))
    return R.Inputs(t.chats, t.orders.unionByName(again), t.tab_meta, t.bot_events)


def test_repaired_days_equal_marts_of_their_own_windows(spark, late_filings, tmp_path):
    t, path = late_filings, f"{tmp_path}/mart"
    R.refresh_window(spark, t, path, "20250504")
    R.refresh_window(spark, t, path, "20250510")
    before = files(path)
    rewritten = repair_days(spark, t, path, FIRST, LAST, AS_OF)
    assert {"20250505", "20250506", "20250507", "20250508"} <= set(rewritten)
    for day in ("20250504", "20250505", "20250508"):
        want = mart_rows(t.chats, t.orders, t.tab_meta, t.bot_events, day, AS_OF).where(F.col("dt") == day)
        assert rows_of(scan_mart(spark, path, day, day)) == rows_of(want), day
    after = files(path)
    kept = [day for day in before if day[-8:] not in rewritten]
    assert f"{path}/dt=20250509" in kept and all(before[day] == after[day] for day in kept)
    assert repair_days(spark, t, path, FIRST, LAST, AS_OF) == []
    assert files(path) == after


def test_a_repair_works_out_its_rows_once(spark, late_filings, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(repair, "days_as_of", lambda *args: calls.append(args) or days_as_of(*args))
    assert repair_days(spark, late_filings, f"{tmp_path}/mart", FIRST, LAST, AS_OF)
    assert len(calls) == 1


def test_ranges_in_any_order_and_after_a_stop(spark, late_filings, tmp_path):
    t = late_filings
    repair_days(spark, t, f"{tmp_path}/whole", FIRST, LAST, AS_OF)
    for first, last in (("20250506", LAST), (FIRST, "20250505")):
        repair_days(spark, t, f"{tmp_path}/parts", first, last, AS_OF)
    want = rows_of(read_mart(spark, f"{tmp_path}/whole"))
    assert want and rows_of(read_mart(spark, f"{tmp_path}/parts")) == want
    # A stop can leave a day with some of its files.
    lost = spark.read.parquet(f"{tmp_path}/whole/dt=20250506").limit(3)
    lost.write.parquet(f"{tmp_path}/half")
    spark.read.parquet(f"{tmp_path}/half").write.mode("overwrite").parquet(f"{tmp_path}/whole/dt=20250506")
    assert repair_days(spark, t, f"{tmp_path}/whole", FIRST, LAST, AS_OF) == ["20250506"]
    assert rows_of(read_mart(spark, f"{tmp_path}/whole")) == want


def test_days_that_lost_their_chats_are_emptied(spark, late_filings, tmp_path):
    t, path = late_filings, f"{tmp_path}/mart"
    repair_days(spark, t, path, FIRST, LAST, AS_OF)
    without = R.Inputs(t.chats.where(F.col("dt") != "20250504"), t.orders, t.tab_meta, t.bot_events)
    assert repair_days(spark, without, path, FIRST, LAST, AS_OF) == ["20250504"]
    assert scan_mart(spark, path, "20250504", "20250504").isEmpty()
    with pytest.raises(ValueError, match="must end"):
        repair_days(spark, t, path, LAST, FIRST, AS_OF)
