"""Hand-worked cases for milestones, pickup deadline, order stage, SLA and bands."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chatdesk.functions import duration_band, value_band
from chatdesk.schemas import ORDER_HISTORY


def ts(hm: str) -> datetime:
    parts = [int(p) for p in hm.split(":")]
    return datetime(2025, 5, 1, parts[0], parts[1], parts[2] if len(parts) > 2 else 0)


BASE = dict(
    tab_id=1, status=6, logistics_partner_id=1, created_at=ts("12:00"), linked_at=ts("12:01"),
    assigned_at=ts("12:03"), reached_shop_at=ts("12:12"), picked_at=ts("12:17"), delivered_at=ts("12:45"),
    pickup_eta=10.0, kpt=15.0, ddt=30.0, edt=40.0, dt="20250501",
)


def order_df(spark, **changes):
    row = {f.name: None for f in ORDER_HISTORY.fields}
    row.update(BASE)
    row.update(changes)
    return spark.createDataFrame([tuple(row[f.name] for f in ORDER_HISTORY.fields)], ORDER_HISTORY)


@pytest.mark.parametrize(
    "amount,label",
    [(0.0, "0-50"), (49.99, "0-50"), (50.0, "50-100"), (399.99, "350-400"), (400.0, "400-600"),
     (600.0, "600-1000"), (1000.0, "1000+"), (-10.0, "-50-0"), (None, None)],
)
def test_value_band(spark, amount, label):
    df = spark.createDataFrame([(amount,)], "x double")
    assert df.select(value_band(F.col("x")).alias("b")).first()["b"] == label


@pytest.mark.parametrize(
    "seconds,label",
    [(0, "0 to 5 minutes"), (299, "0 to 5 minutes"), (300, "5 to 10 minutes"), (1799, "25 to 30 minutes"),
     (1800, "30+ minutes"), (-1, "30+ minutes"), (None, None)],
)
def test_duration_band(spark, seconds, label):
    df = spark.createDataFrame([(seconds,)], "s long")
    assert df.select(duration_band(F.col("s")).alias("b")).first()["b"] == label


@pytest.mark.parametrize("amount,label", [(float("inf"), "1000+"), (float("-inf"), None), (-1e20, None)])
def test_value_band_extremes(spark, amount, label):
    df = spark.createDataFrame([(amount,)], "x double")
    assert df.select(value_band(F.col("x")).alias("b")).first()["b"] == label
