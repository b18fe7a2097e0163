"""Customer and fleet classes, stages and missed SLAs in reports, worked out by hand for six chats about three orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatdesk import config as C
from chatdesk.jobs import mart_jobs, reports, steps
from chatdesk.plans.mart import conform
from chatdesk.schemas import MART
from tests.tables import write_tables

DAY, TODAY = "20250501", date(2025, 5, 1)


def at(minutes: float) -> datetime:
    return datetime(2025, 5, 1, 12) + timedelta(minutes=minutes)


# Pickup is due at 12:13 for orders 1 and 3. Order 2 was accepted three minutes late.
LATE_RIDER = {"tab_id": 1, "user_id": 10, "user_karma_score": "High", "ps_segment": "gold", "city_name": "Pune", "logistics_partner_id": 3,
              "created_at": at(0), "linked_at": at(1), "assigned_at": at(2), "reached_shop_at": at(20), "picked_at": at(25), "delivered_at": at(50),
              "pickup_eta": 5.0, "kpt": 10.0, "ddt": 30.0, "edt": 60.0, "status": 6, "dt": DAY}
LATE_ACCEPTANCE = {"tab_id": 2, "user_id": 0, "city_name": "Delhi", "logistics_partner_id": 0, "created_at": at(0), "linked_at": at(5), "status": 6, "dt": DAY}
ON_TIME = LATE_RIDER | {"tab_id": 3, "user_id": 11, "user_karma_score": None, "ps_segment": None, "assigned_at": at(1), "reached_shop_at": at(5),
                        "picked_at": at(10), "delivered_at": at(30)}


def chat(user, tab, minutes, csat):
    return {"user_id": user, "session_id": f"s{user}", "tab_id": tab, "landed_at": at(minutes - 1), "assigned_at": at(minutes), "csat": csat,
            "agent_id": 5, "status": 0, "dt": DAY}


CHATS = [chat(1, 1, 10, "2"), chat(2, 1, 55, " 5"), chat(3, 2, 2, "1"), chat(4, 3, 40, "NA"), chat(5, 99, 10, "4"), chat(6, None, 10, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {"order_history": [LATE_RIDER, LATE_ACCEPTANCE, ON_TIME], "chat_history": CHATS + CHATS[:2]}
    return write_tables(spark, tmp_path_factory.mktemp("worked"), tables)


RIDER, ACCEPTANCE, NONE = C.FE_ARRIVAL_BREACH, C.ACCEPTANCE_BREACH, C.NO_BREACH
EXPECTED = {
    reports.stage_counts_daily: {(DAY, C.BEFORE_ARRIVAL, 1, 1), (DAY, C.AFTER_DELIVERY, 2, 2), (DAY, C.BEFORE_ACCEPTANCE, 1, 1), (DAY, None, 2, 2)},
    reports.stage_breach_matrix: {
        (C.BEFORE_ARRIVAL, RIDER, 1, 1), (C.AFTER_DELIVERY, RIDER, 1, 1), (C.BEFORE_ACCEPTANCE, ACCEPTANCE, 1, 1),
        (C.AFTER_DELIVERY, NONE, 1, 1), (None, None, 2, 1),
    },
    reports.breach_counts_by_city: {("Pune", RIDER, 2, 1), ("Delhi", ACCEPTANCE, 1, 1), ("Pune", NONE, 1, 1), (None, None, 2, 1)},
    reports.breach_time_distribution: {
        (RIDER, "5 to 10 minutes", 1, 1, 420.0), (ACCEPTANCE, "0 to 5 minutes", 1, 1, 180.0), (NONE, None, 1, 1, None),
    },
    reports.csat_by_stage: {(C.BEFORE_ARRIVAL, 1, 2.0, 1.0), (C.AFTER_DELIVERY, 1, 5.0, 0.0), (C.BEFORE_ACCEPTANCE, 1, 1.0, 1.0), (None, 1, 4.0, 0.0)},
    reports.partner_delay_stats: {(3, 2, -30.0, 270.0, 0.5)},
    reports.breach_counts_by_partner_daily: {(3, TODAY, RIDER, 1, 1, 420.0), (3, TODAY, NONE, 1, 1, None)},
    reports.karma_mix_daily: {(DAY, "high", 2, 2), (DAY, "loggedout", 1, 1), (DAY, "uncategorized", 3, 3)},
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, folder, job):
    rows = job(spark, folder).collect()
    assert {tuple(r) for r in rows} == EXPECTED[job] and len(rows) == len(EXPECTED[job])


def test_customer_and_fleet_classes(spark, folder):
    rows = steps.enrich_orders(spark, folder).select("session_id", "ps_segment", "driver_partner").collect()
    assert {tuple(r) for r in rows} == {
        ("s1", "gold", "logs"), ("s2", "gold", "logs"), ("s3", "NA", "nonlogs"), ("s4", "NA", "logs"), ("s5", None, None), ("s6", None, None),
    }


def test_conform_binds_by_name_and_casts(spark, folder):
    """Columns arrive in another order, as text or decimals, beside others."""
    value = {T.LongType(): "7", T.IntegerType(): Decimal("1.0"), T.DoubleType(): "2.5", T.StringType(): 12, T.TimestampNTZType(): "2025-05-01 12:00:00"}
    raw = spark.range(1).select("id", *[F.lit(value[f.dataType]).alias(f.name) for f in reversed(MART.fields)])
    row = conform(raw)
    assert [(f.name, f.dataType) for f in row.schema] == [(f.name, f.dataType) for f in MART]
    want = {T.LongType(): 7, T.IntegerType(): 1, T.DoubleType(): 2.5, T.StringType(): "12", T.TimestampNTZType(): at(0)}
    assert tuple(row.first()) == tuple(want[f.dataType] for f in MART)
    rows = mart_jobs.conform_schema(spark, folder)
    assert rows.dtypes == [("user_id", "bigint"), ("row_computed_at", "timestamp_ntz"), ("session_id", "string"), ("fe_assigned_flag", "int"),
                           ("user_paid_amount", "double"), ("breach_time", "string"), ("dt", "string")]
    assert {(r.session_id, r.fe_assigned_flag, r.breach_time) for r in rows.collect()} == {
        ("s1", 1, "5 to 10 minutes"), ("s2", 1, "5 to 10 minutes"), ("s3", 0, "0 to 5 minutes"), ("s4", 1, None), ("s5", None, None), ("s6", None, None),
    }
