"""The generic operators against brute-force versions, with short
and with long time slices."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatdesk.operators import AsOf, asof_join, latest_by, previous_value, sessionize


def _rows(seed, n, keys, with_nulls=True):
    rnd = random.Random(seed)
    t0 = datetime(2025, 5, 1)
    out = []
    for i in range(n):
        key = rnd.choice(keys)
        # Coarse times so that ties are common; some NULL times.
        ts = None if with_nulls and rnd.random() < 0.05 else t0 + timedelta(minutes=rnd.randint(0, 300))
        val = None if rnd.random() < 0.1 else rnd.choice(["a", "b", "c", "d"])
        out.append((i, key, ts, val))
    return out


def _brute_asof(left, right):
    got = {}
    for lid, key, lts, _ in left:
        best = None
        if key is not None and lts is not None:
            for _, rkey, rts, val in right:
                if rkey == key and rts is not None and rts <= lts:
                    cand = (rts, val is not None, val or "")
                    if best is None or cand > best[0]:
                        best = (cand, val)
        got[lid] = best[1] if best else None
    return got


@pytest.mark.parametrize("slice_seconds", [600, 10**9, None])
@pytest.mark.parametrize("seed", [1, 2])
def test_asof_matches_brute_force(spark, seed, slice_seconds):
    keys = [1, 2, 3, None]
    left = _rows(seed, 120, keys)
    right = _rows(seed + 100, 200, keys)
    schema = "id long, k long, ts timestamp_ntz, v string"
    ldf = spark.createDataFrame(left, schema)
    rdf = spark.createDataFrame(right, schema).select("k", F.col("ts").alias("rts"), F.col("v").alias("rv"))
    res = asof_join(ldf, "k", [AsOf(rdf, "rts", "rv", "ts", "out")], slice_seconds=slice_seconds)
    got = {r["id"]: r["out"] for r in res.collect()}
    assert len(got) == len(left)
    assert got == _brute_asof(left, right)


def test_two_lookups_share_one_pass(spark):
    t = datetime(2025, 5, 1, 12)
    left = spark.createDataFrame([(1, 7, t, t + timedelta(minutes=10))], "id long, k long, a timestamp_ntz, b timestamp_ntz")
    r1 = spark.createDataFrame([(7, t, "x"), (7, t + timedelta(minutes=5), "y")], "k long, ts timestamp_ntz, v string")
    r2 = spark.createDataFrame([(7, t + timedelta(minutes=11), "p"), (7, t + timedelta(minutes=1), "q")], "k long, ts timestamp_ntz, v string")
    res = asof_join(left, "k", [AsOf(r1, "ts", "v", "b", "o1"), AsOf(r2, "ts", "v", "a", "o2")]).first()
    assert (res["o1"], res["o2"]) == ("y", None)


def _brute_previous(rows):
    order = sorted(
        rows,
        key=lambda r: (r[1] is None, r[1] or 0, r[2] is None, r[2] or datetime.max, r[3] is not None, r[3] or "", r[0]),
    )
    prev, last = {}, {}
    for r in order:
        prev[r[0]] = last.get(r[1], None)
        last[r[1]] = r[3]
    return prev


@pytest.mark.parametrize("slice_seconds", [600, 10**9])
def test_previous_value_matches_brute_force(spark, slice_seconds):
    rows = _rows(7, 300, [1, 2, None])
    # Make (key, ts, value) unique so that the expected previous row is unique.
    seen, uniq = set(), []
    for r in rows:
        if (r[1], r[2], r[3]) not in seen:
            seen.add((r[1], r[2], r[3]))
            uniq.append(r)
    df = spark.createDataFrame(uniq, "id long, k long, ts timestamp_ntz, v string")
    res = previous_value(df, "k", ["ts", "v"], "v", "prev", slice_seconds=slice_seconds)
    got = {r["id"]: r["prev"] for r in res.collect()}
    assert got == _brute_previous(uniq)


def test_split_path_equals_plain_lag(spark):
    rows = _rows(11, 400, [5, 6])
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v string")
    split = previous_value(df, "k", ["ts", "id"], "v", "prev", slice_seconds=600)
    w = Window.partitionBy("k").orderBy(F.asc_nulls_last("ts"), "id")
    plain = df.withColumn("prev", F.lag("v").over(w))
    assert sorted(split.select("id", "prev").collect()) == sorted(plain.select("id", "prev").collect())


@pytest.mark.parametrize("slice_seconds", [600, 10**9])
def test_sessions(spark, slice_seconds):
    t = datetime(2025, 5, 1, 8)
    mins = [0, 10, 40, 41, 41, 120, 150, 181]
    df = spark.createDataFrame([(1, t + timedelta(minutes=m)) for m in mins] + [(2, t)], "u long, ts timestamp_ntz")
    res = sessionize(df, "u", "ts", 30 * 60, slice_seconds=slice_seconds)
    starts = sorted((r["u"], r["ts"], r["session_start"]) for r in res.collect())
    by_min = {(u, int((s - t).total_seconds() // 60)) for u, _, s in starts}
    # A gap of exactly 30 minutes (10 -> 40, 120 -> 150) keeps the session.
    assert by_min == {(1, 0), (1, 120), (1, 181), (2, 0)}
    user1 = [int((s - t).total_seconds() // 60) for u, _, s in starts if u == 1]
    assert user1 == [0, 0, 0, 0, 0, 120, 120, 181]


def test_latest_by_keeps_null_label_and_ignores_null_time(spark):
    t = datetime(2025, 5, 1, 12)
    df = spark.createDataFrame(
        [(1, t, "a"), (1, t + timedelta(minutes=1), None), (1, None, "z"), (2, None, "q")],
        "k long, ts timestamp_ntz, v string",
    )
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], "ts", "v", "v").collect()}
    assert got == {1: None}


def test_previous_value_keeps_rows_of_null_and_large_keys(spark):
    """One key holds most rows, NULL a few; every row comes back with the step before it."""
    rows = [(0, i * 97, f"big{i}") for i in range(3000)] + [(None, i * 5000, f"none{i}") for i in range(9)]
    rows += [(k, i * 4000, f"{k}-{i}") for k in range(1, 6) for i in range(4)]
    df = spark.createDataFrame(rows, "k long, s long, v string").withColumn(
        "ts", F.timestamp_add("SECOND", F.col("s"), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    )
    got = {r.v: r.prev for r in previous_value(df, "k", ["ts", "v"], "v", "prev").collect()}
    want, last = {}, {}
    for k, _, v in sorted(rows, key=lambda r: r[1]):
        want[v], last[k] = last.get(k), v
    assert got == want


def test_lookup_within_a_column_and_without_copies(spark):
    """Each left row only sees values of its own part, and equal rows leave one."""
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (1, "a", "y"), (2, "a", None), (2, "a", None), (None, "a", "x"), (None, "a", "x")]
    left = spark.createDataFrame([(k, w, t) for k, w, t in rows], "k int, w string, t string").selectExpr(
        "k", "w", "t as other", "timestamp_ntz'2025-05-01 10:00:00' as at"
    )
    right = spark.createDataFrame([(1, "a", 9, "old"), (1, "a", 10, "new"), (1, "b", 8, "b"), (1, "a", 11, "late")], "k int, w string, h int, v string").selectExpr(
        "k", "w", "make_timestamp_ntz(2025, 5, 1, h, 0, 0) as since", "v"
    )
    got = asof_join(left, "k", [AsOf(right, "since", "v", "at", "found", within="w")], slice_seconds=None, drop_copies=True)
    want = [(1, "a", "x", "new"), (1, "a", "y", "new"), (1, "b", "x", "b"), (2, "a", None, None), (None, "a", "x", None)]
    assert sorted((tuple(r) for r in got.drop("at").collect()), key=str) == sorted(want, key=str)


def test_rows_that_tie_across_slices_are_all_kept(spark):
    """Rows equal in the order but not elsewhere, at both ends of time slices."""
    rows = [(k, datetime(2025, 5, 1, hour), "a", i) for k in (None, 1) for hour in (0, 1, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v string, i int").repartition(7)
    found = previous_value(df, "k", ["ts", "v"], "v", "prev")
    assert sorted((str(r.k), r.ts, r.v, r.i) for r in found.collect()) == sorted((str(k), t, v, i) for k, t, v, i in rows)
    assert found.where("prev is null").count() == 2
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
