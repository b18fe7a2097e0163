"""Edits against a search over all edit sequences, also where conversations cross partitions."""

import random
from hashlib import sha256
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from chatdesk.llm import conversation_repair as R

TEXTS = ["Fine.", "What?", "cut off", " ", "", "same.", "tab\t!\n\n", "\x0b", "　"]


def best_audit(rows):
    """Cheapest edits by Dijkstra's search over (cost, letters); the heap settles ties by ASCII."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heappop(heap)
        shape = (at, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        if at == len(rows) and (not roles or roles[-1] == "a"):
            return cost, audit, lines
        if shape in seen:
            continue
        seen.add(shape)
        expected = "assistant" if roles[-1:] == "u" else "user"
        heappush(heap, (cost + 2, audit + "I", at, roles + expected[0], (*lines, f"{expected}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if role[:1] == expected[0] or (role[:1] == "s" and not roles):
                    heappush(heap, (more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                heappush(heap, (more + 2, audit + "R", at + 1, roles + expected[0], (*lines, f"{expected}:{text}")))


def fault_of(role, text, seen):
    bare = text.strip(" \t\n\v\f\r")
    if not bare:
        return "blank"
    return "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"


def by_hand(turns):
    rows, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in turns:
        fault = fault_of(role, text, seen)
        counts[fault] += 1
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, lines = best_audit(rows)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed, count, longest):
    """Invented conversations with many faults."""
    draw = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    return {
        i: [(None if n == 0 and i % 9 == 0 else n * 2 + (n > 3), draw.choice(roles), draw.choice(TEXTS) + "x" * draw.randrange(3) * (i % 3)) for n in range(draw.randrange(1, longest))]
        for i in range(count)
    }


@pytest.mark.parametrize("seed,count,longest,parts", [(1, 400, 9, 3), (2, 3, 400, 7)])
def test_cheapest_edits(spark, seed, count, longest, parts):
    talks = made_up(seed, count, longest)
    rows = [(i, t, r, x, "extra") for i, turns in talks.items() for t, r, x in turns]
    random.Random(seed).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        repaired = R.repair_conversations(frame)
        got = {r.conv_id: tuple(r)[1:] for r in R.repair_report(repaired).select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
        pieces = repaired.select("conv_id", "part").distinct().groupBy("conv_id").count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert pieces > 1 or count > 3
    assert got == {i: by_hand(turns) for i, turns in talks.items()}


def test_nulls_copies_and_no_rows(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), ("a", 2, "assistant", "cut"), ("b", None, None, None), (None, 1, "user", "No talk.")]
    repaired = R.repair_conversations(spark.createDataFrame(rows, schema))
    report = {r.conv_id: r for r in R.repair_report(repaired).collect()}
    assert {k: (r.audit, r.cost, r.gaps) for k, r in report.items()} == {"a": ("KDK", 4, 0), "b": ("D", 3, 0)}
    assert R.repair_report(R.repair_conversations(spark.createDataFrame([], schema))).collect() == []
