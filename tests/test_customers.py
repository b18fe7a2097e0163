"""Jobs over orders and customers against plain Python over made-up tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.jobs import customers
from chatdesk.operators.linked import linked_groups
from tests.tables import START, made_up_tables, write_tables

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    tables = made_up_tables(5)
    return tables, write_tables(spark, tmp_path_factory.mktemp("tables"), tables)


def kept(chats):
    return [c for c in chats if c["agent_id"] not in (None, 1) and c["status"] not in (None, 2)]


def test_order_timeline(spark, made_up):
    tables, folder = made_up
    log = set()
    fallback = lambda row, *names: next((row[n] for n in names if row.get(n)), None)
    for o in tables["order_history"]:
        times = {"created": o["created_at"], "accepted": o["linked_at"], "rider_assigned": o["assigned_at"],
                 "picked_up": fallback(o, "picked_at"), "delivered": o["delivered_at"], "rejected": o["rejected_at"]}
        log |= {(o["tab_id"], t, name, None) for name, t in times.items()}
    log |= {(s["tab_id"], s["created_at"], "bot_step", s["node"]) for s in tables["bot_events"]}
    log |= {(m["tab_id"], e[0], "tag_added", C.TAG_LABELS.get(code, code)) for m in tables["tab_meta"] for code, e in (m["tag_map"] or {}).items()}
    for c in kept(tables["chat_history"]):
        log |= {(c["tab_id"], c[f"{n}_at"], f"chat_{n}", c["session_id"]) for n in ("landed", "assigned", "resolved")}
    log = {row for row in log if row[0] is not None and row[1] is not None}
    by_order = defaultdict(list)
    for row in log:
        by_order[row[0]].append(row[1])
    got = [tuple(r) for r in customers.order_timeline(spark, folder).collect()]
    assert len(got) == len(log) and set(got) == {(*row, 1 + sum(t < row[1] for t in by_order[row[0]])) for row in log}


def groups_by_hand(pairs):
    least = {}
    find = lambda x: x if least.setdefault(x, x) == x else find(least[x])
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        least[b] = a
    return {x: find(x) for x in list(least)}


def test_linked_accounts(spark, made_up):
    tables, folder = made_up
    users = defaultdict(set)
    for name in ("order_history", "chat_history", "bot_events"):
        for row in tables[name]:
            if row["tab_id"] is not None and row["user_id"] and row["tab_id"] % 4 == 0:
                users[row["tab_id"]].add(row["user_id"])
    few = {name: [r for r in rows if r["tab_id"] is not None and r["tab_id"] % 4 == 0] for name, rows in tables.items()}
    folder = write_tables(spark, f"{folder}/few", few)
    shared = {tab: own for tab, own in users.items() if len(own) > 1}
    group = groups_by_hand([(min(own), u) for own in shared.values() for u in own])
    sizes = Counter(group.values())
    want = {u: (g, sizes[g], sum(u in own for own in shared.values())) for u, g in group.items()}
    got = customers.linked_accounts(spark, folder).collect()
    assert len(got) == len(want) > 1 and {r.user_id: tuple(r)[1:] for r in got} == want


def test_long_chains_and_large_orders_link(spark, tmp_path):
    """Accounts that each share an order with the next, in a scattered order, and one order with 500 accounts."""
    scatter = lambda i: i * 7919 % 1000 + 1
    chain = [{"tab_id": i, "user_id": scatter(i + k), "dt": "20250501"} for i in range(400) for k in (0, 1)]
    star = [{"tab_id": 10_000, "user_id": 5000 + i, "dt": "20250501"} for i in range(500)]
    got = customers.linked_accounts(spark, write_tables(spark, tmp_path, {"order_history": chain + star})).collect()
    assert Counter((r.group_id, r.group_size) for r in got) == {(min(map(scatter, range(401))), 401): 401, (5000, 500): 500}
    assert linked_groups(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_bot_containment(spark, made_up):
    tables, folder = made_up
    steps = defaultdict(set)
    for s in tables["bot_events"]:
        if s["user_id"] and s["created_at"]:
            steps[s["user_id"]].add((s["created_at"], s["node"] or ""))
    gap, landed = timedelta(minutes=30), [(c["user_id"], c["landed_at"]) for c in kept(tables["chat_history"]) if c["landed_at"]]
    want = defaultdict(lambda: [0, 0])
    for user, own in steps.items():
        sessions = []
        for at, node in sorted(own):
            if not sessions or at - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append((at, node))
        for session in sessions:
            contained = not any(u == user and session[0][0] <= at <= session[-1][0] + gap for u, at in landed)
            for node in {"CHAT_WITH_US" if n == C.ANOTHER_ISSUE_NODE else n for _, n in session if n in C.INTENT_NODES}:
                want[node][0] += 1
                want[node][1] += contained
    got = customers.bot_containment_by_intent(spark, folder).collect()
    assert {r.node: [r.n_sessions, r.n_contained] for r in got} == want and len(got) == 3
    assert 0 < sum(r.n_contained for r in got) < sum(r.n_sessions for r in got)
