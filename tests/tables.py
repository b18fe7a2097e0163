"""Small made-up input tables, with odd rows, for checks against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from chatdesk.schemas import INPUTS

START = datetime(2025, 5, 1)


def write_tables(spark, folder, tables: dict[str, list[dict]]) -> str:
    """Write rows given by column name; columns that are not named are NULL, tables not given are empty."""
    for name, schema in INPUTS.items():
        rows = [tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def made_up_tables(seed: int) -> dict[str, list[dict]]:
    """A few hundred invented orders, chats and bot steps that often meet, at times on the same second."""
    draw = random.Random(seed)
    when = lambda days: draw.choice([None] + [START + timedelta(seconds=draw.randrange(days * 24) * 3600 + draw.choice([0, 0, 1799, 1800, 2]))] * 12)
    user = lambda: draw.choice([None, 0, *range(1, 40)])
    tab = lambda: draw.choice([None, *range(1, 120)])
    day = lambda t: (t or START).strftime("%Y%m%d")
    orders, chats, steps = [], [], []
    for _ in range(300):
        t = when(80)
        later = lambda minutes: t and draw.choice([None, t + timedelta(minutes=draw.randrange(minutes))])
        orders.append({"tab_id": tab() or 1, "user_id": user(), "created_at": t, "linked_at": later(4), "assigned_at": later(9), "picked_at": later(60),
                       "delivered_at": later(90), "rejected_at": draw.choice([None, None, later(60)]), "edt": 30.0, "kpt": 9.5, "pickup_eta": 5.0,
                       "logistics_partner_id": draw.choice([None, 0, 3]), "status": 6, "dt": day(t)})
    for _ in range(500):
        t = when(20)
        node = draw.choice([None, "WHERE_IS_MY_ORDER", "where_is_my_order", "CHAT_WITH_US", "CHAT_WITH_US  :-I have another issue", "POOR_QUALITY"])
        steps.append({"tab_id": tab(), "user_id": user(), "node": node, "created_at": t, "dt": day(t)})
    for _ in range(300):
        t, s = when(80), when(3)
        chats.append({"tab_id": tab(), "user_id": user(), "session_id": str(draw.randrange(50)), "landed_at": t, "assigned_at": draw.choice([t, s]),
                      "resolved_at": draw.choice([when(3), s and s + timedelta(hours=draw.randrange(9), seconds=draw.randrange(2)), None]),
                      "agent_id": draw.choice([None, 1, 2, 2, 3, 4]), "status": draw.choice([None, 0, 0, 1, 2]), "dt": day(t)})
    tags = [{"tab_id": i, "tag_map": draw.choice([None, {}, {"1": (when(9),), "43": (START,)}])} for i in range(1, 150)]
    # Some chats land right after a bot step of the same user.
    for chat, step in zip(chats[::3], steps):
        if step["created_at"]:
            chat |= {"user_id": step["user_id"], "landed_at": step["created_at"] + timedelta(minutes=draw.choice([0, 30, 31]))}
    return {"order_history": orders + orders[:30], "chat_history": chats + chats[:30], "bot_events": steps + steps[:30], "tab_meta": tags}
