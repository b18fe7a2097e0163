"""DuckDB SQL for the single-step jobs, built on the mart's CTEs."""

from __future__ import annotations

from chatdesk.jobs.mart_sql import INTENT_NODE_LIST, with_mart

# Bot-event jobs take the window of days the bot events hold.
BOT_STEPS_CTES = f"""
bot_bounds AS (SELECT min(dt) AS s, max(dt) AS e FROM bot_events),
bot_steps AS (
    SELECT e.*,
           lag(node) OVER (PARTITION BY user_id
                           ORDER BY created_at ASC NULLS LAST, node ASC NULLS FIRST,
                                    tab_id ASC NULLS FIRST, user_selected_option ASC NULLS FIRST) AS prev_node
    FROM bot_events e, bot_bounds b
    WHERE e.dt BETWEEN b.s AND b.e
),
bot_intents AS (
    SELECT tab_id, dt,
           CASE WHEN node = 'CHAT_WITH_US  :-I have another issue' THEN 'CHAT_WITH_US' ELSE node END AS node,
           created_at
    FROM bot_steps
    WHERE node IN ({INTENT_NODE_LIST})
       OR (node = 'CHAT_WITH_US' AND prev_node = 'HELP_WITH_ORDER'
           AND user_selected_option = 'Connect to an agent')
)"""


def with_bot_steps(select: str) -> str:
    return f"WITH {BOT_STEPS_CTES}\n{select}"


SCAN_CHATS = with_mart("SELECT c.* EXCLUDE (dt), c.dt FROM chat_history c, bounds b WHERE c.dt BETWEEN b.s AND b.e")
SCAN_ORDERS_LOOKBACK = with_mart("""
SELECT o.tab_id, o.status, o.user_id, o.logistics_partner_id, o.created_at, o.linked_at, o.rejected_at,
       o.user_paid_amount, o.dt
FROM order_history o, bounds b WHERE o.dt BETWEEN b.lb AND b.e""")
SCAN_BOT_EVENTS = with_bot_steps(
    "SELECT e.tab_id, e.user_id, e.node, e.user_selected_option, e.created_at, e.dt"
    " FROM bot_events e, bot_bounds b WHERE e.dt BETWEEN b.s AND b.e"
)
SCAN_TAB_META = "SELECT tab_id, CAST(cardinality(tag_map) AS INTEGER) AS n_tags FROM tab_meta WHERE tag_map IS NOT NULL"
FILTER_CHATS = with_mart("SELECT user_id, session_id, assigned_at, agent_id, status, tab_id, dt FROM kept_rows")
DEDUP_CHATS = with_mart("""
SELECT user_id, session_id, landed_at, assigned_at, agent_id, tab_id, dt, n_copies FROM (
    SELECT *, count(*) AS n_copies FROM kept_rows GROUP BY ALL)""")
ORDER_MILESTONES = with_mart("""
SELECT tab_id, dt, created_at, linked_at, rejected_at, rider AS rider_at, arrived2 AS arrived,
       picked2 AS picked, delivered2 AS delivered, est_arrival AS est_arrival_time,
       est_kitchen AS est_kitchen_prep_time, est_ddt, est_del AS est_del_time
FROM orders_banded""")
PICKUP_DEADLINE = with_mart("SELECT tab_id, dt, est_pickup AS est_pickup_time FROM orders_banded")
ORDER_VALUE_BUCKET = with_mart("SELECT tab_id, dt, user_paid_amount, value_band AS order_value_bucket FROM orders_banded")
EXPLODE_TAGS = with_mart("SELECT tab_id, code, added_on, label FROM tag_rows")
LATEST_TAG_PER_ORDER = with_mart("""
SELECT tab_id, added_on AS latest_added_on, label FROM (
    SELECT *, row_number() OVER (PARTITION BY tab_id ORDER BY added_on DESC, label DESC NULLS LAST) AS rn
    FROM tag_rows WHERE added_on IS NOT NULL) WHERE rn = 1""")
ASOF_TAG = with_mart("SELECT user_id, session_id, assigned_at, resolved_at, tab_id, dt, tags FROM looked_up")
ASOF_INTENT = with_mart("SELECT user_id, session_id, assigned_at, tab_id, dt, node FROM looked_up")
PREVIOUS_NODE = with_bot_steps(
    "SELECT tab_id, user_id, node, user_selected_option, created_at, dt, prev_node FROM bot_steps"
)
FILTER_INTENTS = with_bot_steps("SELECT tab_id, node, created_at FROM bot_intents")
# Without the customer and fleet classes, which tests check by worked cases.
ENRICH_ORDERS = with_mart("""
SELECT session_id, assigned_at, tab_id, dt, order_status, fe_assigned_flag, order_acceptance_flag FROM mart""")
