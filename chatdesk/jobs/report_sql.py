"""DuckDB SQL for the reports."""

from __future__ import annotations

from chatdesk.jobs.mart_sql import with_mart, with_more
from chatdesk.jobs.step_sql import with_bot_steps

_FULL_KEY = "user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL"
_CHATS = f"count(DISTINCT (user_id, session_id, assigned_at)) FILTER (WHERE {_FULL_KEY})"
_SECONDS = "(epoch_us({b}) - epoch_us({a})) / 1e6"

ORDER_FUNNEL_DAILY = with_more("""
per_order AS (
  SELECT tab_id, min(created_at) AS first_created,
         bool_or(linked_at IS NOT NULL) AS l, bool_or(rider IS NOT NULL) AS r,
         bool_or(arrived2 IS NOT NULL) AS a, bool_or(picked2 IS NOT NULL) AS p,
         bool_or(delivered2 IS NOT NULL) AS d, bool_or(rejected_at IS NOT NULL) AS x
  FROM order_rows GROUP BY tab_id)
SELECT CAST(first_created AS DATE) AS day, count(*) AS n_orders,
       count(*) FILTER (WHERE l) AS n_linked, count(*) FILTER (WHERE r) AS n_rider,
       count(*) FILTER (WHERE a) AS n_arrived, count(*) FILTER (WHERE p) AS n_picked,
       count(*) FILTER (WHERE d) AS n_delivered, count(*) FILTER (WHERE x) AS n_rejected
FROM per_order WHERE first_created IS NOT NULL GROUP BY 1""")

KITCHEN_DELAY_BY_RESTAURANT = with_mart(f"""
SELECT res_id, count(*) AS n_rows,
       avg({_SECONDS.format(a='est_pickup', b='picked2')}) AS avg_delay_s,
       avg(CASE WHEN picked2 >= est_pickup THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT DISTINCT * FROM orders_banded)
WHERE res_id IS NOT NULL AND picked2 IS NOT NULL AND est_pickup IS NOT NULL GROUP BY res_id""")

ACCEPTANCE_AT_LANDING_DAILY = with_mart("""
SELECT dt, count(*) AS n_rows, avg(order_acceptance_flag) AS accepted_share, avg(fe_assigned_flag) AS rider_share
FROM mart WHERE order_acceptance_flag IS NOT NULL GROUP BY dt""")

VALUE_BUCKET_CONTACTS = with_mart("""
SELECT order_value_bucket, count(*) AS n_rows, count(DISTINCT tab_id) AS n_orders, avg(user_paid_amount) AS avg_paid
FROM mart GROUP BY order_value_bucket""")

REPEAT_CONTACTS = with_mart("""
SELECT tab_id, count(DISTINCT (user_id, session_id, assigned_at)) AS n_chats, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, count(DISTINCT agent_id) AS n_agents
FROM kept WHERE tab_id IS NOT NULL GROUP BY tab_id
HAVING count(DISTINCT (user_id, session_id, assigned_at)) >= 2""")

SESSION_TRANSFERS = with_mart("""
SELECT session_id, count(DISTINCT {'a': assigned_at}) AS n_assignments, count(DISTINCT agent_id) AS n_agents,
       min(assigned_at) AS first_assigned, max(resolved_at) AS last_resolved
FROM kept GROUP BY session_id HAVING count(DISTINCT {'a': assigned_at}) > 1""")

FIRST_RESPONSE_DAILY = with_more("""
ranked AS (
  SELECT dt, frt, row_number() OVER (PARTITION BY dt ORDER BY frt) AS rn, count(*) OVER (PARTITION BY dt) AS n
  FROM kept WHERE frt IS NOT NULL)
SELECT dt, any_value(n) AS n,
       min(frt) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(frt) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       max(frt) AS max_frt
FROM ranked GROUP BY dt""")

RATED_SHARE_DAILY = with_mart("""
SELECT dt, count(*) AS n_chats, count(rated_at) AS n_rated,
       count(*) FILTER (WHERE trim(csat) IN ('1', '2', '3', '4', '5')) AS n_valid_csat,
       count(*) FILTER (WHERE csat IS NOT NULL AND trim(csat) NOT IN ('1', '2', '3', '4', '5')) AS n_bad_csat
FROM kept GROUP BY dt""")

_HANDOFF = "node = 'CHAT_WITH_US' AND prev_node = 'HELP_WITH_ORDER' AND user_selected_option = 'Connect to an agent'"
BOT_HANDOFF_RATE_DAILY = with_bot_steps(f"""
SELECT dt, count(DISTINCT user_id) FILTER (WHERE user_id <> 0) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE user_id <> 0 AND {_HANDOFF}) AS n_handoff_users,
       count(*) FILTER (WHERE {_HANDOFF}) AS n_handoffs,
       CAST(count(DISTINCT user_id) FILTER (WHERE user_id <> 0 AND {_HANDOFF}) AS DOUBLE)
         / nullif(count(DISTINCT user_id) FILTER (WHERE user_id <> 0), 0) AS handoff_rate
FROM bot_steps GROUP BY dt""")

MERGE_ORDERS_LATEST = """
WITH v AS (SELECT DISTINCT * FROM order_history WHERE tab_id IS NOT NULL),
r AS (SELECT tab_id, dt, status, created_at,
             row_number() OVER (PARTITION BY tab_id ORDER BY dt DESC, status DESC NULLS LAST, created_at DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY tab_id) AS versions
      FROM v)
SELECT tab_id, dt, status, created_at, versions FROM r WHERE rn = 1"""

INTENT_COUNTS_DAILY = with_bot_steps("""
SELECT dt, node, count(*) AS n_events, count(DISTINCT tab_id) AS n_orders FROM bot_intents GROUP BY ALL""")

RESOLUTION_BY_TAG = with_mart("""
SELECT tags, replace(lower(trim(resolution_tag)), ' ', '_') AS resolution, count(*) AS n_chats
FROM looked_up GROUP BY ALL""")

REJECTION_REASONS = """
SELECT lower(trim(reject_message_name)) AS reason, city_name, count(DISTINCT tab_id) AS n_orders,
       count(DISTINCT tab_id) FILTER (WHERE status = 7) AS n_status7
FROM (SELECT DISTINCT * FROM order_history WHERE rejected_at IS NOT NULL) GROUP BY ALL"""

_KEPT_ALL = "(SELECT * FROM chat_history WHERE agent_id <> 1 AND status <> 2)"

CITY_DAILY_CONTACT_RATE = f"""
WITH latest AS (
  SELECT tab_id, city_name, CAST(created_at AS DATE) AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY tab_id
                                 ORDER BY dt DESC, city_name DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM order_history) WHERE rn = 1),
orders AS (SELECT * FROM latest WHERE city_name IS NOT NULL AND day IS NOT NULL),
per_order AS (SELECT city_name, day, count(*) AS n_orders FROM orders GROUP BY ALL),
per_chat AS (
  SELECT o.city_name, o.day, {_CHATS.replace('user_id', 'c.user_id').replace('session_id', 'c.session_id').replace('assigned_at', 'c.assigned_at')} AS n_chats
  FROM {_KEPT_ALL} c JOIN orders o ON o.tab_id = c.tab_id GROUP BY ALL)
SELECT p.city_name, p.day, p.n_orders, coalesce(c.n_chats, 0) AS n_chats,
       100.0 * coalesce(c.n_chats, 0) / p.n_orders AS chats_per_100
FROM per_order p LEFT JOIN per_chat c ON c.city_name = p.city_name AND c.day = p.day"""

AGENT_DAILY_STATS = with_mart("""
SELECT dt, agent_id, count(*) AS n_chats, avg(aht) AS avg_aht, count(rated_at) AS n_rated,
       avg(CASE WHEN trim(csat) IN ('1', '2', '3', '4', '5') THEN CAST(trim(csat) AS INTEGER) END) AS avg_csat
FROM kept WHERE agent_id IS NOT NULL GROUP BY ALL""")

TEAM_LEAD_DAILY_STATS = with_mart("""
SELECT dt, lower(trim(tl_email)) AS tl_email, count(*) AS n_chats, count(DISTINCT agent_id) AS n_agents,
       avg(aht) AS avg_aht, avg(frt) AS avg_frt
FROM kept WHERE tl_email IS NOT NULL GROUP BY ALL""")

TAG_COUNTS_DAILY = with_mart("SELECT dt, tags, count(*) AS n_chats FROM looked_up GROUP BY ALL")

INTENT_TAG_MATRIX = with_mart(f"""
SELECT node, tags, count(*) AS n_rows, {_CHATS} AS n_chats FROM mart GROUP BY ALL""")

RESTAURANT_CONTACT_RATE = f"""
WITH pairs AS (SELECT DISTINCT res_id, tab_id FROM order_history WHERE res_id IS NOT NULL),
orders AS (SELECT res_id, count(*) AS n_orders FROM pairs GROUP BY res_id),
chats AS (
  SELECT p.res_id, count(DISTINCT (c.user_id, c.session_id, c.assigned_at)) FILTER (
           WHERE c.user_id IS NOT NULL AND c.session_id IS NOT NULL AND c.assigned_at IS NOT NULL) AS n_chats
  FROM {_KEPT_ALL} c JOIN pairs p ON p.tab_id = c.tab_id GROUP BY p.res_id)
SELECT o.res_id, o.n_orders, coalesce(c.n_chats, 0) AS n_chats, coalesce(c.n_chats, 0) / o.n_orders AS contact_rate
FROM orders o LEFT JOIN chats c ON c.res_id = o.res_id"""

HOURLY_CHAT_LOAD = with_mart(f"""
SELECT dt, CAST(hour(landed_at) AS INTEGER) AS hour, count(*) AS n_landed, count(assigned_at) AS n_assigned,
       avg({_SECONDS.format(a='landed_at', b='assigned_at')}) AS avg_wait_s
FROM kept WHERE landed_at IS NOT NULL GROUP BY ALL""")

BOT_SESSIONS = """
WITH steps AS (
  SELECT DISTINCT * FROM bot_events WHERE user_id IS NOT NULL AND user_id <> 0 AND created_at IS NOT NULL),
gaps AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                   OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_steps,
       bool_or(node IN ('CHAT_WITH_US', 'CHAT_WITH_US  :-I have another issue')) AS reached_agent
FROM numbered GROUP BY user_id, session_no"""
