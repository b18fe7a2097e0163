"""DuckDB SQL for the input audits."""

from __future__ import annotations

from chatdesk.jobs.mart_sql import with_mart, with_more

UNMATCHED_CHATS_DAILY = with_more("""
known AS (SELECT DISTINCT o.tab_id FROM order_history o, bounds b WHERE o.dt BETWEEN b.lb AND b.e)
SELECT k.dt, count(*) AS n_chats,
       count(*) FILTER (WHERE k.tab_id IS NULL) AS n_null_tab,
       count(*) FILTER (WHERE k.tab_id IS NOT NULL AND n.tab_id IS NULL) AS n_no_order,
       count(*) FILTER (WHERE n.tab_id IS NOT NULL) AS n_matched
FROM kept k LEFT JOIN known n ON n.tab_id = k.tab_id GROUP BY k.dt""")

DUPLICATE_ORDERS = """
WITH v AS (SELECT *, count(*) AS c FROM order_history GROUP BY ALL)
SELECT tab_id, sum(c) AS n_rows, count(*) AS n_versions, count(DISTINCT dt) AS n_partitions,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM v GROUP BY tab_id HAVING sum(c) > 1"""

LATE_ORDER_ROWS = """
SELECT dt, count(*) AS n_rows,
       count(*) FILTER (WHERE strftime(created_at, '%Y%m%d') < dt) AS n_late,
       count(*) FILTER (WHERE strftime(created_at, '%Y%m%d') > dt) AS n_early,
       count(*) FILTER (WHERE created_at IS NULL) AS n_no_created,
       CAST(max(date_diff('day', CAST(created_at AS DATE), CAST(strptime(dt, '%Y%m%d') AS DATE))) AS INTEGER) AS max_lag_days
FROM order_history GROUP BY dt"""

UNKNOWN_TAG_CODES = with_mart("""
SELECT code, count(*) AS n_entries, count(DISTINCT tab_id) AS n_orders, max(added_on) AS last_added
FROM tag_rows WHERE label IS NULL GROUP BY code""")

ORPHAN_TAG_ORDERS = """
SELECT tab_id, CAST(cardinality(tag_map) AS INTEGER) AS n_tags FROM tab_meta t
WHERE NOT EXISTS (SELECT 1 FROM order_history o WHERE o.tab_id = t.tab_id)"""

MILESTONE_ORDER_VIOLATIONS = with_more("""
v AS (
  SELECT tab_id, dt,
         coalesce(created_at > linked_at, false) AS v1, coalesce(linked_at > rider, false) AS v2,
         coalesce(rider > arrived2, false) AS v3, coalesce(arrived2 > picked2, false) AS v4,
         coalesce(picked2 > delivered2, false) AS v5
  FROM order_rows)
SELECT tab_id, dt,
       CASE WHEN v1 THEN 'accept_before_create' WHEN v2 THEN 'rider_before_accept'
            WHEN v3 THEN 'arrive_before_rider' WHEN v4 THEN 'pick_before_arrive'
            WHEN v5 THEN 'deliver_before_pick' END AS first_violation,
       CAST(v1 AS INTEGER) + CAST(v2 AS INTEGER) + CAST(v3 AS INTEGER) + CAST(v4 AS INTEGER) + CAST(v5 AS INTEGER) AS n_violations
FROM v WHERE v1 OR v2 OR v3 OR v4 OR v5""")

FALLBACK_USAGE_DAILY = """
SELECT dt, count(*) AS n_rows,
       count(*) FILTER (WHERE assigned_at IS NULL AND driver_assigned_at IS NOT NULL) AS rider_fb,
       count(*) FILTER (WHERE reached_shop_at IS NULL AND arrived_at IS NOT NULL) AS arrived_fb,
       count(*) FILTER (WHERE picked_at IS NULL AND shipped_at IS NOT NULL) AS picked_fb,
       count(*) FILTER (WHERE delivered_at IS NULL AND complete_at IS NOT NULL) AS delivered_fb
FROM order_history GROUP BY dt"""

CHAT_DUPLICATE_ROWS_DAILY = """
WITH d AS (SELECT *, count(*) AS c FROM chat_history GROUP BY ALL),
per_day AS (SELECT dt, sum(c) AS n_rows, count(*) AS n_distinct_rows FROM d GROUP BY dt),
conflicts AS (
  SELECT dt, count(*) AS k FROM (
    SELECT dt, user_id, session_id, assigned_at FROM d
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY dt)
SELECT p.dt, p.n_rows, p.n_distinct_rows, p.n_rows - p.n_distinct_rows AS n_copies,
       coalesce(c.k, 0) AS n_conflicting_keys
FROM per_day p LEFT JOIN conflicts c ON c.dt = p.dt"""

AGENT_EMAIL_CONFLICTS = """
SELECT agent_id, count(DISTINCT lower(trim(agent_email))) AS n_emails, min(lower(trim(agent_email))) AS first_email
FROM chat_history WHERE agent_id IS NOT NULL AND agent_email IS NOT NULL
GROUP BY agent_id HAVING count(DISTINCT lower(trim(agent_email))) >= 2"""

BOT_EVENT_QUALITY_DAILY = """
WITH d AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT * FROM bot_events) GROUP BY dt)
SELECT e.dt, count(*) AS n_rows,
       count(*) FILTER (WHERE tab_id IS NULL) AS n_null_tab,
       count(*) FILTER (WHERE user_id = 0) AS n_logged_out,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       count(*) - any_value(d.n) AS n_copies,
       count(*) FILTER (WHERE strftime(created_at, '%Y%m%d') < e.dt) AS n_late
FROM bot_events e JOIN d ON d.dt = e.dt GROUP BY e.dt"""
