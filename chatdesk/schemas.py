"""Declared schemas of the four inputs and the two outputs.

Every column is nullable.  Timestamps carry no zone (TIMESTAMP_NTZ) and `dt`
is the load day as `yyyyMMdd` text.  Reading with these schemas, instead of
inferring, keeps `dt` as text even when it comes from `dt=...` folders.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


CHAT_HISTORY = _struct(
    "user_id bigint, session_id string, landed_at timestamp, assigned_at timestamp,"
    " resolved_at timestamp, channel_id int, aht bigint, agent_id bigint, agent_email string,"
    " tl_name string, tl_email string, resolution_tag string, lrt bigint, rt_lrt bigint,"
    " status bigint, reopen_flag int, fr_given_by bigint, agent_frt bigint, frt bigint,"
    " frt_timestamp bigint, total_irs bigint, good_irs bigint, tab_id bigint, csat string,"
    " rated_at timestamp, dt string"
)

ORDER_HISTORY = _struct(
    "tab_id bigint, status bigint, reject_message_name string, city_name string,"
    " country_name string, res_id bigint, res_name string, platform string, clubbing_flag int,"
    " paytm_flag int, otof_flag int, new_user_flag int, rpf_flag int, gold_order_flag int,"
    " user_karma_score string, ps_segment string, payment_method_type string,"
    " logistics_partner_id bigint, hybrid_flag int, single_serve_flag int,"
    " assigned_at timestamp, driver_assigned_at timestamp, linked_at timestamp, nps string,"
    " user_paid_amount double, user_id bigint, pickup_eta double, kpt double,"
    " picked_at timestamp, shipped_at timestamp, edt double, delivered_at timestamp,"
    " complete_at timestamp, reached_shop_at timestamp, arrived_at timestamp, ddt double,"
    " rejected_at timestamp, created_at timestamp, dt string"
)

TAG_ENTRY = T.StructType([T.StructField("added_on", T.TimestampNTZType(), True)])

TAB_META = T.StructType(
    [
        T.StructField("tab_id", T.LongType(), True),
        T.StructField("tag_map", T.MapType(T.StringType(), TAG_ENTRY, True), True),
    ]
)

BOT_EVENTS = _struct(
    "tab_id bigint, user_id bigint, node string, user_selected_option string,"
    " created_at timestamp, dt string"
)

INPUTS: dict[str, T.StructType] = {
    "chat_history": CHAT_HISTORY,
    "order_history": ORDER_HISTORY,
    "tab_meta": TAB_META,
    "bot_events": BOT_EVENTS,
}

# The mart, in declared column order (user_id first, row_computed_at second).
MART = _struct(
    "user_id bigint, row_computed_at timestamp, session_id string, landed_at timestamp,"
    " assigned_at timestamp, resolved_at timestamp, channel_id int, aht bigint,"
    " agent_id bigint, agent_email string, tl_name string, tl_email string,"
    " resolution_tag string, lrt bigint, rt_lrt bigint, status bigint, reopen_flag int,"
    " fr_given_by bigint, agent_frt bigint, frt bigint, frt_timestamp bigint, total_irs bigint,"
    " good_irs bigint, tab_id bigint, csat string, rated_at timestamp, tags string, node string,"
    " order_status bigint, reject_message_name string, city_name string, country_name string,"
    " res_name string, res_id bigint, platform string, clubbing_flag int, paytm_flag int,"
    " hybrid_flag int, otof_flag int, new_user_flag int, rpf_flag int, gold_order_flag int,"
    " karma_score string, ps_segment string, payment_method_type string,"
    " driver_partner string, single_serve_flag int, nps string, fe_assigned_flag int,"
    " order_acceptance_flag int, order_value_bucket string, user_paid_amount double,"
    " order_stage string, breach string, breach_time string, dt string"
)

QUALITY_REPORT = _struct(
    "dt string, duplicates_flag int, chat_freshness_flag int, rating_freshness_flag int,"
    " order_coverage_flag int"
)

# Columns that identify one chat assignment.
CHAT_KEY = ("user_id", "session_id", "assigned_at")
