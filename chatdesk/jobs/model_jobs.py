"""Model jobs: learn from the labelled rows, score every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.functions import csat_score
from chatdesk.jobs.common import inputs, seconds_from
from chatdesk.jobs.mart_jobs import mart_rows
from chatdesk.plans.chats import filter_chats
from chatdesk.plans.models import ModelSpec, fit, held_out, prepare
from chatdesk.plans.orders import prepared_orders, sla_breach
from chatdesk.sources.storage import fresh_folder


def _fit_and_score(spark: SparkSession, data: DataFrame, spec: ModelSpec) -> DataFrame:
    """Learn from the labelled rows and score all.

    Training reads the rows several times and scoring once more, so they are stored first.
    """
    path = fresh_folder(spark, "model-rows")
    data.write.parquet(path)
    stored = spark.read.schema(data.schema).parquet(path)
    return fit(stored.where(F.col(spec.label).isNotNull()), spec).score(stored)


LOW_CSAT = ModelSpec(
    key=("user_id", "session_id", "assigned_at", "tab_id", "dt"),
    label="low_csat",
    numeric=("aht", "frt", "agent_frt", "lrt", "total_irs", "good_irs", "reopen_flag", "fe_assigned_flag",
             "order_acceptance_flag", "user_paid_amount", "channel_id"),
    categorical=("order_stage", "breach", "breach_time", "tags", "node", "karma_score", "driver_partner",
                 "order_value_bucket", "platform", "payment_method_type", "resolution_tag"),
    score_name="p_low_csat",
)


def low_csat_data(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    rows = mart_rows(spark, data_dir, start, end)
    score = csat_score(F.col("csat"))
    return prepare(rows.withColumn("low_csat", F.when(score.isNotNull(), (score <= 2).cast("double"))), LOW_CSAT)


def low_csat_model(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Chance that a chat gets a rating of 1 or 2, learned from rated mart
    rows and scored for every row; `rated` tells which rows had a rating."""
    data = low_csat_data(spark, data_dir, start, end)
    scored = _fit_and_score(spark, data, LOW_CSAT)
    return scored.select(
        *LOW_CSAT.key, F.col("low_csat").isNotNull().alias("rated"), held_out(LOW_CSAT).alias("held_out"), "p_low_csat"
    )


BREACH_RISK = ModelSpec(
    key=("tab_id", "dt", "_row"),
    label="breached",
    numeric=("user_paid_amount", "kpt", "ddt", "edt", "created_hour", "partner_fleet",
             "clubbing_flag", "gold_order_flag", "new_user_flag", "single_serve_flag", "hybrid_flag"),
    categorical=("city_name", "platform", "payment_method_type", "user_karma_score", "ps_segment", "res_id"),
    score_name="p_breach",
)


def breach_risk_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order rows with attributes known once the restaurant accepts.

    Orders of the own fleet are judged by acceptance alone: those accepted in
    time count as kept.  The time to acceptance is no feature, since it decides
    that SLA by itself."""
    orders = inputs(spark, data_dir).orders.distinct()
    # Without a breach, an own-fleet order whose acceptance time is known was in time.
    accepted_in_time = (
        (F.col("logistics_partner_id") == 0)
        & F.col("created_at").isNotNull()
        & F.coalesce("linked_at", "rejected_at").isNotNull()
    )
    rows = sla_breach(prepared_orders(orders)).select(
        "*",
        F.xxhash64(*orders.columns).alias("_row"),
        F.when(F.col("breach").isNotNull(), (F.col("breach") != C.NO_BREACH).cast("double"))
        .when(accepted_in_time, F.lit(0.0))
        .alias("breached"),
        F.hour("created_at").alias("created_hour"),
        (F.col("logistics_partner_id") > 0).cast("double").alias("partner_fleet"),
    )
    return prepare(rows, BREACH_RISK)


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that an order row misses a delivery SLA, scored per order row."""
    data = breach_risk_data(spark, data_dir)
    return _fit_and_score(spark, data, BREACH_RISK).select("tab_id", "dt", "breached", held_out(BREACH_RISK).alias("held_out"), "p_breach")


CONTACT = ModelSpec(
    key=("tab_id",),
    label="contacted",
    numeric=("user_paid_amount", "kpt", "ddt", "edt", "accept_s", "deliver_late_s", "pickup_late_s",
             "rejected", "partner_fleet", "versions", "created_hour"),
    categorical=("city_name", "platform", "payment_method_type", "user_karma_score", "breach", "status"),
    score_name="p_contact",
)


def contact_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order (its latest partition's version) and whether any
    kept chat names it."""
    t = inputs(spark, data_dir)
    rows = sla_breach(prepared_orders(t.orders.where(F.col("tab_id").isNotNull())))
    latest = rows.groupBy("tab_id").agg(
        F.max(F.struct(*[F.col(c) for c in ["dt", *[c for c in rows.columns if c not in ("tab_id", "dt")]]])).alias("_b"),
        F.count(F.lit(1)).alias("versions"),
    ).select("tab_id", "versions", "_b.*")
    chatted = filter_chats(t.chats).select("tab_id").where(F.col("tab_id").isNotNull()).distinct()
    chatted = chatted.withColumn("contacted", F.lit(1.0))
    feats = latest.join(chatted, "tab_id", "left").select(
        "*",
        seconds_from(F.col("created_at"), F.col("linked_at")).alias("accept_s"),
        seconds_from(F.col("est_del_time"), F.col("delivered")).alias("deliver_late_s"),
        seconds_from(F.col("est_pickup_time"), F.col("picked")).alias("pickup_late_s"),
        F.col("rejected_at").isNotNull().cast("double").alias("rejected"),
        (F.col("logistics_partner_id") > 0).cast("double").alias("partner_fleet"),
        F.hour("created_at").alias("created_hour"),
    ).withColumn("contacted", F.coalesce(F.col("contacted"), F.lit(0.0)))
    return prepare(feats, CONTACT)


def contact_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that an order leads to a support chat, scored per order."""
    data = contact_data(spark, data_dir)
    return _fit_and_score(spark, data, CONTACT).select("tab_id", "contacted", held_out(CONTACT).alias("held_out"), "p_contact")
