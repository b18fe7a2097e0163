"""Model checks on rows held out of training."""

from pyspark.sql import functions as F

from chatdesk.jobs import model_jobs as M
from chatdesk.plans.models import fit, held_out


def test_breach_risk_ranks_and_is_calibrated_per_fleet(spark, sf001):
    rows = M.breach_risk_data(spark, sf001).where(F.col("breached").isNotNull()).cache()
    fitted = fit(rows, M.BREACH_RISK)
    assert fitted.holdout_auc(rows) > 0.6
    fleets = fitted.score(rows.where(held_out(M.BREACH_RISK))).groupBy("partner_fleet").agg(
        F.avg("p_breach").alias("p"), F.avg("breached").alias("rate"), F.count(F.lit(1)).alias("n")
    )
    for fleet in fleets.where("partner_fleet is not null").collect():
        assert 0 < fleet["rate"] < 1
        assert abs(fleet["p"] - fleet["rate"]) < 0.05 + 2 * (fleet["rate"] * (1 - fleet["rate"]) / fleet["n"]) ** 0.5


def test_contact_propensity_is_calibrated_on_held_out_rows(spark, sf001):
    # In these tables the chance of a chat does not depend on the order, so
    # the check is calibration: held-out mean score near the held-out rate.
    rows = M.contact_data(spark, sf001).cache()
    scored = fit(rows, M.CONTACT).score(rows.where(held_out(M.CONTACT)))
    got = scored.agg(F.avg("p_contact").alias("p"), F.avg("contacted").alias("rate")).first()
    assert abs(got["p"] - got["rate"]) < 0.05


def test_low_csat_scores_every_mart_row(spark, sf0001):
    rows = M.low_csat_model(spark, sf0001).collect()
    assert rows and all(0.0 <= r["p_low_csat"] <= 1.0 for r in rows)
    assert any(not r["rated"] for r in rows)


def test_low_csat_is_calibrated_on_held_out_rows(spark, sf001):
    # Ratings here do not follow the mart's features either; check calibration.
    rows = M.low_csat_data(spark, sf001).where(F.col("low_csat").isNotNull()).cache()
    scored = fit(rows, M.LOW_CSAT).score(rows.where(held_out(M.LOW_CSAT)))
    got = scored.agg(F.avg("p_low_csat").alias("p"), F.avg("low_csat").alias("rate")).first()
    assert abs(got["p"] - got["rate"]) < 0.05
