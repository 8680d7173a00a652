"""Queries with no fixed output, tested by their properties and held-out accuracy."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from caclens.operators import current_state, models, planning
from caclens.sources.raw import Sources


def test_reallocation_keeps_budget_and_buys_more_mission_signups(spark, sf001):
    src = Sources(spark, sf001)
    out = planning.budget_reallocation(current_state.latest_signups(src.signups), src.spend, src.budgets).collect()
    assert out
    planned = sum(r.planned_weekly_usd for r in out)
    proposed = sum(r.proposed_weekly_usd for r in out)
    assert math.isclose(planned, proposed, rel_tol=1e-6, abs_tol=0.05)
    measured = [r for r in out if r.mission_signups_planned is not None]
    assert sum(r.mission_signups_proposed for r in measured) >= sum(r.mission_signups_planned for r in measured) - 1e-6
    assert all(r.proposed_weekly_usd >= 0 for r in out)
    everything = src.budgets.agg(F.sum("weekly_budget")).first()[0]
    assert math.isclose(planned, everything, abs_tol=0.05)


def test_reallocation_ends_at_the_best_split(spark):
    """With signups growing as the square root of spend, the best shares go by the squared response."""
    day = date(2024, 1, 1)
    signups = spark.createDataFrame(
        [(f"{c}{i}", day, c, True, True) for c, n in (("organic", 4), ("social", 8)) for i in range(n)],
        "therapist_id string, signup_date date, referral_source string, insurance_accepted boolean, active_6m boolean")
    spend = spark.createDataFrame([("organic", day, 100), ("social", day, 100)], "channel string, spend_date date, spend_usd int")
    budgets = spark.createDataFrame([("organic", 90), ("social", 10), ("partner", 100), ("billboard", 5)], "channel string, weekly_budget int")
    out = {r.channel: r.proposed_weekly_usd for r in planning.budget_reallocation(signups, spend, budgets).collect()}
    assert out["organic"] + out["social"] == 100 and abs(out["social"] - 80) < 0.02
    assert (out["partner"], out["billboard"]) == (100, 5)


def test_conversion_model_beats_the_constant_share(spark, scratch_dir, sf001):
    src = Sources(spark, sf001)
    scores, _model, auc = models.contact_conversion_model(src.sessions, src.contacts,
                                                          model_path=f"{scratch_dir}/conversion")
    assert scores.select("request_id").distinct().count() == scores.count()
    labels = current_state.first_contacts(src.contacts).select("request_id", "converted")
    j = scores.join(labels, "request_id").where(F.col("converted").isNotNull())
    share = j.where(~F.col("in_holdout")).agg(F.avg(F.col("converted").cast("double"))).first()[0]
    hold = j.where(F.col("in_holdout"))
    eps = 1e-12

    def log_loss(p):
        y = F.col("converted").cast("double")
        return F.avg(-(y * F.log(F.greatest(p, F.lit(eps))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(eps)))))

    r = hold.agg(log_loss(F.col("p_converted")).alias("model"), log_loss(F.lit(share)).alias("const")).first()
    assert r.model <= r.const + 1e-9
    assert 0.0 <= auc <= 1.0
