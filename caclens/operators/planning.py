"""Deterministic assignment, sampling and budget planning.

Random draws use ``md5_uniform(key, seed)``: the same key always gets the
same value on any cluster layout, so samples and assignments are
reproducible and independent of partitioning and row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caclens.functions import md5_uniform, ratio, week_start

# Share of providers each channel brings, in order; used to assign labels.
CHANNEL_WEIGHTS = [
    ("paid_search", 0.35),
    ("organic", 0.28),
    ("referral", 0.18),
    ("partner", 0.12),
    ("social", 0.07),
]

# Share of sessions that lead to a contact request, per channel; used as sampling rates.
CONTACT_RATES = [
    ("paid_search", 0.12),
    ("organic", 0.17),
    ("referral", 0.21),
    ("partner", 0.16),
    ("social", 0.10),
]

# Planned budgets rise by this factor from the fourth quarter on.
Q4_UPLIFT = Decimal("1.15")


def weighted_label(u, weights: list[tuple[str, float]], default: str) -> F.Column:
    """The first label whose cumulative weight reaches ``u``, else ``default``."""
    expr = None
    cumulative = 0.0
    for label, weight in weights:
        cumulative += weight
        cond = u <= F.lit(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def weighted_assign(df: DataFrame, key: str, weights=CHANNEL_WEIGHTS, default: str = "social",
                    seed: int = 42, label_col: str = "assigned_channel") -> DataFrame:
    """One row per distinct key with a label drawn from fixed weights."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    # Draw once per row, then label: the CASE chain reads the draw many times.
    drawn = ids.select(key, md5_uniform(key, seed).alias("_u"))
    return drawn.select(key, weighted_label(F.col("_u"), weights, default).alias(label_col))


def stratified_sample(df: DataFrame, key: str, stratum: str, rates=CONTACT_RATES, seed: int = 43) -> DataFrame:
    """Keep a row when its key's draw is below its stratum's rate (0 for unknown strata).

    The rates are a fixed short list, inlined as a CASE expression; no join.
    """
    rate = None
    for value, r in rates:
        cond = F.col(stratum) == F.lit(value)
        rate = F.when(cond, F.lit(r)) if rate is None else rate.when(cond, F.lit(r))
    rate = rate.otherwise(F.lit(0.0))
    return df.where(md5_uniform(key, seed) < rate)


def budget_calendar(budgets: DataFrame, start: str = "2024-01-01", end: str = "2024-12-30",
                    uplift_from: str = "2024-10-01") -> DataFrame:
    """One planned-spend row per budget line and Monday between ``start`` and ``end``.

    The uplift is applied in exact decimal arithmetic and rounded to cents,
    half away from zero.
    """
    weeks = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 7 DAYS")))
    cal = budgets.select("channel", "campaign", "weekly_budget", weeks.alias("spend_date"))
    amount = F.when(F.col("spend_date") >= F.lit(uplift_from).cast("date"),
                    F.col("weekly_budget") * F.lit(Q4_UPLIFT)).otherwise(F.col("weekly_budget"))
    return cal.select("channel", "campaign", "spend_date",
                      F.round(amount, 2).cast("decimal(12,2)").alias("spend_usd"))


def budget_vs_actual(budgets: DataFrame, spend: DataFrame) -> DataFrame:
    """Planned against actual spend per channel and week, with variance."""
    planned = (budget_calendar(budgets).groupBy("channel", week_start("spend_date").alias("week"))
               .agg(F.sum("spend_usd").alias("planned")))
    actual = (spend.groupBy("channel", week_start("spend_date").alias("week"))
              .agg(F.sum("spend_usd").alias("actual")))
    p, a = planned.alias("p"), actual.alias("a")
    cond = F.col("p.channel").eqNullSafe(F.col("a.channel")) & F.col("p.week").eqNullSafe(F.col("a.week"))
    zero = F.lit(0).cast("decimal(22,2)")
    joined = p.join(a, cond, "full_outer").select(
        F.coalesce("p.channel", "a.channel").alias("channel"),
        F.coalesce("p.week", "a.week").alias("week"),
        F.coalesce(F.col("p.planned"), zero).cast("decimal(22,2)").alias("planned_usd"),
        F.coalesce(F.col("a.actual"), zero).cast("decimal(22,2)").alias("actual_usd"),
    )
    return joined.select(
        "*",
        (F.col("actual_usd") - F.col("planned_usd")).cast("decimal(23,2)").alias("variance_usd"),
    ).withColumn("variance_pct", ratio("variance_usd", "planned_usd", 4))


# Assumed elasticity of mission signups to spend: signups grow with spend ** 0.5.
RESPONSE_ELASTICITY = 0.5


def channel_response(current_signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Per clean channel: weekly spend and weekly mission signups, and the response scale.

    Mission signups are providers who accept insurance and are retained.
    With signups = a * spend ** e, the scale a is mission signups per week
    over (average weekly spend) ** e.
    """
    from caclens.functions import clean_channel

    s = (current_signups.select(clean_channel("referral_source").alias("channel"),
                                week_start("signup_date").alias("week"), "insurance_accepted", "active_6m")
         .where(F.col("channel").isNotNull() & F.col("week").isNotNull())
         .groupBy("channel").agg(
             F.count_if(F.col("insurance_accepted") & F.col("active_6m")).alias("mission_signups"),
             F.countDistinct("week").alias("signup_weeks")))
    p = (spend.select(clean_channel("channel").alias("channel"), week_start("spend_date").alias("week"),
                      "spend_usd")
         .where(F.col("channel").isNotNull() & F.col("week").isNotNull() & F.col("spend_usd").isNotNull())
         .groupBy("channel").agg(F.sum("spend_usd").alias("spend"), F.countDistinct("week").alias("spend_weeks")))
    j = s.join(p, "channel", "inner").where((F.col("spend") > 0) & (F.col("mission_signups") > 0))
    weekly_spend = F.col("spend").cast("double") / F.col("spend_weeks")
    weekly_mission = F.col("mission_signups").cast("double") / F.col("signup_weeks")
    return j.select("channel", weekly_spend.alias("weekly_spend"), weekly_mission.alias("weekly_mission"),
                    (weekly_mission / F.pow(weekly_spend, F.lit(RESPONSE_ELASTICITY))).alias("scale"))


def budget_reallocation(current_signups: DataFrame, spend: DataFrame, budgets: DataFrame,
                        tolerance: float = 0.005) -> DataFrame:
    """Move a fixed weekly budget between channels to lower the mission-adjusted cost.

    Each round gives a channel the share of the budget that it has of the
    mission signups bought by the last split, until no channel moves by
    ``tolerance`` dollars.  With the assumed response every round halves the
    distance (in logarithms) to the best split, so the rounds always end.  A
    planned channel without measured spend and mission signups keeps its
    budget.  The state is one row per channel, checkpointed each round.
    """
    from caclens.functions import clean_channel
    from caclens.session import checkpoint_root

    checkpoint_root(budgets.sparkSession)
    e = F.lit(RESPONSE_ELASTICITY)
    planned = (budgets.groupBy(F.coalesce(clean_channel("channel"), "channel").alias("channel"))
               .agg(F.coalesce(F.sum("weekly_budget").cast("double"), F.lit(0.0)).alias("planned_weekly")))
    response = channel_response(current_signups, spend).select("channel", "scale")
    measured = F.col("scale").isNotNull()
    every = Window.partitionBy(measured)
    state = (planned.join(response, "channel", "left")
             .withColumn("total", F.sum("planned_weekly").over(every))
             .withColumn("alloc", F.when(measured, F.avg("planned_weekly").over(every)).otherwise(F.col("planned_weekly")))
             .checkpoint())
    iterations, moved = 0, tolerance
    while moved >= tolerance:
        bought = F.col("scale") * F.pow("alloc", e)
        share = F.coalesce(F.try_divide(bought, F.sum(bought).over(every)), F.lit(0.0))
        state = (state.withColumn("new", F.when(measured, F.col("total") * share).otherwise(F.col("alloc")))
                 .withColumn("moved", F.abs(F.col("new") - F.col("alloc")))
                 .drop("alloc").withColumnRenamed("new", "alloc").checkpoint())
        moved = state.agg(F.max("moved")).first()[0] or 0.0
        iterations += 1
    mission_now = F.col("scale") * F.pow("planned_weekly", e)
    mission_new = F.col("scale") * F.pow("alloc", e)
    return state.select(
        "channel",
        F.round("planned_weekly", 2).alias("planned_weekly_usd"),
        F.round("alloc", 2).alias("proposed_weekly_usd"),
        F.round(mission_now, 4).alias("mission_signups_planned"),
        F.round(mission_new, 4).alias("mission_signups_proposed"),
        F.round(F.try_divide(F.col("planned_weekly"), mission_now), 2).alias("cac_mission_planned"),
        F.round(F.try_divide(F.col("alloc"), mission_new), 2).alias("cac_mission_proposed"),
        F.lit(iterations).alias("iterations"),
    )
