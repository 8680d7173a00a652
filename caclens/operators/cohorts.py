"""Signup cohorts and channel quality: insurance acceptance and retention.

Channel is the signup's referral source as delivered.  Every grouping here
is a plain aggregate over signup rows, so it runs as a partial aggregate
per partition followed by a small shuffle of group totals.  Window steps
(ranks, running totals, shares) run over those totals, never over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caclens.functions import count_flag, month_start, ratio, round_half_away, safe_divide, week_start

COHORT_GROWTH_COLUMNS = [
    "cohort_month", "channel", "cohort_size", "insurance_accepting", "retained_6m",
    "insurance_acceptance_rate", "retention_rate_6m", "retained_insurance_rate",
]


def cohort_assign(signups: DataFrame) -> DataFrame:
    """Each signup row tagged with its channel and monthly cohort."""
    return signups.select(
        "therapist_id",
        F.col("referral_source").alias("channel"),
        month_start("signup_date").alias("cohort_month"),
        "insurance_accepted", "active_6m",
    )


def cohort_retention_by_insurance(signups: DataFrame) -> DataFrame:
    """Six-month retention of each monthly cohort, apart for providers that accept insurance; NULL counts as no."""
    return (signups.groupBy(month_start("signup_date").alias("cohort_month"),
                            F.coalesce("insurance_accepted", F.lit(False)).alias("accepts_insurance"))
            .agg(F.count(F.lit(1)).alias("cohort_size"), count_flag("active_6m").alias("retained_6m"))
            .withColumn("retention_rate_6m", ratio("retained_6m", "cohort_size", 4)))


def cohort_growth(signups: DataFrame, sort: bool = True) -> DataFrame:
    """Monthly cohorts per channel: size, insurance, retention, insurance among retained."""
    ins, ret = F.col("insurance_accepted"), F.col("active_6m")
    agg = (cohort_assign(signups).groupBy("cohort_month", "channel")
           .agg(F.count(F.lit(1)).alias("cohort_size"),
                count_flag(ins).alias("insurance_accepting"),
                count_flag(ret).alias("retained_6m"),
                count_flag(ins & ret).alias("_both")))
    out = agg.select(
        "cohort_month", "channel", "cohort_size", "insurance_accepting", "retained_6m",
        ratio("insurance_accepting", "cohort_size", 4).alias("insurance_acceptance_rate"),
        ratio("retained_6m", "cohort_size", 4).alias("retention_rate_6m"),
        ratio("_both", "retained_6m", 4).alias("retained_insurance_rate"),
    )
    if sort:
        out = out.orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("channel"))
    return out


def cohort_growth_by_state(signups: DataFrame) -> DataFrame:
    """Monthly cohorts per state and channel with quality rates."""
    agg = (signups.groupBy(month_start("signup_date").alias("cohort_month"), F.col("state"),
                           F.col("referral_source").alias("channel"))
           .agg(F.count(F.lit(1)).alias("cohort_size"),
                count_flag("insurance_accepted").alias("_ins"),
                count_flag("active_6m").alias("_ret")))
    return agg.select(
        "cohort_month", "state", "channel", "cohort_size",
        ratio("_ins", "cohort_size", 4).alias("insurance_acceptance_rate"),
        ratio("_ret", "cohort_size", 4).alias("retention_rate_6m"),
    )


def channel_rates(signups: DataFrame, keys: list | None = None) -> DataFrame:
    """Signup rows and unrounded insurance and retention rates per group."""
    keys = keys or []
    agg = (signups.groupBy(*keys, F.col("referral_source").alias("channel"))
           .agg(F.count(F.lit(1)).alias("signups"),
                count_flag("insurance_accepted").alias("_ins"),
                count_flag("active_6m").alias("_ret")))
    return agg.select(
        *keys, "channel", "signups",
        safe_divide("_ins", "signups").alias("insurance_rate"),
        safe_divide("_ret", "signups").alias("retention_rate"),
    )


def quality_by_state(signups: DataFrame) -> DataFrame:
    """Volume, insurance acceptance and retention per state and channel."""
    r = channel_rates(signups, ["state"])
    return r.select(
        "state", "channel", "signups",
        round_half_away("insurance_rate", 4).alias("insurance_acceptance_rate"),
        round_half_away("retention_rate", 4).alias("retention_rate_6m"),
    )


def channel_quality_ranking(signups: DataFrame) -> DataFrame:
    """Channels ranked by insurance acceptance, then retention; ties share a rank."""
    r = channel_rates(signups)
    # One row per channel spelling: a handful of rows, so one window partition is fine.
    w = Window.orderBy(F.desc("insurance_rate"), F.desc("retention_rate"))
    return r.select(
        "channel", "signups",
        round_half_away("insurance_rate", 4).alias("insurance_acceptance_rate"),
        round_half_away("retention_rate", 4).alias("retention_rate_6m"),
        F.rank().over(w).cast("int").alias("quality_rank"),
    )


def channel_lift(signups: DataFrame, baseline: str = "paid_search") -> DataFrame:
    """Each channel's rates relative to a baseline channel's, minus one."""
    r = channel_rates(signups)
    # One row per channel spelling, so a window over all rows stays small;
    # it hands every row the baseline's rates without a join.
    everything = Window.partitionBy()
    is_base = F.col("channel") == F.lit(baseline)
    b_ins = F.max(F.when(is_base, F.col("insurance_rate"))).over(everything)
    b_ret = F.max(F.when(is_base, F.col("retention_rate"))).over(everything)
    return r.select(
        "channel",
        round_half_away(safe_divide("insurance_rate", b_ins) - F.lit(1.0), 4).alias("insurance_lift"),
        round_half_away(safe_divide("retention_rate", b_ret) - F.lit(1.0), 4).alias("retention_lift"),
    )


def insurance_retention_crosstab(signups: DataFrame) -> DataFrame:
    """Signup rows per channel and (insurance, retention) combination, NULLs kept."""
    return (signups.groupBy(F.col("referral_source").alias("channel"), "insurance_accepted", "active_6m")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def cumulative_signups(signups: DataFrame) -> DataFrame:
    """Running signups and retained signups per channel by week."""
    weekly = (signups.where(F.col("signup_date").isNotNull())
              .groupBy(F.col("referral_source").alias("channel"), week_start("signup_date").alias("signup_week"))
              .agg(F.count(F.lit(1)).alias("signups"), count_flag("active_6m").alias("_ret")))
    w = (Window.partitionBy("channel").orderBy("signup_week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.select(
        "channel", "signup_week", "signups",
        F.sum("signups").over(w).cast("bigint").alias("cumulative_signups"),
        F.sum("_ret").over(w).cast("bigint").alias("cumulative_retained"),
    )


def weekly_channel_mix(signups: DataFrame) -> DataFrame:
    """Each channel's share of the week's signup rows."""
    weekly = (signups.where(F.col("signup_date").isNotNull())
              .groupBy(week_start("signup_date").alias("signup_week"), F.col("referral_source").alias("channel"))
              .agg(F.count(F.lit(1)).alias("signups")))
    w = Window.partitionBy("signup_week")
    return weekly.select(
        "signup_week", "channel", "signups",
        ratio(F.col("signups"), F.sum("signups").over(w), 4).alias("share"),
    )


VISIT_BUCKETS = ("0", "1-9", "10-19", "20-29", "30+")


def visit_bucket(visits) -> F.Column:
    v = F.col(visits) if isinstance(visits, str) else visits
    return (F.when(v == 0, "0").when(v < 10, "1-9").when(v < 20, "10-19")
            .when(v < 30, "20-29").otherwise("30+"))


def early_visits(units: DataFrame, sessions: DataFrame, days: int = 60) -> DataFrame:
    """Per unit, session rows of its provider dated 0 to ``days`` days after signup.

    Sessions are first counted per (provider, date), which shrinks the hot
    provider's rows to one per day before the join.
    """
    per_day = (sessions.where(F.col("therapist_id").isNotNull() & F.col("session_date").isNotNull())
               .groupBy("therapist_id", "session_date").agg(F.count(F.lit(1)).alias("n")))
    u = units.select("therapist_id", "signup_date")
    cond = ((u["therapist_id"] == per_day["therapist_id"])
            & (per_day["session_date"] >= u["signup_date"])
            & (per_day["session_date"] <= F.date_add(u["signup_date"], days)))
    hits = (u.join(per_day, cond, "inner").groupBy(u["therapist_id"])
            .agg(F.sum("n").alias("visits")))
    return hits


def early_engagement_retention(current_signups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Retention by channel and number of page visits in the first sixty days."""
    units = current_signups.where(F.col("signup_date").isNotNull())
    visits = early_visits(units, sessions)
    tagged = units.join(visits, "therapist_id", "left").select(
        F.col("referral_source").alias("channel"),
        visit_bucket(F.coalesce(F.col("visits"), F.lit(0))).alias("bucket"),
        "active_6m",
    )
    agg = tagged.groupBy("channel", "bucket").agg(
        F.count(F.lit(1)).alias("providers"), count_flag("active_6m").alias("retained"))
    return agg.select("*", ratio("retained", "providers", 4).alias("retention_rate"))
