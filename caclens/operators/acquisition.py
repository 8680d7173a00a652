"""Acquisition cost: spend against signups by channel, week or all time.

Spend has no key to signups; the two meet only after each side has been
aggregated to (channel, week) or channel.  Aggregating first keeps the join
to a few thousand rows whatever the input size, and the partial aggregates
run before any shuffle, so a hot channel or provider costs nothing extra.
Channel values are compared exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caclens.functions import count_flag, month_start, ratio, round_half_away, safe_divide, utc_date, week_start

CAC_BY_CHANNEL_COLUMNS = [
    "channel", "signup_week", "total_spend_usd", "therapists_acquired",
    "insurance_accepting_signups", "retained_6m_signups", "cac_all",
    "cac_insurance_accepting", "cac_retained_6m", "insurance_acceptance_rate",
    "retention_rate_6m",
]

CHANNEL_SUMMARY_COLUMNS = [
    "channel", "total_spend_usd", "total_signups", "insurance_accepting",
    "retained_6m", "retained_and_insurance", "cac_raw", "cac_insurance_adjusted",
    "cac_mission_adjusted", "insurance_acceptance_rate", "retention_rate_6m",
    "cac_inflation_factor",
]


def spend_weekly(spend: DataFrame, week_col: str = "spend_week") -> DataFrame:
    """Exact spend per channel and week over all campaigns."""
    return (spend.groupBy(F.col("channel"), week_start("spend_date").alias(week_col))
            .agg(F.sum("spend_usd").alias("total_spend_usd")))


def signups_weekly(signups: DataFrame) -> DataFrame:
    """Signup rows and quality counts per channel (= referral source) and week."""
    return (signups.groupBy(F.col("referral_source").alias("channel"),
                            week_start("signup_date").alias("signup_week"))
            .agg(F.count(F.lit(1)).alias("therapists_acquired"),
                 count_flag("insurance_accepted").alias("insurance_accepting_signups"),
                 count_flag("active_6m").alias("retained_6m_signups")))


def spend_total(spend: DataFrame) -> DataFrame:
    """All-time spend per channel; no date filter."""
    return spend.groupBy("channel").agg(F.sum("spend_usd").alias("total_spend_usd"))


def signups_total(signups: DataFrame) -> DataFrame:
    """All-time signup rows and quality counts per channel."""
    ins, ret = F.col("insurance_accepted"), F.col("active_6m")
    return (signups.groupBy(F.col("referral_source").alias("channel"))
            .agg(F.count(F.lit(1)).alias("total_signups"),
                 count_flag(ins).alias("insurance_accepting"),
                 count_flag(ret).alias("retained_6m"),
                 count_flag(ins & ret).alias("retained_and_insurance")))


def cac_metrics(weekly: DataFrame) -> DataFrame:
    """Weekly cost and quality rates from a signups-weekly row with its spend."""
    spend = F.col("total_spend_usd")
    n = F.col("therapists_acquired")
    return weekly.select(
        "channel", "signup_week", "total_spend_usd", "therapists_acquired",
        "insurance_accepting_signups", "retained_6m_signups",
        ratio(spend, n, 2).alias("cac_all"),
        ratio(spend, "insurance_accepting_signups", 2).alias("cac_insurance_accepting"),
        ratio(spend, "retained_6m_signups", 2).alias("cac_retained_6m"),
        ratio("insurance_accepting_signups", n, 4).alias("insurance_acceptance_rate"),
        ratio("retained_6m_signups", n, 4).alias("retention_rate_6m"),
    )


def join_weekly_spend(signup_weeks: DataFrame, spend_weeks: DataFrame) -> DataFrame:
    """Left join signup weeks to spend weeks; spend in weeks without signups is lost."""
    s = signup_weeks.alias("s")
    p = spend_weeks.alias("p")
    cond = (F.col("s.channel") == F.col("p.channel")) & (F.col("s.signup_week") == F.col("p.spend_week"))
    return s.join(p, cond, "left").select("s.*", F.col("p.total_spend_usd"))


def cac_by_channel(signups: DataFrame, spend: DataFrame, sort: bool = True) -> DataFrame:
    """Weekly acquisition cost per channel, one row per channel-week with a signup."""
    out = cac_metrics(join_weekly_spend(signups_weekly(signups), spend_weekly(spend)))
    if sort:
        out = out.orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("signup_week"))
    return out


def cac_by_channel_monthly(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Monthly acquisition cost per channel; a spend row counts in the month of its own date."""
    months = (signups.groupBy(F.col("referral_source").alias("channel"), month_start("signup_date").alias("signup_week"))
              .agg(F.count(F.lit(1)).alias("therapists_acquired"),
                   count_flag("insurance_accepted").alias("insurance_accepting_signups"),
                   count_flag("active_6m").alias("retained_6m_signups")))
    spent = (spend.groupBy("channel", month_start("spend_date").alias("spend_week"))
             .agg(F.sum("spend_usd").alias("total_spend_usd")))
    return (cac_metrics(join_weekly_spend(months, spent)).withColumnRenamed("signup_week", "signup_month")
            .orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("signup_month")))


def cac_restatements(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """The monthly cost report as it stood at the end of each month in which rows landed.

    Both sources are counted once, by channel, month and landing month; running
    sums over the landing months then give every report.  Spend that landed
    before a month's first signup counts from that signup on.
    """
    landed = month_start(utc_date("loaded_at")).alias("as_of_month")
    n, amount = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(22,2)")
    counted = (signups.groupBy(F.col("referral_source").alias("channel"), month_start("signup_date").alias("signup_month"), landed)
               .agg(F.count(F.lit(1)).alias("n")))
    spent = (spend.groupBy("channel", month_start("spend_date").alias("signup_month"), landed)
             .agg(F.sum("spend_usd").cast("decimal(22,2)").alias("amount")))
    months = counted.select("as_of_month").union(spent.select("as_of_month")).agg(F.collect_set("as_of_month")).scalar()
    reports = counted.groupBy("channel", "signup_month").agg(F.min("as_of_month").alias("first")).withColumn("months", months).select(
        "channel", "signup_month", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("as_of_month"),
        n.alias("n"), amount.alias("amount"), F.lit(True).alias("reported"))
    rows = reports.unionByName(counted.select("*", amount.alias("amount"), F.lit(False).alias("reported"))).unionByName(
        spent.where("channel is not null and signup_month is not null").select("*", n.alias("n"), F.lit(False).alias("reported")))
    rows = rows.groupBy("channel", "signup_month", "as_of_month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("reported").alias("reported"))
    over = Window.partitionBy("channel", "signup_month").orderBy("as_of_month")
    spend_so_far, signups_so_far = F.sum("amount").over(over).cast("decimal(22,2)"), F.sum("n").over(over).cast("bigint")
    stood = rows.select("as_of_month", "channel", "signup_month", "reported", spend_so_far.alias("total_spend_usd"),
                        signups_so_far.alias("therapists_acquired")).where("reported").drop("reported")
    stood = stood.withColumn("cac_all", ratio("total_spend_usd", "therapists_acquired", 2))
    return stood.withColumn("cac_change", round_half_away(F.col("cac_all") - F.lag("cac_all").over(over), 2))


def executive_totals(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Signups and cost split, or not, by state, channel and month: all eight ways in one table.

    ``by_state``, ``by_channel`` and ``by_month`` tell a subtotal from a group
    whose own key is NULL.  Spend has no state, so rows split by state have none.
    """
    split = lambda column: (F.grouping(column) == 0)
    counts = (signups.select("state", F.col("referral_source").alias("channel"), month_start("signup_date").alias("signup_month"),
                             "insurance_accepted", "active_6m")
              .cube("state", "channel", "signup_month")
              .agg(split("state").alias("by_state"), split("channel").alias("by_channel"), split("signup_month").alias("by_month"),
                   F.count(F.lit(1)).alias("total_signups"), count_flag("insurance_accepted").alias("insurance_accepting"),
                   count_flag("active_6m").alias("retained_6m"),
                   count_flag(F.col("insurance_accepted") & F.col("active_6m")).alias("retained_and_insurance")))
    spent = (spend.select("channel", month_start("spend_date").alias("month"), "spend_usd").cube("channel", "month")
             .agg(split("channel").alias("p_channel"), split("month").alias("p_month"),
                  F.sum("spend_usd").cast("decimal(22,2)").alias("total_spend_usd"))
             .where("(channel is not null or not p_channel) and (month is not null or not p_month)")
             .withColumnRenamed("channel", "spend_channel"))
    same = (~F.col("by_state") & (F.col("by_channel") == F.col("p_channel")) & (F.col("by_month") == F.col("p_month"))
            & F.col("channel").eqNullSafe(F.col("spend_channel")) & F.col("signup_month").eqNullSafe(F.col("month")))
    return counts.join(spent, same, "left").select(
        "by_state", "by_channel", "by_month", "state", "channel", "signup_month",
        "total_signups", "insurance_accepting", "retained_6m", "retained_and_insurance",
        ratio("insurance_accepting", "total_signups", 4).alias("insurance_acceptance_rate"),
        ratio("retained_6m", "total_signups", 4).alias("retention_rate_6m"), "total_spend_usd",
        ratio("total_spend_usd", "retained_and_insurance", 0).alias("cac_mission_adjusted"))


def summary_metrics(totals: DataFrame) -> DataFrame:
    """All-time cost per signup, per insurance-accepting and per mission signup."""
    spend = F.col("total_spend_usd")
    n = F.col("total_signups")
    both = F.col("retained_and_insurance")
    return totals.select(
        "channel", "total_spend_usd", "total_signups", "insurance_accepting",
        "retained_6m", "retained_and_insurance",
        ratio(spend, n, 0).alias("cac_raw"),
        ratio(spend, "insurance_accepting", 0).alias("cac_insurance_adjusted"),
        ratio(spend, both, 0).alias("cac_mission_adjusted"),
        ratio("insurance_accepting", n, 4).alias("insurance_acceptance_rate"),
        ratio("retained_6m", n, 4).alias("retention_rate_6m"),
        # Both quotients stay unrounded doubles; simplifying the fraction
        # would lose the NULL for missing spend and change rounded values.
        ratio(safe_divide(spend, both), safe_divide(spend, n), 2).alias("cac_inflation_factor"),
    )


def channel_summary(signups: DataFrame, spend: DataFrame, sort: bool = True) -> DataFrame:
    """All-time per-channel summary, cheapest mission-adjusted cost first."""
    s = signups_total(signups).alias("s")
    p = spend_total(spend).alias("p")
    totals = s.join(p, F.col("s.channel") == F.col("p.channel"), "left").select(
        "s.*", F.col("p.total_spend_usd"))
    out = summary_metrics(totals)
    if sort:
        out = out.orderBy(F.asc_nulls_last("cac_mission_adjusted"), F.asc_nulls_last("channel"))
    return out


def in_period(df: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """Rows whose date lies in [start, end]; NULL dates are outside."""
    return df.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def channel_summary_for_period(signups: DataFrame, spend: DataFrame, start: str, end: str) -> DataFrame:
    """The channel summary over signups and spend dated within one period."""
    return channel_summary(in_period(signups, "signup_date", start, end),
                           in_period(spend, "spend_date", start, end))


def spend_reconciliation(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Per spend channel: spend the weekly mart attributes to signup weeks, and the rest."""
    weeks = (signups.select(F.col("referral_source").alias("channel"),
                            week_start("signup_date").alias("week"))
             .where(F.col("channel").isNotNull() & F.col("week").isNotNull())
             .distinct()
             .withColumn("matched", F.lit(True)))
    per_week = (spend.where(F.col("spend_usd").isNotNull())
                .groupBy("channel", week_start("spend_date").alias("week"))
                .agg(F.sum("spend_usd").alias("amount")))
    channels = spend.select("channel").distinct()
    tagged = per_week.join(weeks, ["channel", "week"], "left")
    sums = tagged.groupBy("channel").agg(
        F.sum("amount").alias("total"),
        F.sum(F.when(F.col("matched"), F.col("amount"))).alias("matched"),
        F.sum(F.when(F.col("matched").isNull(), F.col("amount"))).alias("unmatched"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    out = channels.join(sums, channels["channel"].eqNullSafe(sums["channel"]), "left").select(
        channels["channel"],
        F.coalesce(sums["total"], zero).cast("decimal(22,2)").alias("total_spend_usd"),
        F.coalesce(sums["matched"], zero).cast("decimal(22,2)").alias("matched_spend_usd"),
        F.coalesce(sums["unmatched"], zero).cast("decimal(22,2)").alias("unmatched_spend_usd"),
    )
    return out.withColumn("unmatched_share", ratio("unmatched_spend_usd", "total_spend_usd", 4))


def cac_rolling_4w(signups: DataFrame, spend: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing four-week cost per signup per channel, at each week with signups.

    Both sides are reduced to (channel, week) first; the window then runs
    over at most one row per channel and week.
    """
    s = (signups.where(F.col("referral_source").isNotNull() & F.col("signup_date").isNotNull())
         .groupBy(F.col("referral_source").alias("channel"), week_start("signup_date").alias("week"))
         .agg(F.count(F.lit(1)).alias("n")))
    p = (spend.where(F.col("channel").isNotNull() & F.col("spend_date").isNotNull())
         .groupBy("channel", week_start("spend_date").alias("week"))
         .agg(F.sum("spend_usd").alias("amount")))
    both = s.join(p, ["channel", "week"], "full_outer")
    span = 7 * (weeks - 1)
    w = (Window.partitionBy("channel").orderBy(F.unix_date("week"))
         .rangeBetween(-span, 0))
    rolled = both.select(
        "channel", "week", "n",
        F.sum("n").over(w).cast("bigint").alias("signups_4w"),
        F.sum("amount").over(w).cast("decimal(22,2)").alias("spend_4w"),
    )
    return rolled.where(F.col("n").isNotNull()).select(
        "channel", F.col("week").alias("signup_week"), "signups_4w", "spend_4w",
        ratio("spend_4w", "signups_4w", 2).alias("rolling_cac"),
    )


def cac_week_over_week(cac_weekly: DataFrame) -> DataFrame:
    """Change of weekly cost per signup against the same channel's previous calendar week."""
    rows = cac_weekly.where(F.col("channel").isNotNull() & F.col("signup_week").isNotNull())
    w = Window.partitionBy("channel").orderBy("signup_week")
    prev_week = F.lag("signup_week").over(w)
    prev_cac = F.when(F.datediff(F.col("signup_week"), prev_week) == 7, F.lag("cac_all").over(w))
    out = rows.select("channel", "signup_week", "cac_all", prev_cac.alias("prev_cac_all"))
    return out.withColumn(
        "change_pct", ratio(F.col("cac_all") - F.col("prev_cac_all"), F.col("prev_cac_all"), 4))


def cac_rank_by_metric(summary: DataFrame) -> DataFrame:
    """Rank of each channel by raw, insurance-adjusted and mission-adjusted cost."""
    # One row per channel spelling: a small table, ranked in one window partition.
    def rank_of(metric: str) -> F.Column:
        w = Window.orderBy(F.asc_nulls_last(metric))
        return F.when(F.col(metric).isNotNull(), F.rank().over(w)).cast("int")

    ranked = summary.select("channel", rank_of("cac_raw").alias("rank_raw"),
                            rank_of("cac_insurance_adjusted").alias("rank_insurance"),
                            rank_of("cac_mission_adjusted").alias("rank_mission"))
    return ranked.withColumn("rank_shift", (F.col("rank_raw") - F.col("rank_mission")).cast("int"))


def spend_by_campaign_weekly(spend: DataFrame) -> DataFrame:
    """Spend lines and exact spend per campaign and week."""
    return (spend.groupBy("campaign", week_start("spend_date").alias("spend_week"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("spend_usd").alias("total_spend_usd")))
