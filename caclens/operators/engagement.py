"""Provider engagement and company-wide weekly scorecards.

Profiles that draw on several tables union narrow projections of each and
aggregate once, rather than joining per-table aggregates; the union feeds a
single partial-then-final aggregate, which also absorbs the hot provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caclens.functions import clean_channel, clean_state, count_flag, days_between, month_start, ratio, utc_date, week_start
from caclens.operators.current_state import latest_signups


def time_to_first_booking(providers: DataFrame, contacts: DataFrame, last_day: str) -> DataFrame:
    """Share of a channel's providers still waiting for a first booking, by days since signup.

    Providers without a booking by ``last_day`` count as waiting for as long as
    they were seen (Kaplan-Meier estimate).  Bookings shrink to one row per
    provider and day before they meet the providers.
    """
    end = F.lit(last_day).cast("date")
    booked = (contacts.where(F.col("converted") & (F.col("request_date") <= end))
              .select(F.col("therapist_id").alias("id"), "request_date").distinct())
    known = providers.where(F.col("signup_date") <= end).select("therapist_id", "signup_date", clean_channel("referral_source").alias("channel"))
    since = (F.col("therapist_id") == F.col("id")) & (F.col("request_date") >= F.col("signup_date"))
    first = known.join(booked, since, "left").groupBy("therapist_id", "channel", "signup_date").agg(F.min("request_date").alias("first"))
    waits = (first.groupBy("channel", days_between(F.coalesce("first", end), "signup_date").alias("days"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("first").alias("first_bookings")))
    longer = Window.partitionBy("channel").orderBy(F.desc("days"))
    waits = waits.select("channel", "days", F.sum("n").over(longer).alias("at_risk"), "first_bookings").where("first_bookings > 0")
    so_far = Window.partitionBy("channel").orderBy("days")
    left = 1 - F.col("first_bookings") / F.col("at_risk")
    return waits.withColumn("share_waiting", F.product(left).over(so_far))


def provider_features_as_known(signups: DataFrame, sessions: DataFrame, contacts: DataFrame, days: int = 60) -> DataFrame:
    """What was known of each provider ``days`` days after signup, with its later retention as the label.

    ``sessions`` and ``contacts`` have one row per id.  Only rows that landed by
    the end of that day count, so nothing learned later leaks into the features.
    Visits and requests are summed by provider and landing day before they meet
    the providers, which keeps the busiest provider small.
    """
    providers = latest_signups(signups).where(F.col("signup_date").isNotNull()).select("therapist_id", "signup_date", "active_6m")
    last = F.date_add("signup_date", days)
    dated = providers.select(F.col("therapist_id").alias("id"), F.col("signup_date").alias("signed"))
    known = latest_signups(signups.join(dated, (F.col("therapist_id") == F.col("id")) & (utc_date("loaded_at") <= F.date_add("signed", days))))
    events = (sessions.groupBy("therapist_id", utc_date("loaded_at").alias("landed"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.sum("page_views").alias("page_views"))
              .unionByName(contacts.groupBy("therapist_id", utc_date("loaded_at").alias("landed"))
                           .agg(F.count(F.lit(1)).alias("requests"), count_flag("converted").alias("bookings")), allowMissingColumns=True))
    counts = ["sessions", "page_views", "requests", "bookings"]
    seen = (providers.join(events, "therapist_id").where(F.col("landed") <= last)
            .groupBy("therapist_id").agg(*(F.sum(c).alias(c) for c in counts)))
    return (providers.join(known.select("therapist_id", "referral_source", "state", "insurance_accepted"), "therapist_id", "left")
            .join(seen, "therapist_id", "left")
            .select("therapist_id", "signup_date", "referral_source", "state", "insurance_accepted",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), "active_6m"))


def insured_supply_by_state(providers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Requests per insurance-accepting provider by state and month; high values show where such providers are scarce."""
    placed = providers.select("therapist_id", clean_state("state").alias("state"), "insurance_accepted", "signup_date")
    asked = (contacts.where(F.col("request_date").isNotNull()).groupBy("therapist_id", month_start("request_date").alias("request_month"))
             .agg(F.count(F.lit(1)).alias("n")).join(placed, "therapist_id").groupBy("state", "request_month").agg(F.sum("n").alias("requests")))
    supply = (placed.where("insurance_accepted and signup_date is not null")
              .groupBy(F.col("state").alias("home"), month_start("signup_date").alias("since")).agg(F.count(F.lit(1)).alias("n")))
    there = F.col("state").eqNullSafe(F.col("home")) & (F.col("since") <= F.col("request_month"))
    return (asked.join(supply, there, "left").groupBy("state", "request_month", "requests")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("insured_providers"))
            .withColumn("requests_per_provider", ratio("requests", "insured_providers", 2)))


def weekly_kpi_snapshot(signups: DataFrame, sessions: DataFrame, contacts: DataFrame,
                        spend: DataFrame) -> DataFrame:
    """Spend, signups, sessions, requests, bookings and cost per booking by week."""
    money = "decimal(12,2)"
    none_money = F.lit(None).cast(money)

    def part(df, date_col, spend_usd, signups_n, sessions_n, requests_n, bookings_n):
        return df.select(
            week_start(date_col).alias("week"),
            spend_usd.cast(money).alias("spend_usd"),
            F.lit(signups_n).cast("int").alias("is_signup"),
            F.lit(sessions_n).cast("int").alias("is_session"),
            F.lit(requests_n).cast("int").alias("is_request"),
            bookings_n.cast("int").alias("is_booking"),
        ).where(F.col("week").isNotNull())

    rows = (part(spend, "spend_date", F.col("spend_usd"), 0, 0, 0, F.lit(0))
            .unionByName(part(signups, "signup_date", none_money, 1, 0, 0, F.lit(0)))
            .unionByName(part(sessions, "session_date", none_money, 0, 1, 0, F.lit(0)))
            .unionByName(part(contacts, "request_date", none_money, 0, 0, 1,
                              F.when(F.col("converted"), 1).otherwise(0))))
    agg = rows.groupBy("week").agg(
        F.coalesce(F.sum("spend_usd"), F.lit(0)).cast("decimal(22,2)").alias("spend_usd"),
        F.sum("is_signup").cast("bigint").alias("signups"),
        F.sum("is_session").cast("bigint").alias("sessions"),
        F.sum("is_request").cast("bigint").alias("requests"),
        F.sum("is_booking").cast("bigint").alias("bookings"),
    )
    return agg.withColumn("cost_per_booking", ratio("spend_usd", "bookings", 2))


def therapist_engagement(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per provider: visits, pages viewed, first and last visit, requests and bookings."""
    s = sessions.where(F.col("therapist_id").isNotNull()).select(
        "therapist_id", F.lit(1).alias("is_session"), F.col("page_views").cast("bigint").alias("pv"),
        F.col("session_date").alias("d"), F.lit(0).alias("is_request"), F.lit(0).alias("is_booking"))
    c = contacts.where(F.col("therapist_id").isNotNull()).select(
        "therapist_id", F.lit(0).alias("is_session"), F.lit(None).cast("bigint").alias("pv"),
        F.lit(None).cast("date").alias("d"), F.lit(1).alias("is_request"),
        F.when(F.col("converted"), 1).otherwise(0).alias("is_booking"))
    return s.unionByName(c).groupBy("therapist_id").agg(
        F.sum("is_session").cast("bigint").alias("sessions"),
        F.sum("pv").alias("page_views_total"),
        F.min("d").alias("first_session_date"),
        F.max("d").alias("last_session_date"),
        F.sum("is_request").cast("bigint").alias("requests"),
        F.sum("is_booking").cast("bigint").alias("bookings"),
    )


def top_therapists_by_bookings(contacts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` providers with the most booked requests; ties by id."""
    per = (contacts.where(F.col("therapist_id").isNotNull())
           .groupBy("therapist_id").agg(count_flag("converted").alias("bookings"))
           .where(F.col("bookings") > 0))
    # A top-n report: orderBy + limit plans a per-partition top-n and a merge of n rows each.
    top = per.orderBy(F.desc("bookings"), F.asc("therapist_id")).limit(n)
    w = Window.orderBy(F.desc("bookings"), F.asc("therapist_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "therapist_id", "bookings")


def days_to_first_session(signups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Days from each provider's signup to the first visit of their page."""
    first_signup = (signups.where(F.col("therapist_id").isNotNull() & F.col("signup_date").isNotNull())
                    .groupBy("therapist_id").agg(F.min("signup_date").alias("signup_date")))
    first_visit = (sessions.where(F.col("therapist_id").isNotNull() & F.col("session_date").isNotNull())
                   .groupBy("therapist_id").agg(F.min("session_date").alias("first_session_date")))
    j = first_signup.join(first_visit, "therapist_id", "inner")
    return j.select("therapist_id", "signup_date", "first_session_date",
                    days_between("first_session_date", "signup_date").cast("int").alias("days_to_first_session"))
