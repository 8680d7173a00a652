"""Analytic reports over the staged sources: trends, rankings, profiles, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.operators import (
    acquisition,
    cohorts,
    current_state,
    engagement,
    funnel,
    planning,
    sketches,
    statistics,
)
from caclens.plans.checks import _CURRENT_SIGNUPS, clean_channel_sql
from caclens.plans.marts import CAC_BY_CHANNEL_SQL, CHANNEL_SUMMARY_SQL, _contacts, _sessions, _signups, _spend
from caclens.plans.storage import FIRST_CONTACTS_SQL, SESSIONS_INCREMENTAL_LOAD_SQL
from caclens.sources.raw import Sources
from caclens.sources.tables import store_for


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.latest_signups(Sources(spark, source_dir).signups)


def channel_quality_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.channel_quality_ranking(_signups(spark, source_dir))


def channel_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.channel_lift(_signups(spark, source_dir), baseline="paid_search")


def quality_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.quality_by_state(_signups(spark, source_dir))


def cohort_growth_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_growth_by_state(_signups(spark, source_dir))


def cac_by_channel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition cost per channel and month, for executive review."""
    return acquisition.cac_by_channel_monthly(_signups(spark, source_dir), _spend(spark, source_dir))


def cac_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's reported acquisition cost changed as late rows landed."""
    src = Sources(spark, source_dir)
    return acquisition.cac_restatements(src.signups, src.spend)


def executive_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signups and mission-adjusted cost with every subtotal by state, channel and month."""
    return acquisition.executive_totals(_signups(spark, source_dir), _spend(spark, source_dir))


def provider_features_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows for retention models: what was known of each provider sixty days after signup."""
    src = Sources(spark, source_dir)
    return engagement.provider_features_as_known(src.signups, current_state.first_sessions(src.sessions), current_state.first_contacts(src.contacts))


def insured_supply_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient requests per insurance-accepting provider by state and month."""
    return engagement.insured_supply_by_state(_current(spark, source_dir), current_state.first_contacts(Sources(spark, source_dir).contacts))


# The last day on which bookings were observed.
LAST_DAY_SEEN = "2024-12-31"


def time_to_first_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long the providers of each channel wait for their first booked session."""
    return engagement.time_to_first_booking(_current(spark, source_dir), _contacts(spark, source_dir), LAST_DAY_SEEN)


# Periods, in days, for which active providers are reported.
ACTIVE_PERIODS = (1, 7, 28, 364)


def active_providers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated active providers up to each day, answered from stored daily sketches."""
    daily = store_for(spark, source_dir).write(sketches.daily_provider_sketches(_sessions(spark, source_dir)), "daily_provider_sketches")
    first = F.explode(F.array(*(F.date_sub("session_date", n - 1) for n in ACTIVE_PERIODS)))
    return sketches.active_providers(daily, daily.select(first.alias("first_day"), F.col("session_date").alias("last_day")))


def cohort_retention_by_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether providers that accept insurance also stay longer, per monthly cohort."""
    return cohorts.cohort_retention_by_insurance(_signups(spark, source_dir))


def funnel_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly funnel per state, by each provider's latest known state."""
    return funnel.funnel_by_state(_sessions(spark, source_dir), _contacts(spark, source_dir), _current(spark, source_dir))


def insurance_retention_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.insurance_retention_crosstab(_signups(spark, source_dir))


def cumulative_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cumulative_signups(_signups(spark, source_dir))


def weekly_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.weekly_channel_mix(_signups(spark, source_dir))


def early_engagement_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.early_engagement_retention(_current(spark, source_dir), _sessions(spark, source_dir))


def weighted_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.weighted_assign(_signups(spark, source_dir), "therapist_id", seed=42)


def stratified_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.stratified_sample(_sessions(spark, source_dir), "session_id", "channel", seed=43)


def budget_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.budget_calendar(Sources(spark, source_dir).budgets)


def budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.budget_vs_actual(Sources(spark, source_dir).budgets, _spend(spark, source_dir))


def spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.spend_reconciliation(_signups(spark, source_dir), _spend(spark, source_dir))


def cac_rolling_4w(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.cac_rolling_4w(_signups(spark, source_dir), _spend(spark, source_dir))


def cac_week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    weekly = acquisition.cac_by_channel(_signups(spark, source_dir), _spend(spark, source_dir), sort=False)
    return acquisition.cac_week_over_week(weekly)


def cac_rank_by_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = acquisition.channel_summary(_signups(spark, source_dir), _spend(spark, source_dir), sort=False)
    return acquisition.cac_rank_by_metric(summary)


def spend_by_campaign_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.spend_by_campaign_weekly(_spend(spark, source_dir))


def weekly_kpi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.weekly_kpi_snapshot(_signups(spark, source_dir), _sessions(spark, source_dir),
                                          _contacts(spark, source_dir), _spend(spark, source_dir))


def therapist_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.therapist_engagement(_sessions(spark, source_dir), _contacts(spark, source_dir))


def top_therapists_by_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.top_therapists_by_bookings(_contacts(spark, source_dir), n=20)


def days_to_first_session(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.days_to_first_session(_signups(spark, source_dir), _sessions(spark, source_dir))


def session_cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.session_cohort_funnel(_sessions(spark, source_dir), _contacts(spark, source_dir))


def funnel_dropped_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_dropped_requests(_sessions(spark, source_dir), _contacts(spark, source_dir))


def requests_per_session_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.requests_per_session_histogram(_sessions(spark, source_dir), _contacts(spark, source_dir))


def approx_active_therapists_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_active_therapists_weekly(_sessions(spark, source_dir))


def page_views_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.page_views_quantiles(_sessions(spark, source_dir))


def days_to_request_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.days_to_request_quantiles(_sessions(spark, source_dir), _contacts(spark, source_dir))


def heavy_hitter_therapists(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitter_therapists(_sessions(spark, source_dir), min_share=0.01)


def rate_confidence_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.rate_confidence_bootstrap(_current(spark, source_dir), replicates=200)


def spend_response_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    weekly = acquisition.cac_by_channel(_signups(spark, source_dir), _spend(spark, source_dir), sort=False)
    points = (weekly.where(F.col("channel").isNotNull() & F.col("signup_week").isNotNull()
                           & F.col("total_spend_usd").isNotNull())
              .select("channel", F.col("total_spend_usd").cast("double").alias("x"),
                      F.col("therapists_acquired").cast("double").alias("y")))
    return statistics.spend_response_fit(points)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

def _r(num: str, den: str, digits: int) -> str:
    """Rounded ratio of doubles, NULL for a zero or NULL divisor."""
    scale = 10 ** digits
    return f"round(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * {scale}) / {scale}"


_CHANNEL_RATES = """
rates AS (
  SELECT referral_source AS channel, count(*) AS signups,
         CAST(sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS ins,
         CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS ret
  FROM therapist_signups GROUP BY 1)
"""

CHANNEL_QUALITY_RANKING_SQL = f"""
WITH {_CHANNEL_RATES}
SELECT channel, signups, round(ins * 10000) / 10000 AS insurance_acceptance_rate,
       round(ret * 10000) / 10000 AS retention_rate_6m,
       CAST(rank() OVER (ORDER BY ins DESC, ret DESC) AS INTEGER) AS quality_rank
FROM rates
"""

CHANNEL_LIFT_SQL = f"""
WITH {_CHANNEL_RATES},
base AS (SELECT max(ins) AS b_ins, max(ret) AS b_ret FROM rates WHERE channel = 'paid_search')
SELECT channel,
       round((ins / nullif(b_ins, 0) - 1) * 10000) / 10000 AS insurance_lift,
       round((ret / nullif(b_ret, 0) - 1) * 10000) / 10000 AS retention_lift
FROM rates, base
"""

QUALITY_BY_STATE_SQL = f"""
SELECT state, referral_source AS channel, count(*) AS signups,
       {_r("sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END)", "count(*)", 4)} AS insurance_acceptance_rate,
       {_r("sum(CASE WHEN active_6m THEN 1 ELSE 0 END)", "count(*)", 4)} AS retention_rate_6m
FROM therapist_signups GROUP BY 1, 2
"""

COHORT_GROWTH_BY_STATE_SQL = f"""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, state, referral_source AS channel,
       count(*) AS cohort_size,
       {_r("sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END)", "count(*)", 4)} AS insurance_acceptance_rate,
       {_r("sum(CASE WHEN active_6m THEN 1 ELSE 0 END)", "count(*)", 4)} AS retention_rate_6m
FROM therapist_signups GROUP BY 1, 2, 3
"""

CAC_BY_CHANNEL_MONTHLY_SQL = f"""
SELECT m.*, {_r("total_spend_usd", "therapists_acquired", 2)} AS cac_all,
       {_r("total_spend_usd", "insurance_accepting_signups", 2)} AS cac_insurance_accepting,
       {_r("total_spend_usd", "retained_6m_signups", 2)} AS cac_retained_6m,
       {_r("insurance_accepting_signups", "therapists_acquired", 4)} AS insurance_acceptance_rate,
       {_r("retained_6m_signups", "therapists_acquired", 4)} AS retention_rate_6m
FROM (SELECT channel, signup_month,
             (SELECT CAST(sum(spend_usd) AS DECIMAL(22,2)) FROM marketing_spend x
              WHERE x.channel = g.channel AND date_trunc('month', x.spend_date) = g.signup_month) AS total_spend_usd,
             therapists_acquired, insurance_accepting_signups, retained_6m_signups
      FROM (SELECT referral_source AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
                   count(*) AS therapists_acquired, count(*) FILTER (insurance_accepted) AS insurance_accepting_signups,
                   count(*) FILTER (active_6m) AS retained_6m_signups
            FROM therapist_signups GROUP BY ALL) g) m
"""

COHORT_RETENTION_BY_INSURANCE_SQL = f"""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, insurance_accepted IS TRUE AS accepts_insurance,
       count(*) AS cohort_size, count(*) FILTER (active_6m) AS retained_6m,
       {_r("count(*) FILTER (active_6m)", "count(*)", 4)} AS retention_rate_6m
FROM therapist_signups GROUP BY 1, 2
"""

FUNNEL_BY_STATE_SQL = f"""
WITH {_CURRENT_SIGNUPS},
visits AS (SELECT d.session_id, t.state, CAST(date_trunc('week', d.session_date) AS DATE) AS session_week
           FROM directory_sessions d LEFT JOIN current_signups t USING (therapist_id)),
weeks AS (SELECT state, session_week, count(*) AS total_sessions FROM visits GROUP BY ALL),
asked AS (SELECT v.state, date_trunc('week', r.request_date) AS week, count(*) AS n, count(*) FILTER (r.converted) AS booked
          FROM contact_requests r JOIN visits v USING (session_id) GROUP BY ALL),
counted AS (SELECT w.*, coalesce(a.n, 0) AS contact_requests, coalesce(a.booked, 0) AS booked_sessions
            FROM weeks w LEFT JOIN asked a ON a.state = w.state AND a.week = w.session_week)
SELECT *, {_r("contact_requests", "total_sessions", 4)} AS session_to_contact_rate,
       {_r("booked_sessions", "contact_requests", 4)} AS contact_to_booked_rate,
       {_r("booked_sessions", "total_sessions", 4)} AS full_funnel_rate
FROM counted
"""

INSURANCE_RETENTION_CROSSTAB_SQL = """
SELECT referral_source AS channel, insurance_accepted, active_6m, count(*) AS n_rows
FROM therapist_signups GROUP BY 1, 2, 3
"""


def _u(key: str, seed: str) -> str:
    """DuckDB form of the md5 uniform draw."""
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


WEIGHTED_ASSIGN_SQL = f"""
WITH ids AS (SELECT DISTINCT therapist_id FROM therapist_signups WHERE therapist_id IS NOT NULL),
u AS (SELECT therapist_id, {_u("therapist_id", "42")} AS u FROM ids)
SELECT therapist_id,
       CASE WHEN u <= 0.35 THEN 'paid_search' WHEN u <= 0.35 + 0.28 THEN 'organic'
            WHEN u <= 0.35 + 0.28 + 0.18 THEN 'referral' WHEN u <= 0.35 + 0.28 + 0.18 + 0.12 THEN 'partner'
            WHEN u <= 0.35 + 0.28 + 0.18 + 0.12 + 0.07 THEN 'social' ELSE 'social' END AS assigned_channel
FROM u
"""

STRATIFIED_SAMPLE_SQL = f"""
SELECT session_id, therapist_id, session_date, channel, page_views FROM directory_sessions
WHERE {_u("session_id", "43")} < CASE channel WHEN 'paid_search' THEN 0.12 WHEN 'organic' THEN 0.17
      WHEN 'referral' THEN 0.21 WHEN 'partner' THEN 0.16 WHEN 'social' THEN 0.10 ELSE 0 END
"""

BUDGET_CALENDAR_SQL = """
SELECT b.channel, b.campaign, CAST(w AS DATE) AS spend_date,
       CAST(round(CASE WHEN w >= DATE '2024-10-01' THEN b.weekly_budget * 1.15 ELSE b.weekly_budget END, 2)
            AS DECIMAL(12,2)) AS spend_usd
FROM channel_budgets b, generate_series(DATE '2024-01-01', DATE '2024-12-30', INTERVAL 7 DAY) g(w)
"""

BUDGET_VS_ACTUAL_SQL = f"""
WITH cal AS ({BUDGET_CALENDAR_SQL}),
planned AS (SELECT channel, CAST(date_trunc('week', spend_date) AS DATE) AS week, sum(spend_usd) AS planned
            FROM cal GROUP BY 1, 2),
actual AS (SELECT channel, CAST(date_trunc('week', spend_date) AS DATE) AS week, sum(spend_usd) AS actual
           FROM marketing_spend GROUP BY 1, 2),
j AS (SELECT coalesce(p.channel, a.channel) AS channel, coalesce(p.week, a.week) AS week,
             CAST(coalesce(p.planned, 0) AS DECIMAL(22,2)) AS planned_usd,
             CAST(coalesce(a.actual, 0) AS DECIMAL(22,2)) AS actual_usd
      FROM planned p FULL OUTER JOIN actual a
        ON p.channel IS NOT DISTINCT FROM a.channel AND p.week IS NOT DISTINCT FROM a.week)
SELECT channel, week, planned_usd, actual_usd, CAST(actual_usd - planned_usd AS DECIMAL(23,2)) AS variance_usd,
       {_r("actual_usd - planned_usd", "planned_usd", 4)} AS variance_pct
FROM j
"""

SPEND_RECONCILIATION_SQL = f"""
WITH weeks AS (SELECT DISTINCT referral_source AS channel, CAST(date_trunc('week', signup_date) AS DATE) AS week
               FROM therapist_signups WHERE referral_source IS NOT NULL AND signup_date IS NOT NULL),
p AS (SELECT s.channel, s.spend_usd,
             EXISTS (SELECT 1 FROM weeks w WHERE w.channel = s.channel
                     AND w.week = CAST(date_trunc('week', s.spend_date) AS DATE)) AS matched
      FROM marketing_spend s),
t AS (SELECT channel,
             CAST(coalesce(sum(spend_usd), 0) AS DECIMAL(22,2)) AS total_spend_usd,
             CAST(coalesce(sum(CASE WHEN matched THEN spend_usd END), 0) AS DECIMAL(22,2)) AS matched_spend_usd,
             CAST(coalesce(sum(CASE WHEN NOT matched THEN spend_usd END), 0) AS DECIMAL(22,2)) AS unmatched_spend_usd
      FROM p GROUP BY 1)
SELECT *, {_r("unmatched_spend_usd", "total_spend_usd", 4)} AS unmatched_share FROM t
"""

CAC_ROLLING_4W_SQL = f"""
WITH s AS (SELECT referral_source AS channel, CAST(date_trunc('week', signup_date) AS DATE) AS week, count(*) AS n
           FROM therapist_signups WHERE referral_source IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT channel, CAST(date_trunc('week', spend_date) AS DATE) AS week, spend_usd
      FROM marketing_spend WHERE channel IS NOT NULL AND spend_date IS NOT NULL),
x AS (SELECT s.channel, s.week,
             (SELECT sum(s2.n) FROM s s2 WHERE s2.channel = s.channel AND s2.week BETWEEN s.week - 21 AND s.week) AS signups_4w,
             (SELECT CAST(sum(p.spend_usd) AS DECIMAL(22,2)) FROM p
              WHERE p.channel = s.channel AND p.week BETWEEN s.week - 21 AND s.week) AS spend_4w
      FROM s)
SELECT channel, week AS signup_week, CAST(signups_4w AS BIGINT) AS signups_4w, spend_4w,
       {_r("spend_4w", "signups_4w", 2)} AS rolling_cac
FROM x
"""

CUMULATIVE_SIGNUPS_SQL = """
WITH w AS (SELECT referral_source AS channel, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week,
                  count(*) AS signups, sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS ret
           FROM therapist_signups WHERE signup_date IS NOT NULL GROUP BY 1, 2)
SELECT channel, signup_week, signups,
       CAST(sum(signups) OVER (PARTITION BY channel ORDER BY signup_week) AS BIGINT) AS cumulative_signups,
       CAST(sum(ret) OVER (PARTITION BY channel ORDER BY signup_week) AS BIGINT) AS cumulative_retained
FROM w
"""

WEEKLY_CHANNEL_MIX_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('week', signup_date) AS DATE) AS signup_week, referral_source AS channel,
                  count(*) AS signups
           FROM therapist_signups WHERE signup_date IS NOT NULL GROUP BY 1, 2)
SELECT signup_week, channel, signups,
       {_r("signups", "sum(signups) OVER (PARTITION BY signup_week)", 4)} AS share
FROM w
"""

WEEKLY_KPI_SNAPSHOT_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('week', spend_date) AS DATE) AS week, spend_usd, 0 AS su, 0 AS se, 0 AS rq, 0 AS bk
  FROM marketing_spend WHERE spend_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', signup_date) AS DATE), NULL, 1, 0, 0, 0
  FROM therapist_signups WHERE signup_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', session_date) AS DATE), NULL, 0, 1, 0, 0
  FROM directory_sessions WHERE session_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', request_date) AS DATE), NULL, 0, 0, 1, CASE WHEN converted THEN 1 ELSE 0 END
  FROM contact_requests WHERE request_date IS NOT NULL),
g AS (SELECT week, CAST(coalesce(sum(spend_usd), 0) AS DECIMAL(22,2)) AS spend_usd,
             CAST(sum(su) AS BIGINT) AS signups, CAST(sum(se) AS BIGINT) AS sessions,
             CAST(sum(rq) AS BIGINT) AS requests, CAST(sum(bk) AS BIGINT) AS bookings
      FROM r GROUP BY 1)
SELECT *, {_r("spend_usd", "bookings", 2)} AS cost_per_booking FROM g
"""

THERAPIST_ENGAGEMENT_SQL = """
WITH s AS (SELECT therapist_id, count(*) AS sessions, sum(page_views) AS page_views_total,
                  min(session_date) AS first_session_date, max(session_date) AS last_session_date
           FROM directory_sessions WHERE therapist_id IS NOT NULL GROUP BY 1),
c AS (SELECT therapist_id, count(*) AS requests, sum(CASE WHEN converted THEN 1 ELSE 0 END) AS bookings
      FROM contact_requests WHERE therapist_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.therapist_id, c.therapist_id) AS therapist_id, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CAST(s.page_views_total AS BIGINT) AS page_views_total, s.first_session_date, s.last_session_date,
       CAST(coalesce(c.requests, 0) AS BIGINT) AS requests, CAST(coalesce(c.bookings, 0) AS BIGINT) AS bookings
FROM s FULL OUTER JOIN c ON s.therapist_id = c.therapist_id
"""

TOP_THERAPISTS_BY_BOOKINGS_SQL = """
WITH b AS (SELECT therapist_id, CAST(sum(CASE WHEN converted THEN 1 ELSE 0 END) AS BIGINT) AS bookings
           FROM contact_requests WHERE therapist_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, therapist_id) AS INTEGER) AS rank, therapist_id, bookings
FROM b WHERE bookings > 0 ORDER BY bookings DESC, therapist_id LIMIT 20
"""

DAYS_TO_FIRST_SESSION_SQL = """
WITH s AS (SELECT therapist_id, min(signup_date) AS signup_date FROM therapist_signups
           WHERE therapist_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1),
v AS (SELECT therapist_id, min(session_date) AS first_session_date FROM directory_sessions
      WHERE therapist_id IS NOT NULL AND session_date IS NOT NULL GROUP BY 1)
SELECT s.therapist_id, s.signup_date, v.first_session_date,
       CAST(v.first_session_date - s.signup_date AS INTEGER) AS days_to_first_session
FROM s JOIN v ON s.therapist_id = v.therapist_id
"""

SESSION_COHORT_FUNNEL_SQL = f"""
WITH per AS (SELECT session_id, count(*) AS n_req, sum(CASE WHEN converted THEN 1 ELSE 0 END) AS n_booked
             FROM contact_requests WHERE session_id IS NOT NULL GROUP BY 1),
g AS (SELECT s.channel, CAST(date_trunc('week', s.session_date) AS DATE) AS session_week, count(*) AS total_sessions,
             CAST(sum(CASE WHEN per.n_req IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS sessions_with_request,
             CAST(coalesce(sum(per.n_req), 0) AS BIGINT) AS contact_requests,
             CAST(coalesce(sum(per.n_booked), 0) AS BIGINT) AS booked_sessions
      FROM directory_sessions s LEFT JOIN per ON s.session_id = per.session_id GROUP BY 1, 2)
SELECT *, {_r("sessions_with_request", "total_sessions", 4)} AS request_rate,
       {_r("booked_sessions", "total_sessions", 4)} AS booking_rate
FROM g
"""

FUNNEL_DROPPED_REQUESTS_SQL = """
WITH weeks AS (SELECT DISTINCT channel, CAST(date_trunc('week', session_date) AS DATE) AS w FROM directory_sessions
               WHERE channel IS NOT NULL AND session_date IS NOT NULL)
SELECT 'no_session' AS reason, count(*) AS n_rows FROM contact_requests c
WHERE c.session_id IS NULL OR NOT EXISTS (SELECT 1 FROM directory_sessions s WHERE s.session_id = c.session_id)
UNION ALL
SELECT 'week_without_sessions', count(*) FROM contact_requests c JOIN directory_sessions s ON c.session_id = s.session_id
WHERE NOT EXISTS (SELECT 1 FROM weeks WHERE weeks.channel = s.channel
                  AND weeks.w = CAST(date_trunc('week', c.request_date) AS DATE))
"""

REQUESTS_PER_SESSION_HISTOGRAM_SQL = """
WITH ids AS (SELECT DISTINCT session_id FROM directory_sessions WHERE session_id IS NOT NULL),
per AS (SELECT session_id, count(*) AS k FROM contact_requests WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(coalesce(per.k, 0) AS BIGINT) AS requests_per_session, count(*) AS n_sessions
FROM ids LEFT JOIN per ON ids.session_id = per.session_id GROUP BY 1
"""

CAC_RANK_BY_METRIC_SQL = f"""
WITH s AS ({CHANNEL_SUMMARY_SQL}),
r AS (SELECT channel,
             CASE WHEN cac_raw IS NOT NULL THEN rank() OVER (ORDER BY cac_raw ASC NULLS LAST) END AS rank_raw,
             CASE WHEN cac_insurance_adjusted IS NOT NULL THEN rank() OVER (ORDER BY cac_insurance_adjusted ASC NULLS LAST) END AS rank_insurance,
             CASE WHEN cac_mission_adjusted IS NOT NULL THEN rank() OVER (ORDER BY cac_mission_adjusted ASC NULLS LAST) END AS rank_mission
      FROM s)
SELECT channel, CAST(rank_raw AS INTEGER) AS rank_raw, CAST(rank_insurance AS INTEGER) AS rank_insurance,
       CAST(rank_mission AS INTEGER) AS rank_mission, CAST(rank_raw - rank_mission AS INTEGER) AS rank_shift
FROM r
"""

CAC_WEEK_OVER_WEEK_SQL = f"""
WITH c AS ({CAC_BY_CHANNEL_SQL}),
x AS (SELECT a.channel, a.signup_week, a.cac_all, b.cac_all AS prev_cac_all
      FROM c a LEFT JOIN c b ON a.channel = b.channel AND b.signup_week = a.signup_week - 7
      WHERE a.channel IS NOT NULL AND a.signup_week IS NOT NULL)
SELECT *, {_r("cac_all - prev_cac_all", "prev_cac_all", 4)} AS change_pct FROM x
"""

SPEND_BY_CAMPAIGN_WEEKLY_SQL = """
SELECT campaign, CAST(date_trunc('week', spend_date) AS DATE) AS spend_week, count(*) AS n_lines,
       CAST(sum(spend_usd) AS DECIMAL(22,2)) AS total_spend_usd
FROM marketing_spend GROUP BY 1, 2
"""

EARLY_ENGAGEMENT_RETENTION_SQL = f"""
WITH {_CURRENT_SIGNUPS},
units AS (SELECT * FROM current_signups WHERE signup_date IS NOT NULL),
v AS (SELECT u.therapist_id, count(*) AS visits
      FROM units u JOIN directory_sessions s ON s.therapist_id = u.therapist_id
       AND s.session_date BETWEEN u.signup_date AND u.signup_date + 60 GROUP BY 1),
b AS (SELECT u.referral_source AS channel, u.active_6m, coalesce(v.visits, 0) AS n FROM units u
      LEFT JOIN v ON u.therapist_id = v.therapist_id),
g AS (SELECT channel, CASE WHEN n = 0 THEN '0' WHEN n < 10 THEN '1-9' WHEN n < 20 THEN '10-19'
                           WHEN n < 30 THEN '20-29' ELSE '30+' END AS bucket,
             count(*) AS providers, CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained
      FROM b GROUP BY 1, 2)
SELECT *, {_r("retained", "providers", 4)} AS retention_rate FROM g
"""

CAC_RESTATEMENTS_SQL = """
WITH signups AS (
  SELECT referral_source AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS month,
         CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS landed FROM therapist_signups),
spend AS (
  SELECT channel, CAST(date_trunc('month', spend_date) AS DATE) AS month, spend_usd,
         CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS landed FROM marketing_spend),
reports AS (
  SELECT as_of_month, channel, month AS signup_month,
         (SELECT CAST(sum(spend_usd) AS DECIMAL(22,2)) FROM spend p WHERE p.channel = s.channel AND p.month = s.month AND p.landed <= as_of_month) AS total_spend_usd,
         count(*) AS therapists_acquired
  FROM (SELECT landed AS as_of_month FROM signups UNION SELECT landed FROM spend) JOIN signups s ON s.landed <= as_of_month GROUP BY ALL),
costs AS (SELECT *, round(CAST(total_spend_usd AS DOUBLE) / therapists_acquired * 100) / 100 AS cac_all FROM reports)
SELECT *, round((cac_all - lag(cac_all) OVER (PARTITION BY channel, signup_month ORDER BY as_of_month)) * 100) / 100 AS cac_change FROM costs
"""

EXECUTIVE_TOTALS_SQL = """
WITH groups AS (
  SELECT grouping(state) = 0 AS by_state, grouping(channel) = 0 AS by_channel, grouping(signup_month) = 0 AS by_month, state, channel, signup_month,
         count(*) AS total_signups, count(*) FILTER (insurance_accepted) AS insurance_accepting, count(*) FILTER (active_6m) AS retained_6m,
         count(*) FILTER (insurance_accepted AND active_6m) AS retained_and_insurance
  FROM (SELECT *, referral_source AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month FROM therapist_signups)
  GROUP BY CUBE (state, channel, signup_month)),
spent AS (
  SELECT *, CASE WHEN NOT by_state THEN (
    SELECT CAST(sum(spend_usd) AS DECIMAL(22,2)) FROM marketing_spend p
    WHERE (NOT by_channel OR p.channel = g.channel) AND (NOT by_month OR date_trunc('month', p.spend_date) = g.signup_month)) END AS total_spend_usd
  FROM groups g)
SELECT by_state, by_channel, by_month, state, channel, signup_month, total_signups, insurance_accepting, retained_6m, retained_and_insurance,
       round(CAST(insurance_accepting AS DOUBLE) / total_signups * 10000) / 10000 AS insurance_acceptance_rate,
       round(CAST(retained_6m AS DOUBLE) / total_signups * 10000) / 10000 AS retention_rate_6m,
       total_spend_usd, round(CAST(total_spend_usd AS DOUBLE) / nullif(retained_and_insurance, 0)) AS cac_mission_adjusted
FROM spent
"""

TIME_TO_FIRST_BOOKING_SQL = f"""
WITH {_CURRENT_SIGNUPS},
waits AS (
  SELECT {clean_channel_sql('referral_source')} AS channel,
         min(request_date) - signup_date AS booked_after, coalesce(min(request_date), DATE '{LAST_DAY_SEEN}') - signup_date AS seen
  FROM current_signups s LEFT JOIN contact_requests c
       ON c.therapist_id = s.therapist_id AND converted AND request_date BETWEEN signup_date AND DATE '{LAST_DAY_SEEN}'
  WHERE signup_date <= DATE '{LAST_DAY_SEEN}' GROUP BY s.therapist_id, referral_source, signup_date),
booked AS (
  SELECT channel, CAST(booked_after AS INT) AS days, count(*) AS first_bookings,
         (SELECT count(*) FROM waits o WHERE o.channel IS NOT DISTINCT FROM w.channel AND o.seen >= w.booked_after) AS at_risk
  FROM waits w WHERE booked_after IS NOT NULL GROUP BY channel, booked_after)
SELECT channel, days, at_risk, first_bookings,
       product(1 - first_bookings / at_risk) OVER (PARTITION BY channel ORDER BY days) AS share_waiting FROM booked
"""

PROVIDER_FEATURES_AS_KNOWN_SQL = f"""
WITH {_CURRENT_SIGNUPS},
providers AS (
  SELECT therapist_id, signup_date, active_6m, CAST(signup_date + 61 AS TIMESTAMP) AS until FROM current_signups WHERE signup_date IS NOT NULL),
known AS (
  SELECT s.* FROM therapist_signups s JOIN providers p ON s.therapist_id = p.therapist_id AND s.loaded_at AT TIME ZONE 'UTC' < until
  QUALIFY row_number() OVER (PARTITION BY s.therapist_id ORDER BY s.loaded_at DESC, s.signup_date DESC NULLS LAST,
          referral_source DESC NULLS LAST, state DESC NULLS LAST, insurance_accepted DESC NULLS LAST, s.active_6m DESC NULLS LAST) = 1),
visits AS (
  SELECT p.therapist_id, count(*) AS sessions, sum(page_views) AS page_views FROM ({SESSIONS_INCREMENTAL_LOAD_SQL}) s
  JOIN providers p ON s.therapist_id = p.therapist_id AND s.loaded_at AT TIME ZONE 'UTC' < until GROUP BY 1),
asked AS (
  SELECT p.therapist_id, count(*) AS requests, count(*) FILTER (converted) AS bookings FROM ({FIRST_CONTACTS_SQL}) c
  JOIN providers p ON c.therapist_id = p.therapist_id AND c.loaded_at AT TIME ZONE 'UTC' < until GROUP BY 1)
SELECT p.therapist_id, p.signup_date, referral_source, state, insurance_accepted, coalesce(sessions, 0) AS sessions,
       coalesce(page_views, 0) AS page_views, coalesce(requests, 0) AS requests, coalesce(bookings, 0) AS bookings, p.active_6m
FROM providers p LEFT JOIN known k ON k.therapist_id = p.therapist_id LEFT JOIN visits v ON v.therapist_id = p.therapist_id
LEFT JOIN asked a ON a.therapist_id = p.therapist_id
"""

INSURED_SUPPLY_BY_STATE_SQL = f"""
WITH {_CURRENT_SIGNUPS},
placed AS (SELECT * REPLACE (upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS state) FROM current_signups),
asked AS (
  SELECT state, CAST(date_trunc('month', request_date) AS DATE) AS request_month, count(*) AS requests
  FROM ({FIRST_CONTACTS_SQL}) c JOIN placed p ON c.therapist_id = p.therapist_id WHERE request_date IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT *, (SELECT count(*) FROM placed p WHERE p.state IS NOT DISTINCT FROM a.state AND insurance_accepted
             AND signup_date <= last_day(request_month)) AS insured_providers FROM asked a)
SELECT *, round(CAST(requests AS DOUBLE) / nullif(insured_providers, 0) * 100) / 100 AS requests_per_provider FROM counted
"""
