"""Staging views, the weekly and monthly marts, and the all-time channel summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.operators import acquisition, cohorts, funnel, staging
from caclens.operators.quality import source_checks, union_all
from caclens.schemas import CONTACTS, SESSIONS, SIGNUPS, SPEND
from caclens.sources.raw import Sources
from caclens.sources.tables import TableStore, store_for

# The reporting period of the quarterly channel summary.
SECOND_QUARTER_2024 = ("2024-04-01", "2024-06-30")


def staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return staging.stage(Sources(spark, source_dir).raw(name), name)


def _publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return staging.publish_view(staged(spark, source_dir, name), staging.STAGING_VIEWS[name])


def stage_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed signups, published as the ``stg_signups`` view."""
    return _publish(spark, source_dir, SIGNUPS)


def stage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sessions, published as the ``stg_sessions`` view."""
    return _publish(spark, source_dir, SESSIONS)


def stage_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed contact requests, published as the ``stg_contacts`` view."""
    return _publish(spark, source_dir, CONTACTS)


def stage_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed spend, published as the ``stg_spend`` view."""
    return _publish(spark, source_dir, SPEND)


def _signups(spark, source_dir):
    return staged(spark, source_dir, SIGNUPS)


def _sessions(spark, source_dir):
    return staged(spark, source_dir, SESSIONS)


def _contacts(spark, source_dir):
    return staged(spark, source_dir, CONTACTS)


def _spend(spark, source_dir):
    return staged(spark, source_dir, SPEND)


def funnel_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions left-joined to their contact requests."""
    return funnel.funnel_events(_sessions(spark, source_dir), _contacts(spark, source_dir))


def cac_by_channel_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.cac_by_channel(_signups(spark, source_dir), _spend(spark, source_dir))


def funnel_conversion_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_conversion(_sessions(spark, source_dir), _contacts(spark, source_dir))


def cohort_growth_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_growth(_signups(spark, source_dir))


#: The order in which each stored mart is read back.
MART_ORDER = {
    "cac_by_channel": ["channel", "signup_week"],
    "funnel_conversion": ["channel", "session_week"],
    "cohort_growth": ["cohort_month", "channel"],
}


def _store_one(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return store_for(spark, source_dir).write(df, name).orderBy(*map(F.asc_nulls_last, MART_ORDER[name]))


def cac_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly acquisition cost per channel, stored as the ``cac_by_channel`` mart."""
    return _store_one(spark, source_dir, "cac_by_channel", cac_by_channel_frame(spark, source_dir))


def funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly funnel per channel, stored as the ``funnel_conversion`` mart."""
    return _store_one(spark, source_dir, "funnel_conversion", funnel_conversion_frame(spark, source_dir))


def cohort_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts per channel, stored as the ``cohort_growth`` mart."""
    return _store_one(spark, source_dir, "cohort_growth", cohort_growth_frame(spark, source_dir))


def channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time channel summary, cheapest mission-adjusted cost first."""
    return acquisition.channel_summary(_signups(spark, source_dir), _spend(spark, source_dir))


def channel_summary_for_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel summary over the second quarter of 2024."""
    start, end = SECOND_QUARTER_2024
    return acquisition.channel_summary_for_period(_signups(spark, source_dir), _spend(spark, source_dir),
                                                  start, end)


def store_marts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Build the three marts from the four sources, store them together, and count their rows."""
    marts = {
        "cac_by_channel": acquisition.cac_by_channel(tables[SIGNUPS], tables[SPEND]),
        "funnel_conversion": funnel.funnel_conversion(tables[SESSIONS], tables[CONTACTS]),
        "cohort_growth": cohorts.cohort_growth(tables[SIGNUPS]),
    }
    return union_all([df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("mart_name"), "n_rows")
                      for name, df in store.write_all(marts).items()])


class FailedChecks(ValueError):
    """The sources break declared tests; ``failed`` holds their names."""

    def __init__(self, failed: list[str]):
        super().__init__(f"{len(failed)} source test(s) failed, marts not refreshed: {', '.join(failed)}")
        self.failed = failed


def refresh_checked_marts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Store the three marts of sources that pass all declared tests; else raise ``FailedChecks`` and store nothing."""
    failed = source_checks(tables).where(~F.col("passed")).orderBy("table_name", "column_name", "check_name").collect()
    if failed:
        raise FailedChecks([f"{r.table_name}.{r.column_name} {r.check_name} ({r.failures})" for r in failed])
    return store_marts(store, tables)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: publish staging views, rebuild and store the three marts.

    All three are written before any is replaced, so a run that fails on one
    leaves every mart at its previous contents.
    """
    for name in (SIGNUPS, SESSIONS, CONTACTS, SPEND):
        _publish(spark, source_dir, name)
    return store_marts(store_for(spark, source_dir), {name: spark.table(view) for name, view in staging.STAGING_VIEWS.items()})


def spend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.spend_weekly(_spend(spark, source_dir))


def signups_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.signups_weekly(_signups(spark, source_dir))


def spend_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.spend_total(_spend(spark, source_dir))


def signups_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition.signups_total(_signups(spark, source_dir))


def sessions_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.sessions_weekly(_sessions(spark, source_dir))


def contacts_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.contacts_weekly(_sessions(spark, source_dir), _contacts(spark, source_dir))


def contacts_with_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.contacts_with_channel(_sessions(spark, source_dir), _contacts(spark, source_dir))


def cohort_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_assign(_signups(spark, source_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over views named after the
# landing tables.  Ratios are quotients of doubles, scaled, rounded half away
# from zero and scaled back; weeks start on Monday.

STAGE_SIGNUPS_SQL = """
SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m
FROM therapist_signups
"""

STAGE_SESSIONS_SQL = """
SELECT session_id, therapist_id, session_date, channel, page_views FROM directory_sessions
"""

STAGE_CONTACTS_SQL = """
SELECT request_id, therapist_id, session_id, request_date, converted FROM contact_requests
"""

STAGE_SPEND_SQL = """
SELECT spend_id, channel, spend_date, spend_usd, campaign FROM marketing_spend
"""

FUNNEL_EVENTS_SQL = """
SELECT s.session_id, s.therapist_id, s.session_date, s.channel, s.page_views,
       c.request_id, c.request_date, c.converted, c.request_id IS NOT NULL AS has_contact_request
FROM directory_sessions s LEFT JOIN contact_requests c ON s.session_id = c.session_id
"""


def _rounded(num: str, den: str, digits: int) -> str:
    return f"round(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * 1e{digits}) / 1e{digits}"


def weekly_cost_sql(signups: str, spend: str) -> str:
    """Acquisition cost per channel and week over the two named relations."""
    return f"""
SELECT *, {_rounded("total_spend_usd", "therapists_acquired", 2)} AS cac_all,
       {_rounded("total_spend_usd", "insurance_accepting_signups", 2)} AS cac_insurance_accepting,
       {_rounded("total_spend_usd", "retained_6m_signups", 2)} AS cac_retained_6m,
       {_rounded("insurance_accepting_signups", "therapists_acquired", 4)} AS insurance_acceptance_rate,
       {_rounded("retained_6m_signups", "therapists_acquired", 4)} AS retention_rate_6m
FROM (SELECT channel, signup_week,
             (SELECT CAST(sum(spend_usd) AS DECIMAL(22,2)) FROM {spend} x
              WHERE x.channel = g.channel AND date_trunc('week', x.spend_date) = g.signup_week) AS total_spend_usd,
             therapists_acquired, insurance_accepting_signups, retained_6m_signups
      FROM (SELECT referral_source AS channel, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week,
                   count(*) AS therapists_acquired, count(*) FILTER (insurance_accepted) AS insurance_accepting_signups,
                   count(*) FILTER (active_6m) AS retained_6m_signups
            FROM {signups} GROUP BY ALL) g)
"""


def weekly_funnel_sql(sessions: str, contacts: str) -> str:
    """Visits, requests and bookings as dated events, counted per channel and week with visits."""
    return f"""
SELECT *, {_rounded("contact_requests", "total_sessions", 4)} AS session_to_contact_rate,
       {_rounded("booked_sessions", "contact_requests", 4)} AS contact_to_booked_rate,
       {_rounded("booked_sessions", "total_sessions", 4)} AS full_funnel_rate
FROM (SELECT channel, CAST(date_trunc('week', day) AS DATE) AS session_week, count(*) FILTER (kind = 'visit') AS total_sessions,
             count(*) FILTER (kind = 'request' AND channel IS NOT NULL AND day IS NOT NULL) AS contact_requests,
             count(*) FILTER (kind = 'request' AND booked AND channel IS NOT NULL AND day IS NOT NULL) AS booked_sessions
      FROM (SELECT channel, session_date AS day, 'visit' AS kind, false AS booked FROM {sessions}
            UNION ALL
            SELECT v.channel, q.request_date, 'request', q.converted FROM {sessions} v, {contacts} q
            WHERE v.session_id = q.session_id)
      GROUP BY ALL)
WHERE total_sessions > 0
"""


CAC_BY_CHANNEL_SQL = weekly_cost_sql("therapist_signups", "marketing_spend")

FUNNEL_CONVERSION_SQL = weekly_funnel_sql("directory_sessions", "contact_requests")

COHORT_GROWTH_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, referral_source AS channel,
         count(*) AS cohort_size, CAST(sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END) AS BIGINT) AS insurance_accepting,
         CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_6m,
         sum(CASE WHEN insurance_accepted AND active_6m THEN 1 ELSE 0 END) AS both_flags
  FROM therapist_signups GROUP BY 1, 2)
SELECT cohort_month, channel, cohort_size, insurance_accepting, retained_6m,
       round(CAST(insurance_accepting AS DOUBLE) / nullif(CAST(cohort_size AS DOUBLE), 0) * 10000) / 10000 AS insurance_acceptance_rate,
       round(CAST(retained_6m AS DOUBLE) / nullif(CAST(cohort_size AS DOUBLE), 0) * 10000) / 10000 AS retention_rate_6m,
       round(CAST(both_flags AS DOUBLE) / nullif(CAST(retained_6m AS DOUBLE), 0) * 10000) / 10000 AS retained_insurance_rate
FROM g ORDER BY cohort_month NULLS LAST, channel NULLS LAST
"""

_CHANNEL_SUMMARY_TEMPLATE = """
WITH p AS (SELECT channel, CAST(sum(spend_usd) AS DECIMAL(22,2)) AS total_spend_usd
           FROM marketing_spend {spend_filter} GROUP BY 1),
s AS (SELECT referral_source AS channel, count(*) AS total_signups,
             CAST(sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END) AS BIGINT) AS insurance_accepting,
             CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_6m,
             CAST(sum(CASE WHEN insurance_accepted AND active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_and_insurance
      FROM therapist_signups {signup_filter} GROUP BY 1),
j AS (SELECT s.*, p.total_spend_usd, CAST(p.total_spend_usd AS DOUBLE) AS spend_d FROM s LEFT JOIN p ON s.channel = p.channel)
SELECT channel, total_spend_usd, total_signups, insurance_accepting, retained_6m, retained_and_insurance,
       round(spend_d / nullif(CAST(total_signups AS DOUBLE), 0)) AS cac_raw,
       round(spend_d / nullif(CAST(insurance_accepting AS DOUBLE), 0)) AS cac_insurance_adjusted,
       round(spend_d / nullif(CAST(retained_and_insurance AS DOUBLE), 0)) AS cac_mission_adjusted,
       round(CAST(insurance_accepting AS DOUBLE) / nullif(CAST(total_signups AS DOUBLE), 0) * 10000) / 10000 AS insurance_acceptance_rate,
       round(CAST(retained_6m AS DOUBLE) / nullif(CAST(total_signups AS DOUBLE), 0) * 10000) / 10000 AS retention_rate_6m,
       round((spend_d / nullif(CAST(retained_and_insurance AS DOUBLE), 0))
             / nullif(spend_d / nullif(CAST(total_signups AS DOUBLE), 0), 0) * 100) / 100 AS cac_inflation_factor
FROM j ORDER BY cac_mission_adjusted ASC NULLS LAST, channel NULLS LAST
"""

CHANNEL_SUMMARY_SQL = _CHANNEL_SUMMARY_TEMPLATE.format(spend_filter="", signup_filter="")

CHANNEL_SUMMARY_FOR_PERIOD_SQL = _CHANNEL_SUMMARY_TEMPLATE.format(
    spend_filter="WHERE spend_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'",
    signup_filter="WHERE signup_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'")

BUILD_MARTS_SQL = f"""
SELECT 'cac_by_channel' AS mart_name, count(*) AS n_rows FROM ({CAC_BY_CHANNEL_SQL})
UNION ALL SELECT 'funnel_conversion', count(*) FROM ({FUNNEL_CONVERSION_SQL})
UNION ALL SELECT 'cohort_growth', count(*) FROM ({COHORT_GROWTH_SQL})
"""

SPEND_WEEKLY_SQL = """
SELECT channel, CAST(date_trunc('week', spend_date) AS DATE) AS spend_week,
       CAST(sum(spend_usd) AS DECIMAL(22,2)) AS total_spend_usd
FROM marketing_spend GROUP BY 1, 2
"""

SIGNUPS_WEEKLY_SQL = """
SELECT referral_source AS channel, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week,
       count(*) AS therapists_acquired, CAST(sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END) AS BIGINT) AS insurance_accepting_signups,
       CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_6m_signups
FROM therapist_signups GROUP BY 1, 2
"""

SPEND_TOTAL_SQL = """
SELECT channel, CAST(sum(spend_usd) AS DECIMAL(22,2)) AS total_spend_usd FROM marketing_spend GROUP BY 1
"""

SIGNUPS_TOTAL_SQL = """
SELECT referral_source AS channel, count(*) AS total_signups,
       CAST(sum(CASE WHEN insurance_accepted THEN 1 ELSE 0 END) AS BIGINT) AS insurance_accepting,
       CAST(sum(CASE WHEN active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_6m,
       CAST(sum(CASE WHEN insurance_accepted AND active_6m THEN 1 ELSE 0 END) AS BIGINT) AS retained_and_insurance
FROM therapist_signups GROUP BY 1
"""

SESSIONS_WEEKLY_SQL = """
SELECT channel, CAST(date_trunc('week', session_date) AS DATE) AS session_week, count(*) AS total_sessions
FROM directory_sessions GROUP BY 1, 2
"""

CONTACTS_WEEKLY_SQL = """
SELECT s.channel, CAST(date_trunc('week', c.request_date) AS DATE) AS request_week,
       count(*) AS contact_requests, CAST(sum(CASE WHEN c.converted THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions
FROM contact_requests c JOIN directory_sessions s ON c.session_id = s.session_id GROUP BY 1, 2
"""

CONTACTS_WITH_CHANNEL_SQL = """
SELECT c.request_id, c.therapist_id, c.session_id, c.request_date, c.converted, s.channel
FROM contact_requests c JOIN directory_sessions s ON c.session_id = s.session_id
"""

COHORT_ASSIGN_SQL = """
SELECT therapist_id, referral_source AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
       insurance_accepted, active_6m
FROM therapist_signups
"""
