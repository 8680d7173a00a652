"""Every deterministic job against its DuckDB statement, on clean-ish and odd data."""

from __future__ import annotations

import pytest

from caclens.plans import attribution, checks, marts, models, reports, storage
from tests.oracle import compare

CASES = {
    "stage_signups": (marts.stage_signups, marts.STAGE_SIGNUPS_SQL),
    "stage_sessions": (marts.stage_sessions, marts.STAGE_SESSIONS_SQL),
    "stage_contacts": (marts.stage_contacts, marts.STAGE_CONTACTS_SQL),
    "stage_spend": (marts.stage_spend, marts.STAGE_SPEND_SQL),
    "funnel_events": (marts.funnel_events, marts.FUNNEL_EVENTS_SQL),
    "cac_by_channel": (marts.cac_by_channel, marts.CAC_BY_CHANNEL_SQL),
    "funnel_conversion": (marts.funnel_conversion, marts.FUNNEL_CONVERSION_SQL),
    "cohort_growth": (marts.cohort_growth, marts.COHORT_GROWTH_SQL),
    "channel_summary": (marts.channel_summary, marts.CHANNEL_SUMMARY_SQL),
    "channel_summary_for_period": (marts.channel_summary_for_period, marts.CHANNEL_SUMMARY_FOR_PERIOD_SQL),
    "build_marts": (marts.build_marts, marts.BUILD_MARTS_SQL),
    "spend_weekly": (marts.spend_weekly, marts.SPEND_WEEKLY_SQL),
    "signups_weekly": (marts.signups_weekly, marts.SIGNUPS_WEEKLY_SQL),
    "spend_total": (marts.spend_total, marts.SPEND_TOTAL_SQL),
    "signups_total": (marts.signups_total, marts.SIGNUPS_TOTAL_SQL),
    "sessions_weekly": (marts.sessions_weekly, marts.SESSIONS_WEEKLY_SQL),
    "contacts_weekly": (marts.contacts_weekly, marts.CONTACTS_WEEKLY_SQL),
    "contacts_with_channel": (marts.contacts_with_channel, marts.CONTACTS_WITH_CHANNEL_SQL),
    "cohort_assign": (marts.cohort_assign, marts.COHORT_ASSIGN_SQL),
    "source_checks": (checks.source_checks, checks.SOURCE_CHECKS_SQL),
    "check_unique": (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_not_null": (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (checks.check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    "quarantine_invalid_rows": (checks.quarantine_invalid_rows, checks.QUARANTINE_INVALID_ROWS_SQL),
    "duplicate_rows_report": (checks.duplicate_rows_report, checks.DUPLICATE_ROWS_REPORT_SQL),
    "late_arrivals_report": (checks.late_arrivals_report, checks.LATE_ARRIVALS_REPORT_SQL),
    "row_count_audit": (checks.row_count_audit, checks.ROW_COUNT_AUDIT_SQL),
    "frequency_profile": (checks.frequency_profile, checks.FREQUENCY_PROFILE_SQL),
    "channel_value_map": (checks.channel_value_map, checks.CHANNEL_VALUE_MAP_SQL),
    "channel_mismatch_report": (checks.channel_mismatch_report, checks.CHANNEL_MISMATCH_REPORT_SQL),
    "channel_quality_ranking": (reports.channel_quality_ranking, reports.CHANNEL_QUALITY_RANKING_SQL),
    "channel_lift": (reports.channel_lift, reports.CHANNEL_LIFT_SQL),
    "quality_by_state": (reports.quality_by_state, reports.QUALITY_BY_STATE_SQL),
    "cohort_growth_by_state": (reports.cohort_growth_by_state, reports.COHORT_GROWTH_BY_STATE_SQL),
    "cac_by_channel_monthly": (reports.cac_by_channel_monthly, reports.CAC_BY_CHANNEL_MONTHLY_SQL),
    "cohort_retention_by_insurance": (reports.cohort_retention_by_insurance, reports.COHORT_RETENTION_BY_INSURANCE_SQL),
    "funnel_by_state": (reports.funnel_by_state, reports.FUNNEL_BY_STATE_SQL),
    "insurance_retention_crosstab": (reports.insurance_retention_crosstab, reports.INSURANCE_RETENTION_CROSSTAB_SQL),
    "weighted_assign": (reports.weighted_assign, reports.WEIGHTED_ASSIGN_SQL),
    "stratified_sample": (reports.stratified_sample, reports.STRATIFIED_SAMPLE_SQL),
    "budget_calendar": (reports.budget_calendar, reports.BUDGET_CALENDAR_SQL),
    "budget_vs_actual": (reports.budget_vs_actual, reports.BUDGET_VS_ACTUAL_SQL),
    "spend_reconciliation": (reports.spend_reconciliation, reports.SPEND_RECONCILIATION_SQL),
    "cac_rolling_4w": (reports.cac_rolling_4w, reports.CAC_ROLLING_4W_SQL),
    "cumulative_signups": (reports.cumulative_signups, reports.CUMULATIVE_SIGNUPS_SQL),
    "weekly_channel_mix": (reports.weekly_channel_mix, reports.WEEKLY_CHANNEL_MIX_SQL),
    "weekly_kpi_snapshot": (reports.weekly_kpi_snapshot, reports.WEEKLY_KPI_SNAPSHOT_SQL),
    "therapist_engagement": (reports.therapist_engagement, reports.THERAPIST_ENGAGEMENT_SQL),
    "top_therapists_by_bookings": (reports.top_therapists_by_bookings, reports.TOP_THERAPISTS_BY_BOOKINGS_SQL),
    "days_to_first_session": (reports.days_to_first_session, reports.DAYS_TO_FIRST_SESSION_SQL),
    "session_cohort_funnel": (reports.session_cohort_funnel, reports.SESSION_COHORT_FUNNEL_SQL),
    "funnel_dropped_requests": (reports.funnel_dropped_requests, reports.FUNNEL_DROPPED_REQUESTS_SQL),
    "requests_per_session_histogram": (reports.requests_per_session_histogram,
                                       reports.REQUESTS_PER_SESSION_HISTOGRAM_SQL),
    "cac_rank_by_metric": (reports.cac_rank_by_metric, reports.CAC_RANK_BY_METRIC_SQL),
    "cac_week_over_week": (reports.cac_week_over_week, reports.CAC_WEEK_OVER_WEEK_SQL),
    "spend_by_campaign_weekly": (reports.spend_by_campaign_weekly, reports.SPEND_BY_CAMPAIGN_WEEKLY_SQL),
    "early_engagement_retention": (reports.early_engagement_retention, reports.EARLY_ENGAGEMENT_RETENTION_SQL),
    "load_raw_sources": (storage.load_raw_sources, storage.LOAD_RAW_SOURCES_SQL),
    "export_sources_csv": (storage.export_sources_csv, storage.EXPORT_SOURCES_CSV_SQL),
    "signups_upsert": (storage.signups_upsert, storage.SIGNUPS_UPSERT_SQL),
    "sessions_incremental_load": (storage.sessions_incremental_load, storage.SESSIONS_INCREMENTAL_LOAD_SQL),
    "signups_history": (storage.signups_history, storage.SIGNUPS_HISTORY_SQL),
    "sessions_partitioned_store": (storage.sessions_partitioned_store, storage.SESSIONS_PARTITIONED_STORE_SQL),
    "cac_by_channel_clean": (models.cac_by_channel_clean, models.CAC_BY_CHANNEL_CLEAN_SQL),
    "channel_summary_clean": (models.channel_summary_clean, models.CHANNEL_SUMMARY_CLEAN_SQL),
    "cac_restatements": (reports.cac_restatements, reports.CAC_RESTATEMENTS_SQL),
    "executive_totals": (reports.executive_totals, reports.EXECUTIVE_TOTALS_SQL),
    "provider_features_as_known": (reports.provider_features_as_known, reports.PROVIDER_FEATURES_AS_KNOWN_SQL),
    "insured_supply_by_state": (reports.insured_supply_by_state, reports.INSURED_SUPPLY_BY_STATE_SQL),
    "time_to_first_booking": (reports.time_to_first_booking, reports.TIME_TO_FIRST_BOOKING_SQL),
    "spend_efficiency_by_campaign": (attribution.spend_efficiency_by_campaign, attribution.SPEND_EFFICIENCY_BY_CAMPAIGN_SQL),
    "acquisition_cost_by_provider": (attribution.acquisition_cost_by_provider, attribution.ACQUISITION_COST_BY_PROVIDER_SQL),
    "funnel_conversion_clean": (models.funnel_conversion_clean, models.FUNNEL_CONVERSION_CLEAN_SQL),
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, dataset):
    from tests.conftest import data_root

    source_dir = f"{data_root()}/{dataset}"
    job, sql = CASES[name]
    problems = compare(job(spark, source_dir), sql, source_dir)
    assert not problems, "\n".join(problems)
