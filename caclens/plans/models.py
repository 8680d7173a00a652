"""Model, forecast and planning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caclens.operators import clean, models, planning, statistics
from caclens.plans.checks import clean_channel_sql
from caclens.plans.marts import CHANNEL_SUMMARY_SQL, _contacts, _sessions, _spend, weekly_cost_sql, weekly_funnel_sql
from caclens.plans.storage import FIRST_CONTACTS_SQL, SESSIONS_INCREMENTAL_LOAD_SQL, SIGNUPS_UPSERT_SQL
from caclens.plans.reports import _current
from caclens.sources.raw import Sources
from caclens.sources.tables import store_for


def _store_quality(spark: SparkSession, source_dir: str, model: str, auc: float) -> None:
    """Keep a model's holdout AUC beside it, as the table ``<model>_quality``."""
    store_for(spark, source_dir).write(spark.createDataFrame([(model, auc)], "model string, holdout_auc double"), f"{model}_quality")


def retention_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month retention scores per provider; the fitted model is saved for new signups."""
    path = f"{store_for(spark, source_dir).root}/models/retention_classifier"
    scores, _model, auc = models.retention_classifier(_current(spark, source_dir), _sessions(spark, source_dir),
                                                       _contacts(spark, source_dir), model_path=path)
    _store_quality(spark, source_dir, "retention_classifier", auc)
    return scores


def contact_conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking probability per contact request; the fitted model is saved."""
    path = f"{store_for(spark, source_dir).root}/models/contact_conversion"
    scores, _model, auc = models.contact_conversion_model(_sessions(spark, source_dir),
                                                           _contacts(spark, source_dir), model_path=path)
    _store_quality(spark, source_dir, "contact_conversion", auc)
    return scores


def signups_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics.signups_forecast(_current(spark, source_dir), _spend(spark, source_dir), horizon=8)


def budget_reallocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.budget_reallocation(_current(spark, source_dir), _spend(spark, source_dir),
                                        Sources(spark, source_dir).budgets)


def cac_by_channel_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return clean.cac_by_channel_clean(src.signups, src.spend)


def channel_summary_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return clean.channel_summary_clean(src.signups, src.spend)


def funnel_conversion_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return clean.funnel_conversion_clean(src.sessions, src.contacts)




# ---------------------------------------------------------------------------
# DuckDB statements of what the corrected marts return.

_CLEAN_INPUTS = f"""
signups_clean AS (
  SELECT therapist_id, signup_date, {clean_channel_sql('referral_source')} AS referral_source,
         insurance_accepted, active_6m
  FROM ({SIGNUPS_UPSERT_SQL})),
spend_clean AS (
  SELECT {clean_channel_sql('channel')} AS channel, spend_date, spend_usd
  FROM (SELECT DISTINCT * FROM marketing_spend))
"""

CAC_BY_CHANNEL_CLEAN_SQL = f"""
WITH {_CLEAN_INPUTS}
""" + weekly_cost_sql("(SELECT * FROM signups_clean WHERE referral_source IS NOT NULL)", "spend_clean")

CHANNEL_SUMMARY_CLEAN_SQL = f"""
WITH {_CLEAN_INPUTS}
""" + CHANNEL_SUMMARY_SQL.replace("WITH p AS", ", p AS").replace(
    "FROM marketing_spend", "FROM spend_clean WHERE channel IS NOT NULL").replace(
    "FROM therapist_signups", "FROM signups_clean WHERE referral_source IS NOT NULL")

FUNNEL_CONVERSION_CLEAN_SQL = f"""
WITH sessions_clean AS (
  SELECT session_id, session_date, {clean_channel_sql('channel')} AS channel FROM ({SESSIONS_INCREMENTAL_LOAD_SQL})),
sessions_kept AS (SELECT * FROM sessions_clean WHERE channel IS NOT NULL),
contacts_first AS ({FIRST_CONTACTS_SQL})
""" + weekly_funnel_sql("sessions_kept", "contacts_first")
