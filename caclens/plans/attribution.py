"""Which channels and campaigns deserve the credit for signups, from the touches before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caclens.operators import attribution, current_state
from caclens.plans.checks import _CURRENT_SIGNUPS, clean_channel_sql
from caclens.sources.raw import Sources


def channel_path_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signups credited to channels over whole paths of touches, beside last touches."""
    src = Sources(spark, source_dir)
    return attribution.channel_path_attribution(src.touches, src.signups)


def channel_sequences_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of channels that at least one in a hundred signups went through."""
    src = Sources(spark, source_dir)
    return attribution.channel_sequences(src.touches, src.signups)


def spend_efficiency_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns ranked within their channel by spend per retained, insurance-accepting provider."""
    src = Sources(spark, source_dir)
    return attribution.spend_efficiency_by_campaign(src.spend, src.touches, current_state.latest_signups(src.signups))


def acquisition_cost_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each provider cost to acquire, by its share of campaign spend."""
    src = Sources(spark, source_dir)
    return attribution.acquisition_cost_by_provider(src.spend, src.touches, src.signups)


# DuckDB statements of what the jobs above return.

LAST_TOUCH_SQL = """
SELECT therapist_id, touch_id, campaign, channel, touched_at FROM campaign_touches
WHERE therapist_id IS NOT NULL AND campaign IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY therapist_id ORDER BY touched_at DESC, touch_id DESC, campaign DESC, channel DESC NULLS LAST) = 1
"""

SIGNUP_ATTRIBUTION_SQL = f"""
SELECT s.therapist_id, t.touch_id, t.campaign, t.channel, t.touched_at
FROM (SELECT DISTINCT therapist_id FROM therapist_signups) s LEFT JOIN ({LAST_TOUCH_SQL}) t ON s.therapist_id = t.therapist_id
"""

SPEND_EFFICIENCY_BY_CAMPAIGN_SQL = f"""
WITH {_CURRENT_SIGNUPS},
campaigns AS (
  SELECT campaign, min({clean_channel_sql('channel')}) AS channel, CAST(sum(spend_usd) AS DECIMAL(22,2)) AS total_spend_usd
  FROM (SELECT DISTINCT * FROM marketing_spend) WHERE campaign IS NOT NULL
  GROUP BY campaign HAVING count(DISTINCT {clean_channel_sql('channel')}) = 1),
rows AS (
  SELECT c.channel, c.campaign, c.total_spend_usd, count(s.therapist_id) AS attributed_signups,
         count(*) FILTER (s.insurance_accepted AND s.active_6m) AS retained_and_insurance
  FROM campaigns c LEFT JOIN ({LAST_TOUCH_SQL}) t ON t.campaign = c.campaign
  LEFT JOIN current_signups s ON s.therapist_id = t.therapist_id GROUP BY ALL),
costs AS (SELECT *, round(CAST(total_spend_usd AS DOUBLE) / nullif(retained_and_insurance, 0)) AS cac_mission_adjusted FROM rows)
SELECT *, CASE WHEN cac_mission_adjusted IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM costs o WHERE o.channel = c.channel AND o.cac_mission_adjusted < c.cac_mission_adjusted) AS INT) END AS rank_in_channel
FROM costs c
"""

ACQUISITION_COST_BY_PROVIDER_SQL = """
WITH touches AS (
  SELECT therapist_id, campaign, date_trunc('week', touched_at AT TIME ZONE 'UTC') AS week FROM (SELECT DISTINCT * FROM campaign_touches)
  WHERE therapist_id IN (SELECT therapist_id FROM therapist_signups)),
spent AS (
  SELECT campaign, date_trunc('week', spend_date) AS week, CAST(coalesce(sum(spend_usd), 0) AS DOUBLE) AS usd
  FROM (SELECT DISTINCT * FROM marketing_spend) GROUP BY ALL),
shares AS (SELECT s.campaign, s.week, usd / count(*) AS usd FROM spent s JOIN touches t ON s.campaign = t.campaign AND s.week = t.week GROUP BY s.campaign, s.week, usd)
SELECT s.therapist_id, count(t.therapist_id) AS n_touches, coalesce(sum(p.usd), 0) AS cost_usd
FROM (SELECT DISTINCT therapist_id FROM therapist_signups) s LEFT JOIN touches t ON t.therapist_id = s.therapist_id
LEFT JOIN shares p ON p.campaign = t.campaign AND p.week = t.week GROUP BY s.therapist_id
UNION ALL
SELECT NULL, 0, coalesce(sum(usd), 0) FROM spent s
WHERE NOT EXISTS (SELECT 1 FROM shares p WHERE p.campaign = s.campaign AND p.week = s.week)
"""
