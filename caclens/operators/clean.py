"""Opt-in corrected marts: de-duplicated rows and standardised channel spellings.

The original marts keep the delivered values as they are; these variants
first reduce each source to one row per id (or per distinct whole row for
spend), map channel spellings to the clean vocabulary and leave out rows
whose channel cannot be mapped, then apply the same mart rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caclens.functions import clean_channel
from caclens.operators import acquisition, current_state, funnel


def clean_signups(signups: DataFrame) -> DataFrame:
    cur = current_state.latest_signups(signups)
    return (cur.withColumn("referral_source", clean_channel("referral_source"))
            .where(F.col("referral_source").isNotNull()))


def clean_spend(spend: DataFrame) -> DataFrame:
    return (current_state.exact_distinct(spend).withColumn("channel", clean_channel("channel"))
            .where(F.col("channel").isNotNull()))


def cac_by_channel_clean(signups: DataFrame, spend: DataFrame) -> DataFrame:
    return acquisition.cac_by_channel(clean_signups(signups), clean_spend(spend))


def channel_summary_clean(signups: DataFrame, spend: DataFrame) -> DataFrame:
    return acquisition.channel_summary(clean_signups(signups), clean_spend(spend))


def funnel_conversion_clean(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    s = (current_state.first_sessions(sessions).withColumn("channel", clean_channel("channel"))
         .where(F.col("channel").isNotNull()))
    c = current_state.first_contacts(contacts)
    return funnel.funnel_conversion(s, c)
