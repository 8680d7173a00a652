"""Typed staging: the business columns of each source, values unchanged.

Staging does no trimming, case folding, NULL filling, renaming or
de-duplication; it only fixes names and types so later stages can rely on
them.  Each staged table can be published as a temporary view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caclens.schemas import CONTACTS, SESSIONS, SIGNUPS, SPEND, staged_schema
from caclens.sources.raw import conform

# View names under which the staged tables are published.
STAGING_VIEWS = {
    SIGNUPS: "stg_signups",
    SESSIONS: "stg_sessions",
    CONTACTS: "stg_contacts",
    SPEND: "stg_spend",
}


def stage(raw: DataFrame, name: str) -> DataFrame:
    """Project a raw table to its staged columns and types."""
    return conform(raw, staged_schema(name), name)


def stage_signups(raw: DataFrame) -> DataFrame:
    return stage(raw, SIGNUPS)


def stage_sessions(raw: DataFrame) -> DataFrame:
    return stage(raw, SESSIONS)


def stage_contacts(raw: DataFrame) -> DataFrame:
    return stage(raw, CONTACTS)


def stage_spend(raw: DataFrame) -> DataFrame:
    return stage(raw, SPEND)


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Expose a DataFrame to SQL under a name, without storing it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
