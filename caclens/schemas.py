"""Typed layouts of the raw landing tables and their staged forms."""

from __future__ import annotations

from pyspark.sql import types as T

# The clean channel vocabulary, in the order the business lists it.
CHANNELS = ("paid_search", "organic", "referral", "partner", "social")

SIGNUPS = "therapist_signups"
SESSIONS = "directory_sessions"
CONTACTS = "contact_requests"
SPEND = "marketing_spend"
BUDGETS = "channel_budgets"
TOUCHES = "campaign_touches"

# The four tables that grow with the business, in load order.
GROWING_SOURCES = (SIGNUPS, SESSIONS, CONTACTS, SPEND)

MONEY = T.DecimalType(12, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    SIGNUPS: T.StructType([
        T.StructField("therapist_id", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("insurance_accepted", T.BooleanType()),
        T.StructField("active_6m", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    SESSIONS: T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("therapist_id", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("page_views", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    CONTACTS: T.StructType([
        T.StructField("request_id", T.StringType()),
        T.StructField("therapist_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("converted", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    SPEND: T.StructType([
        T.StructField("spend_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("spend_usd", MONEY),
        T.StructField("campaign", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    TOUCHES: T.StructType([
        T.StructField("touch_id", T.LongType()),
        T.StructField("prospect_id", T.LongType()),
        T.StructField("therapist_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("touched_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    BUDGETS: T.StructType([
        T.StructField("campaign", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("weekly_budget", MONEY),
    ]),
}

# Staged tables keep the business columns and drop the landing time.
STAGED_COLUMNS: dict[str, list[str]] = {
    name: [f.name for f in RAW_SCHEMAS[name].fields if f.name != "loaded_at"]
    for name in GROWING_SOURCES
}

# First column of each growing table: its declared id.
ID_COLUMNS = {name: RAW_SCHEMAS[name].fields[0].name for name in GROWING_SOURCES}

# Event date of each growing table.
EVENT_DATES = {
    SIGNUPS: "signup_date",
    SESSIONS: "session_date",
    CONTACTS: "request_date",
    SPEND: "spend_date",
}


def staged_schema(name: str) -> T.StructType:
    cols = set(STAGED_COLUMNS[name])
    return T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name in cols])
