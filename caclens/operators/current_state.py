"""Current state and history of repeatedly delivered rows.

Every reduction here is an associative aggregate (``max``/``min`` of a
struct whose leading fields are the ordering), so it runs as a partial
aggregate before the shuffle, is independent of row order and batch
boundaries, and applying the same rows twice changes nothing.  Struct
ordering puts NULL fields lowest and compares strings by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNUP_BUSINESS = ["signup_date", "referral_source", "state", "insurance_accepted", "active_6m"]
SIGNUP_COLUMNS = ["therapist_id", *SIGNUP_BUSINESS, "loaded_at"]
SESSION_COLUMNS = ["session_id", "therapist_id", "session_date", "channel", "page_views", "loaded_at"]
CONTACT_COLUMNS = ["request_id", "therapist_id", "session_id", "request_date", "converted", "loaded_at"]


def pick_per_key(df: DataFrame, key: str, order: list[str], latest: bool) -> DataFrame:
    """One row per non-NULL key: the greatest (or least) by ``order`` then the rest.

    ``order`` lists the columns compared first, in order; remaining columns
    break any further tie, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    pick = F.max(packed) if latest else F.min(packed)
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in [*order, *rest]])
            .select(*df.columns))


def latest_signups(signups: DataFrame) -> DataFrame:
    """Current-state providers: per id the latest delivery; ties by business columns."""
    return pick_per_key(signups.select(*SIGNUP_COLUMNS), "therapist_id",
                        ["loaded_at", *SIGNUP_BUSINESS], latest=True)


def first_sessions(sessions: DataFrame) -> DataFrame:
    """Per session_id the first-arrived row; ties by the other columns, NULL first."""
    return pick_per_key(sessions.select(*SESSION_COLUMNS), "session_id",
                        ["loaded_at", "therapist_id", "session_date", "channel", "page_views"], latest=False)


def first_contacts(contacts: DataFrame) -> DataFrame:
    """Per request_id the first-arrived row; ties by the other columns, NULL first."""
    return pick_per_key(contacts.select(*CONTACT_COLUMNS), "request_id",
                        ["loaded_at", "therapist_id", "session_id", "request_date", "converted"], latest=False)


def signups_history(signups: DataFrame) -> DataFrame:
    """Versions of each provider's attributes, valid from one delivery to the next change.

    Deliveries tied on (id, loaded_at) collapse to the one greatest in the
    business columns; a delivery equal to the previous one (NULL equal to
    NULL) starts no version.
    """
    per_load = pick_per_key(
        signups.select(*SIGNUP_COLUMNS).withColumn("_k", F.struct("therapist_id", "loaded_at")),
        "_k", SIGNUP_BUSINESS, latest=True)
    attrs = F.struct(*SIGNUP_BUSINESS)
    w = Window.partitionBy("therapist_id").orderBy("loaded_at")
    marked = per_load.select(
        "therapist_id", *SIGNUP_BUSINESS, "loaded_at",
        F.lag(attrs).over(w).alias("_prev"),
        F.row_number().over(w).alias("_i"),
    )
    starts = marked.where((F.col("_i") == 1) | ~F.col("_prev").eqNullSafe(attrs))
    w2 = Window.partitionBy("therapist_id").orderBy("loaded_at")
    nxt = F.lead("loaded_at").over(w2)
    return starts.select(
        "therapist_id", *SIGNUP_BUSINESS,
        F.col("loaded_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in all columns (NULL equal to NULL) counted once."""
    return df.dropDuplicates()
