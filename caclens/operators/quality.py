"""Data-quality checks on the raw sources, and load audits.

The declared tests are: unique and not-null ids, not-null business
columns, an accepted-values list for the channel, and a relationship from
sessions to signups.  Each check is a DataFrame of violations (empty when
it passes).  Checks keyed on a column aggregate that column first, so a
hot provider or a repeated id shrinks to one row per value before any
shuffle or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caclens.functions import clean_channel, utc_date, week_start
from caclens.schemas import (
    CHANNELS,
    CONTACTS,
    EVENT_DATES,
    ID_COLUMNS,
    SESSIONS,
    SIGNUPS,
    SPEND,
)

# The fourteen declared tests: (table, column, check).
DECLARED_TESTS = [
    (SIGNUPS, "therapist_id", "unique"),
    (SIGNUPS, "therapist_id", "not_null"),
    (SIGNUPS, "referral_source", "not_null"),
    (SIGNUPS, "referral_source", "accepted_values"),
    (SIGNUPS, "insurance_accepted", "not_null"),
    (SESSIONS, "session_id", "unique"),
    (SESSIONS, "session_id", "not_null"),
    (SESSIONS, "therapist_id", "not_null"),
    (SESSIONS, "therapist_id", "relationships"),
    (CONTACTS, "request_id", "unique"),
    (CONTACTS, "request_id", "not_null"),
    (SPEND, "spend_id", "unique"),
    (SPEND, "spend_id", "not_null"),
    (SPEND, "spend_usd", "not_null"),
]

# Columns holding a channel name in each source.
CHANNEL_COLUMNS = {SIGNUPS: "referral_source", SESSIONS: "channel", SPEND: "channel"}

# Row-level relationship links: (child table, child column, parent table, parent column).
RELATIONSHIP_LINKS = [
    (SESSIONS, "therapist_id", SIGNUPS, "therapist_id"),
    (CONTACTS, "session_id", SESSIONS, "session_id"),
    (CONTACTS, "therapist_id", SIGNUPS, "therapist_id"),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def deal_by_id(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt over the session's shuffle partitions by a nearly unique id, for a grouping or join on it.

    Without this each task that reads a file would first hold all of the file's
    ids in memory, though hardly any repeats, and small partitions would be
    merged into few large ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of an id column held by more than one row, with their row counts."""
    ids = df.select(F.col(column).alias("value")).where("value is not null")
    return deal_by_id(ids, "value").groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def unaccepted_values(df: DataFrame, column: str, accepted=CHANNELS) -> DataFrame:
    """Distinct non-NULL values outside an accepted list (exact comparison), with row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def missing_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child key values with no equal parent key, and the child rows holding each.

    The child is reduced to one row per key before the anti join, so a key
    that holds a third of its rows costs one row here.
    """
    keys = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_column).alias("key")).where(F.col("key").isNotNull())
    return keys.join(deal_by_id(parents, "key"), "key", "left_anti")


#: Parts into which the rows of one key are dealt before they meet a list of keys.
KEY_PARTS = 32


def match_keys(rows: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to the short list ``keys`` (column ``key``) so that no task gets all rows of a hot key.

    Each row draws one of ``KEY_PARTS`` parts and each key is repeated for all of them.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(KEY_PARTS)).cast("int")
    keys = keys.withColumn("_key_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    dealt = rows.withColumn("_part", part)
    return dealt.join(keys, (dealt[column] == keys["key"]) & (dealt["_part"] == keys["_key_part"]), how).drop("_part", "_key_part", "key")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    return match_keys(child, column, missing_keys(child, column, parent, parent_column).select("key"), "left_semi")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, id values that occur in more than one row."""
    return union_all([
        duplicate_values(df, ID_COLUMNS[name]).select(
            F.lit(name).alias("table_name"), F.col("value").cast("string"), "n_rows")
        for name, df in tables.items()
    ])


NOT_NULL_TESTS = [(t, c) for t, c, k in DECLARED_TESTS if k == "not_null"]


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per input row and declared not-null column where the value is NULL."""
    frames = []
    for name, df in tables.items():
        cols = [c for t, c in NOT_NULL_TESTS if t == name]
        if not cols:
            continue
        id_col = ID_COLUMNS[name]
        failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        frames.append(
            df.select(F.col(id_col).cast("string").alias("row_id"), failed.alias("_failed"))
            .where(F.size("_failed") > 0)
            .select(F.lit(name).alias("table_name"), F.explode("_failed").alias("column_name"), "row_id"))
    return union_all(frames)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per channel column, distinct non-NULL values outside the five channel names."""
    return union_all([
        unaccepted_values(df, CHANNEL_COLUMNS[name]).select(
            F.lit(name).alias("table_name"), F.lit(CHANNEL_COLUMNS[name]).alias("column_name"),
            "value", "n_rows")
        for name, df in tables.items() if name in CHANNEL_COLUMNS
    ])


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose key points to no parent row."""
    frames = []
    for child, column, parent, parent_column in RELATIONSHIP_LINKS:
        c, p = tables[child], tables[parent]
        rows = orphan_rows(c, column, p, parent_column)
        frames.append(rows.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.col(ID_COLUMNS[child]).cast("string").alias("row_id"),
            F.col(column).cast("string").alias("key_value")))
    return union_all(frames)


def source_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The fourteen declared tests, each with its failure count and pass state."""
    frames = []
    for name, df in tables.items():
        tests = [(c, k) for t, c, k in DECLARED_TESTS if t == name]
        if not tests:
            continue
        # All not-null counts of one table in a single pass.
        nn = [c for c, k in tests if k == "not_null"]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
            for c in nn])).alias("r")).select("r.*"))
        for column, kind in tests:
            if kind == "unique":
                failures = duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
            elif kind == "accepted_values":
                failures = unaccepted_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
            elif kind == "relationships":
                failures = (missing_keys(df, column, tables[SIGNUPS], "therapist_id")
                            .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("failures")))
            else:
                continue
            frames.append(failures.select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(kind).alias("check_name"), F.col("failures").cast("bigint")))
    out = union_all(frames)
    return out.withColumn("passed", F.col("failures") == 0)


def row_rules(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each row of a source with the array of declared rules it breaks."""
    id_col = ID_COLUMNS[name]
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for t, c in NOT_NULL_TESTS if t == name]
    tagged = df
    if name in (SIGNUPS,):
        c = F.col("referral_source")
        rules.append(F.when(c.isNotNull() & ~c.isin(*CHANNELS), F.lit("accepted_values:referral_source")))
    if name == SESSIONS:
        missing = (missing_keys(df, "therapist_id", tables[SIGNUPS], "therapist_id")
                   .select("key", F.lit(True).alias("_orphan")))
        tagged = match_keys(tagged, "therapist_id", missing, "left")
        rules.append(F.when(F.col("_orphan"), F.lit("relationships:therapist_id")))
    dups = (duplicate_values(df, id_col)
            .select(F.col("value").alias("_dup_key"), F.lit(True).alias("_dup")))
    tagged = tagged.join(dups, tagged[id_col] == dups["_dup_key"], "left")
    rules.append(F.when(F.col("_dup"), F.lit(f"unique:{id_col}")))
    return tagged.select(*df.columns, F.array_compact(F.array(*rules)).alias("failed_rules"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, exact repeats, ids with conflicting rows."""
    frames = []
    for name, df in tables.items():
        id_col = ID_COLUMNS[name]
        # Count each distinct whole row once; NULL equals NULL in grouping.
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = distinct_rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("_versions"),
                                                   F.sum("_n").alias("_rows"))
        frames.append(per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
            F.count_if(F.col(id_col).isNotNull() & (F.col("_versions") >= 2)).alias("n_conflicting_ids"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeat_rows"), "n_conflicting_ids"))
    return union_all(frames)


def late_arrivals_report(tables: dict[str, DataFrame], late_after_days: int = 7) -> DataFrame:
    """Per table and event week: rows, rows landed more than a week late, worst delay."""
    frames = []
    for name, df in tables.items():
        event = F.col(EVENT_DATES[name])
        delay = F.datediff(utc_date("loaded_at"), event)
        frames.append(
            df.select(week_start(event).alias("event_week"), delay.alias("d"))
            .groupBy("event_week")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("d") > late_after_days).alias("n_late"),
                 F.max("d").cast("int").alias("max_delay_days"))
            .select(F.lit(name).alias("table_name"), "event_week", "n_rows", "n_late", "max_delay_days"))
    return union_all(frames)


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats included."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ])


def frequency_profile(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of a column, NULL included, most frequent first."""
    return (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), F.asc_nulls_last("value")))


def channel_value_map(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw channel spelling per table with its row count and clean channel."""
    return union_all([
        df.groupBy(F.col(CHANNEL_COLUMNS[name]).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "raw_value", "n_rows",
                clean_channel("raw_value").alias("clean_channel"))
        for name, df in tables.items() if name in CHANNEL_COLUMNS
    ])


def channel_mismatch_report(current_signups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions whose channel differs from their provider's referral source, per pair.

    Sessions are counted per (provider, channel) before the join, so the hot
    provider becomes a handful of rows.
    """
    per = (sessions.where(F.col("therapist_id").isNotNull())
           .groupBy("therapist_id", F.col("channel").alias("session_channel"))
           .agg(F.count(F.lit(1)).alias("n")))
    src = current_signups.select("therapist_id", "referral_source")
    joined = per.join(src, "therapist_id", "inner").where(
        ~F.col("referral_source").eqNullSafe(F.col("session_channel")))
    return (joined.groupBy("referral_source", "session_channel")
            .agg(F.sum("n").cast("bigint").alias("n_sessions")))
