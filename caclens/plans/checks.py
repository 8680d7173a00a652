"""Data-quality jobs: declared tests, violation listings, quarantine and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.operators import current_state, quality
from caclens.schemas import BUDGETS, CONTACTS, GROWING_SOURCES, ID_COLUMNS, SESSIONS, SIGNUPS, SPEND
from caclens.sources.raw import Sources
from caclens.sources.tables import store_for


def _tables(spark: SparkSession, source_dir: str, names=GROWING_SOURCES) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return {name: src.raw(name) for name in names}


def source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen declared tests with failure counts and pass state."""
    return quality.source_checks(_tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id values held by more than one row, per source."""
    return quality.check_unique(_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking a declared not-null test, one row per broken column."""
    return quality.check_not_null(_tables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel spellings outside the five channel names, per source."""
    return quality.check_accepted_values(_tables(spark, source_dir, (SIGNUPS, SESSIONS, SPEND)))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose key matches no parent row."""
    return quality.check_relationships(_tables(spark, source_dir, (SIGNUPS, SESSIONS, CONTACTS)))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each source into clean rows and quarantined rows with their broken rules.

    Each source is checked once and written once, partitioned by
    ``status`` (``clean`` or ``quarantine``), so every input row lands in
    exactly one of the two and no check runs twice.  No table is replaced
    unless all four could be written.  Returns one row per failing row and broken
    rule, read back from the quarantine partitions.
    """
    tables = _tables(spark, source_dir)
    status = F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    checked = store_for(spark, source_dir).write_all(
        {f"checked_{name}": quality.row_rules(name, df, tables).withColumn("status", status) for name, df in tables.items()},
        partition_by=["status"])
    return quality.union_all([
        checked[f"checked_{name}"].where(F.col("status") == "quarantine").select(
            F.lit(name).alias("table_name"), F.col(ID_COLUMNS[name]).cast("string").alias("row_id"),
            F.explode("failed_rules").alias("rule"))
        for name in tables])


def clean_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The clean rows of one source from the last finished quarantine run."""
    checked = store_for(spark, source_dir).read(f"checked_{name}")
    if checked is None:
        raise FileNotFoundError(f"no quarantine run has finished for {source_dir}")
    return checked.where(F.col("status") == "clean").drop("status", "failed_rules")


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and conflicting deliveries per source."""
    return quality.duplicate_rows_report(_tables(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed more than a week after their event, per source and event week."""
    return quality.late_arrivals_report(_tables(spark, source_dir))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every source table."""
    return quality.row_count_audit(_tables(spark, source_dir, (*GROWING_SOURCES, BUDGETS)))


def frequency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per provider, most visited first."""
    return quality.frequency_profile(Sources(spark, source_dir).sessions, "therapist_id")


def channel_value_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw channel spellings per source, with their clean channel."""
    return quality.channel_value_map(_tables(spark, source_dir, (SIGNUPS, SESSIONS, SPEND)))


def channel_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose channel differs from their provider's current referral source."""
    src = Sources(spark, source_dir)
    return quality.channel_mismatch_report(current_state.latest_signups(src.signups), src.sessions)


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

SOURCE_CHECKS_SQL = """
WITH r AS (
  SELECT 'therapist_signups' AS table_name, 'therapist_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT therapist_id FROM therapist_signups WHERE therapist_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'therapist_signups', 'therapist_id', 'not_null',
         (SELECT count(*) FROM therapist_signups WHERE therapist_id IS NULL)
  UNION ALL SELECT 'therapist_signups', 'referral_source', 'not_null',
         (SELECT count(*) FROM therapist_signups WHERE referral_source IS NULL)
  UNION ALL SELECT 'therapist_signups', 'referral_source', 'accepted_values',
         (SELECT count(DISTINCT referral_source) FROM therapist_signups
          WHERE referral_source NOT IN ('paid_search', 'organic', 'referral', 'partner', 'social'))
  UNION ALL SELECT 'therapist_signups', 'insurance_accepted', 'not_null',
         (SELECT count(*) FROM therapist_signups WHERE insurance_accepted IS NULL)
  UNION ALL SELECT 'directory_sessions', 'session_id', 'unique',
         (SELECT count(*) FROM (SELECT session_id FROM directory_sessions WHERE session_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'directory_sessions', 'session_id', 'not_null',
         (SELECT count(*) FROM directory_sessions WHERE session_id IS NULL)
  UNION ALL SELECT 'directory_sessions', 'therapist_id', 'not_null',
         (SELECT count(*) FROM directory_sessions WHERE therapist_id IS NULL)
  UNION ALL SELECT 'directory_sessions', 'therapist_id', 'relationships',
         (SELECT count(*) FROM directory_sessions s WHERE s.therapist_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM therapist_signups t WHERE t.therapist_id = s.therapist_id))
  UNION ALL SELECT 'contact_requests', 'request_id', 'unique',
         (SELECT count(*) FROM (SELECT request_id FROM contact_requests WHERE request_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'contact_requests', 'request_id', 'not_null',
         (SELECT count(*) FROM contact_requests WHERE request_id IS NULL)
  UNION ALL SELECT 'marketing_spend', 'spend_id', 'unique',
         (SELECT count(*) FROM (SELECT spend_id FROM marketing_spend WHERE spend_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'marketing_spend', 'spend_id', 'not_null',
         (SELECT count(*) FROM marketing_spend WHERE spend_id IS NULL)
  UNION ALL SELECT 'marketing_spend', 'spend_usd', 'not_null',
         (SELECT count(*) FROM marketing_spend WHERE spend_usd IS NULL))
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

CHECK_UNIQUE_SQL = """
SELECT 'therapist_signups' AS table_name, therapist_id AS value, count(*) AS n_rows FROM therapist_signups
WHERE therapist_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'directory_sessions', session_id, count(*) FROM directory_sessions
WHERE session_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'contact_requests', request_id, count(*) FROM contact_requests
WHERE request_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'marketing_spend', spend_id, count(*) FROM marketing_spend
WHERE spend_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'therapist_signups' AS table_name, 'therapist_id' AS column_name, therapist_id AS row_id
FROM therapist_signups WHERE therapist_id IS NULL
UNION ALL SELECT 'therapist_signups', 'referral_source', therapist_id FROM therapist_signups WHERE referral_source IS NULL
UNION ALL SELECT 'therapist_signups', 'insurance_accepted', therapist_id FROM therapist_signups WHERE insurance_accepted IS NULL
UNION ALL SELECT 'directory_sessions', 'session_id', session_id FROM directory_sessions WHERE session_id IS NULL
UNION ALL SELECT 'directory_sessions', 'therapist_id', session_id FROM directory_sessions WHERE therapist_id IS NULL
UNION ALL SELECT 'contact_requests', 'request_id', request_id FROM contact_requests WHERE request_id IS NULL
UNION ALL SELECT 'marketing_spend', 'spend_id', spend_id FROM marketing_spend WHERE spend_id IS NULL
UNION ALL SELECT 'marketing_spend', 'spend_usd', spend_id FROM marketing_spend WHERE spend_usd IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'therapist_signups' AS table_name, 'referral_source' AS column_name, referral_source AS value, count(*) AS n_rows
FROM therapist_signups
WHERE referral_source IS NOT NULL AND referral_source NOT IN ('paid_search', 'organic', 'referral', 'partner', 'social')
GROUP BY 3
UNION ALL SELECT 'directory_sessions', 'channel', channel, count(*) FROM directory_sessions
WHERE channel IS NOT NULL AND channel NOT IN ('paid_search', 'organic', 'referral', 'partner', 'social') GROUP BY 3
UNION ALL SELECT 'marketing_spend', 'channel', channel, count(*) FROM marketing_spend
WHERE channel IS NOT NULL AND channel NOT IN ('paid_search', 'organic', 'referral', 'partner', 'social') GROUP BY 3
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT 'directory_sessions' AS child_table, 'therapist_id' AS child_column, s.session_id AS row_id,
       s.therapist_id AS key_value
FROM directory_sessions s
WHERE s.therapist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM therapist_signups t WHERE t.therapist_id = s.therapist_id)
UNION ALL
SELECT 'contact_requests', 'session_id', c.request_id, c.session_id FROM contact_requests c
WHERE c.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM directory_sessions s WHERE s.session_id = c.session_id)
UNION ALL
SELECT 'contact_requests', 'therapist_id', c.request_id, c.therapist_id FROM contact_requests c
WHERE c.therapist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM therapist_signups t WHERE t.therapist_id = c.therapist_id)
"""

_DUPLICATED_IDS = """
dup_t AS (SELECT therapist_id AS k FROM therapist_signups WHERE therapist_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_s AS (SELECT session_id AS k FROM directory_sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_c AS (SELECT request_id AS k FROM contact_requests WHERE request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
dup_p AS (SELECT spend_id AS k FROM marketing_spend WHERE spend_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {_DUPLICATED_IDS}
SELECT 'therapist_signups' AS table_name, therapist_id AS row_id, 'not_null:therapist_id' AS rule
FROM therapist_signups WHERE therapist_id IS NULL
UNION ALL SELECT 'therapist_signups', therapist_id, 'not_null:referral_source' FROM therapist_signups WHERE referral_source IS NULL
UNION ALL SELECT 'therapist_signups', therapist_id, 'not_null:insurance_accepted' FROM therapist_signups WHERE insurance_accepted IS NULL
UNION ALL SELECT 'therapist_signups', therapist_id, 'accepted_values:referral_source' FROM therapist_signups
  WHERE referral_source IS NOT NULL AND referral_source NOT IN ('paid_search', 'organic', 'referral', 'partner', 'social')
UNION ALL SELECT 'therapist_signups', therapist_id, 'unique:therapist_id' FROM therapist_signups WHERE therapist_id IN (SELECT k FROM dup_t)
UNION ALL SELECT 'directory_sessions', session_id, 'not_null:session_id' FROM directory_sessions WHERE session_id IS NULL
UNION ALL SELECT 'directory_sessions', session_id, 'not_null:therapist_id' FROM directory_sessions WHERE therapist_id IS NULL
UNION ALL SELECT 'directory_sessions', session_id, 'relationships:therapist_id' FROM directory_sessions s
  WHERE s.therapist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM therapist_signups t WHERE t.therapist_id = s.therapist_id)
UNION ALL SELECT 'directory_sessions', session_id, 'unique:session_id' FROM directory_sessions WHERE session_id IN (SELECT k FROM dup_s)
UNION ALL SELECT 'contact_requests', request_id, 'not_null:request_id' FROM contact_requests WHERE request_id IS NULL
UNION ALL SELECT 'contact_requests', request_id, 'unique:request_id' FROM contact_requests WHERE request_id IN (SELECT k FROM dup_c)
UNION ALL SELECT 'marketing_spend', spend_id, 'not_null:spend_id' FROM marketing_spend WHERE spend_id IS NULL
UNION ALL SELECT 'marketing_spend', spend_id, 'not_null:spend_usd' FROM marketing_spend WHERE spend_usd IS NULL
UNION ALL SELECT 'marketing_spend', spend_id, 'unique:spend_id' FROM marketing_spend WHERE spend_id IN (SELECT k FROM dup_p)
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH t AS (SELECT 'therapist_signups' AS table_name, therapist_id AS id,
                  count(*) AS n FROM therapist_signups GROUP BY ALL),
s AS (SELECT 'directory_sessions' AS table_name, session_id AS id, count(*) AS n FROM directory_sessions GROUP BY ALL),
c AS (SELECT 'contact_requests' AS table_name, request_id AS id, count(*) AS n FROM contact_requests GROUP BY ALL),
p AS (SELECT 'marketing_spend' AS table_name, spend_id AS id, count(*) AS n FROM marketing_spend GROUP BY ALL),
dt AS (SELECT 'therapist_signups' AS table_name, therapist_id AS id, count(*) AS n FROM
       (SELECT DISTINCT * FROM therapist_signups) GROUP BY 1, 2),
ds AS (SELECT 'directory_sessions', session_id, count(*) FROM (SELECT DISTINCT * FROM directory_sessions) GROUP BY 1, 2),
dc AS (SELECT 'contact_requests', request_id, count(*) FROM (SELECT DISTINCT * FROM contact_requests) GROUP BY 1, 2),
dp AS (SELECT 'marketing_spend', spend_id, count(*) FROM (SELECT DISTINCT * FROM marketing_spend) GROUP BY 1, 2),
rows_ AS (SELECT * FROM t UNION ALL SELECT * FROM s UNION ALL SELECT * FROM c UNION ALL SELECT * FROM p),
versions AS (SELECT * FROM dt UNION ALL SELECT * FROM ds UNION ALL SELECT * FROM dc UNION ALL SELECT * FROM dp),
a AS (SELECT table_name, sum(n) AS n_rows FROM rows_ GROUP BY 1),
b AS (SELECT table_name, sum(n) AS n_distinct_rows, sum(CASE WHEN id IS NOT NULL AND n >= 2 THEN 1 ELSE 0 END) AS n_conflicting_ids
      FROM versions GROUP BY 1)
SELECT a.table_name, CAST(a.n_rows AS BIGINT) AS n_rows, CAST(b.n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(a.n_rows - b.n_distinct_rows AS BIGINT) AS n_repeat_rows, CAST(b.n_conflicting_ids AS BIGINT) AS n_conflicting_ids
FROM a JOIN b USING (table_name)
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH r AS (
  SELECT 'therapist_signups' AS table_name, signup_date AS d, loaded_at FROM therapist_signups
  UNION ALL SELECT 'directory_sessions', session_date, loaded_at FROM directory_sessions
  UNION ALL SELECT 'contact_requests', request_date, loaded_at FROM contact_requests
  UNION ALL SELECT 'marketing_spend', spend_date, loaded_at FROM marketing_spend),
x AS (SELECT table_name, CAST(date_trunc('week', d) AS DATE) AS event_week,
             CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - d AS INTEGER) AS delay FROM r)
SELECT table_name, event_week, count(*) AS n_rows,
       CAST(sum(CASE WHEN delay > 7 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(delay) AS max_delay_days
FROM x GROUP BY 1, 2
"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'therapist_signups' AS table_name, count(*) AS n_rows FROM therapist_signups
UNION ALL SELECT 'directory_sessions', count(*) FROM directory_sessions
UNION ALL SELECT 'contact_requests', count(*) FROM contact_requests
UNION ALL SELECT 'marketing_spend', count(*) FROM marketing_spend
UNION ALL SELECT 'channel_budgets', count(*) FROM channel_budgets
"""

FREQUENCY_PROFILE_SQL = """
SELECT therapist_id AS value, count(*) AS n_rows FROM directory_sessions GROUP BY 1
ORDER BY n_rows DESC, value ASC NULLS LAST
"""

# Leading and trailing Unicode white space, then lower case, then '-' to '_'.
_CLEAN = ("lower(regexp_replace({c}, '^[\\t\\n\\x0b\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x0b\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g'))")


def clean_channel_sql(column: str) -> str:
    """DuckDB expression mapping a raw channel spelling to the clean vocabulary, or NULL."""
    v = f"replace({_CLEAN.format(c=column)}, '-', '_')"
    return f"CASE WHEN {v} IN ('paid_search', 'organic', 'referral', 'partner', 'social') THEN {v} END"


CHANNEL_VALUE_MAP_SQL = f"""
WITH r AS (
  SELECT 'therapist_signups' AS table_name, referral_source AS raw_value, count(*) AS n_rows FROM therapist_signups GROUP BY 2
  UNION ALL SELECT 'directory_sessions', channel, count(*) FROM directory_sessions GROUP BY 2
  UNION ALL SELECT 'marketing_spend', channel, count(*) FROM marketing_spend GROUP BY 2)
SELECT table_name, raw_value, n_rows, {clean_channel_sql('raw_value')} AS clean_channel FROM r
"""

_CURRENT_SIGNUPS = """
current_signups AS (
  SELECT * FROM therapist_signups WHERE therapist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY therapist_id ORDER BY loaded_at DESC, signup_date DESC NULLS LAST,
          referral_source DESC NULLS LAST, state DESC NULLS LAST, insurance_accepted DESC NULLS LAST,
          active_6m DESC NULLS LAST) = 1)
"""

CHANNEL_MISMATCH_REPORT_SQL = f"""
WITH {_CURRENT_SIGNUPS}
SELECT t.referral_source, s.channel AS session_channel, count(*) AS n_sessions
FROM directory_sessions s JOIN current_signups t ON s.therapist_id = t.therapist_id
WHERE t.referral_source IS DISTINCT FROM s.channel
GROUP BY 1, 2
"""
