"""Jobs that land, export, merge and store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.functions import month_start
from caclens.operators import current_state, staging
from caclens.schemas import GROWING_SOURCES, SPEND, staged_schema
from caclens.sources import csv
from caclens.sources.raw import Sources
from caclens.sources.tables import TableStore, store_for


def _count_rows(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(label).alias(label_col), "n_rows")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four raw tables as typed stored tables.

    Every column is checked before any data moves.  A value that can't be cast
    fails the job, and no table changes unless all four could be written.
    """
    src = Sources(spark, source_dir)
    stored = store_for(spark, source_dir).write_all({f"raw_{name}": src.raw(name) for name in GROWING_SOURCES})
    return _union([_count_rows(stored[f"raw_{name}"], "table_name", name) for name in GROWING_SOURCES])


def export_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{store_for(spark, source_dir).root}/exports/{name}"


def export_sources_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each staged source as a headed CSV folder and count the rows written."""
    src = Sources(spark, source_dir)
    frames = []
    for name in GROWING_SOURCES:
        path = export_folder(spark, source_dir, name)
        csv.write_csv(staging.stage(src.raw(name), name), path)
        frames.append(_count_rows(csv.read_csv(spark, path, staged_schema(name), name), "table_name", name))
    return _union(frames)


def load_spend_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Staged spend from a headed CSV file, bound by header name and typed."""
    return csv.read_csv(spark, csv_path, staged_schema(SPEND), SPEND)


def merge_latest_signups(store: TableStore, batch: DataFrame, name: str = "signups_current") -> DataFrame:
    """Merge a batch of signup deliveries into the current-state table.

    The merge keeps, per id, the greatest delivery of the stored row and the
    batch; it is associative and idempotent, so batches may be re-applied or
    applied in any order.
    """
    rows, stored = batch.select(*current_state.SIGNUP_COLUMNS), store.read(name)
    return store.write(current_state.latest_signups(rows if stored is None else stored.unionByName(rows)), name)


def signups_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state providers: every delivery merged, the latest winning."""
    store = store_for(spark, source_dir)
    return merge_latest_signups(store, Sources(spark, source_dir).signups)


SESSIONS_STORE = "sessions_loaded"


def load_sessions_batch(store: TableStore, batch: DataFrame) -> None:
    """Add a batch's new session ids to the stored sessions, each as its first-arrived row.

    A batch that is loaded again adds nothing.
    """
    firsts, stored = current_state.first_sessions(batch), store.read_added(SESSIONS_STORE)
    store.write(firsts if stored is None else firsts.join(stored.select("session_id"), "session_id", "left_anti"), SESSIONS_STORE)


def sessions_incremental_load(spark: SparkSession, source_dir: str, upto: str | None = None) -> DataFrame:
    """Add the sessions that landed since the last finished load (up to ``upto``) to the stored ones.

    A load starts at the latest landing time stored so far, that instant
    included: rows may still arrive with it, and ids that are stored already
    are left out.  Rows without a landing time are always looked at.
    """
    store = store_for(spark, source_dir)
    batch, stored = Sources(spark, source_dir).sessions, store.read_added(SESSIONS_STORE)
    landed = F.col("loaded_at")
    if stored is not None and (resume := stored.agg(F.max(F.unix_micros(landed))).first()[0]) is not None:
        batch = batch.where(landed.isNull() | (landed >= F.timestamp_micros(F.lit(resume))))
    if upto is not None:
        batch = batch.where(landed.isNull() | (landed <= F.lit(upto).cast("timestamp")))
    load_sessions_batch(store, batch)
    return store.read_added(SESSIONS_STORE)


def signups_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned provider attributes, stored as the ``signups_history`` table."""
    store = store_for(spark, source_dir)
    return store.write(current_state.signups_history(Sources(spark, source_dir).signups), "signups_history")


def sessions_partitioned_folder(spark: SparkSession, source_dir: str) -> str:
    return f"{store_for(spark, source_dir).root}/sessions_by_month"


def store_sessions_by_month(sessions: DataFrame, path: str) -> None:
    """Write sessions partitioned by session month, replacing only the months present."""
    # A task sorts its rows by month, so they are dealt in even ranges first: a large
    # file is sorted by many tasks, and a busy month is split by session_id.
    (sessions.withColumn("session_month", month_start("session_date"))
     .repartitionByRange("session_month", "session_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy("session_month").parquet(path))


def sessions_partitioned_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sessions by month and report rows per stored partition."""
    path = sessions_partitioned_folder(spark, source_dir)
    store_sessions_by_month(Sources(spark, source_dir).sessions, path)
    return (spark.read.parquet(path).groupBy("session_month")
            .agg(F.count(F.lit(1)).alias("n_rows")))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return.

LOAD_RAW_SOURCES_SQL = """
SELECT 'therapist_signups' AS table_name, count(*) AS n_rows FROM therapist_signups
UNION ALL SELECT 'directory_sessions', count(*) FROM directory_sessions
UNION ALL SELECT 'contact_requests', count(*) FROM contact_requests
UNION ALL SELECT 'marketing_spend', count(*) FROM marketing_spend
"""

EXPORT_SOURCES_CSV_SQL = LOAD_RAW_SOURCES_SQL

SIGNUPS_UPSERT_SQL = """
SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m, loaded_at
FROM therapist_signups WHERE therapist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY therapist_id ORDER BY loaded_at DESC, signup_date DESC NULLS LAST,
        referral_source DESC NULLS LAST, state DESC NULLS LAST, insurance_accepted DESC NULLS LAST,
        active_6m DESC NULLS LAST) = 1
"""

SESSIONS_INCREMENTAL_LOAD_SQL = """
SELECT session_id, therapist_id, session_date, channel, page_views, loaded_at
FROM directory_sessions WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at, therapist_id NULLS FIRST,
        session_date NULLS FIRST, channel NULLS FIRST, page_views NULLS FIRST) = 1
"""

FIRST_CONTACTS_SQL = """
SELECT request_id, therapist_id, session_id, request_date, converted, loaded_at
FROM contact_requests WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY loaded_at, therapist_id NULLS FIRST,
        session_id NULLS FIRST, request_date NULLS FIRST, converted NULLS FIRST) = 1
"""

SIGNUPS_HISTORY_SQL = """
WITH per_load AS (
  SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m, loaded_at
  FROM therapist_signups WHERE therapist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY therapist_id, loaded_at ORDER BY signup_date DESC NULLS LAST,
          referral_source DESC NULLS LAST, state DESC NULLS LAST, insurance_accepted DESC NULLS LAST,
          active_6m DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(struct_pack(signup_date, referral_source, state, insurance_accepted, active_6m))
              OVER (PARTITION BY therapist_id ORDER BY loaded_at) AS prev,
            row_number() OVER (PARTITION BY therapist_id ORDER BY loaded_at) AS i
  FROM per_load),
starts AS (
  SELECT * FROM marked
  WHERE i = 1 OR prev IS DISTINCT FROM struct_pack(signup_date, referral_source, state, insurance_accepted, active_6m))
SELECT therapist_id, signup_date, referral_source, state, insurance_accepted, active_6m,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY therapist_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY therapist_id ORDER BY loaded_at) IS NULL AS is_current
FROM starts
"""

SESSIONS_PARTITIONED_STORE_SQL = """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS session_month, count(*) AS n_rows
FROM directory_sessions GROUP BY 1
"""
