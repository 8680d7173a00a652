"""Streaming jobs: weekly marts, current-state upsert, de-duplication, cut-off counts.

Every job takes the folder of each input stream (new Parquet files landing
in loaded_at order), a folder for its results, and a checkpoint folder, runs
until the available input is processed, and returns the stored result.

What a job must remember of earlier rows is in Spark's own state store, by
key and without a time limit, so rows may arrive in any order and any number
of batches.  A batch that is run again after a stop replaces what it stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.functions import count_flag, week_start
from caclens.operators import acquisition, current_state, funnel
from caclens.schemas import CONTACTS, RAW_SCHEMAS, SESSIONS, SIGNUPS, SPEND
from caclens.sources.tables import TableStore


#: Bytes of a stream's files that a batch takes.  Every batch costs some seconds, so small files share one.
BATCH_BYTES = 1 << 30
#: Partitions of an aggregate with few groups.  In each batch every one of them stores its state, however little it holds.
FEW_GROUPS = 4
#: The most partitions of a state that holds a row for each id.  Each of them costs a second or two in every batch, so
#: they don't grow with the shuffle partitions that large tables call for.
STATE_PARTITIONS = 24
#: Settings for a state that holds a row for each id: executors keep it on disk, with a bounded part in memory, and a
#: batch saves only what it changed.
STATE_ON_DISK = {f"spark.sql.streaming.stateStore.{key}": value for key, value in {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}.items()}


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing table as a file stream with its declared schema, in batches of ``BATCH_BYTES`` or of so many files."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(RAW_SCHEMAS[name]).options(**limit).parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession, most: int, settings: dict[str, str] | None = None) -> Iterator[None]:
    """Streams that first start in this context keep their state in at most so many partitions, also later on.

    A state in memory is the latest one, without the one before it.
    """
    partitions = "spark.sql.shuffle.partitions"
    changed = {partitions: str(min(int(spark.conf.get(partitions)), most)),
               "spark.sql.streaming.maxBatchesToRetainInMemory": "1", **(settings or {})}
    usual = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def keep_current(totals: DataFrame, store: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Call ``store`` with all rows of a streamed aggregate after each batch; for aggregates with few groups."""
    def handle(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        store(batch)
        batch.unpersist()

    with state_partitions(totals.sparkSession, FEW_GROUPS):
        query = (totals.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def keep_changes(latest: DataFrame, folder: str, checkpoint: str) -> None:
    """Store the rows of a streamed aggregate that each batch changed, under the batch's number."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder))

    with state_partitions(latest.sparkSession, STATE_PARTITIONS, STATE_ON_DISK):
        query = (latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def keep_rows(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Add the rows of a stream to a folder, each exactly once."""
    with state_partitions(rows.sparkSession, STATE_PARTITIONS):
        query = (rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def funnel_conversion_streaming(spark: SparkSession, sessions_folder: str, contacts_folder: str,
                                state_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekly funnel mart current as sessions and requests stream in.

    A join of the two streams finds each request's session, whichever comes
    first and however late, and adds the pair to a folder.  That folder and the
    sessions are then counted by channel and week.
    """
    store = TableStore(spark, state_root)
    sessions = read_stream(spark, sessions_folder, SESSIONS, files_per_batch)
    requests = read_stream(spark, contacts_folder, CONTACTS, files_per_batch)
    pairs = sessions.select("session_id", "channel").join(requests.select("session_id", "request_date", "converted"), "session_id")
    pairs = pairs.select("channel", week_start("request_date").alias("week"), "converted")
    keep_rows(pairs, f"{state_root}/request_pairs", f"{checkpoint}/pairs")

    events = sessions.select("channel", week_start("session_date").alias("week"), F.lit(True).alias("is_session")).unionByName(
        spark.readStream.schema(pairs.schema).parquet(f"{state_root}/request_pairs").withColumn("is_session", F.lit(False)),
        allowMissingColumns=True)
    weeks = events.groupBy("is_session", "channel", "week").agg(F.count(F.lit(1)).alias("n"), count_flag("converted").alias("booked"))

    def refresh(totals: DataFrame) -> None:
        visited = totals.where("is_session").select("channel", F.col("week").alias("session_week"), F.col("n").alias("total_sessions"))
        requested = totals.where("not is_session").select(
            "channel", F.col("week").alias("request_week"), F.col("n").alias("contact_requests"), F.col("booked").alias("booked_sessions"))
        store.write(funnel.funnel_metrics(funnel.join_funnel_stages(visited, requested)), "funnel_conversion")

    keep_current(weeks, refresh, f"{checkpoint}/weeks")
    return store.read("funnel_conversion").orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("session_week"))


def cac_by_channel_streaming(spark: SparkSession, signups_folder: str, spend_folder: str,
                             state_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekly CAC mart current as signups and spend (restatements too) stream in."""
    store = TableStore(spark, state_root)
    signups = read_stream(spark, signups_folder, SIGNUPS, files_per_batch).select(
        F.lit(True).alias("is_signup"), F.col("referral_source").alias("channel"), week_start("signup_date").alias("week"),
        "insurance_accepted", "active_6m")
    spend = read_stream(spark, spend_folder, SPEND, files_per_batch).select(
        F.lit(False).alias("is_signup"), "channel", week_start("spend_date").alias("week"), "spend_usd")
    weeks = signups.unionByName(spend, allowMissingColumns=True).groupBy("is_signup", "channel", "week").agg(
        F.count(F.lit(1)).alias("therapists_acquired"), count_flag("insurance_accepted").alias("insurance_accepting_signups"),
        count_flag("active_6m").alias("retained_6m_signups"), F.sum("spend_usd").alias("total_spend_usd"))

    def refresh(totals: DataFrame) -> None:
        acquired = totals.where("is_signup").withColumnRenamed("week", "signup_week").drop("is_signup", "total_spend_usd")
        spent = totals.where("not is_signup").select("channel", F.col("week").alias("spend_week"), "total_spend_usd")
        store.write(acquisition.cac_metrics(acquisition.join_weekly_spend(acquired, spent)), "cac_by_channel")

    keep_current(weeks, refresh, checkpoint)
    return store.read("cac_by_channel").orderBy(F.asc_nulls_last("channel"), F.asc_nulls_last("signup_week"))


def signups_stream_upsert(spark: SparkSession, signups_folder: str, state_root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep each provider's latest delivery; an older one never replaces a newer one."""
    folder = f"{state_root}/signups_current"
    keep_changes(current_state.latest_signups(read_stream(spark, signups_folder, SIGNUPS, files_per_batch)), folder, checkpoint)
    return current_state.latest_signups(spark.read.parquet(folder))


def contacts_stream_dedup(spark: SparkSession, contacts_folder: str, state_root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the first delivery of each request id, however much later a repeat arrives."""
    folder = f"{state_root}/contacts_first"
    keep_changes(current_state.first_contacts(read_stream(spark, contacts_folder, CONTACTS, files_per_batch)), folder, checkpoint)
    return current_state.first_contacts(spark.read.parquet(folder))


# A week closes fourteen days after it ends: 21 days after its Monday.
CLOSE_AFTER_DAYS = 21


def sessions_weekly_with_cutoff(spark: SparkSession, sessions_folder: str, state_root: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Weekly session counts that close fourteen days after the week ends.

    A row is on time when it lands before its week closes; later rows are
    counted separately and kept in the folder ``late_rows``.  Once the greatest
    landing time seen passes a week's close, its on-time counts are added to
    the table ``closed_weeks``, once.
    """
    store = TableStore(spark, state_root)
    closes = (F.unix_date("session_week").cast("long") + CLOSE_AFTER_DAYS) * 86_400_000_000
    landed = F.unix_micros("loaded_at")
    sessions = (read_stream(spark, sessions_folder, SESSIONS, files_per_batch).where("session_date is not null")
                .withColumn("session_week", week_start("session_date")).withColumn("on_time", F.coalesce(landed < closes, F.lit(False))))
    keep_rows(sessions.where("not on_time").drop("session_week", "on_time"), f"{state_root}/late_rows", f"{checkpoint}/late_rows")
    weeks = sessions.groupBy("channel", "session_week").agg(
        count_flag("on_time").alias("on_time_sessions"), F.count_if(~F.col("on_time")).alias("late_sessions"), F.max(landed).alias("landed"))

    def refresh(totals: DataFrame) -> None:
        store.write(totals.drop("landed"), "sessions_weekly_with_cutoff")
        closed = totals.where(closes <= totals.agg(F.max("landed")).first()[0]).select("channel", "session_week", "on_time_sessions")
        if (before := store.read_added("closed_weeks")) is not None:
            closed = closed.join(before.select("session_week").distinct(), "session_week", "left_anti").select(closed.columns)
        if not closed.isEmpty():
            store.write(closed, "closed_weeks")

    keep_current(weeks, refresh, f"{checkpoint}/weeks")
    return store.read("sessions_weekly_with_cutoff")
