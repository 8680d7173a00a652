"""Credit for signups kept current while touches and signups stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.schemas import SIGNUPS, TOUCHES
from caclens.streaming.jobs import keep_changes, read_stream

TOUCH = ["touched_at", "touch_id", "campaign", "channel"]


def signup_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The stored attribution: each provider's latest row."""
    latest = F.max_by(F.struct(*TOUCH), "batch_id").alias("touch")
    return (spark.read.parquet(folder).groupBy("therapist_id").agg(latest)
            .select("therapist_id", *(F.col(f"touch.{c}") for c in ("touch_id", "campaign", "channel", "touched_at"))))


def signup_attribution_streaming(spark: SparkSession, touches_folder: str, signups_folder: str, table_folder: str,
                                 checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Credit each provider's signup to the last touch of a named campaign, whenever either lands.

    Both streams meet in one grouping by provider that keeps the greatest touch
    and whether a signup was seen.  Spark holds it in its state store without a
    time limit, so order and batches don't matter.  A batch stores the rows that
    it changed under its own number; when it is run again after a stop it
    replaces them.
    """
    touches = read_stream(spark, touches_folder, TOUCHES, files_per_batch).where(
        F.col("therapist_id").isNotNull() & F.col("campaign").isNotNull()).select(
        "therapist_id", F.struct(*TOUCH).alias("touch"), F.lit(False).alias("signed"))
    signups = read_stream(spark, signups_folder, SIGNUPS, files_per_batch).select("therapist_id", F.lit(True).alias("signed"))
    latest = touches.unionByName(signups, allowMissingColumns=True).groupBy("therapist_id").agg(
        F.max("touch").alias("touch"), F.max("signed").alias("signed"))

    keep_changes(latest.where("signed").select("therapist_id", "touch.*"), table_folder, checkpoint)
    return signup_attribution(spark, table_folder)
