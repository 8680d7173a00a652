"""How jobs deal out and re-read their rows, on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caclens.operators import models
from caclens.plans import storage
from caclens.schemas import RAW_SCHEMAS, SESSIONS
from caclens.streaming import jobs


def made_up_sessions(spark, n=400):
    day = date(2024, 1, 1)
    rows = [(f"s{i}", f"t{i % 7}", day + timedelta(i % 90), "organic", i, datetime(2024, 5, 1)) for i in range(n)]
    return spark.createDataFrame(rows, RAW_SCHEMAS[SESSIONS])


def made_up_contacts(spark):
    rows = [("r1", "t1", "s1", None, True, None), ("r2", "t1", "s1", None, True, None), ("r3", "t1", None, None, True, None),
            ("r4", "t1", "gone", None, True, None)]
    return spark.createDataFrame(rows, "request_id string, therapist_id string, session_id string, request_date date, "
                                       "converted boolean, loaded_at timestamp")


def test_many_small_files_share_a_batch(spark, tmp_path):
    made_up_sessions(spark).repartition(12).write.parquet(f"{tmp_path}/in")
    jobs.sessions_weekly_with_cutoff(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert len([f for f in Path(f"{tmp_path}/checkpoint/weeks/commits").iterdir() if f.name.isdigit()]) == 1


def test_months_are_written_by_several_tasks(spark, tmp_path):
    """One large file's rows are split, a single busy month's too, and all of them stored."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        busy = made_up_sessions(spark).withColumn("session_date", F.lit(date(2024, 2, 3))).coalesce(1)
        storage.store_sessions_by_month(busy, f"{tmp_path}/months")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(f"{tmp_path}/months/session_month=2024-02-01").glob("*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_path}/months").count() == 400


def test_model_features_are_computed_once(spark):
    """Fitting, evaluation and scoring read stored features."""
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    signups = spark.createDataFrame(
        [(f"t{i}", date(2024, 1, 1), "organic" if i % 3 else "social", "CA", i % 2 == 0, i % 5 < 3) for i in range(60)],
        "therapist_id string, signup_date date, referral_source string, state string, insurance_accepted boolean, active_6m boolean")
    contacts = made_up_contacts(spark)
    scores, _, _ = models.retention_classifier(signups.mapInArrow(count, signups.schema), made_up_sessions(spark), contacts)
    assert scores.count() == 60
    once = reads.value
    assert scores.where("p_active between 0 and 1").count() == 60 and reads.value == once


def test_requests_are_scored_from_stored_features(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    contacts = spark.createDataFrame(
        [(f"r{i}", f"s{i}", date(2024, 4, 1 + i % 9), i % 3 == 0) for i in range(90)],
        "request_id string, session_id string, request_date date, converted boolean")
    scores, _, _ = models.contact_conversion_model(made_up_sessions(spark), contacts.mapInArrow(count, contacts.schema))
    once = reads.value
    assert scores.where("p_converted between 0 and 1").count() == 90 and reads.value == once


def test_sessions_without_a_request_are_not_grouped(spark, capsys):
    contacts = spark.createDataFrame([("r1", "s1", date(2024, 4, 1), True)],
                                     "request_id string, session_id string, request_date date, converted boolean")
    models.conversion_features(made_up_sessions(spark), contacts).explain()
    assert "LeftSemi" in capsys.readouterr().out
