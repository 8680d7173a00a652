"""Behaviour the DuckDB comparisons cannot show: failures found, re-runs, sketches, models, plans."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caclens.operators import acquisition, current_state, quality
from caclens.plans import marts, storage
from caclens.schemas import RAW_SCHEMAS
from caclens.sources import csv
from caclens.sources.raw import Sources, SchemaMismatch, conform
from caclens.sources.tables import TableStore

D = dt.date.fromisoformat
T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_checks_find_made_up_violations(spark):
    # Made-up rows for the test: a repeated id, a NULL source, an unknown channel, an orphan session.
    signups = _raw(spark, "therapist_signups", [
        ("t1", D("2024-01-01"), "referral", "CA", True, True, T0),
        ("t1", D("2024-01-01"), "referral", "CA", True, True, T0),
        ("t2", D("2024-01-02"), None, "CA", True, True, T0),
        ("t3", D("2024-01-02"), "Referral ", "CA", None, True, T0),
    ])
    sessions = _raw(spark, "directory_sessions", [
        ("s1", "t1", D("2024-01-03"), "referral", 3, T0),
        ("s2", "t9", D("2024-01-03"), "referral", 3, T0),
        ("s3", None, D("2024-01-03"), "referral", 3, T0),
    ])
    contacts = _raw(spark, "contact_requests", [("r1", "t1", "s1", D("2024-01-03"), True, T0)])
    spend = _raw(spark, "marketing_spend", [("p1", "referral", D("2024-01-01"), None, "a", T0)])
    tables = {"therapist_signups": signups, "directory_sessions": sessions,
              "contact_requests": contacts, "marketing_spend": spend}
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.source_checks(tables).collect()}
    failing = {k: v for k, v in got.items() if v}
    assert failing == {
        ("therapist_signups", "therapist_id", "unique"): 1,
        ("therapist_signups", "referral_source", "not_null"): 1,
        ("therapist_signups", "referral_source", "accepted_values"): 1,
        ("therapist_signups", "insurance_accepted", "not_null"): 1,
        ("directory_sessions", "therapist_id", "not_null"): 1,
        ("directory_sessions", "therapist_id", "relationships"): 1,
        ("marketing_spend", "spend_usd", "not_null"): 1,
    }
    orphans = quality.check_relationships(tables).collect()
    assert {(r.child_table, r.row_id) for r in orphans} == {("directory_sessions", "s2")}
    rules = quality.row_rules("therapist_signups", signups, tables).collect()
    assert sum(1 for r in rules if not r.failed_rules) == 0


def test_missing_column_fails_before_any_job(spark):
    df = spark.createDataFrame([("x",)], "therapist_id string")
    with pytest.raises(SchemaMismatch):
        conform(df, RAW_SCHEMAS["therapist_signups"], "therapist_signups")


def test_bad_value_fails_the_cast(spark):
    df = spark.createDataFrame([("s1", "t1", "not-a-date", "referral", "3", "2024-01-01 00:00:00")],
                               "session_id string, therapist_id string, session_date string, channel string, "
                               "page_views string, loaded_at string")
    with pytest.raises(Exception):
        conform(df, RAW_SCHEMAS["directory_sessions"], "directory_sessions").collect()


def _signup_deliveries(spark):
    # Made-up deliveries: a correction, an exact repeat, a tie on landing time, a NULL overwrite.
    t = [T0 + dt.timedelta(days=i) for i in range(4)]
    return _raw(spark, "therapist_signups", [
        ("t1", D("2024-01-01"), "referral", "CA", True, False, t[0]),
        ("t1", D("2024-01-01"), "referral", "CA", True, True, t[2]),
        ("t1", D("2024-01-01"), "referral", "CA", True, True, t[2]),
        ("t2", D("2024-01-05"), "organic", "NY", False, None, t[1]),
        ("t2", D("2024-01-05"), "organic", "ny", False, None, t[1]),
        ("t3", D("2024-01-06"), "social", "TX", True, True, t[0]),
        ("t3", D("2024-01-06"), "social", "TX", None, True, t[3]),
    ])


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    rows = _signup_deliveries(spark)
    expected = sorted(tuple(r) for r in current_state.latest_signups(rows).collect())
    assert [r[:6] for r in expected] == [
        ("t1", D("2024-01-01"), "referral", "CA", True, True),
        ("t2", D("2024-01-05"), "organic", "ny", False, None),
        ("t3", D("2024-01-06"), "social", "TX", None, True),
    ]
    batches = [rows.where(F.col("loaded_at") <= T0 + dt.timedelta(days=1)),
               rows.where(F.col("loaded_at") > T0 + dt.timedelta(days=1))]
    for order, name in (([0, 1], "a"), ([1, 0, 1, 0], "b")):
        store = TableStore(spark, f"{scratch_dir}/upsert_{name}")
        for i in order:
            out = storage.merge_latest_signups(store, batches[i])
        assert sorted(tuple(r) for r in out.collect()) == expected


def test_history_versions(spark):
    hist = current_state.signups_history(_signup_deliveries(spark)).orderBy("therapist_id", "valid_from").collect()
    assert [(r.therapist_id, r.active_6m, r.is_current) for r in hist] == [
        ("t1", False, False), ("t1", True, True), ("t2", None, True), ("t3", True, False), ("t3", True, True)]
    assert hist[0].valid_to == hist[1].valid_from


def test_incremental_load_resumes_without_duplicates(spark, scratch_dir, sf001):
    source = f"{scratch_dir}/landing_copy"
    spark.read.parquet(f"{sf001}/directory_sessions.parquet").write.parquet(f"{source}/directory_sessions.parquet")
    cut = "2024-06-01 00:00:00"
    first = storage.sessions_incremental_load(spark, source, upto=cut).count()
    again = storage.sessions_incremental_load(spark, source, upto=cut).count()
    final = storage.sessions_incremental_load(spark, source)
    rerun = storage.sessions_incremental_load(spark, source)
    assert first == again
    expected = current_state.first_sessions(Sources(spark, source).sessions)
    assert final.count() == rerun.count() == expected.count()
    assert final.select("session_id").distinct().count() == final.count()
    assert final.exceptAll(expected).count() == 0


def test_partitioned_store_replaces_only_written_months(spark, scratch_dir, sf001):
    path = f"{scratch_dir}/by_month"
    sessions = marts.staged(spark, sf001, "directory_sessions")
    storage.store_sessions_by_month(sessions, path)
    march = sessions.where(F.month("session_date") == 3).limit(5)
    storage.store_sessions_by_month(march, path)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("session_month") == D("2024-03-01")).count() == 5
    assert stored.where(F.col("session_month") == D("2024-04-01")).count() == \
        sessions.where(F.month("session_date") == 4).count()


def test_csv_round_trip_keeps_values(spark, scratch_dir, odd):
    for name in ("therapist_signups", "marketing_spend"):
        staged = marts.staged(spark, odd, name)
        path = f"{scratch_dir}/csv/{name}"
        csv.write_csv(staged, path)
        csv.write_csv(staged, path)
        back = csv.read_csv(spark, path, staged.schema, name)
        assert back.count() == staged.count()
        assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def _u(key: str, seed) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_retention_classifier_quality(spark, scratch_dir, sf001):
    from caclens.operators import models

    src = Sources(spark, sf001)
    scores, _model, auc = models.retention_classifier(current_state.latest_signups(src.signups), src.sessions,
                                                      src.contacts, model_path=f"{scratch_dir}/model")
    assert auc >= 0.60
    labels = current_state.latest_signups(src.signups).select("therapist_id", "active_6m")
    hold = scores.join(labels, "therapist_id").where(F.col("in_holdout") & F.col("active_6m").isNotNull())
    r = hold.agg(F.avg("p_active").alias("p"), F.avg(F.col("active_6m").cast("double")).alias("y")).first()
    assert abs(r.p - r.y) <= 0.03


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    src = Sources(spark, sf001)
    a = acquisition.cac_by_channel(src.signups, src.spend)
    b = acquisition.cac_by_channel(src.signups.repartition(13), src.spend.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
