"""Streaming jobs against their batch versions: rows made up for the tests, in any order, with a stop in between."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from caclens.schemas import CONTACTS, RAW_SCHEMAS, SESSIONS, SIGNUPS, SPEND, TOUCHES
from caclens.sources.tables import TableStore
from caclens.streaming import attribution, jobs

START = date(2024, 1, 1)
CHANNELS = ["organic", "referral", None]


def made_up(spark, name, n=60):
    """Rows with NULLs, repeated keys, exact repeats and landing times from days to months after the event."""
    draw = random.Random(name)
    rows = []
    for i in range(n):
        day = START + timedelta(draw.randrange(60))
        landed = datetime(day.year, day.month, day.day) + timedelta(draw.choice([1, 2, 40]))
        flag, channel = draw.choice([True, False, None]), draw.choice(CHANNELS)
        session = draw.choice([None, *(f"s{k}" for k in range(30))])
        rows.append({SESSIONS: (session, f"t{i % 9}", draw.choice([day, None]), channel, i, landed),
                     CONTACTS: (f"r{i % 40}", f"t{i % 9}", session, draw.choice([day, None]), flag, landed),
                     SIGNUPS: (f"t{i % 25}", day, channel, "CA", flag, draw.choice([True, None]), landed),
                     SPEND: (f"p{i}", channel, day, None, "brand", landed),
                     TOUCHES: (i, i % 20, f"t{i % 30}", channel, "brand", landed, landed)}[name])
    table = spark.createDataFrame(rows + rows[:5], RAW_SCHEMAS[name])
    return table.withColumn("spend_usd", (table.loaded_at.cast("long") % 977 / 7).cast("decimal(12,2)")) if name == SPEND else table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weeks_close_once_and_late_rows_are_kept(spark, tmp_path):
    """The week of 1 January closes on the 22nd."""
    land = lambda *rows: spark.createDataFrame(
        [(f"s{i}", "t", day, "organic", 1, landed) for i, (day, landed) in enumerate(rows)], RAW_SCHEMAS[SESSIONS]
    ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    run = lambda: rows_of(jobs.sessions_weekly_with_cutoff(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    store, week = TableStore(spark, f"{tmp_path}/out"), date(2024, 1, 1)
    land((date(2024, 1, 7), datetime(2024, 1, 21, 23, 59)))
    assert run() == [("organic", week, 1, 0)] and store.read_added("closed_weeks") is None
    land((date(2024, 1, 1), datetime(2024, 1, 22)), (None, datetime(2024, 1, 22)))
    assert run() == [("organic", week, 1, 1)]
    land((date(2024, 1, 3), datetime(2024, 2, 1)))
    assert run() == [("organic", week, 1, 2)]
    assert rows_of(store.read_added("closed_weeks")) == [("organic", week, 1)]
    assert spark.read.parquet(f"{tmp_path}/out/late_rows").count() == 2


@pytest.mark.parametrize("job, names", [
    (jobs.sessions_weekly_with_cutoff, [SESSIONS]), (jobs.cac_by_channel_streaming, [SIGNUPS, SPEND])], ids=["cutoff", "cac"])
def test_weekly_state_stays_in_few_partitions(spark, tmp_path, job, names):
    """A session for large tables has many shuffle partitions; a few hundred weekly rows need no state in each."""
    for name in names:
        made_up(spark, name).write.parquet(f"{tmp_path}/{name}")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    try:
        assert job(spark, *(f"{tmp_path}/{name}" for name in names), f"{tmp_path}/out", f"{tmp_path}/checkpoint").count()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    (state,) = tmp_path.glob("checkpoint/**/state/0")
    assert sum(part.name.isdigit() for part in state.iterdir()) == jobs.FEW_GROUPS


@pytest.mark.parametrize("job, names", [
    (attribution.signup_attribution_streaming, [TOUCHES, SIGNUPS]),
    (jobs.contacts_stream_dedup, [CONTACTS]), (jobs.signups_stream_upsert, [SIGNUPS]),
], ids=["attribution", "dedup", "upsert"])
def test_state_of_ids_does_not_follow_the_shuffle_partitions(spark, tmp_path, monkeypatch, job, names):
    """Every partition of a state costs time in every batch, and only the latest state is held in memory."""
    for name in names:
        made_up(spark, name).write.parquet(f"{tmp_path}/{name}")
    monkeypatch.setattr(jobs, "STATE_PARTITIONS", 3)
    key = "spark.sql.streaming.maxBatchesToRetainInMemory"
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(key)
    assert int(before[0]) > 3
    assert job(spark, *(f"{tmp_path}/{name}" for name in names), f"{tmp_path}/out", f"{tmp_path}/checkpoint").count()
    assert (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(key)) == before
    (state,) = tmp_path.glob("checkpoint/**/state/0")
    assert sum(part.name.isdigit() for part in state.iterdir()) == 3


@pytest.mark.parametrize("job, name", [
    (jobs.contacts_stream_dedup, CONTACTS), (jobs.signups_stream_upsert, SIGNUPS)], ids=["dedup", "upsert"])
def test_state_of_ids_is_kept_on_disk(spark, tmp_path, job, name):
    """A row for every id ever seen outgrows the executors' memory; the session's own settings stay as they were."""
    made_up(spark, name).write.parquet(f"{tmp_path}/{name}")
    before = [spark.conf.get(key, None) for key in jobs.STATE_ON_DISK]
    assert job(spark, f"{tmp_path}/{name}", f"{tmp_path}/out", f"{tmp_path}/checkpoint").count()
    assert [spark.conf.get(key, None) for key in jobs.STATE_ON_DISK] == before
    saved = {file.suffix for file in tmp_path.glob("checkpoint/state/0/*/*") if not file.name.startswith((".", "_"))}
    assert ".changelog" in saved and ".delta" not in saved
