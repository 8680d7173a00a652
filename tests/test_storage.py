"""Stored tables, typed reads and CSV files on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caclens.operators import models
from caclens.plans import marts, storage
from caclens.sources import csv, raw
from caclens.sources.tables import TableStore


def test_a_failed_run_replaces_no_table(spark, scratch_dir):
    """Neither the table that can't be written nor the one written before it."""
    store = TableStore(spark, f"{scratch_dir}/failed")
    assert store.read("a") is None
    store.write_all({"a": spark.range(1), "b": spark.range(2)})
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.write_all({"a": spark.range(4), "b": broken})
    assert (store.read("a").count(), store.read("b").count()) == (1, 2)


def test_runs_replace_or_add(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/runs")
    for n in (3, 2):
        store.write(spark.range(n), "t")
    assert (store.read("t").count(), store.read_added("t").count()) == (2, 5)


@pytest.mark.parametrize("given, wanted, good, bad", [
    ("double", T.IntegerType(), 3.0, 3.7), ("string", T.IntegerType(), "3", "3.7"),
    ("timestamp", T.DateType(), datetime(2024, 1, 2), datetime(2024, 1, 2, 5)),
    ("string", T.DateType(), "2024-01-02", "2024-01-02 05:00:00"),
    ("string", T.DecimalType(10, 2), "1.50", "1.505"), ("int", T.BooleanType(), 1, 2),
])
def test_types_change_only_without_loss(spark, given, wanted, good, bad):
    schema = T.StructType([T.StructField("v", wanted)])
    read = lambda *values: raw.conform(spark.createDataFrame([(v,) for v in values], f"v {given}"), schema, "t").collect()
    assert len(read(good, None)) == 2
    with pytest.raises(PySparkException):
        read(good, bad)


@pytest.mark.parametrize("row", ["1", "1,2,3"])
def test_csv_rows_of_another_length_fail(spark, tmp_path, row):
    (tmp_path / "t.csv").write_text(f"a,b\n1,2\n{row}\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        csv.read_csv(spark, str(tmp_path / "t.csv"), schema).collect()


def test_incremental_load_takes_rows_that_arrive_at_the_bound(spark, scratch_dir):
    folder = f"{scratch_dir}/late_landing"
    def land(session_id):
        row = (session_id, "t1", None, "organic", 1, datetime(2024, 1, 1))
        spark.createDataFrame([row], "session_id string, therapist_id string, session_date date, channel string, "
                                     "page_views int, loaded_at timestamp").write.mode("append").parquet(f"{folder}/directory_sessions.parquet")
    land("a")
    assert storage.sessions_incremental_load(spark, folder).count() == 1
    land("b")
    assert storage.sessions_incremental_load(spark, folder).count() == 2


def test_stored_marts_come_back_in_order(spark, odd):
    for name, columns in marts.MART_ORDER.items():
        rows = [tuple((r[c] is None, r[c]) for c in columns) for r in getattr(marts, name)(spark, odd).collect()]
        assert all(a[0] < b[0] or (a[0] == b[0] and (a[1][0] or b[1][0] or a[1] <= b[1])) for a, b in zip(rows, rows[1:]))


def test_a_request_with_any_known_session_is_scored(spark):
    sessions = spark.createDataFrame([("s1", "organic", 2, None)], "session_id string, channel string, page_views int, session_date date")
    contacts = spark.createDataFrame([("r1", None, None, True), ("r1", "s1", None, True), ("r2", "gone", None, True)],
                                     "request_id string, session_id string, request_date date, converted boolean")
    assert [r.request_id for r in models.conversion_features(sessions, contacts).select("request_id").collect()] == ["r1"]
