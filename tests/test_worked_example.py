"""Hand-made rows for the edge cases: NULL flags, zero divisors, week edges, fan-out, rounding ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from caclens.operators import acquisition, cohorts, quality
from caclens.schemas import RAW_SCHEMAS
from caclens.operators.staging import stage

D = dt.date.fromisoformat
LOADED = dt.datetime(2025, 1, 15, 12, 0, 0)


def _frame(spark, name, rows):
    return stage(spark.createDataFrame([(*r, LOADED) for r in rows], RAW_SCHEMAS[name]), name)


@pytest.fixture(scope="module")
def example(spark):
    signups = _frame(spark, "therapist_signups", [
        ("t1", D("2024-01-01"), "referral", "CA", True, True),
        ("t2", D("2024-01-07"), "referral", "NY", True, False),
        ("t3", D("2024-01-03"), "referral", "CA", False, True),
        ("t4", D("2024-01-08"), "referral", "CA", None, None),
        ("t5", D("2024-01-31"), "paid_search", "TX", False, False),
        ("t6", D("2024-02-01"), "paid_search", "TX", True, True),
        ("t7", D("2024-12-31"), "social", "NY", False, True),
        ("t8", D("2024-02-29"), "organic", "NY", True, True),
    ])
    spend = _frame(spark, "marketing_spend", [
        ("p1", "referral", D("2024-01-01"), Decimal("600.00"), "a"),
        ("p2", "referral", D("2024-01-07"), Decimal("400.00"), "b"),
        ("p3", "referral", D("2024-01-15"), Decimal("500.00"), "a"),
        ("p4", "paid_search", D("2024-01-29"), Decimal("10000.05"), "c"),
        ("p5", "social", D("2024-12-30"), Decimal("250.50"), "d"),
        ("p6", "partner", D("2024-01-01"), Decimal("900.00"), "e"),
    ])
    sessions = _frame(spark, "directory_sessions", [
        ("s1", "t1", D("2024-01-02"), "referral", 3),
        ("s2", "t1", D("2024-01-07"), "referral", 4),
        ("s3", "t2", D("2024-01-07"), "referral", 5),
        ("s4", "t4", D("2024-01-08"), "referral", 3),
        ("s5", "t6", D("2024-02-04"), "paid_search", 2),
        ("s6", "t7", D("2024-12-31"), "social", 2),
    ])
    contacts = _frame(spark, "contact_requests", [
        ("r1", "t1", "s1", D("2024-01-02"), True),
        ("r2", "t1", "s2", D("2024-01-08"), True),
        ("r3", "t1", "s2", D("2024-01-09"), False),
        ("r4", "t6", "s5", D("2024-02-05"), True),
        ("r5", "t7", "s99", D("2024-12-31"), True),
        ("r6", "t2", "s3", D("2024-01-07"), None),
    ])
    return signups, spend, sessions, contacts


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cac_by_channel_rounds_scaled_doubles(example):
    signups, spend, _, _ = example
    got = _rows(acquisition.cac_by_channel(signups, spend))
    assert got == [
        ("organic", D("2024-02-26"), None, 1, 1, 1, None, None, None, 1.0, 1.0),
        ("paid_search", D("2024-01-29"), Decimal("10000.05"), 2, 1, 1, 5000.02, 10000.05, 10000.05, 0.5, 0.5),
        ("referral", D("2024-01-01"), Decimal("1000.00"), 3, 2, 2, 333.33, 500.0, 500.0, 0.6667, 0.6667),
        ("referral", D("2024-01-08"), None, 1, 0, 0, None, None, None, 0.0, 0.0),
        ("social", D("2024-12-30"), Decimal("250.50"), 1, 0, 1, 250.5, None, 250.5, 0.0, 1.0),
    ]


def test_cohort_growth(example):
    signups, _, _, _ = example
    got = _rows(cohorts.cohort_growth(signups))
    assert got == [
        (D("2024-01-01"), "paid_search", 1, 0, 0, 0.0, 0.0, None),
        (D("2024-01-01"), "referral", 4, 2, 2, 0.5, 0.5, 0.5),
        (D("2024-02-01"), "organic", 1, 1, 1, 1.0, 1.0, 1.0),
        (D("2024-02-01"), "paid_search", 1, 1, 1, 1.0, 1.0, 1.0),
        (D("2024-12-01"), "social", 1, 0, 1, 0.0, 1.0, 0.0),
    ]


def test_channel_summary_sorts_null_cost_last(example):
    signups, spend, _, _ = example
    got = _rows(acquisition.channel_summary(signups, spend))
    assert got == [
        ("referral", Decimal("1500.00"), 4, 2, 2, 1, 375.0, 750.0, 1500.0, 0.5, 0.5, 4.0),
        ("paid_search", Decimal("10000.05"), 2, 1, 1, 1, 5000.0, 10000.0, 10000.0, 0.5, 0.5, 2.0),
        ("organic", None, 1, 1, 1, 1, None, None, None, 1.0, 1.0, None),
        ("social", Decimal("250.50"), 1, 0, 1, 0, 251.0, None, None, 0.0, 1.0, None),
    ]


def test_check_suite_fails_only_on_the_null_flag(example):
    signups, spend, sessions, contacts = example
    tables = {"therapist_signups": signups, "directory_sessions": sessions,
              "contact_requests": contacts, "marketing_spend": spend}
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in quality.source_checks(tables).collect()}
    assert len(got) == 14
    assert {k: v for k, v in got.items() if v} == {("therapist_signups", "insurance_accepted", "not_null"): 1}
