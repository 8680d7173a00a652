"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["therapist_signups", "directory_sessions", "contact_requests", "marketing_spend", "channel_budgets",
          "campaign_touches"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(a, b, rel=1e-9) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sql: str, source_dir: str, max_report: int = 5) -> list[str]:
    """Differences between the DataFrame's rows and the statement's rows, as a multiset."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duck(source_dir)
    res = con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    problems = []
    cols_s, cols_d = spark_df.columns, res.columns
    if cols_s != cols_d:
        problems.append(f"columns differ: spark={cols_s} duckdb={cols_d}")
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} duckdb={len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not rows_equal(g, w):
            problems.append(f"spark={g} duckdb={w}")
            if len(problems) >= max_report:
                break
    return problems
