"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tollgate.functions.masking import MaskRule

TABLES = ("staged_transactions", "published_transactions", "api_pages", "dag_runs", "expectation_suites",
          "masking_rules")


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str, float_cols=()):
    """The Spark result and the SQL result hold the same multiset of rows (same column order)."""
    cols = spark_df.columns
    duck_cols, duck = duck_rows(base_dir, sql)
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    mine = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    for a, b in zip(mine, theirs):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)


#: Made-up masking rules for tests that publish without the configured rule sets.
MASKING = [MaskRule("transaction_id", "hash", {"salt": "fixture-salt"}), MaskRule("transaction_date", "truncate_time", {"unit": "day"})]
