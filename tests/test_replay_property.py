"""The one-pass replay equals running the daily cycle day by day, on generated batches.

Transactions are generated for the test: resends with changed values, exact
repeats, invalid rows, null keys and malformed ids, over several days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import MASKING
from tollgate.operators import quality as q
from tollgate.plans import pipeline as pl
from tollgate.plans.runs import publish_once
from tollgate.schemas import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA, STAGED_SCHEMA
from tollgate.sources.tables import AppendOnlyTable
from tollgate.workspace import scratch_path

CRITICAL = q.Suite("critical", (
    q.Expectation(1, "row_count_between", {"min": 1}),
    q.Expectation(2, "not_null", {"column": "transaction_id"}),
    q.Expectation(3, "not_null", {"column": "user_id"}),
    q.Expectation(4, "matches", {"column": "transaction_id", "regex": "^TX-[0-9]{4}$"}),
))
WARNING = q.Suite("warning", (q.Expectation(1, "unique", {"columns": ["transaction_id"]}),))

record = st.tuples(
    st.integers(0, 3),                                      # day offset
    st.one_of(st.integers(1, 12).map(lambda i: f"TX-{i:04d}"), st.just("tx-bad"), st.none()),
    st.one_of(st.integers(1, 4), st.none()),                # user
    st.sampled_from([Decimal("5.00"), Decimal("0.00"), Decimal("-1.00"), None, Decimal("7.25")]),
    st.sampled_from(["COMPLETED", "COMPLETED", "PENDING", "completed"]),
    st.integers(0, 3),                                      # hours before the batch
)


def build(spark, records):
    rows = []
    for seq, (day, tid, user, amount, status, hours) in enumerate(records):
        batch = dt.date(2026, 1, 1) + dt.timedelta(days=day)
        when = dt.datetime.combine(batch, dt.time()) - dt.timedelta(hours=hours)
        rows.append((tid, user, "Home", amount, "USD", when, status, when, seq, batch))
        if seq % 5 == 0:
            rows.append(rows[-1])                           # an exact repeat
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def sequential(spark, staged, seed_table):
    for batch_date in sorted(r[0] for r in staged.select("batch_date").distinct().collect()):
        batch = staged.filter(F.col("batch_date") == F.lit(batch_date))
        verdict = q.audit_table(batch, CRITICAL, WARNING, by=()).first()
        if verdict["passed"]:
            publish_once(spark, batch, seed_table, dt.datetime.combine(batch_date, dt.time(1)), MASKING)
    return seed_table.read(spark, PUBLISHED_COLUMNS)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=40))
def test_replay_equals_day_by_day(spark, records):
    staged = build(spark, records)
    one = AppendOnlyTable.create(spark, scratch_path(spark, "replay_one"), PUBLISHED_SCHEMA)
    pl.replay_batches(spark, staged, one, CRITICAL, WARNING, MASKING)
    days = AppendOnlyTable.create(spark, scratch_path(spark, "replay_days"), PUBLISHED_SCHEMA)
    expected = sequential(spark, staged, days)
    assert rows_of(one.read(spark, PUBLISHED_COLUMNS)) == rows_of(expected)
    again = pl.replay_batches(spark, staged, one, CRITICAL, WARNING, MASKING)
    assert again.assigned.count() == 0
