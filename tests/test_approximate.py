"""Approximate profiles stay within their stated error against exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tollgate.plans import monitoring
from tollgate.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf001):
    staged = read_table(spark, sf001, "staged_transactions")
    exact = {r["batch_date"]: r for r in staged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"),
        F.count_distinct("transaction_id").alias("i")).collect()}
    for r in monitoring.approx_distinct_users_per_batch(spark, sf001).collect():
        e = exact[r["batch_date"]]
        assert r["row_count"] == e["n"]
        assert abs(r["approx_users"] - e["u"]) <= 0.05 * e["u"] and r["approx_users"] <= e["n"]
        assert abs(r["approx_ids"] - e["i"]) <= 0.05 * e["i"] and r["approx_ids"] <= e["n"]


def test_quantiles_within_rank_error(spark, odd):
    staged = read_table(spark, odd, "staged_transactions")
    amounts = {}
    for r in staged.filter(F.col("amount").isNotNull()).select("batch_date", "amount").collect():
        amounts.setdefault(r["batch_date"], []).append(r["amount"])
    got = monitoring.approx_amount_quantiles(spark, odd).collect()
    assert len(got) == staged.select("batch_date").distinct().count()
    for r in got:
        values = sorted(amounts.get(r["batch_date"], []))
        n = len(values)
        assert r["n"] == n
        if n == 0:
            assert r["p50"] is None
            continue
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            lo_rank = bisect.bisect_left(values, v) + 1
            hi_rank = bisect.bisect_right(values, v)
            lo_ok = max(1, int((q - 0.01) * n))
            hi_ok = min(n, int((q + 0.01) * n) + 1)
            assert hi_rank >= lo_ok and lo_rank <= hi_ok, (r["batch_date"], name, v, lo_rank, hi_rank, n)
