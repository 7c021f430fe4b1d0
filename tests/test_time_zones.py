"""Results do not depend on the session time zone: timestamps are UTC wall-clock values without a zone."""

from __future__ import annotations

import pytest

from tollgate.plans import monitoring, publishing, runs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("job", [
    publishing.mask_truncate_dates, publishing.publish_batch, publishing.stamp_rows, runs.daily_wap_run,
    monitoring.freshness_status, monitoring.late_arrival_report,
])
def test_same_result_in_any_session_time_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(job(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        elsewhere = _rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == elsewhere
