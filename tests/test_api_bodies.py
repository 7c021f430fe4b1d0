"""Bodies and values that look right to a lenient parser; all made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.schemas import API_PAGES_SCHEMA
from tollgate.sources import api_log as api

RECORD = ('{"transaction_id":"TX-1","user_id":%s,"product_category":"a","amount":%s,"currency":"USD",'
          '"transaction_date":%s,"status":"COMPLETED"}')


@pytest.mark.parametrize("body, ok", [('{"data":[]}', True), (' {"data":[]}\n', True), ('{"data":[]} oops', False), ("[]", False), (None, False)])
def test_only_whole_objects_are_usable(spark, body, ok):
    doc = spark.createDataFrame([(body,)], "body string").select(api.json_object_doc(F.col("body")).isNotNull()).first()[0]
    assert doc is ok


def conformed(spark, user="1", amount="1", date='"2026-01-01T00:00:00Z"', pages="1"):
    row = (1, dt.date(2026, 1, 1), 0, 1, 100, 1, dt.datetime(2026, 1, 1), 5, 200,
           '{"data":[%s],"meta":{"total_pages":%s}}' % (RECORD % (user, amount, date), pages))
    names = ["request_id", "batch_date", "shard", "page", "page_limit", "attempt", "fetched_at", "elapsed_ms", "http_status", "body"]
    log = spark.createDataFrame([dict(zip(names, row))], API_PAGES_SCHEMA)
    resolved = api.resolve_attempts(log)
    return api.conform_elements(api.explode_used_pages(api.used_pages(resolved))).first(), api.page_outcomes(resolved).first()


@pytest.mark.parametrize("bad", [{"user": '"42\\n"'}, {"amount": '"1.5\\n"'}, {"date": '"2026-01-01T00:00:00Z\\n"'}])
def test_a_final_newline_is_no_part_of_a_value(spark, bad):
    assert not conformed(spark, **bad)[0].accepted


def test_amounts_round_once_and_huge_page_counts_are_unknown(spark):
    record, outcome = conformed(spark, amount='"0.00499999999999999999999"', pages="99999999999")
    assert record.amount == Decimal("0.00") and outcome.total_pages is None
