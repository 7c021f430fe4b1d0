"""Record conformance on generated page bodies equals the brute-force plain-Python version.

All records are generated for the test, many of them deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_api_bruteforce import FIELDS, convert
from tollgate.schemas import API_PAGES_SCHEMA
from tollgate.sources import api_log as api

texts = st.sampled_from(["TX-000000000001", "", " home ", "JARDÍN", "usd", "COMPLETED", "Completed "])
integers = st.one_of(st.integers(-10, 10), st.integers(2**62, 2**64), st.integers(-2**64, -2**62))
numbers = st.one_of(
    st.decimals(min_value=-10**17, max_value=10**17, places=3, allow_nan=False, allow_infinity=False),
    st.floats(min_value=-1e18, max_value=1e18, allow_nan=False, allow_infinity=False),
)
number_texts = st.sampled_from(["12.5", "-0.005", "1e3", "2.675", "abc", "", " 7", "+1", "1.", "007", "9999999999999999.99"])
date_texts = st.sampled_from([
    "2026-01-01T10:00:00Z", "2026-01-01 10:00:00", "2026-01-01T10:00:00.123456+02:00", "2026-01-01T23:30:00-05:30",
    "2026-02-30T10:00:00", "01/01/2026 10:00", "2026-01-01T10:00", "2026-01-01T10:00:00.1234567", "2026-13-01T00:00:00",
])
anything = st.one_of(st.none(), st.booleans(), texts, integers, numbers, number_texts, date_texts,
                     st.just({"nested": 1}), st.just([1, 2]))
field_values = {
    "transaction_id": st.one_of(texts, anything),
    "user_id": st.one_of(integers, st.sampled_from(["42", "-7", "4x2", "99999999999999999999"]), anything),
    "product_category": st.one_of(texts, anything),
    "amount": st.one_of(numbers, number_texts, anything),
    "currency": st.one_of(texts, anything),
    "transaction_date": st.one_of(date_texts, anything),
    "status": st.one_of(texts, anything),
}
record = st.fixed_dictionaries({}, optional={k: v for k, v in field_values.items()})
element = st.one_of(record, record, record, st.none(), st.integers(), st.text(max_size=3))


def to_json(value):
    return json.dumps(value, default=lambda d: float(d) if isinstance(d, Decimal) else str(d))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(element, min_size=1, max_size=12))
def test_generated_records_conform_like_plain_python(spark, elements):
    body = '{"data": [' + ", ".join(to_json(e) for e in elements) + "]}"
    log = spark.createDataFrame([(1, dt.date(2026, 1, 1), 0, 1, 100, 1, dt.datetime(2026, 1, 1), 200, 5, body)],
                                API_PAGES_SCHEMA)
    got = api.conform_elements(api.explode_used_pages(api.used_pages(api.resolve_attempts(log)))).orderBy(
        "element_index").collect()
    parsed = json.loads(body, parse_float=Decimal)["data"]
    assert len(got) == len(parsed)
    for g, e in zip(got, parsed):
        if not isinstance(e, dict):
            assert g["reason"] == "not_object"
            continue
        missing = next((k for k in FIELDS if k not in e), None)
        if missing:
            assert g["reason"] == f"missing:{missing}"
            continue
        converted = {k: convert(k, e[k]) for k in FIELDS}
        bad = next((k for k in FIELDS if not converted[k][0]), None)
        assert g["reason"] == (f"bad:{bad}" if bad else None), (e, g)
        if not bad:
            assert tuple(g[k] for k in FIELDS) == tuple(converted[k][1] for k in FIELDS), (e, g)
