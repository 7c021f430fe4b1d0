"""Page outcomes and record conformance against a brute-force plain-Python version over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tollgate.plans import ingest
from tollgate.sources.tables import read_table

FIELDS = ("transaction_id", "user_id", "product_category", "amount", "currency", "transaction_date", "status")
DATE_TEXT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
NUMBER_TEXT = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def parse_object(body):
    if body is None or not body.lstrip(" \t\n\r").startswith("{"):
        return None
    try:
        return json.loads(body, parse_float=Decimal)
    except ValueError:
        return None


def expected_outcomes(rows):
    pages = {}
    for r in rows:
        pages.setdefault((r["batch_date"], r["shard"], r["page"]), []).append(r)
    out = {}
    for key, attempts in pages.items():
        attempts.sort(key=lambda r: (r["attempt"], r["request_id"]))
        used, counted, last = None, 0, None
        for r in attempts[:5]:
            counted += 1
            last = r
            doc = parse_object(r["body"]) if r["http_status"] == 200 else None
            if isinstance(doc, dict):
                used = (r, doc)
                break
            if r["http_status"] == 401:
                break
        out[key] = (used, counted, last)
    return out


def convert(k, v):
    """Returns (ok, value)."""
    if v is None:
        return True, None
    if k in ("transaction_id", "product_category", "currency", "status"):
        return (True, v) if isinstance(v, str) else (False, None)
    if k == "user_id":
        if isinstance(v, bool):
            return False, None
        if isinstance(v, int):
            return (-2**63 <= v < 2**63), v
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
            return (-2**63 <= n < 2**63), n
        return False, None
    if k == "amount":
        if isinstance(v, bool):
            return False, None
        if isinstance(v, (int, Decimal)):
            d = Decimal(v)
        elif isinstance(v, str) and NUMBER_TEXT.match(v):
            try:
                d = Decimal(v)
            except InvalidOperation:
                return False, None
        else:
            return False, None
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return (abs(q) < Decimal(10) ** 16), q
    m = DATE_TEXT.match(v) if isinstance(v, str) else None
    if not m:
        return False, None
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{m.group(3) or ''}")
    except ValueError:
        return False, None
    zone = m.group(4)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return True, t


def expected_records(outcomes):
    out = {}
    for key, (used, _, _) in outcomes.items():
        if used is None:
            continue
        data = used[1].get("data")
        if not isinstance(data, list):
            continue
        for i, e in enumerate(data):
            if not isinstance(e, dict):
                out[key + (i,)] = ("not_object", None)
                continue
            missing = next((k for k in FIELDS if k not in e), None)
            if missing:
                out[key + (i,)] = (f"missing:{missing}", None)
                continue
            converted = {k: convert(k, e[k]) for k in FIELDS}
            bad = next((k for k in FIELDS if not converted[k][0]), None)
            out[key + (i,)] = (f"bad:{bad}", None) if bad else (None, tuple(converted[k][1] for k in FIELDS))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_and_records_match_plain_python(spark, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [r.asDict() for r in read_table(spark, base, "api_pages").collect()]
    ref = expected_outcomes(rows)
    got = {(r["batch_date"], r["shard"], r["page"]): r for r in ingest.page_outcomes(spark, base).collect()}
    assert set(got) == set(ref)
    for key, (used, counted, last) in ref.items():
        g = got[key]
        assert g["ok"] == (used is not None), key
        assert g["attempts"] == (used[0]["attempt"] if used else counted), key
        assert g["final_status"] == (200 if used else last["http_status"]), key
    ref_records = expected_records(ref)
    conformed = {(r["batch_date"], r["shard"], r["page"], r["element_index"]): r
                 for r in ingest.conform_records(spark, base).collect()}
    assert set(conformed) == set(ref_records)
    for key, (reason, values) in ref_records.items():
        g = conformed[key]
        assert g["reason"] == reason, (key, g["reason"], reason)
        if values is not None:
            assert tuple(g[k] for k in FIELDS) == values, key


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completeness_and_failure_summary_match_plain_python(spark, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [r.asDict() for r in read_table(spark, base, "api_pages").collect()]
    ref = expected_outcomes(rows)

    sessions = {}
    for (day, shard, page), (used, _, _) in sorted(ref.items()):
        s = sessions.setdefault((day, shard), {"declared": None, "ok_pages": set(), "elements": 0})
        if used is None:
            continue
        s["ok_pages"].add(page)
        data = used[1].get("data")
        s["elements"] += len(data) if isinstance(data, list) else 0
        meta = used[1].get("meta")
        if s["declared"] is None and isinstance(meta, dict) and _is_int(meta.get("total_pages")) \
                and _is_int(meta.get("total_records")):
            s["declared"] = (meta["total_pages"], meta["total_records"])
    got = {(r["batch_date"], r["shard"]): r for r in ingest.ingest_completeness(spark, base).collect()}
    assert set(got) == set(sessions)
    for key, s in sessions.items():
        g = got[key]
        assert g["received_elements"] == s["elements"]
        if s["declared"] is None:
            assert g["declared_pages"] is None and g["missing_pages"] is None
            continue
        pages, records = s["declared"]
        missing = sum(1 for p in range(1, pages + 1) if p not in s["ok_pages"])
        assert (g["declared_pages"], g["declared_records"], g["missing_pages"]) == (pages, records, missing)
        assert g["complete"] == (missing == 0 and s["elements"] >= records)

    days = {}
    for r in rows:
        d = days.setdefault(r["batch_date"], {"attempts": 0, "429": 0, "5xx": 0, "timeouts": 0, "401": 0, "bad": 0, "ms": 0})
        st = r["http_status"]
        d["attempts"] += 1
        d["429"] += st == 429
        d["5xx"] += st is not None and 500 <= st <= 599
        d["timeouts"] += st is None
        d["401"] += st == 401
        d["bad"] += st == 200 and not isinstance(parse_object(r["body"]), dict)
        d["ms"] += r["elapsed_ms"]
    summary = {r["batch_date"]: r for r in ingest.api_failure_summary(spark, base).collect()}
    assert set(summary) == set(days)
    for day, d in days.items():
        g = summary[day]
        pages = [k for k in ref if k[0] == day]
        assert g["pages"] == len(pages) and g["failed_pages"] == sum(ref[k][0] is None for k in pages)
        assert (g["attempts"], g["rate_limited"], g["server_errors"], g["timeouts"], g["auth_errors"],
                g["bad_bodies"], g["total_elapsed_ms"]) == (d["attempts"], d["429"], d["5xx"], d["timeouts"],
                                                            d["401"], d["bad"], d["ms"])


def test_session_metrics_match_plain_python(spark, sf001):
    rows = [r.asDict() for r in read_table(spark, sf001, "api_pages").collect()]
    outcomes = expected_outcomes(rows)
    records = expected_records(outcomes)
    expected = {}
    for (day, shard, page), (used, _, _) in outcomes.items():
        e = expected.setdefault((day, shard), [0, 0, 0])
        e[0] += 1
        e[2] += used is None
    for (day, shard, page, index), (reason, _) in records.items():
        e = expected[(day, shard)]
        if reason is None:
            e[1] += 1
        else:
            e[2] += 1
    got = {(r["batch_date"], r["shard"]): [r["pages_processed"], r["records_inserted"], r["errors"]]
           for r in ingest.ingest_api_pages(spark, sf001).collect()}
    assert got == expected
