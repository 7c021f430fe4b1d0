"""The paginated transactions API, read from its log of request attempts.

Each row of the log is one request attempt for one page of one fetch session
``(batch_date, shard)``.  This module resolves every page to its outcome
under the retry policy, turns the usable page bodies into one row per
element of their ``data`` array, and conforms each element to the record
schema, accepting or rejecting it alone.  All of it is built-in Spark SQL:
bodies are parsed once into ``VARIANT`` and read with ``variant_get``, which
tells an absent key (SQL NULL) from an explicit JSON null.

Retry policy
------------
Attempts are taken in attempt order, at most five.  An attempt is usable
when it answered 200 with a body that is a JSON object.  A 401 ends the page:
no later attempt counts.  A page is ``ok`` when a usable attempt comes before
the end; the first such attempt is *the* attempt used, and later ones are
ignored, so every page contributes at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.schemas import AMOUNT_TYPE, RECORD_FIELDS

#: A page is given up after so many attempts, or at once when the login is refused.
MAX_ATTEMPTS = 5
UNAUTHORIZED = 401
PAGE_KEY = ("batch_date", "shard", "page")
SESSION_KEY = ("batch_date", "shard")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
STRING_FIELDS = ("transaction_id", "product_category", "currency", "status")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def json_object_doc(body: Column) -> Column:
    """The body parsed as VARIANT when all of it is one JSON object, else null.

    The parser stops at the end of the first value; as an array element, a body
    with anything after its object is no valid JSON.
    """
    looks_like_object = F.regexp_like(body, F.lit(r"^[ \t\n\r]*\{"))
    return F.when(looks_like_object, F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def _total_pages() -> Column:
    """The page count that the body ``_doc`` declares, if it is an integer."""
    value = F.variant_get("_doc", "$.meta.total_pages", "variant")
    return F.when(variant_type(value).isin(*INTEGER_TYPES), F.try_variant_get("_doc", "$.meta.total_pages", "int"))


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Every attempt with its place under the retry policy.

    Adds ``_doc`` (the body as VARIANT when it is a JSON object), ``_rank``
    (position in attempt order), ``total_pages`` (as the body declares it), ``_considered`` (within the first five and
    not after a 401), ``usable`` and ``used`` (the one attempt a page's
    records come from).  Pages hold at most a handful of attempts, so the
    per-page window is small.
    """
    page = Window.partitionBy(*PAGE_KEY).orderBy(F.col("attempt").asc_nulls_last(), F.col("request_id"))
    earlier = page.rowsBetween(Window.unboundedPreceding, -1)
    doc = F.when(F.col("http_status") == 200, json_object_doc(F.col("body")))
    with_doc = attempts.withColumn("_doc", doc).withColumns({"usable": F.col("_doc").isNotNull(), "total_pages": _total_pages()})
    ranked = with_doc.withColumns(
        {
            "_rank": F.row_number().over(page),
            "_ended_before": F.coalesce(F.max((F.col("http_status") == UNAUTHORIZED).cast("int")).over(earlier), F.lit(0)) > 0,
            "_usable_before": F.coalesce(F.sum(F.col("usable").cast("int")).over(earlier), F.lit(0)) > 0,
        }
    )
    considered = (F.col("_rank") <= MAX_ATTEMPTS) & ~F.col("_ended_before")
    return ranked.withColumn("_considered", considered).withColumn(
        "used", F.col("_considered") & F.col("usable") & ~F.col("_usable_before")
    )


def page_outcomes(resolved: DataFrame) -> DataFrame:
    """One row per requested page: ok, attempts counted, final status, used attempt, declared pages."""
    c = F.col("_considered")
    out = resolved.groupBy(*PAGE_KEY).agg(
        F.max(F.col("used").cast("int")).alias("_ok"),
        F.min(F.when(F.col("used"), F.col("_rank"))).alias("_used_rank"),
        F.count_if(c).alias("_n_considered"),
        F.max_by(F.col("http_status"), F.when(c, F.col("_rank"))).alias("_last_status"),
        F.max(F.when(F.col("used"), F.col("request_id"))).alias("used_request_id"),
        F.max(F.when(F.col("used"), F.col("total_pages"))).alias("total_pages"),
    )
    ok = F.col("_ok") == 1
    return out.select(
        *PAGE_KEY,
        ok.alias("ok"),
        F.when(ok, F.col("_used_rank")).otherwise(F.col("_n_considered")).cast("int").alias("attempts"),
        F.when(ok, F.lit(200)).otherwise(F.col("_last_status")).cast("int").alias("final_status"),
        F.col("used_request_id").cast("long"),
        F.col("total_pages").cast("int"),
    )


def used_pages(resolved: DataFrame) -> DataFrame:
    """The one used attempt of every ok page, with its parsed body and fetch time."""
    return resolved.filter("used").select(*PAGE_KEY, "request_id", "fetched_at", "_doc")


def explode_used_pages(used: DataFrame) -> DataFrame:
    """One row per element of each used body's top-level ``data`` array, repeats included.

    A body without ``data``, or whose ``data`` is not an array, gives none.
    """
    data = F.try_variant_get("_doc", "$.data", "array<variant>")
    exploded = used.select(*PAGE_KEY, "fetched_at", F.posexplode(data).alias("element_index", "_e"))
    return exploded.withColumn("is_object", F.coalesce(variant_type(F.col("_e")).startswith("OBJECT"), F.lit(False)))


def explode_pages(used: DataFrame) -> DataFrame:
    """Elements with their index, whether each is an object, and its transaction id text."""
    elements = explode_used_pages(used)
    tid = F.variant_get("_e", "$.transaction_id", "variant")
    tid_text = F.when(F.col("is_object") & (variant_type(tid) == "STRING"), F.variant_get(tid, "$", "string"))
    return elements.select(
        *PAGE_KEY,
        F.col("element_index").cast("int"),
        "is_object",
        tid_text.alias("transaction_id"),
        F.col("fetched_at").alias("ingested_at"),
    )


def _timestamp_from_text(text: Column) -> Column:
    """ISO-like text to a UTC wall-clock TIMESTAMP_NTZ, applying any offset; null if invalid."""
    date_part = F.regexp_extract(text, TIMESTAMP_TEXT, 1)
    time_part = F.regexp_extract(text, TIMESTAMP_TEXT, 2)
    zone = F.regexp_extract(text, TIMESTAMP_TEXT, 4)
    local = F.concat(date_part, F.lit(" "), time_part).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    return local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)


def _field_checks():
    """Per record field: (present, converted value, conversion ok), over columns ``_v_<key>`` and ``_t_<key>``."""
    out = {}
    for k in RECORD_FIELDS:
        v, t = F.col(f"_v_{k}"), F.col(f"_t_{k}")
        is_null = t == "VOID"
        present = v.isNotNull()
        if k in STRING_FIELDS:
            value = F.when(t == "STRING", F.variant_get(v, "$", "string"))
            ok = is_null | (t == "STRING")
        elif k == "user_id":
            text = F.when(t == "STRING", F.variant_get(v, "$", "string"))
            from_text = F.when(F.regexp_like(text, F.lit(r"^-?[0-9]+\z")), text.try_cast("bigint"))
            value = F.when(t.isin(*INTEGER_TYPES), F.variant_get(v, "$", "bigint")).otherwise(from_text)
            ok = is_null | value.isNotNull()
        elif k == "amount":
            numeric = t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
            text = F.when((t == "STRING") | numeric, F.variant_get(v, "$", "string"))
            # the cast rounds the written value once, half away from zero
            value = F.when(F.regexp_like(text, F.lit(JSON_NUMBER)), text.try_cast(AMOUNT_TYPE))
            ok = is_null | value.isNotNull()
        else:
            text = F.when(t == "STRING", F.variant_get(v, "$", "string"))
            value = F.when(F.regexp_like(text, F.lit(TIMESTAMP_TEXT)), _timestamp_from_text(text))
            ok = is_null | value.isNotNull()
        out[k] = (present, F.when(~is_null, value), ok)
    return out


def conform_elements(elements: DataFrame) -> DataFrame:
    """Accept or reject every element alone, with the reason and converted values.

    Rejected: not an object (``not_object``); a missing key (``missing:KEY``,
    the first in record order); a value that fails conversion (``bad:KEY``,
    first in order).  An explicit null is accepted as null; extra keys are
    ignored.  ``raw_text`` keeps a rejected element's JSON text for quarantine.

    Each field's value and JSON type are extracted once into columns, and the
    elements are first rebalanced into partitions of even size, so that the
    conversion work does not stay in the few tasks that hold the pages.
    """
    base = elements.hint("rebalance").select(
        *PAGE_KEY, F.col("element_index").cast("int"), "fetched_at", "is_object", "_e",
        *[F.variant_get("_e", f"$.{k}", "variant").alias(f"_v_{k}") for k in RECORD_FIELDS],
    )
    typed = base.select("*", *[variant_type(F.col(f"_v_{k}")).alias(f"_t_{k}") for k in RECORD_FIELDS])
    checks = _field_checks()
    flags = typed.select(
        *PAGE_KEY, "element_index", "fetched_at", "is_object", "_e",
        *[checks[k][1].alias(k) for k in RECORD_FIELDS],
        *[checks[k][0].alias(f"_p_{k}") for k in RECORD_FIELDS],
        *[checks[k][2].alias(f"_ok_{k}") for k in RECORD_FIELDS],
    )
    reason = F.when(~F.col("is_object"), F.lit("not_object"))
    for k in RECORD_FIELDS:
        reason = reason.when(~F.col(f"_p_{k}"), F.lit(f"missing:{k}"))
    for k in RECORD_FIELDS:
        reason = reason.when(~F.col(f"_ok_{k}"), F.lit(f"bad:{k}"))
    conformed = flags.select(*PAGE_KEY, "element_index", "fetched_at", "_e", *RECORD_FIELDS, reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return conformed.select(
        *PAGE_KEY, "element_index", accepted.alias("accepted"), "reason",
        F.when(~accepted, F.to_json(F.col("_e"))).alias("raw_text"), "fetched_at",
        *[F.when(accepted, F.col(k)).alias(k) for k in RECORD_FIELDS],
    )


JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(v: Column) -> Column:
    """The type of a variant value as its JSON text shows it."""
    t = variant_type(v)
    known = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise(F.coalesce(known[t], F.lit("number")))


def field_types(elements: DataFrame) -> DataFrame:
    """Per top-level field and JSON type of the record objects: records with it, first and last day, and whether the loader reads it."""
    fields = elements.filter("is_object").select("batch_date", F.explode(F.variant_get("_e", "$", "map<string,variant>")).alias("field", "_v"))
    return fields.groupBy("field", json_type(F.col("_v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch")
    ).select("field", "json_type", F.col("field").isin(*RECORD_FIELDS).alias("mapped"), "records", "first_batch", "last_batch")


def number_records(records: DataFrame) -> DataFrame:
    """``records`` with their arrival position ``ingest_seq``: 1, 2, ... by day, shard, page and element.

    Only the records of one page, the page counts of one day and the day totals are ever
    sorted together, so no task sees all records.
    """
    pages = records.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    earlier = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = pages.groupBy("batch_date").agg(F.sum("_n").alias("_n")).select(
        "batch_date", earlier(Window.orderBy("batch_date")).alias("_before_day"))
    offsets = pages.select(*PAGE_KEY, earlier(Window.partitionBy("batch_date").orderBy("shard", "page")).alias("_before_page")).join(days, "batch_date")
    within = F.row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("element_index"))
    return records.withColumn("_within", within).join(offsets, list(PAGE_KEY)).withColumn(
        "ingest_seq", F.col("_before_day") + F.col("_before_page") + F.col("_within")).drop("_before_day", "_before_page", "_within")


def session_metrics(outcomes: DataFrame, conformed: DataFrame, by=SESSION_KEY) -> DataFrame:
    """Per session: pages processed (failed included), accepted records, errors."""
    by = list(by)
    pages = outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pages_processed"),
        F.count_if(~F.col("ok")).alias("failed_pages"),
    )
    records = conformed.groupBy(*by).agg(
        F.count_if(F.col("accepted")).alias("records_inserted"),
        F.count_if(~F.col("accepted")).alias("rejected_records"),
    )
    joined = pages.join(records, by, "left") if by else pages.join(records, how="left")
    inserted = F.coalesce(F.col("records_inserted"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected_records"), F.lit(0)).cast("long")
    return joined.select(
        *by,
        F.col("pages_processed").cast("long"),
        F.col("failed_pages").cast("long"),
        inserted.alias("records_inserted"),
        rejected.alias("rejected_records"),
        (F.col("failed_pages") + rejected).cast("long").alias("errors"),
    )


def failure_summary(attempts_resolved: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per batch day: pages, failed pages, attempts by outcome and total time spent."""
    status = F.col("http_status")
    per_day = attempts_resolved.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status == UNAUTHORIZED).alias("auth_errors"),
        F.count_if((status == 200) & ~F.col("usable")).alias("bad_bodies"),
        F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms"),
    )
    pages = outcomes.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("ok")).alias("failed_pages")
    )
    return pages.join(per_day, "batch_date").select(
        "batch_date", *[F.col(c).cast("long") for c in (
            "pages", "failed_pages", "attempts", "rate_limited", "server_errors", "timeouts", "auth_errors",
            "bad_bodies", "total_elapsed_ms")]
    )


def completeness(outcomes: DataFrame, used: DataFrame, elements: DataFrame) -> DataFrame:
    """Per session: declared pages and records against the pages and elements received."""
    meta_pages = F.variant_get("_doc", "$.meta.total_pages", "variant")
    meta_records = F.variant_get("_doc", "$.meta.total_records", "variant")
    both_ints = variant_type(meta_pages).isin(*INTEGER_TYPES) & variant_type(meta_records).isin(*INTEGER_TYPES)
    declared = used.filter(both_ints).groupBy(*SESSION_KEY).agg(
        F.min_by(F.struct(F.try_variant_get("_doc", "$.meta.total_pages", "int").alias("p"), F.try_variant_get("_doc", "$.meta.total_records", "long").alias("r")), F.col("page")).alias("_d")
    ).select(*SESSION_KEY, F.col("_d.p").alias("declared_pages"), F.col("_d.r").alias("declared_records"))
    received = elements.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("received_elements"))
    sessions = outcomes.select(*SESSION_KEY, "page", "ok")
    joined = sessions.join(declared, list(SESSION_KEY), "left")
    per_session = joined.groupBy(*SESSION_KEY).agg(
        F.first("declared_pages").alias("declared_pages"),
        F.first("declared_records").alias("declared_records"),
        F.count_if(F.col("ok") & (F.col("page") >= 1) & (F.col("page") <= F.col("declared_pages"))).alias("_ok_declared"),
    )
    out = per_session.join(received, list(SESSION_KEY), "left")
    got = F.coalesce(F.col("received_elements"), F.lit(0)).cast("long")
    missing = (F.col("declared_pages") - F.col("_ok_declared")).cast("long")
    return out.select(
        *SESSION_KEY,
        F.col("declared_pages").cast("int"),
        F.col("declared_records").cast("long"),
        got.alias("received_elements"),
        missing.alias("missing_pages"),
        ((missing == 0) & (got >= F.col("declared_records"))).alias("complete"),
    )
