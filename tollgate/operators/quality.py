"""Data-quality suites evaluated as distributed aggregates.

A suite is an ordered list of expectations ``{expectation_type, kwargs,
description, severity}``.  Each expectation compiles to a handful of
aggregate expressions; all expectations of a suite share one ``groupBy``
over the table (one scan, partial aggregation map-side), and uniqueness
checks add one grouped count per key.  The result is one wide row per batch,
which is reshaped into per-check rows (``evaluate_suite``) or reduced to a
summary (``summarize_suite``) without another pass over the data.

Semantics:

* severity is only a label; what blocks is membership of the critical suite;
* arguments a check does not take are ignored rather than failing it;
* an unknown or broken check (unknown kind, missing column, bad arguments)
  fails alone with no unexpected count, and the other checks still run;
* an empty table fails the suite and every check in it with one "no data"
  message; an empty suite on a non-empty table succeeds with rate 0; a
  missing suite fails with all counts 0.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.numeric import percent


@dataclass(frozen=True)
class Expectation:
    check_no: int
    expectation_type: str
    kwargs: dict = field(default_factory=dict)
    description: str | None = None
    severity: str | None = None


@dataclass(frozen=True)
class Suite:
    name: str
    expectations: tuple = ()
    found: bool = True


def parse_kwargs(text) -> dict:
    """kwargs are a JSON object; anything else counts as empty."""
    if isinstance(text, dict):
        return text
    if text is None:
        return {}
    try:
        value = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def load_suites(suites_df: DataFrame) -> dict:
    """Read suite configuration, one row per expectation, into ``Suite`` objects."""
    rows = suites_df.select("suite_name", "check_no", "expectation_type", "kwargs", "description", "severity").collect()
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["suite_name"], [])
        if r["expectation_type"] is not None:
            grouped[r["suite_name"]].append(
                Expectation(r["check_no"], r["expectation_type"], parse_kwargs(r["kwargs"]), r["description"], r["severity"])
            )
    return {name: Suite(name, tuple(sorted(exps, key=lambda e: e.check_no))) for name, exps in grouped.items()}


def get_suite(suites: dict, name: str) -> Suite:
    return suites.get(name) or Suite(name, (), found=False)


# --------------------------------------------------------------------------
# Check kinds
# --------------------------------------------------------------------------


class CheckError(ValueError):
    """A check that cannot run; it fails alone."""


@dataclass(frozen=True)
class Kind:
    name: str
    required: tuple
    accepted: tuple
    column_args: tuple
    row_level: bool


KINDS = {
    k.name: k
    for k in (
        Kind("not_null", ("column",), ("column", "mostly"), ("column",), True),
        Kind("in_set", ("column", "values"), ("column", "values", "mostly"), ("column",), True),
        Kind("between", ("column",), ("column", "min", "max", "mostly"), ("column",), True),
        Kind("matches", ("column", "regex"), ("column", "regex", "mostly"), ("column",), True),
        Kind("length_between", ("column",), ("column", "min", "max", "mostly"), ("column",), True),
        Kind("pair_compare", ("left", "op", "right"), ("left", "op", "right", "mostly"), ("left", "right"), True),
        Kind("unique", ("columns",), ("columns", "mostly"), ("columns",), True),
        Kind("row_count_between", (), ("min", "max"), (), False),
        Kind("stat_between", ("column", "stat"), ("column", "stat", "min", "max"), ("column",), False),
        Kind("has_column", ("column",), ("column", "type"), ("column",), False),
    )
}

COMPARISONS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    ">=": lambda a, b: a >= b,
    ">": lambda a, b: a > b,
}

STATS = ("min", "max", "sum", "avg", "stddev", "count_distinct")


def named_columns(kind: Kind, kwargs: dict) -> list:
    names = []
    for arg in kind.column_args:
        value = kwargs.get(arg)
        if isinstance(value, list):
            names.extend(v for v in value if isinstance(v, str))
        elif isinstance(value, str):
            names.append(value)
    return names


def config_problems(expectation_type: str, kwargs: dict, schema_columns) -> dict:
    """Static validation of one expectation: known kind, missing, unknown and ignored args."""
    kind = KINDS.get(expectation_type)
    if kind is None:
        return {"known": False, "missing_args": [], "unknown_columns": [], "ignored_args": []}
    return {
        "known": True,
        "missing_args": sorted(a for a in kind.required if a not in kwargs),
        "unknown_columns": sorted({c for c in named_columns(kind, kwargs) if c not in schema_columns}),
        "ignored_args": sorted(a for a in kwargs if a not in kind.accepted),
    }


def _number(value, what):
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        raise CheckError(f"{what} must be a number")
    return Decimal(str(value))


def _mostly(kwargs) -> float:
    value = kwargs.get("mostly", 1)
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        raise CheckError("mostly must be a number")
    return float(value)


def _bounds_fail(value: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (value < F.lit(lo))
    if hi is not None:
        cond = cond | (value > F.lit(hi))
    return cond


@dataclass
class Compiled:
    """Aggregates of one check and how to read its result from them."""

    aggs: dict            # alias -> aggregate Column
    considered: str | None = None
    unexpected: str | None = None
    stat: str | None = None
    unique_keys: tuple | None = None
    mostly: float = 1.0
    bounds: tuple = (None, None)
    static_success: bool | None = None
    row_count_check: bool = False
    row_test: Column | None = None   # true for an unexpected row


def whole_value_anchors(regex: str) -> str:
    r"""Turn each ``$`` anchor into ``\z``: alone, ``$`` also matches before a final newline."""
    return re.sub(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$", lambda part: r"\z" if part[0] == "$" else part[0], regex, flags=re.S)


def compile_check(exp: Expectation, schema: T.StructType, p: str) -> Compiled:
    """Compile one expectation against ``schema``; raise ``CheckError`` if it cannot run."""
    kind = KINDS.get(exp.expectation_type)
    if kind is None:
        raise CheckError(f"unknown check kind {exp.expectation_type!r}")
    kwargs = {k: v for k, v in exp.kwargs.items() if k in kind.accepted}
    missing = [a for a in kind.required if a not in kwargs]
    if missing:
        raise CheckError(f"missing arguments {missing}")
    columns = set(schema.fieldNames())
    if kind.name == "has_column":
        name = kwargs["column"]
        ok = isinstance(name, str) and name in columns
        if ok and kwargs.get("type") is not None:
            wanted = T.DataType.fromDDL(str(kwargs["type"]))
            ok = schema[name].dataType == wanted
        return Compiled({}, static_success=bool(ok))
    for c in named_columns(kind, kwargs):
        if c not in columns:
            raise CheckError(f"column {c!r} not in schema")
    mostly = _mostly(kwargs) if kind.row_level else 1.0
    n, u, v = f"{p}_n", f"{p}_u", f"{p}_v"

    def row_check(considered: Column, unexpected: Column) -> Compiled:
        return Compiled({n: considered, u: F.count_if(unexpected)}, n, u, mostly=mostly, row_test=unexpected)

    if kind.name == "not_null":
        col = F.col(kwargs["column"])
        return row_check(F.count(F.lit(1)), col.isNull())

    if kind.name == "unique":
        keys = kwargs["columns"]
        if not isinstance(keys, list) or not keys or not all(isinstance(k, str) for k in keys):
            raise CheckError("columns must be a non-empty list of names")
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return Compiled({n: F.count_if(present)}, n, None, unique_keys=tuple(keys), mostly=mostly)

    if kind.name == "row_count_between":
        lo, hi = _number(kwargs.get("min"), "min"), _number(kwargs.get("max"), "max")
        return Compiled({n: F.count(F.lit(1))}, n, None, bounds=(lo, hi), row_count_check=True)

    if kind.name == "pair_compare":
        op = kwargs["op"]
        if op not in COMPARISONS:
            raise CheckError(f"unknown comparison {op!r}")
        lt, rt = schema[kwargs["left"]].dataType, schema[kwargs["right"]].dataType
        comparable = (type(lt) is type(rt) or (isinstance(lt, T.NumericType) and isinstance(rt, T.NumericType))
                      or {type(lt), type(rt)} <= {T.TimestampType, T.TimestampNTZType, T.DateType})
        if not comparable:
            raise CheckError(f"cannot compare {lt.simpleString()} with {rt.simpleString()}")
        left, right = F.col(kwargs["left"]), F.col(kwargs["right"])
        both = left.isNotNull() & right.isNotNull()
        return row_check(F.count_if(both), both & ~COMPARISONS[op](left, right))

    col = F.col(kwargs["column"])
    present = col.isNotNull()

    data_type = schema[kwargs["column"]].dataType

    if kind.name == "in_set":
        values = kwargs["values"]
        if not isinstance(values, list):
            raise CheckError("values must be a list")
        if isinstance(data_type, T.StringType):
            if not all(isinstance(x, str) for x in values):
                raise CheckError("values of a text column must be text")
        elif isinstance(data_type, T.NumericType):
            if not all(isinstance(x, (int, float, Decimal)) and not isinstance(x, bool) for x in values):
                raise CheckError("values of a numeric column must be numbers")
            if isinstance(data_type, (T.DoubleType, T.FloatType)):
                values = [float(x) for x in values]
        else:
            raise CheckError(f"in_set is not defined for {data_type.simpleString()}")
        return row_check(F.count(col), present & ~col.isin(values))

    if kind.name == "between":
        if not isinstance(data_type, T.NumericType):
            raise CheckError(f"between needs a numeric column, not {data_type.simpleString()}")
        lo, hi = _number(kwargs.get("min"), "min"), _number(kwargs.get("max"), "max")
        return row_check(F.count(col), present & _bounds_fail(col, lo, hi))

    if kind.name in ("matches", "length_between") and not isinstance(data_type, T.StringType):
        raise CheckError(f"{kind.name} needs a text column, not {data_type.simpleString()}")

    if kind.name == "matches":
        regex = kwargs["regex"]
        if not isinstance(regex, str):
            raise CheckError("regex must be text")
        regex = whole_value_anchors(regex)
        try:
            SparkSession.active().sql("SELECT regexp_like('', :regex)", {"regex": regex}).collect()
        except PySparkException as exc:
            raise CheckError(f"bad regex: {exc}") from exc
        return row_check(F.count(col), present & ~col.rlike(regex))

    if kind.name == "length_between":
        lo, hi = _number(kwargs.get("min"), "min"), _number(kwargs.get("max"), "max")
        return row_check(F.count(col), present & _bounds_fail(F.length(col), lo, hi))

    if kind.name == "stat_between":
        stat = kwargs["stat"]
        if stat not in STATS:
            raise CheckError(f"unknown statistic {stat!r}")
        if stat != "count_distinct" and not isinstance(data_type, T.NumericType):
            raise CheckError(f"{stat} needs a numeric column, not {data_type.simpleString()}")
        lo, hi = _number(kwargs.get("min"), "min"), _number(kwargs.get("max"), "max")
        exact_sum = F.sum(col).cast("double")
        stat_expr = {
            "min": lambda: F.min(col).cast("double"),
            "max": lambda: F.max(col).cast("double"),
            "sum": lambda: exact_sum,
            "avg": lambda: exact_sum / F.count(col),
            "stddev": lambda: F.stddev_samp(col.cast("double")),
            "count_distinct": lambda: F.count_distinct(col),
        }[stat]()
        stat_value = F.when(F.count(col) > 0, stat_expr.cast("double"))
        return Compiled({n: F.count(col), v: stat_value}, n, None, stat=v, bounds=(lo, hi))

    raise CheckError(f"unhandled kind {kind.name}")


# --------------------------------------------------------------------------
# Suite evaluation
# --------------------------------------------------------------------------

_GLOBAL_KEY = "_tollgate_all"


def _message(exp: Expectation, unexpected: Column) -> Column:
    severity = exp.severity if exp.severity is not None else "?"
    description = exp.description if exp.description is not None else exp.expectation_type
    return F.format_string("[%s] %s: %d unexpected", F.lit(severity), F.lit(description),
                           F.coalesce(unexpected, F.lit(0)).cast("long"))


def repeated_keys(df: DataFrame, by: list, keys) -> DataFrame:
    """The complete keys that more than one row of a group holds, with their number of rows ``_k``."""
    counts = df.dropna(subset=list(keys)).groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_k"))
    return counts.filter(F.col("_k") > 1)


def suite_results_wide(df: DataFrame, suite: Suite, by=("batch_date",), extra_aggs: dict | None = None):
    """One row per group of ``by`` with every check's outcome as columns.

    Returns ``(wide, checks)`` where ``checks`` lists, per expectation, the
    column names holding ``success``, ``unexpected``, ``considered`` and
    ``stat`` plus whether it crashed.  ``_rows`` holds the group's row count.
    With an empty ``by`` the whole table is one group, even when empty.
    """
    by = list(by)
    schema = df.schema
    aggs: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    if extra_aggs:
        aggs.update(extra_aggs)
    compiled = []
    for i, exp in enumerate(suite.expectations):
        try:
            c = compile_check(exp, schema, f"_c{i}")
        except (CheckError, ValueError, TypeError, PySparkException) as exc:
            c = exc
        compiled.append(c)
        if isinstance(c, Compiled):
            aggs.update(c.aggs)

    grouped = df.groupBy(*by).agg(*[col.alias(name) for name, col in aggs.items()])
    join_keys = by
    if not by:
        grouped = grouped.withColumn(_GLOBAL_KEY, F.lit(1))
        join_keys = [_GLOBAL_KEY]

    for i, c in enumerate(compiled):
        if isinstance(c, Compiled) and c.unique_keys:
            dups = repeated_keys(df, by, c.unique_keys).groupBy(*by).agg(F.sum("_k").alias(f"_c{i}_u"))
            if not by:
                dups = dups.withColumn(_GLOBAL_KEY, F.lit(1))
            grouped = grouped.join(dups, join_keys, "left").withColumn(
                f"_c{i}_u", F.coalesce(F.col(f"_c{i}_u"), F.lit(0)).cast("long")
            )
            c.unexpected = f"_c{i}_u"

    checks = []
    cols = [F.col(k) for k in by] + [F.col(name) for name in aggs]
    for i, (exp, c) in enumerate(zip(suite.expectations, compiled)):
        s, u, n, v = f"_s{i}", f"_uu{i}", f"_nn{i}", f"_vv{i}"
        if not isinstance(c, Compiled):
            cols += [F.lit(False).alias(s), F.lit(None).cast("long").alias(u),
                     F.lit(None).cast("long").alias(n), F.lit(None).cast("double").alias(v)]
            checks.append(dict(exp=exp, success=s, unexpected=u, considered=n, stat=v, crashed=True))
            continue
        considered = F.col(c.considered).cast("long") if c.considered else F.lit(None).cast("long")
        unexpected = F.col(c.unexpected).cast("long") if c.unexpected else F.lit(None).cast("long")
        stat = F.col(c.stat).cast("double") if c.stat else F.lit(None).cast("double")
        if c.static_success is not None:
            success = F.lit(c.static_success)
        elif c.row_count_check:
            lo, hi = c.bounds
            success = ~_bounds_fail(considered, lo, hi)
        elif c.stat:
            lo, hi = c.bounds
            success = F.coalesce(~_bounds_fail(stat, lo, hi), F.lit(False))
        else:
            ratio = F.try_divide((considered - unexpected).cast("double"), considered.cast("double"))
            success = (considered == 0) | (ratio >= F.lit(c.mostly))
        cols += [success.alias(s), unexpected.alias(u), considered.alias(n), stat.alias(v)]
        checks.append(dict(exp=exp, success=s, unexpected=u, considered=n, stat=v, crashed=False))
    wide = grouped.select(*cols)
    return wide, checks


def evaluate_suite(df: DataFrame, suite: Suite, by=("batch_date",)) -> DataFrame:
    """One row per group and expectation: type, success, considered, unexpected, statistic."""
    by = list(by)
    wide, checks = suite_results_wide(df, suite, by)
    fields = "check_no INT, expectation_type STRING, success BOOLEAN, considered BIGINT, unexpected_count BIGINT, stat_value DOUBLE"
    if not checks:
        return wide.select(*by, F.inline(F.array().cast(f"array<struct<{fields}>>")))
    structs = [
        F.struct(
            F.lit(ch["exp"].check_no).cast("int").alias("check_no"),
            F.lit(ch["exp"].expectation_type).alias("expectation_type"),
            F.col(ch["success"]).alias("success"),
            F.col(ch["considered"]).alias("considered"),
            F.col(ch["unexpected"]).alias("unexpected_count"),
            F.col(ch["stat"]).alias("stat_value"),
        )
        for ch in checks
    ]
    return wide.select(*by, F.inline(F.array(*structs)))


def name_broken_checks(df: DataFrame, suite: Suite, by=("batch_date",)) -> DataFrame:
    """``df`` with ``broken_check``: the first check that fails in the row's group and counts the row as unexpected, else null.

    The name is the check's number and kind.  A check that passes, if only because
    ``mostly`` allows some unexpected rows, names none, nor does one without unexpected
    rows.  Groups must have no null in ``by``.
    """
    by = list(by)
    wide, checks = suite_results_wide(df, suite, by)
    failed = F.array(*[~F.col(check["success"]) for check in checks]) if checks else F.array().cast("array<boolean>")
    # one row per group, that is per batch
    rows = df.join(F.broadcast(wide.select(*by, failed.alias("_failed"))), by)
    broken = F.lit(None).cast("string")
    for i, check in reversed(list(enumerate(checks))):
        if check["crashed"]:
            continue
        compiled = compile_check(check["exp"], df.schema, f"_c{i}")
        test = compiled.row_test
        if compiled.unique_keys:
            repeated = repeated_keys(df, by, compiled.unique_keys).withColumnRenamed("_k", f"_repeated{i}")
            rows = rows.join(repeated, [*by, *compiled.unique_keys], "left")
            test = F.col(f"_repeated{i}").isNotNull()
        if test is not None:
            name = f"{check['exp'].check_no}: {check['exp'].expectation_type}"
            broken = F.when(F.get("_failed", F.lit(i)) & test, F.lit(name)).otherwise(broken)
    return rows.withColumn("broken_check", broken).select(*df.columns, "broken_check")


def summary_columns(suite: Suite, checks, rows: Column, prefix: str = "") -> dict:
    """Summary expressions over a wide row: success, counts, rate and messages in check order."""
    total = len(suite.expectations)
    if not suite.found:
        return {
            f"{prefix}success": F.lit(False),
            f"{prefix}total_expectations": F.lit(0).cast("long"),
            f"{prefix}passed_count": F.lit(0).cast("long"),
            f"{prefix}failed_count": F.lit(0).cast("long"),
            f"{prefix}success_rate": F.lit(0.0),
            f"{prefix}failed_expectations": F.array(F.lit(f"suite not found: {suite.name}")),
        }
    failed = F.lit(0)
    for ch in checks:
        failed = failed + F.when(F.col(ch["success"]), 0).otherwise(1)
    messages = [
        F.when(~F.col(ch["success"]),
               F.lit(f"{ch['exp'].expectation_type} (error)") if ch["crashed"] else _message(ch["exp"], F.col(ch["unexpected"])))
        for ch in checks
    ]
    msg_array = F.filter(F.array(*messages), lambda m: m.isNotNull()) if messages else F.array().cast("array<string>")
    empty = rows == 0
    failed = F.when(empty, F.lit(total)).otherwise(failed).cast("long")
    passed = (F.lit(total) - failed).cast("long")
    return {
        f"{prefix}success": ~empty & (failed == 0),
        f"{prefix}total_expectations": F.lit(total).cast("long"),
        f"{prefix}passed_count": passed,
        f"{prefix}failed_count": failed,
        f"{prefix}success_rate": F.when(empty, F.lit(0.0)).otherwise(percent(passed, F.lit(total))),
        f"{prefix}failed_expectations": F.when(empty, F.array(F.lit("no data"))).otherwise(msg_array),
    }


def summarize_suite(df: DataFrame, suite: Suite, by=("batch_date",)) -> DataFrame:
    """One summary row per group: success, counts, success rate and failure messages."""
    by = list(by)
    wide, checks = suite_results_wide(df, suite, by)
    cols = summary_columns(suite, checks, F.col("_rows"))
    return wide.select(*by, *[c.alias(name) for name, c in cols.items()])


# --------------------------------------------------------------------------
# Null keys and the audit gate
# --------------------------------------------------------------------------


def null_key_aggs(user_col: str = "user_id", id_col: str = "transaction_id") -> dict:
    return {
        "null_users": F.count_if(F.col(user_col).isNull()),
        "null_ids": F.count_if(F.col(id_col).isNull()),
    }


def null_key_counts(df: DataFrame, by=("batch_date",)) -> DataFrame:
    """Null users and null transaction ids per group, in one pass."""
    aggs = null_key_aggs()
    return df.groupBy(*by).agg(*[c.cast("long").alias(k) for k, c in aggs.items()])


NULL_KEYS_SUITE = "null_keys"
COMBINED_SUITES = "COMBINED_SUITES"


def audit_table(df: DataFrame, critical: Suite, warning: Suite, by=("batch_date",)) -> DataFrame:
    """Audit every group (batch) of ``df`` in one scan.

    Order of the gate per batch: a null user blocks (``null_user_id``), then a
    null transaction id (``null_transaction_id``), then any critical failure
    (``critical_suite``); otherwise the batch passes.  The warning suite never
    blocks and is reported only for passing batches.  Both suites and the null
    counts share one aggregate over the table, so auditing many batches costs
    one pass (plus one grouped count per uniqueness check).

    Output columns: ``by``, passed, reason, null_users, null_ids, the critical
    summary (``crit_*``), the warning summary (``warn_*``), and the combined
    score fields.
    """
    by = list(by)
    combined = Suite("_audit", tuple(critical.expectations) + tuple(warning.expectations))
    wide, checks = suite_results_wide(df, combined, by, extra_aggs=null_key_aggs())
    n_crit = len(critical.expectations)
    crit = summary_columns(critical, checks[:n_crit], F.col("_rows"), "crit_")
    warn = summary_columns(warning, checks[n_crit:], F.col("_rows"), "warn_")
    staged = wide.select(
        *by, F.col("_rows").alias("row_count"),
        F.col("null_users").cast("long").alias("null_users"), F.col("null_ids").cast("long").alias("null_ids"),
        *[c.alias(k) for k, c in crit.items()], *[c.alias(k) for k, c in warn.items()],
    )
    reason = (
        F.when(F.col("null_users") > 0, F.lit("null_user_id"))
        .when(F.col("null_ids") > 0, F.lit("null_transaction_id"))
        .when(~F.col("crit_success"), F.lit("critical_suite"))
    )
    staged = staged.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())
    null_block = F.coalesce(F.col("reason").isin("null_user_id", "null_transaction_id"), F.lit(False))
    crit_cols = [k for k in crit]
    warn_cols = [k for k in warn]
    out = staged.select(
        *by, "row_count", "passed", "reason", "null_users", "null_ids",
        *[F.when(~null_block, F.col(k)).alias(k) for k in crit_cols],
        *[F.when(F.col("passed"), F.col(k)).alias(k) for k in warn_cols],
    )
    total = F.col("crit_total_expectations") + F.coalesce(F.col("warn_total_expectations"), F.lit(0))
    failed = F.col("crit_failed_count") + F.coalesce(F.col("warn_failed_count"), F.lit(0))
    return out.withColumns(
        {
            "combined_total": F.when(F.col("passed"), total).cast("long"),
            "combined_failed": F.when(F.col("passed"), failed).cast("long"),
            "combined_rate": F.when(F.col("passed"), percent(total - failed, total)),
        }
    )


def validation_log_rows(audit: DataFrame, critical_name: str = "transactions_critical_suite",
                        table_name: str = "audit.raw_transactions", by=("batch_date",)) -> DataFrame:
    """The validation log row each audited batch writes.

    A null-key block logs suite ``null_keys`` with two checks; a critical
    block logs the critical suite; a pass logs ``COMBINED_SUITES`` with the
    warning messages.  Counts are of checks, not rows.
    """
    by = list(by)
    key_failed = (F.col("null_users") > 0).cast("int") + (F.col("null_ids") > 0).cast("int")
    key_messages = F.filter(
        F.array(
            F.when(F.col("null_users") > 0, F.format_string("[critical] user_id is null: %d rows", F.col("null_users"))),
            F.when(F.col("null_ids") > 0, F.format_string("[critical] transaction_id is null: %d rows", F.col("null_ids"))),
        ),
        lambda m: m.isNotNull(),
    )
    is_key = F.coalesce(F.col("reason").isin("null_user_id", "null_transaction_id"), F.lit(False))
    is_crit = F.coalesce(F.col("reason") == "critical_suite", F.lit(False))
    return audit.select(
        *by,
        F.lit(table_name).alias("table_name"),
        F.when(is_key, F.lit(NULL_KEYS_SUITE)).when(is_crit, F.lit(critical_name))
        .otherwise(F.lit(COMBINED_SUITES)).alias("expectation_suite_name"),
        F.when(is_key, F.lit(2)).when(is_crit, F.col("crit_total_expectations"))
        .otherwise(F.col("combined_total")).cast("long").alias("total_records"),
        F.when(is_key, key_failed).when(is_crit, F.col("crit_failed_count"))
        .otherwise(F.col("combined_failed")).cast("long").alias("failed_records"),
        F.when(is_key, (F.lit(2) - key_failed) / F.lit(2.0) * 100.0).when(is_crit, F.col("crit_success_rate"))
        .otherwise(F.col("combined_rate")).cast("double").alias("success_rate"),
        F.when(is_key, key_messages).when(is_crit, F.col("crit_failed_expectations"))
        .otherwise(F.col("warn_failed_expectations")).alias("critical_failures"),
        (~F.col("passed")).alias("blocking_triggered"),
    )
