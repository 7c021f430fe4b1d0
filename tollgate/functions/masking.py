"""Column masking methods and the masking rule sets that combine them.

A rule is ``{column, method, options}``.  Every method keeps null as null and
is a built-in Spark expression, so masking stays inside whole-stage codegen.

* ``hash``: lower-case hex SHA-256 of the salt followed by the value.  Equal
  inputs give equal outputs across runs, so masked keys still deduplicate and
  join.  ``concat`` (not ``concat_ws``) keeps a null value null.
* ``truncate_time``: the timestamp truncated to a ``day`` or ``hour`` on the
  same zone-less clock, cast back to the input type.
* ``redact``: upper-case letters become ``X``, lower-case ``x``, decimal
  digits ``n``; every other character stays, so length and shape are kept.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.timestamps import truncate_time

HASH = "hash"
TRUNCATE_TIME = "truncate_time"
REDACT = "redact"
METHODS = (HASH, TRUNCATE_TIME, REDACT)
TRUNCATE_UNITS = ("day", "hour")

#: Only a deterministic, collision-resistant method may touch the key, or a
#: rerun would republish rows (random mask) or merge transactions (lossy mask).
KEY_METHODS = {"transaction_id": (HASH,)}


class MaskingError(ValueError):
    """A rule set that must not be used: publishing aborts instead of leaking data."""


@dataclass(frozen=True)
class MaskRule:
    column: str
    method: str
    options: dict = field(default_factory=dict)


def hash_column(col: Column, salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), col.cast(T.StringType())), 256)


def pack_id(col: Column) -> Column:
    """An id as bytes, which ``unpack_id`` turns back: lower-case hex digits, such as hashes, take half the space."""
    digits = F.unhex(col)
    return F.when(F.lower(F.hex(digits)) == col, F.concat(F.lit(b"\x01"), digits)).otherwise(F.concat(F.lit(b"\x00"), col.cast("binary")))


def unpack_id(packed: Column) -> Column:
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def truncate_time_column(col: Column, unit: str, data_type: T.DataType) -> Column:
    return truncate_time(col, unit, data_type)


def redact_column(col: Column) -> Column:
    for characters, shown in ((r"\p{Lu}", "X"), (r"\p{Ll}", "x"), (r"\p{Nd}", "n")):
        col = F.regexp_replace(col, characters, shown)
    return col


def parse_options(text: str | None):
    """Options are a JSON object; a missing value is an empty object."""
    if text is None:
        return {}
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def rule_problem(column: str, method: str, options, schema_columns) -> str | None:
    """The first reason a rule cannot be used, or None when it is valid."""
    if column not in schema_columns:
        return "unknown_column"
    if method not in METHODS:
        return "unknown_method"
    if method not in KEY_METHODS.get(column, METHODS):
        return "key_not_hashed"
    if options is None:
        return "bad_options"
    if method == HASH and not isinstance(options.get("salt"), str):
        return "bad_options"
    if method == TRUNCATE_TIME and options.get("unit", "day") not in TRUNCATE_UNITS:
        return "bad_options"
    return None


def require_hashed_key(rules: list[MaskRule]) -> None:
    """Raise unless some rule hashes ``transaction_id``: nothing may be published under its raw id."""
    if not any(rule.column == "transaction_id" and rule.method == HASH for rule in rules):
        raise MaskingError("no masking rule hashes transaction_id")


def masked_columns(df: DataFrame, rules: list[MaskRule]) -> dict[str, Column]:
    """The columns of ``df`` that ``rules`` mask, by name; any bad rule raises."""
    columns = set(df.columns)
    replacements: dict[str, Column] = {}
    for rule in rules:
        problem = rule_problem(rule.column, rule.method, rule.options, columns)
        if problem is not None:
            raise MaskingError(f"masking rule on {rule.column!r} ({rule.method}): {problem}")
        current = replacements.get(rule.column, F.col(rule.column))
        if rule.method == HASH:
            expr = hash_column(current, rule.options["salt"])
        elif rule.method == TRUNCATE_TIME:
            expr = truncate_time_column(current, rule.options.get("unit", "day"), df.schema[rule.column].dataType)
        else:
            expr = redact_column(current)
        replacements[rule.column] = expr
    return replacements


def apply_masking(df: DataFrame, rules: list[MaskRule]) -> DataFrame:
    """Mask ``df`` as ``rules`` direct, in one projection; any bad rule raises."""
    replacements = masked_columns(df, rules)
    return df.withColumns(replacements) if replacements else df
