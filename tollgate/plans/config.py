"""Loading the run configuration (suites, masking rule sets) and run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.masking import MaskingError, MaskRule, parse_options
from tollgate.operators.quality import Suite, get_suite, load_suites
from tollgate.sources.tables import read_table

CRITICAL_SUITE = "transactions_critical_suite"
WARNING_SUITE = "transactions_warning_suite"


def suites(spark: SparkSession, base_dir: str) -> dict:
    return load_suites(read_table(spark, base_dir, "expectation_suites"))


def suite(spark: SparkSession, base_dir: str, name: str) -> Suite:
    return get_suite(suites(spark, base_dir), name)


def configured_suites(spark: SparkSession, base_dir: str) -> tuple:
    """The critical and the warning suite."""
    loaded = suites(spark, base_dir)
    return get_suite(loaded, CRITICAL_SUITE), get_suite(loaded, WARNING_SUITE)


def masking_ruleset(spark: SparkSession, base_dir: str, ruleset: str = "default") -> list:
    """The rules of one rule set in rule order; an unknown or empty rule set raises ``MaskingError``."""
    df = read_table(spark, base_dir, "masking_rules").filter(F.col("ruleset") == ruleset)
    rows = df.orderBy("rule_no").collect()
    if not rows:
        raise MaskingError(f"masking rule set {ruleset!r} has no rules")
    return [MaskRule(r["column_name"], r["method"], parse_options(r["options"])) for r in rows]


def first_batch_date(staged: DataFrame) -> dt.date:
    """Earliest batch date of a staged table (the default batch of single-day jobs)."""
    value = staged.agg(F.min("batch_date")).first()[0]
    if value is None:
        raise ValueError("the staged table holds no batch")
    return value


def second_batch_date(staged: DataFrame, after: dt.date) -> dt.date:
    value = staged.filter(F.col("batch_date") > F.lit(after)).agg(F.min("batch_date")).first()[0]
    return value if value is not None else after


def run_time(batch_date: dt.date, hour: int = 1) -> dt.datetime:
    """The default ``as_of`` of a daily run: its batch date at 01:00."""
    return dt.datetime.combine(batch_date, dt.time(hour, 0))


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
