"""Inputs that once stopped a job or slipped through it."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tollgate.plans import monitoring, publishing
from tollgate.schemas import PUBLISHED_SCHEMA
from tollgate.streaming.common import read_epochs, write_epoch


def test_damaged_stream_output_is_no_empty_output(spark, tmp_path):
    assert read_epochs(spark, f"{tmp_path}/out", PUBLISHED_SCHEMA).count() == 0
    write_epoch(spark.createDataFrame([], PUBLISHED_SCHEMA), f"{tmp_path}/out", 0)
    (tmp_path / "out" / "_epoch=1").mkdir()
    (tmp_path / "out" / "_epoch=1" / "part-0.parquet").write_bytes(b"deliberately damaged for this test")
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged|FAILED_READ_FILE|footer"):
        read_epochs(spark, f"{tmp_path}/out", PUBLISHED_SCHEMA).count()


def test_lineage_without_runs(spark, tmp_path):
    spark.createDataFrame([], "run_id string").write.parquet(f"{tmp_path}/dag_runs.parquet")
    assert monitoring.record_lineage(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("method", "options", "problem"), [
    ("hash", '{"note": {"salt": "x"}, "salt": 5}', "bad_options"), ("hash", '{"salt": "x"}', None), ("hash", "{}", "bad_options"),
    ("hash", '{"salt": "x"} more', "bad_options"), ("truncate_time", None, None), ("truncate_time", '{"unit": null}', "bad_options"),
    ("truncate_time", '{"unit": "hour"}', None), ("truncate_time", '{"unit": 1}', "bad_options"), ("redact", "[]", "bad_options")])
def test_masking_options(spark, tmp_path, method, options, problem):
    # options made up for this test
    rule = [("made up", 1, "transaction_date" if method == "truncate_time" else "currency", method, options)]
    spark.createDataFrame(rule, "ruleset string, rule_no int, column_name string, method string, options string").write.parquet(
        f"{tmp_path}/masking_rules.parquet")
    assert publishing.masking_rules_validation(spark, str(tmp_path)).first().problem == problem
