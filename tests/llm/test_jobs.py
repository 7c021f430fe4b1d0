"""Every corpus job runs over whole tables, also over those with nulls and repeated rows."""

from __future__ import annotations

import pytest

from tollgate.llm import jobs


@pytest.mark.parametrize("job", [jobs.license_labels, jobs.toxic_severity, jobs.unique_lines, jobs.near_duplicates, jobs.source_mixture])
def test_one_row_per_document(spark, odd, job):
    assert job(spark, odd).count() == jobs.table(spark, odd, "documents").count()


def test_labelled_texts_are_judged_as_labelled(spark, sf001):
    severity = jobs.toxic_severity(spark, sf001).join(jobs.table(spark, sf001, "labels").withColumnRenamed("toxic", "label"), "doc_id")
    wrong = severity.where("label is not null and toxic != (label = 1)").count()
    assert wrong <= 0.05 * severity.count()
