"""Clean and mix a text corpus: toxicity, repeated lines, near copies, benchmark passages, source weights.

Every stage takes the documents its predecessor kept.  ``run`` writes each stage's
result to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import decontaminate, jobs, line_dedup, mixture, simhash, toxicity
from tollgate.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected severity reaches a toxic grade."""
    return toxicity.drop_toxic(docs, jobs.severity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that repeat an earlier one out of the texts; every document stays."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write out the mixture: each document as often as its source's target asks, shard by shard in shuffled order."""
    return mixture.write_order(mixture.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
