"""The corpus operators applied to whole tables with production settings.

Each job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (decontaminate, importance, licenses, line_dedup, mixture, simhash, token_files, toxicity, url_rules,
                          vantage)
from tollgate.workspace import scratch_path

URL_RULES = [
    url_rules.Rule("block", "net", ""),
    url_rules.Rule("allow", "example.net", "en/"),
    url_rules.Rule("block", "example.com", "de/"),
    url_rules.Rule("allow", "org", "fr/"),
]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: where licence phrases stand, which licences its wording names, and how much of the text that is."""
    return licenses.license_summary(table(spark, tables, "documents"))


def target_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """The documents most like those labelled good; as large a share of all as the good ones have among the labels."""
    labels = table(spark, tables, "labels").where("quality is not null")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return importance.resample(table(spark, tables, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, tables, "embeddings")
    return vantage.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def judge_page_urls(pages: DataFrame) -> DataFrame:
    """Allow or block every page by the URL rules, its own or those of its canonical aliases."""
    return url_rules.judge_urls(pages, url_rules.declared_links(pages), URL_RULES)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many words the mixture takes from it, beside its source's size and target."""
    mixed = mixture.mix_sources(table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def severity_model(spark: SparkSession, tables: str) -> toxicity.OrdinalModel:
    return toxicity.train_severity(table(spark, tables, "documents"), table(spark, tables, "labels"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """The expected severity of every document, and whether it counts as toxic."""
    return toxicity.score_severity(table(spark, tables, "documents"), severity_model(spark, tables))


def unique_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(table(spark, tables, "documents")).select("doc_id", "removed_lines", "text")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, tables: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write every document as token ids and read the files back: where each starts, its length and the checksum of its ids.

    ``tokenizer`` is a tokenizer file, by default a byte-level one in the folder that
    ``TOKENIZER_DIR`` names; the token files go to ``path``, by default a new shared folder.
    """
    content = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    path = path or scratch_path(spark, "token_files")
    token_files.write_token_files(table(spark, tables, "documents"), path, content)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
