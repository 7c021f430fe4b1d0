"""Small made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Random words ``w<number>``: the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def documents(spark: SparkSession, texts: list, extra: dict | None = None) -> DataFrame:
    """A documents table of ``(doc_id, text)`` or ``(doc_id, text, source)`` rows; ``extra`` adds constant columns."""
    rows = [(i, text, "en", source[0] if source else "s", None if text is None else len(text)) for i, text, *source in texts]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name, value in (extra or {}).items():
        docs = docs.withColumn(name, value)
    return docs
