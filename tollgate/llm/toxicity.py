"""Severity of toxic text by cumulative-link ordinal regression.

``P(grade <= k) = logistic(threshold[k] - weights . terms)``: one weight per term is
shared by all grades, and ordered thresholds cut the score into grades.  Terms are
the distinct words of a text and the stems (first letters) of its words, so that
inflected forms of an insult count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.licenses import words_of
from tollgate.workspace import materialize

STEMS = range(3, 9)


def terms_of(text: bytes | None) -> set[bytes]:
    words = set(words_of(text))
    return words.union(*({word[:n] + b"*" for word in words if len(word) >= n} for n in STEMS))


@dataclass(frozen=True)
class OrdinalModel:
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def at_least(self, terms: set[bytes]) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... at least."""
        score = sum(self.weights[t] for t in self.weights.keys() & terms)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -30, 30)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_terms: int, steps: int = 300,
                rate: float = 0.1, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that fit ``grades`` (0, 1, ...); ``rows[i]`` holds term ``columns[i]``."""
    top = int(grades.max())
    # thresholds are the first one plus positive gaps, so that they stay ordered
    params = np.concatenate([np.zeros(n_terms), [np.log(np.mean(grades < 1) / np.mean(grades >= 1))], np.zeros(top - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for t in range(1, steps + 1):
        weights, gaps = params[:n_terms], np.exp(params[n_terms + 1:])
        cuts = params[n_terms] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], len(grades))
        below = np.hstack([np.zeros((len(grades), 1)), sigmoid(cuts - score[:, None]), np.ones((len(grades), 1))])
        slope = below * (1 - below)
        at = np.arange(len(grades))
        mass = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        by_score = (slope[at, grades + 1] - slope[at, grades]) / mass / len(grades)
        by_cut = np.array([np.sum(slope[grades == k, k + 1] / mass[grades == k]) - np.sum(
            slope[grades == k + 1, k + 1] / mass[grades == k + 1]) for k in range(top)]) / len(grades)
        gradient = np.concatenate([np.bincount(columns, by_score[rows], n_terms) + penalty * weights, [-by_cut.sum()],
                                   -np.cumsum(by_cut[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        params -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return params[:n_terms], params[n_terms] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_terms + 1:]))])


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, max_terms: int = 300,
                   least_docs: int = 5) -> OrdinalModel:
    """Fit a model on at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels(doc_id, toxic)`` only tells toxic from clean, so a toxic text is graded
    1 or 2: 2 if it holds more offensive terms (those found almost only in toxic
    texts) than the median toxic text.  The ``max_terms`` terms most
    associated with toxicity are used, each in ``least_docs`` sampled texts at least.
    Without both toxic and clean labels the model calls nothing toxic.
    """
    sample = F.broadcast(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([sorted(terms_of(text.as_py())) for text in batch.column(1)], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), terms], ["toxic", "terms"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")
    seen = materialize(texts.select(F.col("toxic").cast("int"), "text").mapInArrow(
        run, "toxic int, terms array<binary>").withColumn("row", F.monotonically_increasing_id()), "labelled_terms")
    n, bad = seen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return OrdinalModel({}, (30.0, 30.0))
    counts = seen.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(F.col("n") >= least_docs)
    expected = F.col("n") * (bad / n)
    chosen = counts.orderBy(F.desc((F.col("bad") - expected) ** 2 / expected), "term").limit(max_terms).collect()
    if not chosen:
        return OrdinalModel({}, (30.0, 30.0))
    place = F.broadcast(docs.sparkSession.createDataFrame([(i, r.term) for i, r in enumerate(chosen)], "place int, term binary"))
    held = seen.select("row", "toxic").orderBy("row").toArrow()
    used = seen.select("row", F.explode("terms").alias("term")).join(place, "term").select("row", "place").toArrow()
    toxic, ids = held["toxic"].to_numpy(), held["row"].to_numpy()
    rows, columns = np.searchsorted(ids, used["row"].to_numpy()), used["place"].to_numpy()
    offensive = np.array([r.bad > 0.9 * r.n for r in chosen])
    insults = np.bincount(rows, offensive[columns], n)
    grades = np.where(toxic == 0, 0, np.where(insults > np.median(insults[toxic == 1]), 2, 1))
    if grades.max() < 2:
        grades[np.flatnonzero(toxic)[-1]] = 2  # equal counts: keep both thresholds defined
    weights, thresholds = fit_ordinal(rows, columns, grades, len(chosen))
    return OrdinalModel({bytes(r.term): float(w) for r, w in zip(chosen, weights)}, tuple(thresholds.tolist()))


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Return ``doc_id, severity, grade, toxic`` for every row of ``docs(doc_id, text)``.

    ``severity`` is the expected grade, ``grade`` the highest one reached with a
    probability of a half or more, ``toxic`` whether that is above 0.  A null text
    counts as empty.  Repeated rows repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [model.at_least(terms_of(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(p.sum()) for p in reached], pa.float64()),
                 pa.array([int((p >= 0.5).sum()) for p in reached], pa.int32())], ["doc_id", "severity", "grade"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, severity double, grade int").withColumn("toxic", F.col("grade") > 0)


def drop_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, in one pass and with all columns."""
    names = docs.columns
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [model.at_least(terms_of(t.encode() if (t := text.as_py()) else None))[0] < 0.5
                     for text in batch.column(text_at)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
