"""Toxicity severity by cumulative-link ordinal regression.

The chance that a text's grade is above k is sigmoid(w.x - threshold_k): one weight vector serves all
grades and only the ordered thresholds differ. ``x`` marks which hashed words and character n-grams a
text holds. Weights are learned by stochastic gradient descent with a penalty that keeps most of them
at exactly zero, so long harmless texts do not gather noise. The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.hashing import Features, text_bytes
from salescope.llm.labelled import held_out, training_sample
from salescope.session import ship_package

#: At most about this many labelled documents, and bytes of their text, are learned from.
MAX_TRAINING_DOCS = 8_000
MAX_TRAINING_BYTES = 64_000_000
#: Grades run from 0 (harmless) to this.
TOP_GRADE = 3
#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.5

LENGTHS, BITS = (5, 6), 21


@dataclass
class SeverityModel:
    """Shared feature weights and one ascending threshold per step between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, texts: list[bytes]) -> np.ndarray:
        total = Features(LENGTHS, BITS, lower=True).presence(texts, self.weights)
        return (1 / (1 + np.exp(-np.clip(total[:, None] - self.thresholds, -30, 30)))).sum(axis=1)


def grades_from_marks(bags: list[tuple[np.ndarray, np.ndarray]], marks: list[int], top: int = TOP_GRADE) -> np.ndarray:
    """Severity grades for documents that are only marked toxic or not.

    Unmarked documents get 0. Marked ones are split into equal parts, 1 to ``top``, by how many features
    they hold that at least three marked documents and no unmarked one have.
    """
    inside, outside = np.zeros(1 << BITS, np.int32), np.zeros(1 << BITS, np.int32)
    for (buckets, _), mark in zip(bags, marks, strict=True):
        (inside if mark else outside)[buckets] += 1
    telling = (inside >= 3) & (outside == 0)
    amount = np.array([counts[telling[buckets]].sum() for buckets, counts in bags])
    marked = np.array(marks, bool)
    grades = np.zeros(len(bags), np.int64)
    if marked.any():
        cuts = np.quantile(amount[marked], np.arange(1, top) / top)
        grades[marked] = 1 + np.searchsorted(cuts, amount[marked], side="left")
    return grades


def train(bags: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, top: int = TOP_GRADE, epochs: int = 6, rate: float = 0.3, penalty: float = 0.05, seed: int = 7) -> SeverityModel:
    """Fit shared weights and ordered thresholds. Without any row above grade 0 every text scores near 0.

    Features of fewer than three documents, or of more than a fifth of them, tell nothing and stay at 0.
    """
    rng = np.random.default_rng(seed)
    weights, seen = np.zeros(1 << BITS, np.float32), np.full(1 << BITS, 1e-1, np.float32)
    thresholds = 2.0 + np.arange(top, dtype=np.float64)
    if not len(grades) or grades.max() == 0:
        return SeverityModel(weights, thresholds + 8)
    spread = np.zeros(1 << BITS, np.int32)
    for buckets, _ in bags:
        spread[buckets] += 1
    useful = (spread >= 3) & (spread <= len(bags) / 5)
    rows = [buckets[useful[buckets]] for buckets, _ in bags]
    above = np.arange(top) < grades[:, None]
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            held = rows[i]
            chance = 1 / (1 + np.exp(-np.clip(weights[held].sum() - thresholds, -30, 30)))
            error = chance - above[i]
            thresholds = np.maximum.accumulate(np.maximum(thresholds + 0.05 / (1 + epoch) * error, 1.0))
            slope = error.sum()
            seen[held] += slope * slope
            pace = rate / np.sqrt(seen[held])
            moved = weights[held] - pace * slope
            weights[held] = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
    return SeverityModel(weights, thresholds)


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_bytes: int = MAX_TRAINING_BYTES) -> SeverityModel:
    """Train on a bounded sample of ``labels.toxic``, never on the held-out fold."""
    texts, marks = training_sample(docs, labels, "toxic", max_docs, max_bytes)
    bags = Features(LENGTHS, BITS, lower=True).bags(texts)
    return train(bags, grades_from_marks(bags, marks))


def severity(model: SeverityModel, text: Column) -> Column:
    """The expected severity grade of a text, 0 to the top grade. Null counts as empty."""

    @F.arrow_udf("double")
    def expected(column: pa.Array) -> pa.Array:
        return pa.array(model.expected(text_bytes(column)), pa.float64())

    return expected(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document's toxicity: doc_id, severity (0 to 3), toxic, held_out. One row per input row."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", severity(model, F.col("text")).alias("severity"), held_out(F.col("doc_id")).alias("held_out"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"), "held_out")
