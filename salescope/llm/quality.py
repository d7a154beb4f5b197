"""Quality classifier: supervised subword embeddings.

Every word and character n-gram has a learned vector in a hashed table. A document is the average of
its vectors, a softmax layer turns the average into label probabilities, and both are trained together
by stochastic gradient descent. Because the layer is linear, scoring needs one number per bucket: the
vector's product with the difference of the two output rows.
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

#: Documents below this score are rejected.
THRESHOLD = 0.3
#: At most about this many labelled documents, and bytes of their text, are learned from.
MAX_TRAINING_DOCS = 4_000
MAX_TRAINING_BYTES = 64_000_000

LENGTHS, BITS = (3, 4, 5), 18


@dataclass
class QualityModel:
    """One weight per bucket and a bias: the log-odds of label 1 are their mean plus the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        total, count = Features(LENGTHS, BITS).sums(texts, self.weights)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: list[bytes], labels: list[int], dim: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn subword vectors and the softmax layer by stochastic gradient descent.

    With one label only (or no rows) the model returns that label's share for every text.
    """
    rng = np.random.default_rng(seed)
    positive = sum(labels)
    prior = float(np.log((positive + 0.5) / (len(labels) - positive + 0.5)))
    if positive in (0, len(labels)):
        return QualityModel(np.zeros(1 << BITS, np.float32), prior)
    bags = Features(LENGTHS, BITS).bags(texts)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output = np.zeros((2, dim), np.float32)
    bias = np.array([0, prior], np.float32)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, counts = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            hidden = share @ vectors[buckets]
            logits = output @ hidden + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= now * np.outer(error, hidden)
            bias -= 0.1 * now * error
            # an average over thousands of vectors moves each one little, so the step is taken per document
            vectors[buckets] -= (now * len(buckets) * share / 8)[:, None] * back
    difference = output[1] - output[0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_bytes: int = MAX_TRAINING_BYTES) -> QualityModel:
    """Train on a bounded sample of ``labels.quality``, never on the held-out fold."""
    return train(*training_sample(docs, labels, "quality", max_docs, max_bytes))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, 0 to 1. Null and empty texts get the model's bias alone."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(text_bytes(column)), pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and mark those that reach the threshold.

    Returns doc_id, held_out, score, predicted. One row per input row, repeated ids included.
    """
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, columns unchanged; it learns from ``labelled`` documents."""
    ship_package(docs.sparkSession)
    return docs.filter(quality_score(fit(labelled, labels), F.col("text")) >= THRESHOLD)
