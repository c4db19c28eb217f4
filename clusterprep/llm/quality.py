"""Text quality: a linear model on n-gram indicators scaled by class log-count ratios.

The model is fitted on a bounded sample of labelled documents. Each distinct
byte n-gram of a text is one indicator, scaled by how much more often it
occurs in good texts than in bad ones (naive Bayes), and a hinge-loss model is
fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM = 3            # bytes of an n-gram
FEATURE_BITS = 18    # n-grams are hashed to so many bits
SAMPLE_ROWS = 8_000  # labelled documents that the model is fitted on, at most
ACCEPT_SCORE = 0.3   # documents that score less are rejected


def indicators(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of the n-grams of the whole ``text``."""
    data = np.frombuffer(b"\n" + (text or "").encode("utf-8", "replace") + b"\n\n", np.uint8).astype(np.uint32)
    n = len(data) - NGRAM + 1
    gram = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        gram = (gram << np.uint32(8)) | data[k:n + k]
    return np.flatnonzero(np.bincount((gram * np.uint32(2_654_435_761)) >> np.uint32(32 - FEATURE_BITS),
                                      minlength=1)) if n > 50_000 else np.unique(
        (gram * np.uint32(2_654_435_761)) >> np.uint32(32 - FEATURE_BITS))


@dataclass
class QualityModel:
    """``ratios`` scale the indicators, ``weights`` belong to the scaled ones."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        return float(scaled @ self.weights[found]) / max(float(np.sqrt(scaled @ scaled)), 1e-9) + self.bias

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(indicators(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """log of each indicator's share among good rows over its share among bad ones."""
    counts = np.ones((2, 2 ** FEATURE_BITS))
    for found, y in zip(rows, good):
        counts[int(y)][found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss, by dual coordinate descent."""
    values = [ratios[found] / max(np.linalg.norm(ratios[found]), 1e-9) for found in rows]
    sign, alpha = np.where(good, 1.0, -1.0), np.zeros(len(rows))
    weights, bias, ridge = np.zeros(len(ratios)), 0.0, 0.5 / cost
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1 + ridge * alpha[i]
            new = max(alpha[i] - slope / (2 + ridge), 0.0)  # unit vector and a constant: norm 2
            if step := new - alpha[i]:
                weights[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
                alpha[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to shares of good rows."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        grad = np.array([(p - good) @ margins + 1e-3 * a, (p - good).sum()])
        hess = np.array([[w @ margins ** 2 + 1e-3, w @ margins], [w @ margins, w.sum()]])
        step = np.linalg.solve(hess, grad)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(a), float(b)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are
    left out). Of several rows with one ``doc_id`` the smallest text counts.
    A fifth of the sample sets the score's scale. With labels of one
    class only, or none, every document gets that class's score (good if none).
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"],
                                "found": [indicators(t).astype(np.uint32).tobytes() for t in b["text"]]})

    # Repeated ids are reduced first, so the bound holds for the rows collected too.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
              .mapInPandas(read, "doc_id long, quality int, found binary").toPandas()
              .sort_values("doc_id", key=lambda c: (c * 2_654_435_761) % 2 ** 32))
    rows = [np.frombuffer(x, np.uint32) for x in sample["found"]]
    good = sample["quality"].to_numpy() == 1
    zero = np.zeros(2 ** FEATURE_BITS)
    if not len(rows) or good.all() or not good.any():
        return QualityModel(zero, zero, 0.0, 1.0, -5.0 if len(rows) and not good.any() else 5.0)
    cut = len(rows) - len(rows) // 5
    ratios = log_count_ratios(rows[:cut], good[:cut])
    model = QualityModel(ratios, *fit_hinge(rows[:cut], good[:cut], ratios))
    test = slice(cut, None) if 0 < good[cut:].sum() < len(rows) - cut else slice(None)
    model.slope, model.offset = _calibrate(np.array([model.margin(r) for r in rows[test]]), good[test])
    return model


def with_quality_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1, higher is better) of each whole text.

    Null and empty texts get the score of an empty text. An existing column of
    the same name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([sent.value.score(t) for t in batch], dtype="float64")

    return docs.withColumn(column, score(F.col("text")))
