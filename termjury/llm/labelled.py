"""Bounded samples of labelled texts, and the calibration of scores learned from them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class LabelledTexts:
    texts: list[str]
    labels: np.ndarray  # 0 or 1
    weights: np.ndarray  # labelled rows that each text stands for


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> LabelledTexts:
    """At most ``per_label`` texts of each label, chosen by a hash of doc_id.

    This is all that a classifier is fitted on, so fitting takes the same memory
    for any corpus.  Rows whose label is not 0 or 1 are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    chosen = {
        r.doc_id: r.label
        for value in counts
        for r in known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()
    }
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (hash(r.doc_id), r.text or ""))
    values = np.array([chosen[r.doc_id] for r in rows], np.int64)
    taken = np.bincount(values, minlength=2)
    stands_for = np.array([counts.get(v, 0) / max(taken[v], 1) for v in (0, 1)])
    return LabelledTexts([r.text or "" for r in rows], values, stands_for[values] if len(values) else np.zeros(0))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Coefficients, the constant last, by Newton steps on standardised columns."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.c_[(features - mean) / scale, np.ones(len(features))]
    weights = weights / weights.mean()
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (labels - p)) - ridge * len(x) * np.r_[beta[:-1], 0]
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * len(x) * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(curve, gradient), -5, 5)
    slope = beta[:-1] / scale
    return np.r_[slope, beta[-1] - slope @ mean]


def probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ coefficients[:-1] + coefficients[-1], -30, 30)))
