"""Toxicity scores from averaged subword vectors and a linear softmax.

Every character n-gram of a word, its boundaries included, has a vector.  The
vectors of a passage are averaged and a linear softmax gives its class; vectors
and softmax are trained together, so a misspelt insult scores through the
n-grams that it shares with known ones.  A document is trained
through its most toxic passage, and scored by that one and the next few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.llm.labelled import LabelledTexts, fit_logistic, labelled_sample, probability

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
PASSAGE_WORDS = 8
TOP_PASSAGES = 4
SLICE_CHARS = 1 << 18
SAMPLE_PER_LABEL = 1500
FIRST_PASSAGES = 12
CLEAN_PASSAGES = 2
DECAY = 0.999
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def passages(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text slice by slice: hashed n-grams, and the passage that each belongs to."""
    for at in range(0, max(len(text), 1), SLICE_CHARS):
        part = f" {text[at : at + SLICE_CHARS].lower()} "
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        blank = chars <= 32
        before = np.cumsum(blank)
        passage = np.cumsum(~blank & np.r_[True, blank[:-1]]) // PASSAGE_WORDS
        buckets, owners = [], []
        hashed = chars.copy()
        for size in range(2, max(NGRAMS) + 1):
            if len(chars) < size:
                break
            hashed = hashed[:-1] * MULTIPLIER + chars[size - 1 :]
            if size in NGRAMS:
                inside = before[size - 2 : len(chars) - 1] == before[: len(chars) - size + 1]
                inside &= ~blank[1 : len(chars) - size + 2]
                kept = np.flatnonzero(inside)
                mixed = hashed[kept] ^ (hashed[kept] >> np.uint64(29))
                buckets.append((mixed * MULTIPLIER >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
                owners.append(passage[kept])
        if buckets:
            yield np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    ngram_scores: np.ndarray  # toxic minus clean, for each n-gram bucket
    calibration: np.ndarray

    def features(self, text: str) -> tuple[float, float, float]:
        """The highest mean score of a passage, the mean of the few highest, and the logarithm of the number of passages."""
        top, count = np.zeros(0), 0
        for buckets, owners in passages(text):
            sizes = np.bincount(owners)
            means = np.bincount(owners, self.ngram_scores[buckets])[sizes > 0] / np.maximum(sizes[sizes > 0], 40)
            top, count = np.sort(np.r_[top, means])[-TOP_PASSAGES:], count + len(means)
        return float(top[-1]) if len(top) else 0.0, float(top.sum()) / TOP_PASSAGES, float(np.log1p(count))

    def score(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([self.features(t or "") for t in texts], np.float64).reshape(-1, 3)
        return probability(rows, self.calibration)


def chosen_passages(
    sample: LabelledTexts, texts: np.ndarray, ngram_scores: np.ndarray | None, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages that one epoch trains on: their n-grams, their lengths, and the text of each.

    Without scores yet, any few passages of each text; later each text's highest
    one, and any of the clean texts' others.  Texts are read one by one, so only what
    is chosen stays in memory.
    """
    ngrams, lengths, document = [], [], []
    for n in texts:
        for found, owners in passages(sample.texts[n]):
            sizes = np.bincount(owners)
            present = np.flatnonzero(sizes)
            if ngram_scores is None:
                picked = rng.permutation(present)[:FIRST_PASSAGES]
            else:
                means = np.bincount(owners, ngram_scores[found])[present] / np.maximum(sizes[present], 40)
                others = rng.choice(present, CLEAN_PASSAGES) if sample.labels[n] == 0 else present[:0]
                picked = np.unique(np.r_[present[np.argmax(means)], others])
            kept = np.flatnonzero(np.isin(owners, picked))
            ngrams.append(found[kept[np.argsort(owners[kept], kind="stable")]])
            lengths.append(sizes[np.sort(picked)])
            document.append(np.full(len(picked), n))
    return np.concatenate(ngrams), np.concatenate(lengths), np.concatenate(document)


def train(sample: LabelledTexts, epochs: int = 8, seed: int = 5) -> ToxicityModel:
    """Fit vectors and softmax on four fifths of each label's texts, the calibration on the rest.

    Texts without any word teach nothing.  Where the others have only one label, or
    a part of the sample would, every text scores the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    worded = np.array([bool(text.strip()) for text in sample.texts], bool)
    place = np.zeros(len(worded), np.int64)
    for label in (0, 1):
        own = np.flatnonzero(worded & (sample.labels == label))
        place[own] = np.arange(len(own))
    fitted, rest = np.flatnonzero(worded & (place % 5 != 0)), np.flatnonzero(worded & (place % 5 == 0))
    if len(set(sample.labels[fitted])) < 2:
        share = float(np.average(sample.labels, weights=sample.weights)) if len(sample.labels) else 0.0
        odds = np.log(np.clip(share, 1e-4, 1 - 1e-4) / (1 - np.clip(share, 1e-4, 1 - 1e-4)))
        return ToxicityModel(np.zeros(size, np.float32), np.array([0.0, 0.0, 0.0, odds]))
    vectors = rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    momentum = [np.zeros_like(vectors), np.zeros_like(softmax)]
    spread = [np.zeros_like(vectors), np.zeros_like(softmax)]
    step = 0
    for epoch in range(epochs):
        known = vectors @ (softmax[:, 1] - softmax[:, 0]) if epoch >= 2 else None
        flat, counts, document = chosen_passages(sample, fitted, known, rng)
        first = np.cumsum(counts) - counts
        for batch in np.array_split(rng.permutation(len(counts)), max(40, len(counts) // 256)):
            lengths = counts[batch]
            begins = np.cumsum(lengths) - lengths
            ngrams = flat[np.repeat(first[batch] - begins, lengths) + np.arange(lengths.sum())]
            hidden = np.add.reduceat(vectors[ngrams], begins) / np.maximum(lengths, 40)[:, None]
            logits = hidden @ softmax
            shares = np.exp(logits - logits.max(1, keepdims=True))
            shares /= shares.sum(1, keepdims=True)
            error = (shares - np.eye(2)[sample.labels[document[batch]]]) / len(batch)
            back = (error @ softmax.T) / np.maximum(lengths, 40)[:, None]
            gradient = np.stack(
                [np.bincount(ngrams, np.repeat(back[:, d], lengths), size) for d in range(DIMENSIONS)], 1
            ).astype(np.float32)
            step += 1
            for weights, slope, m, v in ((vectors, gradient, momentum[0], spread[0]), (softmax, hidden.T @ error, momentum[1], spread[1])):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weights -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                weights *= DECAY
    model = ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), np.zeros(4))
    rows = np.array([model.features(sample.texts[n]) for n in rest])
    model.calibration = fit_logistic(rows, sample.labels[rest], sample.weights[rest])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """A model fitted on at most ``per_label`` texts of either label."""
    return train(labelled_sample(docs, labels, label, per_label))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of the whole text; NULL counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return scores(text)
