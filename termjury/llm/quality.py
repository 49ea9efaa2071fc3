"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text is compressed with each, a few kilobytes at a time so that the
dictionaries and not the text's own beginning decide; the difference of the two
sizes over their sum says which kind of text it resembles.  A calibration turns
it into a score.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.llm.labelled import LabelledTexts, fit_logistic, labelled_sample, probability

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
SAMPLE_PER_LABEL = 1500


def blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[at : at + BLOCK_BYTES] for at in range(0, max(len(data), 1), BLOCK_BYTES)]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(6))

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "calibration": self.calibration}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
            )
        return made

    def features(self, text: str) -> tuple[float, ...]:
        """The difference, above 0 if the good dictionary makes the text smaller, and how small it gets."""
        cut = blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in cut) for c in self.compressors)
        difference, share = (bad - good) / (bad + good), np.log((bad + good) / (sum(map(len, cut)) + 20))
        return difference, abs(difference), share, share**2, share * difference

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([self.features(t or "") for t in texts], np.float64).reshape(-1, 5)
        return probability(found, self.calibration)


def dictionary(texts: list[str]) -> bytes:
    """An equal piece from each text, so that no long text fills the dictionary."""
    piece = max(256, DICTIONARY_BYTES // max(len(texts), 1))
    joined = b"\n".join(t.encode("utf-8", "replace")[len(t) // 3 :][:piece] for t in texts)
    return joined[:DICTIONARY_BYTES] or b"\n" * 8


def train(sample: LabelledTexts) -> QualityModel:
    """Dictionaries from half of the sample, the calibration from the other half."""
    build = np.arange(len(sample.texts)) % 2 == 0
    of = lambda label: [t for t, y, b in zip(sample.texts, sample.labels, build) if b and y == label]
    model = QualityModel(dictionary(of(1)), dictionary(of(0)))
    rest = np.flatnonzero(~build)
    if len(set(sample.labels[rest])) < 2:
        model.calibration = np.array([0.0] * 5 + [0.0 if not len(rest) else 8.0 * (2 * sample.labels[rest[0]] - 1)])
        return model
    found = np.array([model.features(sample.texts[n]) for n in rest])
    model.calibration = fit_logistic(found, sample.labels[rest], sample.weights[rest])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """A model fitted on at most ``per_label`` texts of either label."""
    return train(labelled_sample(docs, labels, label, per_label))


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of the whole text, higher for good texts; NULL counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return scores(text)
