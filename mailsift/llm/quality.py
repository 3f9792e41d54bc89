"""Quality classifier that asks which kind of text helps to compress a document.

Two Zstandard dictionaries hold well-written and poor labelled text. Each whole document is
compressed block by block with either one. If the good dictionary saves more bytes, the document
reads like good text. The difference in size per byte, calibrated by a logistic curve on labelled
texts outside the dictionaries, is the score.

Null texts count as empty. An empty text gives no evidence and gets the score of a difference of
the prior, so it depends on the training data alone. Very long texts are compressed in blocks and need no
extra memory. Without labelled rows of both classes every score is 0.5.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.labelled import training_sample

BLOCK = 2048
#: Labelled texts per class used in training, and bytes per dictionary.
SAMPLE_ROWS, DICTIONARY_BYTES = 2000, 400_000
#: Characters that each text adds to a dictionary before the next text has its turn.
TURN = 6000
#: A text's difference is pulled towards the neutral one as if it had so many more bytes.
PULL = 120


@dataclass
class CompressionModel:
    """Two dictionaries and the curve that turns a size difference into a probability."""

    good: bytes = b""
    bad: bytes = b""
    neutral: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0
    level: int = 6
    _own: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_own": []}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if not self._own:
            for content in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=self.level)
                self._own.append(
                    zstandard.ZstdCompressor(level=self.level, dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False)
                )
        return self._own

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        data = memoryview((text or "").encode("utf-8", "replace"))
        saved = 0
        if len(data) and self.good and self.bad:
            good, bad = self._compressors()
            for at in range(0, len(data), BLOCK):
                block = data[at : at + BLOCK]
                saved += len(bad.compress(block)) - len(good.compress(block))
        return (saved + PULL * self.neutral) / (len(data) + PULL)

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * differences, -30, 30)))


def _dictionary(texts: list[str], shared: set[str], size: int) -> bytes:
    """Distinct lines of some texts, without those that the other class has too.

    The texts take turns, so a very long one doesn't fill the dictionary alone.
    """
    turns = sorted((at, i) for i, text in enumerate(texts) for at in range(0, len(text), TURN))
    lines, taken = dict.fromkeys(line for at, i in turns for line in texts[i][at : at + TURN].split("\n")), 0
    out = []
    for line in lines:
        if line not in shared and taken < size:
            out.append(line.encode())
            taken += len(out[-1]) + 1
    return b"\n".join(out)


def train_quality(sample: list[tuple[str, int, str]], share: float = 0.5, level: int = 6) -> CompressionModel:
    """Build the dictionaries from half of the sample and fit the curve on the other half.

    ``share`` is the share of good texts among all labelled ones, which the sample need not keep.
    """
    built, held = sample[::2], sample[1::2]
    texts = {label: [t for t, y, _ in built if y == label] for label in (0, 1)}
    if not texts[0] or not texts[1] or len({y for _, y, _ in held}) < 2:
        return CompressionModel()
    lines = {label: {line for t in texts[label] for line in t.split("\n")} for label in (0, 1)}
    shared = lines[0] & lines[1]
    model = CompressionModel(_dictionary(texts[1], shared, DICTIONARY_BYTES), _dictionary(texts[0], shared, DICTIONARY_BYTES), level=level)
    x, y = np.array([model.difference(t) for t, _, _ in held]), np.array([y for _, y, _ in held], dtype=float)
    model.neutral = float((np.median(x[y == 1]) + np.median(x[y == 0])) / 2)
    x = np.array([model.difference(t) for t, _, _ in held])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    model.slope, model.intercept = _logistic(x, y, weight)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression, by Newton's method."""
    mean, spread = x.mean(), x.std() or 1.0
    features = np.stack([(x - mean) / spread, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - y)) + 0.1 * w
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is good, from 0 to 1."""
    packed = pickle.dumps(model)  # two dictionaries of a fixed size

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pickle.loads(packed)
        for texts in batches:
            yield pd.Series(own.score(np.array([own.difference(t) for t in texts], dtype=float)))

    return docs.withColumn(name, scored(F.col(text)))


def _trained(docs: DataFrame, labels: DataFrame, usable: Column, key: str, text: str) -> CompressionModel:
    sample = training_sample(docs, labels, "quality", usable, SAMPLE_ROWS, key, text)
    share = labels.filter(usable & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    return train_quality(sample, 0.5 if share is None else share)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the usable labels and add ``score`` and ``predicted``, 1 from ``threshold`` on, to every document."""
    scored = score_quality(docs, _trained(docs, labels, usable, key, text), text)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score ``threshold`` or more, with their own columns as they were."""
    scored = score_quality(docs, _trained(docs, labels, usable, key, text), text, "__quality")
    return scored.filter(F.col("__quality") >= threshold).drop("__quality")
