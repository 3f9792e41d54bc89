"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Each word is embedded by two hashed rows, one for the word and one for its first letters, so
inflected and newly coined forms of known words are recognised. Filters of widths one to three
slide over the words, the strongest response of each filter anywhere in the text is kept, and a
logistic layer turns these into a probability. The network is trained in numpy on a bounded sample of labelled
texts. Scores never depend on the language; only the alert thresholds that are calibrated on
labelled texts do.

Null and empty texts have no words, and their score is that of a text in which no filter responds. Very long texts are
scored whole, in overlapping stretches of words. Without labelled rows of both classes every score is 0.5.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.labelled import training_sample

WORD = re.compile(r"\w+")
WORD_ROWS, STEM_ROWS, STEM_LETTERS = 1 << 15, 1 << 13, 4
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Words per stretch, characters cut into words at once, and words remembered per worker.
STRETCH, PART, REMEMBERED = 50_000, 1_000_000, 1_000_000
#: Labelled texts per class used in training.
SAMPLE_ROWS = 2500


class _Rows(dict):
    """Hashed embedding rows of a word, packed into one integer."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = zlib.crc32(word.encode("utf-8", "replace")) % WORD_ROWS
        packed |= zlib.crc32(word[:STEM_LETTERS].encode("utf-8", "replace")) % STEM_ROWS << 16
        self[word] = packed
        return packed


def word_rows(text: str | None, rows: _Rows) -> np.ndarray:
    """The packed rows of all words of a text, in order."""
    found, at, text = [], 0, text or ""
    while at < len(text):
        stop = at + PART
        while stop < len(text) and (text[stop].isalnum() or text[stop] == "_"):
            stop += 1
        words = WORD.findall(text[at:stop].lower())
        found.append(np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words)))
        at = stop
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


@dataclass
class ToxicityNetwork:
    """Embeddings, filters, and output layer; ``thresholds`` holds the calibrated alert score per language."""

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 7) -> ToxicityNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        filters = [draw(width, SIZE, FILTERS, scale=0.3) for width in WIDTHS]
        output = np.where(np.arange(len(WIDTHS) * FILTERS) % 4, 0.5, -0.5).astype(np.float32)
        return cls(draw(WORD_ROWS, SIZE, scale=0.02), draw(STEM_ROWS, SIZE, scale=0.02), filters, output)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return self.words[rows & 0xFFFF] + self.stems[rows >> 16]

    def respond(self, embedded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter, at least 0, and the word where it starts (-1: none)."""
        best = np.zeros((len(WIDTHS), FILTERS), np.float32)
        where = np.full((len(WIDTHS), FILTERS), -1)
        for k, kernel in enumerate(self.filters):
            n = len(embedded) - len(kernel) + 1
            if n > 0:
                response = sum(embedded[i : i + n] @ part for i, part in enumerate(kernel))
                at = response.argmax(axis=0)
                top = response[at, np.arange(FILTERS)]
                best[k], where[k] = np.maximum(top, 0), np.where(top > 0, at, -1)
        return best, where

    def score(self, rows: np.ndarray) -> float:
        best = np.zeros((len(WIDTHS), FILTERS), np.float32)
        for at in range(0, len(rows), STRETCH):
            stretch = rows[at : at + STRETCH + max(WIDTHS) - 1]
            best = np.maximum(best, self.respond(self.embed(stretch))[0])
        return float(1 / (1 + np.exp(-np.clip(best.ravel() @ self.output + self.bias, -30, 30))))


def train_toxicity(sample: list[tuple[str, int, str]], epochs: int | None = None, rate: float = 0.1, batch: int = 16, seed: int = 7) -> ToxicityNetwork:
    """Fit the network by Adagrad on four fifths of the sample; the rest calibrates the thresholds.

    Small samples are gone through more often, up to 40 times.
    """
    epochs = epochs or min(40, max(8, 12_000 // max(len(sample), 1)))
    net, rows = ToxicityNetwork.untrained(seed), _Rows()
    data = [(word_rows(text, rows), label, lang) for text, label, lang in sample]
    fitted, held = [d for i, d in enumerate(data) if i % 5], data[::5]
    if len({y for _, y, _ in fitted}) < 2:
        return net
    random = np.random.default_rng(seed)
    weights = [net.words, net.stems, *net.filters, net.output]
    squares = [np.full_like(w, 1e-2) for w in weights]
    bias_square = 1e-2
    for _ in range(epochs):
        order = random.permutation(len(fitted))
        for start in range(0, len(order), batch):
            slopes = [np.zeros_like(w) for w in weights[2:]]
            touched, pulls, bias_slope = [], [], 0.0
            for d in order[start : start + batch]:
                ids, label, _ = fitted[d]
                embedded = net.embed(ids)
                best, where = net.respond(embedded)
                error = 1 / (1 + np.exp(-np.clip(best.ravel() @ net.output + net.bias, -30, 30))) - label
                slopes[-1] += error * best.ravel()
                bias_slope += error
                back = (error * net.output).reshape(best.shape)
                for k, j in zip(*np.nonzero(where >= 0)):
                    at, width = where[k, j], WIDTHS[k]
                    slopes[k][:, :, j] += back[k, j] * embedded[at : at + width]
                    touched.append(ids[at : at + width])
                    pulls.append(back[k, j] * net.filters[k][:, :, j])
            for w, s, slope in zip(weights[2:], squares[2:], slopes):
                slope = slope / batch + 1e-4 * w
                s += slope**2
                w -= rate * slope / np.sqrt(s)
            bias_square += (bias_slope / batch) ** 2
            net.bias -= rate * bias_slope / batch / bias_square**0.5
            if touched:
                ids, pull = np.concatenate(touched), np.concatenate(pulls) / batch
                for w, s, index in ((net.words, squares[0], ids & 0xFFFF), (net.stems, squares[1], ids >> 16)):
                    own, group = np.unique(index, return_inverse=True)
                    slope = np.zeros((len(own), SIZE), np.float32)
                    np.add.at(slope, group, pull)
                    s[own] += slope**2
                    w[own] -= rate * slope / np.sqrt(s[own])
    scores = [(net.score(ids), label, lang) for ids, label, lang in held]
    net.thresholds = {None: _threshold(scores)}
    for lang in {lang for _, _, lang in scores if lang is not None}:
        own = [s for s in scores if s[2] == lang]
        if min(sum(y for _, y, _ in own), sum(1 - y for _, y, _ in own)) >= 10:
            net.thresholds[lang] = _threshold(own)
    return net


def _threshold(scores: list[tuple[float, int, str]]) -> float:
    """Middle of the score range that gives the best F1."""
    ranked = sorted(scores, key=lambda s: -s[0])
    best, cut, hits, positives = -1.0, 0.5, 0, sum(y for _, y, _ in scores)
    for n, (score, label, _) in enumerate(ranked, 1):
        hits += label
        after = ranked[n][0] if n < len(ranked) else 0.0
        if score > after and 2 * hits / (n + positives) > best:
            best, cut = 2 * hits / (n + positives), (score + after) / 2
    return cut


def score_toxicity(docs: DataFrame, net: ToxicityNetwork, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic, from 0 to 1."""
    packed = pickle.dumps(net)  # a fixed size: the hashed rows and filters

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, rows = pickle.loads(packed), _Rows()
        for texts in batches:
            yield pd.Series([own.score(word_rows(t, rows)) for t in texts], dtype=float)

    return docs.withColumn(name, scored(F.col(text)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the usable labels and add three columns to every document.

    ``score`` is the probability of toxicity, ``predicted`` is 1 from the fixed ``threshold`` on, and
    ``alert`` is 1 from the threshold on that was calibrated for the document's language.
    """
    net = train_toxicity(training_sample(docs, labels, "toxic", usable, SAMPLE_ROWS, key, text))
    scored = score_toxicity(docs, net, text).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    cut = F.lit(net.thresholds.get(None, 0.5))
    for lang, own in net.thresholds.items():
        if lang is not None and "lang" in docs.columns:
            cut = F.when(F.col("lang") == lang, own).otherwise(cut)
    return scored.withColumn("alert", (F.col("score") >= cut).cast("int"))
