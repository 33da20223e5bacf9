"""Toxicity scores from a character n-gram classifier.

A document's features are the hashed character n-grams it contains.  Each is
scaled by its naive Bayes log-count ratio between toxic and other documents;
logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import labelled_sample, saved, with_text_score

NGRAM = 5             # bytes of a feature
BITS = 18             # features are hashed to 2**BITS places
SAMPLE = 8_000        # labelled documents that the fit uses, at most; half of them toxic if there are enough
SMOOTHING = 4.0       # added to both document counts of a feature


def ngram_places(text: bytes) -> np.ndarray:
    """The distinct hashed n-grams of a text; A-Z count as a-z, white space as one space."""
    flat = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint64)
    if len(flat) < NGRAM:
        return np.zeros(0, np.int64)
    packed = np.zeros(len(flat) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        packed = packed << np.uint64(8) | flat[k:k + len(packed)]
    return np.unique(packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """A weight for each hashed n-gram and a constant."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        margin = self.bias + float(self.weights[ngram_places(text)].sum())
        return 1 / (1 + float(np.exp(-np.clip(margin, -30, 30))))


def count_ratios(with_toxic: np.ndarray, with_other: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """The log-count ratio of each place; 0 where it tells the classes apart no better than chance."""
    ratio = (np.log((with_toxic + SMOOTHING) / (toxic + 2 * SMOOTHING))
             - np.log((with_other + SMOOTHING) / (other + 2 * SMOOTHING)))
    return np.where(np.abs(ratio) * np.sqrt(with_toxic + with_other) > 3, ratio, 0)


def fit(features: pa.ListArray, toxic: np.ndarray, scale: np.ndarray, rounds: int = 80, decay: float = 2e-4,
        rate: float = 0.05) -> ToxicityModel:
    """Logistic regression on n-grams scaled by their ratios, both classes weighing the same."""
    places = features.flatten().to_numpy()
    rows = np.repeat(np.arange(len(toxic), dtype=np.int32), features.value_lengths().to_numpy())
    y = toxic.astype(np.float64)
    importance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w, bias = np.zeros(1 << BITS), 0.0
    first, second = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for step in range(1, rounds + 1):  # Adam over all rows at once
        margin = bias + np.bincount(rows, (w * scale)[places], len(y))
        error = importance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        slope = np.append(scale * np.bincount(places, error[rows], 1 << BITS) + decay * w, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel((w * scale).astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents (doc_id and text; doc_id and toxic).

    Spark counts the n-grams; the driver gets the counts, and of each document
    only the places of those that tell the classes apart.  Without documents
    of both classes every text scores the share of toxic ones.
    """
    held = saved(labelled_sample(docs, labels, "toxic", sample, ngram_places, "int"), "ngrams")
    sizes = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}  # two rows at most
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if 1 in sizes else -30.0)
    counts = (held.select("label", F.explode("features").alias("place")).groupBy("place")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toArrow())
    with_toxic, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    with_toxic[counts["place"].to_numpy()], seen[counts["place"].to_numpy()] = counts["toxic"], counts["n"]
    scale = count_ratios(with_toxic, seen - with_toxic, sizes[1], sizes[0])
    told = scale != 0

    def telling(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in columns:
            yield pa.array([f[told[f]] for f in map(np.asarray, features.to_numpy(zero_copy_only=False))],
                           pa.list_(pa.int32()))

    rows = (held.select("doc_id", "label", F.arrow_udf(telling, "array<int>")("features").alias("features"))
            .toArrow().sort_by("doc_id"))
    return fit(rows["features"].combine_chunks(), rows["label"].to_numpy(), scale)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; null counts as an empty text.

    An existing column called toxicity is replaced.
    """
    return with_text_score(docs, "toxicity", model)
