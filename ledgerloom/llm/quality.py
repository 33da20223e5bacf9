"""Document quality from random-indexing word vectors and a small neural network.

Every word and every word shape (letter case, digits, symbols, length) has a
fixed sparse random vector.  Its meaning vector is the sum of its neighbours'
random vectors over the whole corpus.  A document is the mean of its words'
meaning vectors, the same for shapes, and how much neighbours differ; a
two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import mix, word_bounds, word_hashes
from ledgerloom.llm.texts import labelled_sample, most_frequent, saved, utf8_values, with_text_score

OWN = 1 << 16         # words and shapes with a vector of their own, at most: the most frequent ones
BITS = 14             # the others share 2**BITS vectors
SIZE = 32             # numbers in a vector
PART = 1 << 20        # words and shapes that a task sorts at once
HELD = 1 << 20        # names whose counts a task holds
SAMPLE = 8_000        # labelled documents that the fit uses, at most
HIDDEN = 24           # units of the network's first layer

_KIND = np.zeros(256, np.uint64)     # 0: other signs
for _kind, _members in enumerate((range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100)), 1):
    _KIND[list(_members)] = _kind


def word_names(text: bytes) -> np.ndarray:
    """64-bit names of a text's words (first row) and of their shapes (second row)."""
    flat = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(flat)
    if not len(starts):
        return np.zeros((2, 0), np.int64)
    length = np.minimum(ends - starts, 15).astype(np.uint64)
    shape = length
    for at in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shape = shape * np.uint64(5) + _KIND[flat[at]]
    return np.stack([word_hashes(flat, starts, ends), mix(shape + np.uint64(1 << 40))]).view(np.int64)


def _rows_of(own: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where the vectors of ``names`` stand: one for each name in ``own``, then the shared ones.

    ``own`` is sorted and ends with a name above all others.
    """
    at = np.searchsorted(own, names)
    shared = len(own) + (names.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.where(own[at] == names, at, shared)


def name_counts(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Every word and shape of all texts: name, and n, how often it occurs.

    Tasks pass their counts on whenever they have ``held`` names, so their memory is bounded.
    """

    def rows(names: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], ["name", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in _in_parts(word_names(t).ravel() for batch in batches for t in utf8_values(batch.column(0))):
            more, added = np.unique(part, return_counts=True)
            every, where = np.unique(np.concatenate([names, more]), return_inverse=True)
            total = np.zeros(len(every), np.int64)
            total[where[:len(names)]] = counts
            total[where[len(names):]] += added
            names, counts = every, total
            if len(names) >= held:
                yield rows(names, counts)
                names, counts = names[:0], counts[:0]
        yield rows(names, counts)

    return docs.select("text").mapInArrow(count, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def _in_parts(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays joined to larger ones, so that few need sorting."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= PART:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def context_sums(docs: DataFrame, own: np.ndarray) -> np.ndarray:
    """For each vector, the sum of its words' neighbours' random vectors over all documents.

    A random vector has one number that is not 0: 1 or -1, at a place that the
    name tells.  Every task sums into one table of fixed size; Spark adds the
    tables by row.
    """
    columns = [f"v{k}" for k in range(SIZE)]
    size = len(own) + (1 << BITS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size * SIZE, np.int32)
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                for names in word_names(text):
                    start = _rows_of(own, names) * SIZE
                    column, sign = (names >> 40) % SIZE, np.where(names & 1, 1, -1).astype(np.int32)
                    np.add.at(sums, start[1:] + column[:-1], sign[:-1])
                    np.add.at(sums, start[:-1] + column[1:], sign[1:])
        sums = sums.reshape(-1, SIZE)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, k]) for k in range(SIZE))], ["row", *columns])

    parts = docs.select("text").mapInArrow(add, "row long, " + ", ".join(f"{c} int" for c in columns))
    added = parts.groupBy("row").agg(*(F.sum(c).cast("float").alias(c) for c in columns)).toArrow()
    sums = np.zeros((size, SIZE), np.float32)
    for k, column in enumerate(columns):
        sums[added["row"].to_numpy(), k] = added[column].to_numpy()
    return sums


def meaning_vectors(docs: DataFrame, own: int = OWN) -> tuple[np.ndarray, np.ndarray]:
    """Sorted names of the ``own`` most frequent words and shapes at most, and all vectors: theirs, then the shared ones.

    A rarer word shares one of 2**BITS vectors with others, so what tasks hold
    does not grow with the vocabulary.
    """
    frequent = most_frequent(saved(name_counts(docs), "names"), own).select("name").toArrow()
    names = np.append(np.sort(frequent["name"].to_numpy()), np.iinfo(np.int64).max)
    sums = context_sums(docs, names)
    return names, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


@dataclass
class QualityModel:
    """Names with a vector of their own, all vectors, input scaling, two layers and the calibration temperature."""

    names: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def pooled(self, text: bytes) -> np.ndarray:
        """The text as one vector; zeros for a text without words."""
        parts = []
        for names in word_names(text):
            words = self.vectors[_rows_of(self.names, names)]
            if len(words):
                turns = np.abs(np.diff(words, axis=0)).sum(axis=0) / len(words)
                parts += [words.mean(axis=0), turns]
            else:
                parts += [np.zeros(SIZE), np.zeros(SIZE)]
        return np.concatenate([*parts, [np.log1p(len(names)) / 5]])

    def margins(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def score(self, text: bytes) -> float:
        margin = float(self.margins(self.pooled(text))) / self.temperature
        return 1 / (1 + float(np.exp(-np.clip(margin, -30, 30))))


def fit(model: QualityModel, x: np.ndarray, good: np.ndarray, epochs: int = 60) -> QualityModel:
    """Train the network on four fifths of the pooled texts ``x`` and the temperature on the rest.

    Texts of one class only give a model that always answers that class; no texts, 0.5.
    """
    inputs = 4 * SIZE + 1
    model.centre, model.spread = np.zeros(inputs), np.ones(inputs)
    share = float(good.mean()) if len(good) else 0.5
    if len(good) < 10 or share in (0.0, 1.0):
        constant = 30.0 if share == 1 else -30.0 if share == 0 else float(np.log(share / (1 - share)))
        model.layers = (np.zeros((inputs, 1)), np.zeros(1), np.zeros(1), constant)
        return model
    y = good.astype(float)
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - model.centre) / model.spread
    random = np.random.Generator(np.random.PCG64(7))
    order = random.permutation(len(y))
    held, order = order[:len(y) // 5], order[len(y) // 5:]
    layers = [random.normal(0, (2 / inputs) ** 0.5, (inputs, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [0 * p for p in layers], [0 * p for p in layers], 0
    for _ in range(epochs):
        random.shuffle(order)
        for at in range(0, len(order), 128):
            rows, step = order[at:at + 128], step + 1
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-3 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] -= 3e-3 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = (*layers[:3], float(layers[3][0]))
    margins = np.maximum(x[held] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]
    # The temperature under which the held rows are likeliest.
    tried = np.geomspace(0.25, 8, 61)
    loss = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * margins / t).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(loss))])
    return model


def train(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None,
          sample: int = SAMPLE) -> QualityModel:
    """Word vectors from all of ``corpus`` (or ``docs``), the network from at most ``sample`` labelled ``docs``."""
    model = QualityModel(*meaning_vectors(docs if corpus is None else corpus))
    rows = labelled_sample(docs, labels, "quality", sample, model.pooled, "double").toArrow().sort_by("doc_id")
    pooled = rows["features"].combine_chunks().flatten().to_numpy()
    return fit(model, pooled.reshape(len(rows), 4 * SIZE + 1), rows["label"].to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a quality score from 0 to 1; null counts as an empty text.

    An existing column called quality is replaced.
    """
    return with_text_score(docs, "quality", model)
