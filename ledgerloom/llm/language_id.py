"""Language of a text from averaged embeddings of its subwords.

A text is the mean of the vectors of its hashed byte n-grams, word edges
included; a linear softmax turns that into a probability for each language.
Both are trained together by stochastic gradient descent, on short pieces of
labelled texts, so short texts are told apart too.  Labelled pieces that the
training never saw set a temperature, under which probabilities match how often
the model is right, and the probability below which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import saved, utf8_values

UNKNOWN = "und"       # the answer for texts without a letter
WIDTHS = (3, 5)       # bytes of a subword
BITS = 17             # subwords are hashed to 2**BITS vectors
SIZE = 16             # numbers in a vector
SAMPLE = 8_000        # labelled documents that the fit uses, at most; the same number of each language if there are enough
PIECES, PIECE = 2, 300  # pieces taken from each of them, and their characters
PRECISION = 0.99      # share of right answers that accepted ones should have


def subwords(text: bytes) -> np.ndarray:
    """The hashed subwords of a text, repeats included; A-Z count as a-z, white space as one space."""
    flat = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint64)
    places = []
    packed = np.zeros(len(flat), np.uint64)
    for width in range(1, max(WIDTHS) + 1):
        packed = packed[:len(flat) - width + 1] << np.uint64(8) | flat[width - 1:]
        if width in WIDTHS:
            odd = np.uint64(0x9E3779B97F4A7C15 + 2 * width)
            places.append(packed * odd >> np.uint64(64 - BITS))
    return np.concatenate(places).astype(np.int64)


@dataclass
class LanguageModel:
    """Subword vectors, the linear layer, the temperature and the least probability to accept."""

    languages: list[str]
    vectors: np.ndarray
    layer: np.ndarray
    constants: np.ndarray
    temperature: float = 1.0
    accepted_from: float = 0.0

    def margins(self, text: bytes) -> np.ndarray:
        places = subwords(text)
        pooled = self.vectors[places].mean(axis=0) if len(places) else np.zeros(SIZE)
        return pooled @ self.layer + self.constants

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.margins(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(pieces: list[bytes], languages: list[str], epochs: int = 6, rate: float = 0.5) -> LanguageModel:
    """Train on four fifths of the pieces; temperature and rejection come from the rest."""
    names, target = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    random = np.random.Generator(np.random.PCG64(11))
    model = LanguageModel([str(n) for n in names], random.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32),
                          np.zeros((SIZE, len(names)), np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return model
    features = [subwords(p) for p in pieces]
    order = random.permutation(len(pieces))
    held, order = order[:len(order) // 5], order[len(order) // 5:]
    steps, step = epochs * -(-len(order) // 32), 0
    for _ in range(epochs):
        random.shuffle(order)
        for at in range(0, len(order), 32):
            rows = [i for i in order[at:at + 32] if len(features[i])]
            if not rows:
                continue
            speed, step = rate * (1 - step / steps), step + 1
            sizes = np.array([len(features[i]) for i in rows])
            places = np.concatenate([features[i] for i in rows])
            pooled = np.add.reduceat(model.vectors[places], np.cumsum(sizes) - sizes) / sizes[:, None]
            error = _softmax(pooled @ model.layer + model.constants)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = error @ model.layer.T
            model.layer -= speed * pooled.T @ error
            model.constants -= speed * 0.1 * error.mean(axis=0)
            # Vectors are shared by few texts each, so their steps don't shrink with the text's length.
            used, where = np.unique(places, return_inverse=True)
            owner = np.repeat(np.arange(len(rows)), sizes)
            for k in range(SIZE):
                model.vectors[used, k] -= speed * np.bincount(where, (back[:, k] / sizes * 20)[owner], len(used))
    _calibrate(model, np.stack([model.margins(pieces[i]) for i in held]) if len(held) else None, target[held])
    return model


def _calibrate(model: LanguageModel, margins: np.ndarray | None, target: np.ndarray) -> None:
    """Set the likeliest temperature, and the least probability from which answers are right often enough."""
    if margins is None:
        return
    tried = np.geomspace(0.1, 10, 61)
    rows = np.arange(len(target))
    loss = [-np.log(_softmax(margins / t)[rows, target] + 1e-12).mean() for t in tried]
    model.temperature = float(tried[int(np.argmin(loss))])
    chances = _softmax(margins / model.temperature)
    best = chances.max(axis=1)
    order = np.argsort(-best)
    right = np.cumsum(chances.argmax(axis=1)[order] == target[order]) / (rows + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.accepted_from = float(best[order[enough[-1]]]) if len(enough) else 1.0


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on pieces of at most ``sample`` documents (doc_id, text, lang), chosen by a hash of their id.

    Rows without a language, or with the name that stands for none, are left
    out.  Pieces lie anywhere in a text.  What reaches the driver is bounded
    by ``sample`` whatever the texts' length and the number of documents.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    sizes = saved(known.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    each = max(1, sample // max(1, sizes.count()))
    # Of a frequent language only ids with small hashes are ranked: twice as many as wanted, on average.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    near = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(place * F.col("n") <= 2 * each + 20)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= each).select("doc_id", "lang")
    # A piece begins at a hashed place of those that leave room for it.
    room = F.greatest(F.length("text") - PIECE, F.lit(0)) + 1
    pieces = F.array(*(F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(k)), room).cast("int") + 1, F.lit(PIECE))
                       for k in range(PIECES)))
    rows = (known.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
            .select("doc_id", "lang", F.posexplode(pieces).alias("n", "piece")).limit(PIECES * sample)
            .orderBy("doc_id", "n", "piece").select(F.col("piece").cast("binary"), "lang").toArrow())
    return fit(rows["piece"].to_pylist(), rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: a struct of lang, score (its probability) and accepted.

    Whole texts are read.  A null text, or one without a letter, gives ``und``
    with score 0, not accepted, and so does every text if nothing was learnt.
    An existing column called language is replaced.
    """

    def answers(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found = [model.predict(t) for t in utf8_values(texts)]
            score = pa.array([s for _, s in found], pa.float64())
            yield pa.StructArray.from_arrays(
                [pa.array([name for name, _ in found], pa.string()), score,
                 pa.array([name != UNKNOWN and s >= model.accepted_from for name, s in found], pa.bool_())],
                ["lang", "score", "accepted"])

    kind = "struct<lang: string, score: double, accepted: boolean>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(has_letter, F.arrow_udf(answers, kind)("text")).otherwise(nothing))
