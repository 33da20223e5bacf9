"""Language-model scores of whole texts, and a word-count baseline.

The model is prediction by partial matching over bytes.  Spark counts every
byte after every context of the training texts; the counts form a trie.  A
byte is predicted in the longest known context; if it never followed there,
the model escapes to the next shorter one, without the bytes that the longer
one has already ruled out.

All counted pairs of a context and a byte make the model.  While they fit in
memory, every task has them; of a larger model every task has the frequent
pairs, and the other bytes of the texts are scored by joins with its tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import most_frequent, saved, utf8_values

ORDER = 5                  # bytes of the longest context
NODES = 2_000_000          # context and byte pairs sent to every task, at most; the others are joined
FREQUENT_WORDS = 1 << 17   # word counts sent to every task; the others are joined
_EDGE = 0xFF               # stands before and after a text; UTF-8 never uses it
_BLOCK = 2_000_000


def _grams(text: bytes) -> np.ndarray:
    """Every byte of a text, and its end, packed behind the ORDER bytes before it."""
    flat = np.frombuffer(bytes([_EDGE]) * ORDER + text + bytes([_EDGE]), np.uint8).astype(np.int64)
    grams = np.zeros(len(text) + 1, np.int64)
    for k in range(ORDER + 1):
        grams = grams << 8 | flat[k:k + len(grams)]
    return grams


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would be, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _slot(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> shift).view(np.int64)


class KnownPairs:
    """log10 probabilities of bytes after their longest contexts, by pair in ascending order."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @cached_property
    def _slots(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """A hash table of the pairs; those that lose their slot to another are searched for."""
        bits = max(8, (4 * len(self.keys)).bit_length())
        held, value = np.full(1 << bits, -1), np.zeros(1 << bits)
        slot = _slot(self.keys, shift := np.uint64(64 - bits))
        held[slot], value[slot] = self.keys, self.values
        return shift, held, value

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each pair, 0 for unknown ones, and where those are."""
        shift, held, value = self._slots
        slot = _slot(grams, shift)
        out = value[slot]
        other = np.flatnonzero(held[slot] != grams)
        at, found = _find(self.keys, grams[other])
        out[other] = 0
        out[other[found]] = self.values[at[found]]
        return out, other[~found]

    def score_known(self, text: bytes) -> tuple[float, np.ndarray, np.ndarray]:
        """The sum over a text's known pairs; its other pairs, and how often each occurs."""
        grams = _grams(text)
        values, unknown = self.look_up(grams)
        return float(values.sum()), *np.unique(grams[unknown], return_counts=True)


class PartialMatching:
    """The trie as sorted arrays: for each order, (context, byte) pairs and contexts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.pairs, self.contexts = [], []
        for order in range(ORDER + 1):
            keys, n = _summed(grams & ((1 << 8 * (order + 1)) - 1), counts)
            self.pairs.append((keys, n))
            contexts, total = _summed(keys >> 8, n)
            kinds = _summed(keys >> 8, np.ones_like(n))[1]
            ruled_out = np.zeros_like(total)
            if order:  # what this context's bytes weigh in the next shorter context
                shorter, weights = self.pairs[order - 1]
                at, _ = _find(shorter, keys & ((1 << 8 * order) - 1))
                ruled_out = _summed(keys >> 8, weights[at])[1]
            self.contexts.append((contexts, total, kinds, ruled_out))
        keys, n = self.pairs[ORDER]
        contexts, total, kinds, _ = self.contexts[ORDER]
        at, _ = _find(contexts, keys >> 8)
        self.longest = KnownPairs(keys, np.log10(n / (total + kinds)[at]) if len(keys) else np.zeros(0))

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability after its context."""
        out, other = self.longest.look_up(grams)
        if len(other):
            out[other] = self._escaped(grams[other])
        return out

    def _escaped(self, grams: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
        gone_weight, gone_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(ORDER, -1, -1):
            contexts, total, kinds, ruled_out = self.contexts[order]
            at, met = _find(contexts, grams >> 8 & ((1 << 8 * order) - 1))
            met &= open_
            if not met.any():
                continue
            rows, at = np.flatnonzero(met), at[met]
            weight, left = total[at] - gone_weight[rows], kinds[at] - gone_kinds[rows]
            keys, n = self.pairs[order]
            pair, hit = _find(keys, grams[rows] & ((1 << 8 * (order + 1)) - 1))
            out[rows[hit]] += np.log10(n[pair[hit]] / (weight + left)[hit])
            escape = ~hit & (left > 0)  # with nothing left here, escaping is certain
            out[rows[escape]] += np.log10(left[escape] / (weight + left)[escape])
            open_[rows[hit]] = False
            gone_weight[rows], gone_kinds[rows] = ruled_out[at], kinds[at]
        # Bytes that no training text has share what is left evenly.
        out[open_] -= np.log10(256 - gone_kinds[open_])
        return out

    def score(self, text: bytes) -> float:
        """log10 of the probability of a text and its end."""
        return float(self.log_probabilities(_grams(text)).sum())

    def score_known(self, text: bytes) -> tuple[float, list, list]:
        """The score of a text; the whole model leaves no pair open."""
        return self.score(text), [], []


def pair_counts(docs: DataFrame) -> DataFrame:
    """How often each byte follows each longest context in all texts (gram, n); saved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, sums = [], 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def fold() -> None:
            sums.append(np.unique(np.concatenate(held), return_counts=True))
            held.clear()
            if len(sums) > 8:
                sums[:] = [_summed(*map(np.concatenate, zip(*sums)))]

        for batch in batches:
            for text in utf8_values(batch.column(0)):
                held.append(_grams(text))
                size += len(held[-1])
                if size > _BLOCK:
                    fold()
                    size = 0
        if held:
            fold()
        keys, counts = _summed(*map(np.concatenate, zip(*sums)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return saved(counted, "pairs")


def context_tables(pairs: DataFrame) -> list[DataFrame]:
    """For each order, every context with total, kinds, ruled_out and next, the counts of the bytes after it; saved."""
    tables = []
    for order in range(ORDER, -1, -1):
        # At most 256 pairs share the next shorter one.
        shorter = F.col("gram").bitwiseAND((1 << 8 * order) - 1)
        weight = F.sum("n").over(Window.partitionBy("shorter")) if order else F.lit(0).cast("long")
        pairs = pairs.withColumn("shorter", shorter).withColumn("weight", weight)
        following = F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(255), "n")))
        tables.append(saved(pairs.groupBy(F.shiftright("gram", 8).alias("context")).agg(
            F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("weight").alias("ruled_out"),
            following.alias("next")), "contexts"))
        if order:
            pairs = saved(pairs.groupBy(F.col("shorter").alias("gram")).agg(F.sum("n").alias("n")), "pairs")
    return tables[::-1]


def pair_values(grams: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """``grams`` (gram) with value, the log10 probability that PartialMatching gives, by joins with all contexts."""
    zero = F.lit(0).cast("long")
    found = grams.select("gram", F.lit(0.0).alias("value"), F.lit(True).alias("open"),
                         zero.alias("gone_weight"), zero.alias("gone_kinds"))
    for order in range(ORDER, -1, -1):
        table = F.broadcast(tables[order]) if order < 2 else tables[order]  # 256 contexts at most
        context = F.shiftright("gram", 8).bitwiseAND((1 << 8 * order) - 1)
        met = F.col("open") & F.col("total").isNotNull()
        n = F.try_element_at("next", F.col("gram").bitwiseAND(255))
        left = F.col("kinds") - F.col("gone_kinds")
        share = F.col("total") - F.col("gone_weight") + left
        step = F.when(met & n.isNotNull(), F.log10(n / share)).when(met & (left > 0), F.log10(left / share)).otherwise(0.0)
        found = found.withColumn("context", context).join(table, "context", "left").select(
            "gram", (F.col("value") + step).alias("value"), (F.col("open") & n.isNull()).alias("open"),
            F.coalesce("ruled_out", "gone_weight").alias("gone_weight"), F.coalesce("kinds", "gone_kinds").alias("gone_kinds"))
    # Bytes that no training text has share what is left evenly.
    rest = F.when(F.col("open"), F.log10(256 - F.col("gone_kinds"))).otherwise(0.0)
    return found.select("gram", (F.col("value") - rest).alias("value"))


def _frequent_pairs(pairs: DataFrame, tables: list[DataFrame], nodes: int) -> KnownPairs:
    known = (most_frequent(pairs, nodes).withColumn("context", F.shiftright("gram", 8)).join(tables[ORDER], "context")
             .select("gram", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("value")).toArrow())
    order = np.argsort(keys := known["gram"].to_numpy())
    return KnownPairs(keys[order], known["value"].to_numpy()[order])


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, A-Z as a-z, stands in all texts (word binary, n); saved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                seen.update(text.lower().split())
                if len(seen) > 400_000:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return saved(counted, "word-counts")


def score(docs: DataFrame, training: DataFrame, nodes: int = NODES) -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are a text's words and its end.  ``base_score`` sums their log10
    shares in ``training``, one added to every count; ``score`` is the model's
    log10 probability of the text.  A null text counts as empty.  Existing
    columns of these names are replaced; repeated rows stay repeated.  ``nodes``
    limits what is sent to every task and does not change the scores.
    """
    spark = docs.sparkSession
    pairs = pair_counts(training)
    tables = context_tables(pairs) if pairs.count() > nodes else []
    if tables:
        model = _frequent_pairs(pairs, tables, nodes)
    else:
        model = PartialMatching(*(c.to_numpy() for c in pairs.toArrow().columns))
    counts = word_counts(training)
    ends = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total[0] + ends
    over = tokens + total[1] + (ends > 0) + 1
    often = most_frequent(counts, FREQUENT_WORDS).toArrow()
    sent = spark.sparkContext.broadcast(
        (model, dict(zip(often["word"].to_pylist(), often["n"].to_pylist()))))

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, often = sent.value
        share = {w: float(np.log10((n + 1) / over)) for w, n in often.items()}
        end = float(np.log10((ends + 1) / over))
        for texts in columns:
            out = []
            for text in utf8_values(texts):
                words = text.lower().split()
                known = [share[w] for w in words if w in share]
                rare = Counter(w for w in words if w not in share)
                out.append((len(words) + 1, len(known) + (ends > 0), sum(known) + end,
                            *model.score_known(text), list(rare), list(rare.values())))
            names = ["tokens", "known", "base", "score", "grams", "gram_times", "rare", "times"]
            many = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), many, many, pa.list_(pa.binary()), many]
            parts = zip(*out) if out else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], names)

    kind = ("struct<tokens:bigint,known:bigint,base:double,score:double,"
            "grams:array<bigint>,gram_times:array<bigint>,rare:array<binary>,times:array<bigint>>")
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    scored = docs.withColumns({"row_": F.monotonically_increasing_id(), "got_": F.arrow_udf(scores, kind)("text")})
    first = saved(scored.drop(*new), "scores")
    # Words outside the table that every task has: look their counts up by a join.
    rare = (first.select("row_", F.explode(F.arrays_zip("got_.rare", "got_.times")).alias("w"))
            .select("row_", F.col("w.rare").alias("word"), F.col("w.times").alias("times")))
    seen = F.coalesce(F.col("n"), F.lit(0))
    added = (rare.join(counts, "word", "left").groupBy("row_")
             .agg(F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known_"),
                  F.sum(F.col("times") * F.log10((seen + 1) / over)).alias("base_")))
    value = F.col("got_.score")
    if tables:
        open_ = (first.select("row_", F.explode(F.arrays_zip("got_.grams", "got_.gram_times")).alias("g"))
                 .select("row_", F.col("g.grams").alias("gram"), F.col("g.gram_times").alias("times")))
        values = saved(pair_values(open_.select("gram").distinct(), tables), "pair-values")
        summed = open_.join(values, "gram").groupBy("row_").agg(F.sum(F.col("times") * F.col("value")).alias("score_"))
        added = added.join(summed, "row_", "full")
        value = value + F.coalesce("score_", F.lit(0.0))
    return first.join(added, "row_", "left").withColumns({
        "n_tokens": F.col("got_.tokens"), "n_known": F.col("got_.known") + F.coalesce("known_", F.lit(0)),
        "train_tokens": F.lit(tokens).cast("long"), "base_score": F.col("got_.base") + F.coalesce("base_", F.lit(0.0)),
        "score": value}).drop("row_", "got_", "known_", "base_", "score_")
