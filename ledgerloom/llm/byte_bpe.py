"""Byte-level byte-pair encoding and decoding of whole texts.

A text splits into words; each word's bytes merge pair by pair, lowest rank
first.  The corpus's most frequent words are encoded once, by Spark
higher-order functions that fold the merges over each word's bytes with the
ranks as a literal map.  Documents then look their words up; a word outside
that table, of which there are too many to send to every task, is merged where
it occurs.  Ids are kept as little-endian unsigned 32-bit integers in a binary
column, so that every id sequence has one exact form.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import binary_array, most_frequent, saved, utf8_values

# How the tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FREQUENT_WORDS = 1 << 17   # rows of the word table at most
FREQUENT_BYTES = 32        # longer words are not put in it
CACHED_WORDS = 200_000     # words that a worker counts, or whose ids it remembers, at a time
_BUCKETS = 1 << 14         # small maps that the literal rank map is dealt into


def parse_ranks(text: str) -> dict[bytes, int]:
    """The ranks in a file of ``base64-token rank`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}


def _literal_ranks(ranks: dict[bytes, int]) -> Column:
    """The ranks as a constant: an array of small maps, indexed by the token's checksum.

    Spark searches a map from front to back, so one large map would be slow.
    Tokens are written as text, one character from U+0000 to U+00FF per byte.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        letters = token.decode("latin-1")
        buckets[zlib.crc32(letters.encode()) % _BUCKETS][letters] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def merged(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids (array<int>) of a binary word, by folding ranked merges over its bytes."""
    table = _literal_ranks(ranks)

    def rank(letters: Column) -> Column:
        return F.get(table, (F.crc32(letters.cast("binary")) % _BUCKETS).cast("int"))[letters]

    def merge_once(parts: Column) -> Column:
        pairs = F.transform(F.slice(parts, 2, F.size(parts)), lambda right, i: F.struct(
            F.coalesce(rank(F.concat(F.get(parts, i), right)), F.lit(1 << 30)).alias("rank"), i.alias("at")))

        def joined(best: Column) -> Column:
            at = best["at"]
            pair = F.concat(F.get(parts, at), F.get(parts, at + 1))
            return F.when(best["rank"] < 1 << 30, F.concat(
                F.slice(parts, 1, at), F.array(pair), F.slice(parts, at + 3, F.size(parts)))).otherwise(parts)

        # A one-element array names the best pair, so that it is found once.
        return F.when(F.size(parts) < 2, parts).otherwise(
            F.get(F.transform(F.array(F.array_min(pairs)), joined), F.lit(0)))

    letters = F.decode(word, "ISO-8859-1")
    single = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(letters, i, 1))
    steps = F.sequence(F.lit(1), F.length(word))
    return F.transform(F.aggregate(steps, single, lambda parts, _: merge_once(parts)), rank)


def frequent_words(docs: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The words seen most often in all texts, at most ``limit`` of them (column word, binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, seen = regex.compile(SPLIT_PATTERN).findall, Counter()

        def rows() -> pa.RecordBatch:
            often = [(w, n) for w, n in seen.items() if n > 1 and len(w.encode()) <= FREQUENT_BYTES]
            return pa.RecordBatch.from_arrays([pa.array([w.encode() for w, _ in often], pa.binary()),
                                               pa.array([n for _, n in often], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8_values(batch.column(0)):
                seen.update(split(text.decode()))
                if len(seen) > CACHED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return most_frequent(saved(counted, "word-counts"), limit).select("word")


def _merge(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """The ids of one word, as 4 bytes each: the lowest-ranked pair merges, the first of equals."""
    if len(word) > 200:
        return _merge_long(word, ranks)
    none, rank = 1 << 30, ranks.get
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [rank(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < none:
        at = pairs.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
    return b"".join([ranks[p].to_bytes(4, "little") for p in parts])


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """The same for a long word: parts are linked, and a heap holds the pairs that may merge."""
    size = len(word)
    ends, starts = list(range(1, size + 1)), list(range(-1, size - 1))  # where a part ends, and the one before begins
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not start < middle < size or ends[middle] != end:
            continue  # one of the two has merged otherwise
        ends[start], ends[middle] = end, 0
        around = [starts[start]]
        if end < size:
            starts[end] = start
            around.append(start)
        for first in around:
            if first >= 0:
                last = ends[ends[first]]
                if (rank := ranks.get(word[first:last])) is not None:
                    heapq.heappush(heap, (rank, first, last))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return np.array(ids, "<u4").tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], words: DataFrame | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in binary column ids; null counts as empty.

    ``words`` (column word) are encoded beforehand; by default the frequent
    words of ``docs``.  An existing column called ids is replaced.
    """
    words = frequent_words(docs) if words is None else words
    found = words.select("word", merged(F.col("word"), ranks).alias("ids")).toArrow()
    table = {w: np.array(i, "<u4").tobytes() for w, i in zip(found["word"].to_pylist(), found["ids"].to_pylist())}
    # A worker keeps what it was sent between tasks, and with it the words it has merged.
    sent = docs.sparkSession.sparkContext.broadcast(_Words(ranks, {w.decode(): i for w, i in table.items()}))

    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        known = sent.value
        for texts in columns:
            yield binary_array(b"".join(map(known.__getitem__, split(t.decode()))) for t in utf8_values(texts))

    return docs.withColumn("ids", F.arrow_udf(ids, "binary")("text"))


class _Words(dict):
    """Ids by word; merges a missing word and remembers it, up to a bound."""

    def __init__(self, ranks: dict[bytes, int], table: dict[str, bytes]):
        super().__init__(table)
        self.ranks, self.table = ranks, table

    def __missing__(self, word: str) -> bytes:
        ids = _merge(word.encode(), self.ranks)
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update(self.table)
        if len(word) <= 64:
            self[word] = ids
        return ids


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in binary column decoded; null ids stay null."""
    size = max(ranks.values(), default=-1) + 1
    pieces = [b""] * size
    for token, rank in ranks.items():
        pieces[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)

    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = sent.value.__getitem__
        for column in columns:
            yield binary_array(None if v is None else b"".join(map(piece, np.frombuffer(v, "<u4").tolist()))
                               for v in (scalar.as_py() for scalar in column))

    return encoded.withColumn("decoded", F.arrow_udf(text, "binary")("ids"))
