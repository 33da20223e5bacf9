"""Near-duplicate documents: all pairs whose word n-gram sets have a high Jaccard similarity.

The join is a product of the document by n-gram incidence matrix with its
transpose, computed in blocks.  Documents that agree on several minima of
hashed n-grams fall into one group; nothing outside a group can reach the
threshold but with a chance of one in millions.  Within a group, blocks of
documents are multiplied: n-gram columns add up to exact overlaps, and pairs
whose overlap is below the bound that their sizes set are discarded.
Documents with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected, in_block_pairs, spanning_links
from ledgerloom.llm.hashing import mix, shingle_hashes, word_bounds, word_hashes
from ledgerloom.llm.texts import may_match, saved, utf8_values

WIDTH = 5                # words in an n-gram
SIMILAR_PERCENT = 80     # least Jaccard similarity of a link, in percent
MINIMA, KEYS = 7, 64     # a group agrees on 7 minima; of 64 such keys, similar sets miss all once in 3 million
BLOCK_NGRAMS = 400_000   # n-grams on each side of one product, about
BLOCK_SETS = 16_384      # and sets, about
_TILE, _COLUMNS = 2048, 4096  # sets and n-grams multiplied at a time

_SEEDS = mix(np.arange(MINIMA * KEYS, dtype=np.uint64)).astype(np.uint32)
_FACTORS = mix(np.arange(MINIMA * KEYS, dtype=np.uint64) + np.uint64(1 << 32)).astype(np.uint32) | np.uint32(1)


def ngram_set(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams; A-Z count as a-z."""
    flat = np.frombuffer(text.lower(), np.uint8)
    starts, ends = word_bounds(flat)
    return np.unique(shingle_hashes(word_hashes(flat, starts, ends), WIDTH))


def _group_keys(ngrams: np.ndarray) -> np.ndarray:
    """KEYS hashes, each of MINIMA minima of a set."""
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA * KEYS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        part = (short[at:at + 256, None] ^ _SEEDS) * _FACTORS
        np.minimum(least, (part ^ part >> np.uint32(15)).min(axis=0), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for minimum in least.reshape(MINIMA, KEYS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minimum)
    return keys.view(np.int64)


def _set_id(ngrams: np.ndarray) -> int | None:
    """A 64-bit name for a set; equal sets share it.  None for the empty set."""
    if not len(ngrams):
        return None
    spread = mix(ngrams ^ np.uint64(0xD6E8FEB86659FD93))
    return int(mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(ngrams))])).view(np.int64)[0])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  A shorter text than one n-gram is a single n-gram; a text
    without words, or null, links with nothing.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for text in utf8_values(batch.column(1)):
                ngrams = ngram_set(text)
                sizes.append(len(ngrams))
                names.append(_set_id(ngrams))
                keys.append(_group_keys(ngrams) if len(ngrams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "keys"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = saved(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, keys array<long>"), "sets")
    keyed = described.where("set_id is not null").select("set_id", F.explode("keys").alias("key"))
    # A key that several sets have links each of them to the first.
    # Saved tables get exchanges of their own, so that Spark can split a frequent key's or large group's rows.
    shared = saved(keyed.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last"))
                   .where("b < last").select("key", "b"), "shared-keys")
    groups = connected(keyed.join(shared, "key").select(F.col("set_id").alias("a"), "b"))
    links = saved(_exact_links(texts, described, saved(groups.toDF("set_id", "group"), "groups")), "set-links")
    linked = connected(links).toDF("set_id", "component")
    placed = described.drop("keys").join(linked, "set_id", "left").withColumn("set_", F.coalesce("component", "set_id"))
    first = placed.where("set_ is not null").groupBy("set_").agg(F.min("doc_id").alias("component_id"))
    return placed.join(saved(first, "first-documents"), "set_", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _exact_links(texts: DataFrame, described: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between set names that connect all sets of a group with similar ones."""
    sizes = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = groups.join(sizes, "set_id")
    needed = F.greatest(F.ceil(F.sum("n") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_SETS))
    blocks = members.groupBy("group").agg(needed.cast("int").alias("blocks"))
    chosen = saved(members.join(blocks, "group").select("doc_id", "set_id", "group", "blocks"), "group-members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_set(t) for t in utf8_values(batch.column(0))]
            # Another row with the same doc_id may have another text.
            own = pa.array([_set_id(s) == name for s, name in zip(found, batch.column(1).to_pylist())], pa.bool_())
            column = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], column],
                                             ["set_id", "group", "blocks", "ngrams"]).filter(own)

    rows = (texts.where(may_match(chosen, "doc_id")).join(chosen, "doc_id").select("text", "set_id", "group", "blocks")
            .mapInArrow(sets, "set_id long, group long, blocks int, ngrams array<long>"))

    def multiply(found: pa.Table) -> pa.Table:
        found = found.sort_by("set_id")  # so that links lead to a smallest member
        ids = found["set_id"].to_numpy()
        left = found["block"].to_numpy() == found["low"].to_numpy()
        a = np.flatnonzero(left)
        b = a if found["low"][0] == found["high"][0] else np.flatnonzero(~left)
        column = found["ngrams"].combine_chunks()
        i, j = _similar_pairs(column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()), a, b)
        reach = spanning_links(i, j, len(ids))
        some = np.flatnonzero(reach != np.arange(len(ids)))
        return pa.table({"a": ids[some], "b": ids[reach[some]]})

    return in_block_pairs(rows, "set_id").groupBy("group", "low", "high").applyInArrow(multiply, "a long, b long")


def _similar_pairs(ngrams: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs from ``a`` and ``b`` whose sets reach the similarity.

    Rows are multiplied in tiles of like sizes, so memory doesn't grow with
    the square of their number, and tiles whose sizes differ too much are left out.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, columns, times = np.unique(ngrams, return_inverse=True, return_counts=True)
    keep = times[columns] > 1  # an n-gram of one document adds to no overlap
    rows, columns = rows[keep], columns[keep]
    first = np.searchsorted(rows, np.arange(len(sizes) + 1))

    def tiles(members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of a tile, and its entries: place in the tile and column."""
        found, members = [], members[np.argsort(sizes[members], kind="stable")]
        for at in range(0, len(members), _TILE):
            tile = members[at:at + _TILE]
            counts = first[tile + 1] - first[tile]
            entries = np.repeat(first[tile] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append((tile, np.repeat(np.arange(len(tile)), counts), columns[entries]))
        return found

    pairs = [(a[:0], b[:0])]
    others = tiles(b)
    for tile, places, own in tiles(a):
        for other, other_places, theirs in others:
            # The larger sizes of one tile against the smaller ones of the other.
            if 100 * min(sizes[tile[-1]], sizes[other[-1]]) < SIMILAR_PERCENT * max(sizes[tile[0]], sizes[other[0]]):
                continue
            overlap = _overlaps(len(tile), places, own, len(other), other_places, theirs)
            # overlap / union >= p / 100 is the same as this bound on the overlap alone.
            if (100 + SIMILAR_PERCENT) * int(overlap.max()) < SIMILAR_PERCENT * (sizes[tile[0]] + sizes[other[0]]):
                continue
            bound = SIMILAR_PERCENT * (sizes[tile][:, None] + sizes[other][None, :])
            i, j = np.nonzero((100 + SIMILAR_PERCENT) * overlap.astype(np.int64) >= bound)
            pairs.append((tile[i], other[j]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _overlaps(height: int, rows: np.ndarray, columns: np.ndarray, width: int, others: np.ndarray,
              other_columns: np.ndarray) -> np.ndarray:
    """The product of two incidence matrices, adding up a few columns that both have at a time."""
    overlap = np.zeros((height, width), np.float32)
    common = np.intersect1d(columns, other_columns)
    sides = []
    for place, column in ((rows, columns), (others, other_columns)):
        number = np.minimum(np.searchsorted(common, column), max(len(common) - 1, 0))
        own = np.flatnonzero(common[number] == column) if len(common) else number[:0]
        own = own[np.argsort(number[own], kind="stable")]
        sides.append((place[own], number[own]))
    for start in range(0, len(common), _COLUMNS):
        parts = []
        for size, (place, number) in zip((height, width), sides):
            low, high = np.searchsorted(number, (start, start + _COLUMNS))
            part = np.zeros((size, min(_COLUMNS, len(common) - start)), np.float32)
            part[place[low:high], number[low:high] - start] = 1
            parts.append(part)
        overlap += parts[0] @ parts[1].T
    return overlap
