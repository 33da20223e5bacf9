"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and components.

Each of several tables puts a vector into a bucket by the signs of its products
with random hyperplanes.  Vectors that share a label and a bucket are compared
exactly, block against block.  A pair that meets in several tables counts in
the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected, in_block_pairs, spanning_links
from ledgerloom.llm.texts import saved

SIMILAR = 0.93         # least cosine of a link
MISSED = 1e-4          # chance that a pair just at that cosine shares no bucket
BLOCK = 1024           # vectors on each side of one comparison, about
BUCKET = 1000          # vectors per bucket that the number of hyperplanes aims at


def _tables(vectors: int, similar: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables."""
    bits = min(max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET))), 30)
    agree = (1 - math.acos(similar) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def near_duplicates(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vectors`` (vec_id, embedding, label) as vec_id, n_links, component_id and kept.

    Only vectors with equal labels are compared.  A null label, and a vector
    that is null, empty, zero, or has null or non-finite parts, links with
    nothing.  Vectors of different lengths never link.  A repeated vec_id is
    one node; each of its rows counts as a vector.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists(parts, lambda x: x != 0)
    # Equal vectors are compared once and counted by their number.
    same = saved(vectors.where(usable).groupBy("label", parts.alias("vector"))
                 .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    bits, tables = _tables(same.count(), similar)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column(1).to_pylist():
                planes = _planes(len(vector), bits * tables)
                signs = (np.array(vector) @ planes > 0).reshape(tables, bits)
                out.append(signs @ (1 << np.arange(bits)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "signs"])

    signed = saved(same.select("label", "vector", "first_id", "copies")
                   .mapInArrow(signatures, "label int, vector array<double>, first_id long, copies long, signs array<int>"),
                   "signatures")
    placed = signed.select("*", F.posexplode("signs").alias("table", "bucket"))
    key = ["label", "table", "bucket"]
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                     F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = in_block_pairs(placed.join(sizes, key), "first_id")

    def compare(found: pa.Table) -> pa.Table:
        table = found["table"][0].as_py()
        ids, copies = found["first_id"].to_numpy(), found["copies"].to_numpy()
        signs = np.stack(found["signs"].to_numpy())
        left = found["block"].to_numpy() == found["low"].to_numpy()
        rows = np.flatnonzero(left)
        others = rows if found["low"][0] == found["high"][0] else np.flatnonzero(~left)
        vectors = found["vector"].to_pylist()
        lengths = np.array(list(map(len, vectors)))
        linked = np.zeros(len(ids), np.int64)
        reach = np.arange(len(ids))
        for length in np.unique(lengths):
            a, b = rows[lengths[rows] == length], others[lengths[others] == length]
            if not len(a) or not len(b):
                continue
            unit = lambda at: (m := np.array([vectors[i] for i in at])) / np.linalg.norm(m, axis=1, keepdims=True)
            i, j = np.nonzero(unit(a) @ unit(b).T >= similar)
            i, j = a[i], b[j]
            new = i < j if rows is others else np.ones(len(i), bool)
            i, j = i[new], j[new]
            earlier = np.zeros(len(i), bool)
            for k in range(table):
                earlier |= signs[i, k] == signs[j, k]
            i, j = i[~earlier], j[~earlier]
            linked += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            linked += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            reach = np.minimum(reach, spanning_links(i, j, len(ids)))
        some = np.flatnonzero(linked)
        return pa.table({"a": ids[some], "b": ids[reach[some]], "n": linked[some]})

    links = saved(pairs.groupBy(*key, "low", "high").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    others = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    groups = connected(links.select("a", "b")).toDF("first_id", "component")
    found = signed.join(others, "first_id", "left").join(groups, "first_id", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    named = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), parts.alias("vector"))
    return named.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _planes(size: int, count: int) -> np.ndarray:
    """Random hyperplanes, the same in every task."""
    if (size, count) not in _kept_planes:
        random = np.random.Generator(np.random.PCG64(size))
        _kept_planes[size, count] = random.standard_normal((size, count))
    return _kept_planes[size, count]


_kept_planes: dict[tuple[int, int], np.ndarray] = {}
