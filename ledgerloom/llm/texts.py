"""Helpers the text operators share: Arrow batches as bytes, saved tables, hash samples."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import scratch_path

# The six characters that separate words: space, tab, line feed, vertical tab,
# form feed, carriage return.  Exactly what ``bytes.split()`` splits on.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
SIEVE_BITS = 1 << 28  # 32 MB in a task at most
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a string column as UTF-8 bytes, one at a time; null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def binary_array(values: Iterable[bytes | None]) -> pa.Array:
    """A binary column from values that come one at a time, held once only."""
    data, ends, valid = bytearray(), [0], []
    for value in values:
        data += value or b""
        ends.append(len(data))
        valid.append(value is not None)
    present = pa.array(valid, pa.bool_()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(valid), [present, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)])


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts the lineage, survives lost executors, and keeps work with task-local
    results (such as bin numbers) from running twice with different outcomes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")  # what was shuffled for the table goes as soon as it is written
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def sieve(names: DataFrame) -> np.ndarray:
    """Bits that tell which 64-bit names may be in the one column of a saved table; ``passes`` reads them.

    Whatever doesn't pass need not be shuffled to a join with the table.  Some
    other names pass too, more of them when the table outgrows SIEVE_BITS, so the join still decides.
    """
    size = 1 << 15
    while size < min(32 * names.count(), SIEVE_BITS):
        size *= 2
    place = F.col(names.columns[0]).bitwiseAND(F.lit(size - 1)) + 1  # buckets count from 1
    parts = names.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for bucket, part in zip(parts["bucket"].to_pylist(), parts["bits"].to_pylist()):
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each name may be in the table that ``bits`` were made from."""
    place = names.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_match(keys: DataFrame, *columns: str) -> Column:
    """False only for rows that find no partner in ``keys``, a saved table, by equal ``columns``."""
    bits = sieve(keys.select(F.xxhash64(*columns)))

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            yield pa.array(passes(bits, names.to_numpy()))

    return F.arrow_udf(test, "boolean")(F.xxhash64(*columns))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key falls in one of ``folds`` hash folds; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    features: Callable[[bytes], np.ndarray], kind: str) -> DataFrame:
    """doc_id, label (0 or 1) and features (arrays of ``kind``) of at most ``rows`` labelled texts, for fitting a model.

    Each class gives up to half of them, chosen by a hash of the document id.
    Null or other labels and unlabelled documents are left out; a document
    with contradicting labels counts as 1.  Of texts that share an id, the one
    with the least features stands.  Tasks turn the texts into features, so no
    text reaches the driver.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.unionByName(part)

    def arrays(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([features(t) for t in utf8_values(texts)], pa.list_(numbers))

    numbers = {"int": pa.int32(), "double": pa.float64()}[kind]
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", F.arrow_udf(arrays, f"array<{kind}>")("text").alias("features"))
            .groupBy("doc_id", "label").agg(F.min("features").alias("features")))


def with_text_score(docs: DataFrame, name: str, model) -> DataFrame:
    """Add column ``name``: what ``model.score`` gives for each whole text."""

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([model.score(t) for t in utf8_values(texts)], pa.float64())

    return docs.withColumn(name, F.arrow_udf(scores, "double")("text"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of a saved table of counts (column n), the largest ones.

    Counts tie by powers of two: the whole class that would pass the limit
    stays out, so the choice needs one small histogram and no global sort.
    """
    size = F.floor(F.log2("n")).cast("int")
    sizes = {r["size"]: r["count"] for r in counts.groupBy(size.alias("size")).count().collect()}  # 63 rows at most
    least, kept = 63, 0
    for one in sorted(sizes, reverse=True):
        kept += sizes[one]
        if kept > limit:
            break
        least = one
    return counts.where(size >= least)


def tokenizer_text(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
