"""Position records: key checks, per-batch winners and the latest-wins fold.

A load applies batches in ``batch_id`` order.  Within a batch the record
with the highest ``seq`` per key wins; across batches a winner's non-null
value replaces the stored cell and a null leaves it alone.  That makes the
final value of a cell the value of the latest batch whose winner set it, a
question two partial aggregations answer without ordering whole batches:

1. ``max_by(record, seq)`` per (batch, key) picks each batch's winner;
2. ``max_by(value, batch_id)`` per cell picks the latest non-null value.

Both aggregate partially before their shuffle, so a hot account costs one
partial row per task and key instead of all its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"
POSITION_COLUMNS = ("batch_id", "seq", "acct_key", "pp_code", "posn", "amount")


def usable_key(parts: Sequence[str] = ("acct_key", "posn"), sep: str | None = KEY_SEPARATOR) -> Column:
    """True when every key part is present and none holds the separator."""
    cond = None
    for p in parts:
        c = F.col(p).isNotNull()
        if sep:
            c = c & ~F.col(p).contains(sep)
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def key_problem(parts: Sequence[str] = ("acct_key", "posn"), sep: str | None = KEY_SEPARATOR) -> Column:
    """Why a row cannot be keyed (``null_<part>`` or ``separator_in_<part>``), else null."""
    expr = None
    for p in parts:
        checks = [(F.col(p).isNull(), f"null_{p}")]
        if sep:
            checks.append((F.col(p).contains(sep), f"separator_in_{p}"))
        for cond, reason in checks:
            expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def split_usable(df: DataFrame, parts: Sequence[str] = ("acct_key", "posn"),
                 sep: str | None = KEY_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Rows that can be keyed, and the others with a ``reason`` column."""
    return (df.where(usable_key(parts, sep)),
            df.withColumn("reason", key_problem(parts, sep)).where(F.col("reason").isNotNull()))


def batch_winners(df: DataFrame, key: Sequence[str | Column], batch_col: str = "batch_id",
                  order_col: str = "seq") -> DataFrame:
    """The highest-``order_col`` record per batch and key, all columns kept."""
    cols = df.columns
    keys = [F.col(k) if isinstance(k, str) else k for k in key]
    return (df.groupBy(F.col(batch_col).alias("_batch"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
              .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_w"))
              .select("_w.*"))


def latest_record(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("batch_id", "seq")) -> DataFrame:
    """The record with the highest ``order`` tuple per key, all columns kept."""
    return (df.groupBy(*key)
              .agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_w"))
              .select("_w.*"))


def latest_cells(cells: DataFrame, key: Sequence[str] = ("row_key", "family", "qualifier"),
                 version: str = "batch_id", carry: Sequence[str] = ()) -> DataFrame:
    """Per cell, the value (and ``carry`` columns) of the highest ``version``."""
    payload = F.struct(F.col("value"), F.col(version), *[F.col(c) for c in carry])
    return (cells.groupBy(*key)
                 .agg(F.max_by(payload, F.col(version)).alias("_v"))
                 .select(*key, "_v.*"))


def latest_fields(winners: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per key with, for each field, ``_<field>``: its latest non-null value and that value's batch."""
    return winners.groupBy(*key).agg(*[
        F.max_by(F.struct(F.col(f).alias("value"), "batch_id"), F.when(F.col(f).isNotNull(), F.col("batch_id")))
        .alias(f"_{f}") for f in fields])
