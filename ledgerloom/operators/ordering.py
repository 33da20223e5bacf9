"""Row numbers over a total order without pulling a group into one task.

A window such as ``row_number() over (partition by account order by ...)``
sorts each group inside a single task, so one account holding a third of
the data becomes one task holding a third of the data.  Here the order is
established by a range-partitioned sort, which splits any large group over
many partitions; each row's number is its position in its partition plus
the number of rows in earlier partitions.  The per-partition counts form a
table with one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import scratch_path

# monotonically_increasing_id() keeps the partition index above bit 33 and
# the record index within the partition in the low 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def _sorted_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted over all partitions and written, with ``_pos`` (its place) and ``_part`` (its partition)."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "sorted-rows")
    tagged = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    return (spark.read.schema(tagged.schema).parquet(path)
            .withColumn("_part", F.shiftright(F.col("_pos"), _RECORD_BITS)))


def with_global_row_number(df: DataFrame, order: Sequence[Column | str],
                           name: str = "row_no") -> DataFrame:
    """Number all rows from 1 in ascending ``order`` (ties in any order).

    The sorted, tagged rows are written as Parquet under the session's shared
    work folder, so the positions the numbers derive from are fixed once,
    survive the loss of an executor, and later steps read only their columns.
    """
    tagged = _sorted_rows(df, order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                     .select("_part", "_offset"))
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                      .withColumn(name, F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_RECORD_MASK)) + 1))
    return numbered.drop("_part", "_pos", "_offset")


def with_row_number_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                             name: str = "row_no",
                             group_aggs: Sequence[Column] = ()) -> tuple[DataFrame, DataFrame]:
    """Number rows from 1 within each group of ``group`` in ascending ``order``.

    Returns the numbered rows and a per-group table (group keys, ``_start``
    and any ``group_aggs``).  A row's number is its global number minus the
    global number of its group's first row.  The per-group table joins back
    with null-safe keys; the adaptive planner broadcasts it when it is small
    and splits a skewed key otherwise.
    """
    numbered = with_global_row_number(df, [*group, *order], "_global")
    groups = numbered.groupBy(*group).agg(F.min("_global").alias("_start"), *group_aggs)
    starts = groups.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_start")
    joined = (numbered.join(starts, [numbered[g].eqNullSafe(starts[f"_g_{g}"]) for g in group])
                      .withColumn(name, F.col("_global") - F.col("_start") + 1)
                      .drop("_global", "_start", *[f"_g_{g}" for g in group]))
    return joined, groups


def _carry_over(rows: DataFrame, group: Sequence[str], piece: Column, carried: Column) -> DataFrame:
    """Add ``_carried`` to sorted rows: what a group's rows in earlier partitions hand on.

    ``piece`` sums up a group's rows of one partition as ``_piece``;
    ``carried`` combines its earlier pieces.  Only the group that crosses into
    a partition has any there, so the broadcast table has no more rows than
    there are partitions.
    """
    pieces = rows.groupBy("_part", *group).agg(piece.alias("_piece"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (pieces.withColumn("_carried", carried.over(earlier)).where(F.col("_carried").isNotNull())
                .select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in group], "_carried"))
    same = [rows["_part"] == crossing["_p"], *[rows[g].eqNullSafe(crossing[f"_g_{g}"]) for g in group]]
    return rows.join(F.broadcast(crossing), same, "left").drop("_p", *[f"_g_{g}" for g in group])


def with_running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: Column,
                       name: str) -> DataFrame:
    """Add the sum of ``value`` over a group's rows up to each row, in ascending ``order``.

    A group of any size is summed in pieces, one for each sorted partition.
    """
    rows = _sorted_rows(df.withColumn(name, value), [*group, *order])
    within = Window.partitionBy("_part", *group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (_carry_over(rows, group, F.sum(name), F.sum("_piece"))
            .withColumn(name, F.sum(name).over(within) + F.coalesce("_carried", F.lit(0)))
            .drop("_pos", "_part", "_carried"))


def with_previous_row(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], columns: Sequence[str],
                      name: str) -> DataFrame:
    """Add a struct of ``columns`` of the row before each row in its group, null for the first one.

    A group of any size is read in pieces, one for each sorted partition.
    """
    rows = _sorted_rows(df, [*group, *order])
    own = F.struct(*columns)
    within = Window.partitionBy("_part", *group).orderBy("_pos")
    return (_carry_over(rows, group, F.max_by(own, "_pos"), F.last("_piece"))
            .withColumn(name, F.coalesce(F.lag(own).over(within), "_carried"))
            .drop("_pos", "_part", "_carried"))
