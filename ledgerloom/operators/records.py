"""Record-level building blocks: binding, projection, selection and previews.

Small on purpose: each is one DataFrame call with the semantics the jobs
rely on spelled out (exact-text keys, errors on missing columns, limits
applied per group before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def typed_bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns bound to ``schema`` by name and cast to its types.

    A column the schema names but the input lacks is an error (unlike
    ``DataFrame.to``, which would fill it with nulls).
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def select_columns(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """The named columns in the given order, or all columns when ``names`` is None."""
    return df if names is None else df.select(*names)


def filter_account(df: DataFrame, account: str | None, column: str = "acct_key") -> DataFrame:
    """Rows of one account, compared as exact text (a null account selects null keys).

    A literal comparison reaches the Parquet scan as a pushed filter.
    """
    if account is None:
        return df.where(F.col(column).isNull())
    return df.where(F.col(column) == F.lit(account))


def repartition_by_account(df: DataFrame, column: str = "acct_key", partitions: int | None = None) -> DataFrame:
    """All rows of an account in one partition.

    The jobs never need this: their aggregations shuffle on their own keys
    after combining partially.  It is for callers that write per-account
    files; note that a hot account then makes one large partition.
    """
    return df.repartition(partitions, column) if partitions else df.repartition(column)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-record duplicates removed (over ``columns`` when given), null equal to null."""
    return select_columns(df, columns).distinct()


def global_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_records(df: DataFrame, keys: Sequence[str], members: Sequence[str],
                  name: str = "members", count_name: str | None = "n") -> DataFrame:
    """All records of each key gathered into one sorted list, duplicates kept.

    Lists combine partially before the shuffle; a group still ends in one row.
    """
    aggs = [F.sort_array(F.collect_list(F.struct(*members))).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def preview_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int,
                      rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their rank.

    ``row_number() <= n`` is planned with a partial per-group limit before
    the shuffle, so a hot group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort, not a full sort)."""
    return df.orderBy(*order).limit(n)
