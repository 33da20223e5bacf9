"""Parquet tables of the ledger and position stores.

A data folder holds one ``<name>.parquet`` per table.  Readers only declare
the scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in the data folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of the data folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_columns(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Column names of a table, read from the file footer only; none if there is no such table."""
    try:
        return read_table(spark, base_dir, name).columns
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder read with ``schema`` (partition folders discovered from
    ``path``), or an empty frame of that schema when nothing was written yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
