"""Landing files: transaction and position CSV files and raw text lines.

CSV files are read with a fixed schema bound by position, so a header with
other names cannot shift columns; the header line itself is skipped.  Each
row keeps the file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.records import typed_bind

TXN_FILE_SCHEMA = "account_number string, txn_date string, txn_type string, amount string"
POSITION_FILE_SCHEMA = "acct_key string, pp_code string, posn string, amount string"
PRODUCT_FILE_SCHEMA = "acct_key string, pp_code string, txn_type string, amount string"
TXN_RECORD_SCHEMA = f"{TXN_FILE_SCHEMA}, src_file string, src_line bigint, received_at timestamp"
# Column names of a transaction file's header line, in file order.
TXN_FILE_HEADER = ("Dummy_ID", "Date_of_Txn", "Transaction_Type", "Amount")
POSITION_FILE_HEADER = ("ACCT_KEY", "PP_CODE", "POSN", "AMOUNT")


def read_csv_by_position(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """CSV files with a header line, columns bound to ``schema`` by position."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE").csv(paths)
            .withColumn("src_file", F.col("_metadata.file_path")))


def as_txn_records(rows: DataFrame) -> DataFrame:
    """Rows of transaction files as records: the file, no line number, and the file's arrival time."""
    return typed_bind(rows.select("account_number", "txn_date", "txn_type", "amount",
                                  F.col("_metadata.file_path").alias("src_file"), F.lit(None).alias("src_line"),
                                  F.col("_metadata.file_modification_time").alias("received_at")),
                      StructType.fromDDL(TXN_RECORD_SCHEMA))


def read_txn_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Transaction CSV files as records."""
    return as_txn_records(read_csv_by_position(spark, paths, TXN_FILE_SCHEMA))


def read_csv_with_header(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files whose header names the columns; every column stays text."""
    return (spark.read.option("header", True).option("inferSchema", False).csv(paths)
            .withColumn("src_file", F.col("_metadata.file_path")))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of text files, with the file it came from."""
    return spark.read.text(paths).withColumn("src_file", F.col("_metadata.file_path"))
