"""Statements and grouped transaction listings.

A statement covers one account and month label (years merged): a heading,
one line per transaction in landing-file order, then the month's total.
Lines are numbered with a range-partitioned sort, so a statement of any
length is spread over many tasks instead of sorted inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.operators.ledger import debit_credit_columns, with_period
from ledgerloom.operators.ordering import with_row_number_in_group
from ledgerloom.operators.records import group_records
from ledgerloom.plans.ledger import AMOUNT_SQL
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_table


def _text(c: str) -> Column:
    """A value as printed in a statement: as written, null as ``null``."""
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


MONTHLY_STATEMENT_SQL = f"""
WITH t AS (
  SELECT account_number, substring(txn_date, 3, 3) AS month, txn_type, txn_date, amount, src_file, src_line,
         CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END AS debit,
         CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END AS credit
  FROM txn_records),
n AS (SELECT *, row_number() OVER (PARTITION BY account_number, month ORDER BY src_file, src_line) AS rn FROM t),
g AS (SELECT account_number, month, count(*) AS cnt, CAST(sum(debit) - sum(credit) AS BIGINT) AS bal
      FROM t GROUP BY 1, 2)
SELECT account_number, month, 1 AS line_no,
       'For Account Number = ' || coalesce(account_number, 'null') || ' Txn Month = ' || coalesce(month, 'null') AS line
FROM g
UNION ALL
SELECT account_number, month, CAST(rn + 1 AS INTEGER),
       'Txn Type = ' || coalesce(txn_type, 'null') || ' Txn Date = ' || coalesce(txn_date, 'null')
       || ' Amount = ' || coalesce(amount, 'null')
FROM n
UNION ALL
SELECT account_number, month, CAST(cnt + 2 AS INTEGER),
       'Total Balance for Month ' || coalesce(month, 'null') || ' = ' || CAST(bal AS VARCHAR)
FROM g
"""


def statement_lines(txns: DataFrame) -> DataFrame:
    """Statement lines ``(account_number, month, line_no, line)`` of dated transactions."""
    group = ["account_number", "month"]
    debit, credit = debit_credit_columns()
    rows = (txns.select("account_number", month_label("txn_date").alias("month"), "txn_type",
                        "txn_date", "amount", "src_file", "src_line"))
    numbered, groups = with_row_number_in_group(
        rows, group, [F.col("src_file").asc_nulls_first(), F.col("src_line").asc_nulls_first()], "_n",
        group_aggs=[F.count(F.lit(1)).alias("_count"), (F.sum(debit) - F.sum(credit)).alias("_balance")])
    heading = F.struct(F.lit(1).alias("line_no"),
                       F.concat(F.lit("For Account Number = "), _text("account_number"),
                                F.lit(" Txn Month = "), _text("month")).alias("line"))
    total = F.struct((F.col("_count") + 2).cast("int").alias("line_no"),
                     F.concat(F.lit("Total Balance for Month "), _text("month"), F.lit(" = "),
                              F.col("_balance").cast("string")).alias("line"))
    frame = groups.select(*group, F.inline(F.array(heading, total)))
    body = numbered.select(*group, (F.col("_n") + 1).cast("int").alias("line_no"),
                           F.concat(F.lit("Txn Type = "), _text("txn_type"), F.lit(" Txn Date = "),
                                    _text("txn_date"), F.lit(" Amount = "), _text("amount")).alias("line"))
    return frame.unionByName(body)


def monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and month label: heading, one line per transaction, total."""
    return statement_lines(read_table(spark, base_dir, "txn_records"))


def account_txn_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transactions of each account, month and year gathered into one sorted list.

    The list is built with ``collect_list``, which Spark combines partially
    before the shuffle; the output format puts a whole group in one row.
    """
    return group_records(with_period(read_table(spark, base_dir, "txn_records")),
                         ["account_number", "month", "year"], ["txn_date", "txn_type", "amount"])


PART_ROWS = 100_000   # transactions in a line of the grouped text export, at most


def grouped_text_lines(txns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One text line per account and month label: the key, the count, then each transaction.

    Fields are separated by tabs; each transaction is printed as its CSV
    line ``account,date,type,amount`` (null as ``null``), in landing-file
    order.  A group of over ``part_rows`` transactions goes on in further
    lines, numbered by ``part`` from 1, each with the count of its own
    transactions, so no task holds a busy account as a whole.
    """
    line = F.concat_ws(",", _text("account_number"), _text("txn_date"), _text("txn_type"), _text("amount"))
    group = ["account_number", "month"]
    rows = txns.select("account_number", month_label("txn_date").alias("month"), "src_file", "src_line", line.alias("line"))
    numbered, _ = with_row_number_in_group(
        rows, group, [F.col("src_file").asc_nulls_first(), F.col("src_line").asc_nulls_first()], "_n")
    part = F.floor((F.col("_n") - 1) / part_rows).cast("int") + 1
    grouped = (numbered.groupBy(*group, part.alias("part"))
               .agg(F.sort_array(F.collect_list(F.struct("_n", "line"))).alias("_e"), F.count(F.lit(1)).alias("_count")))
    return grouped.select(F.concat_ws("\t", _text("account_number"), _text("month"), F.col("_count").cast("string"),
                                      F.array_join(F.transform("_e", lambda e: e["line"]), "\t")).alias("value"), "part")


def export_grouped_text(txns: DataFrame, out_dir: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Write the grouped lines as text files under ``out_dir``, in a folder per part number; return them read back."""
    grouped_text_lines(txns, part_rows).write.mode("errorifexists").partitionBy("part").text(out_dir)
    return txns.sparkSession.read.schema("value string, part int").text(out_dir)


def grouped_txn_text_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save transactions grouped by account and month label as text, one group per line, very large ones in parts."""
    return export_grouped_text(read_table(spark, base_dir, "txn_records"),
                               out_dir or scratch_path(spark, "grouped-text"))
