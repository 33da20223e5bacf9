"""Ledger aggregations: debit, credit and balance per account and period.

Every total is a plain ``groupBy().agg()``, so Spark aggregates partially
before the shuffle: a hot account contributes one partial row per task, not
its raw transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import routed_amount
from ledgerloom.functions.dates import month_label, year_label

DEBIT_CODES = ("D",)
# The monthly jobs take a lower-case 'c' as credit; the lifetime account
# totals take an upper-case 'C'.
MONTHLY_CREDIT_CODES = ("c",)
ACCOUNT_CREDIT_CODES = ("C",)


def with_period(df: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Add ``month`` and ``year`` labels sliced from the date as written."""
    return df.withColumn("month", month_label(date_col)).withColumn("year", year_label(date_col))


def debit_credit_columns(type_col: str = "txn_type", amount_col: str = "amount",
                         debit_codes: Sequence[str] = DEBIT_CODES,
                         credit_codes: Sequence[str] = MONTHLY_CREDIT_CODES) -> tuple[Column, Column]:
    """Per-row debit and credit amounts routed by exact type code."""
    return (routed_amount(type_col, amount_col, debit_codes),
            routed_amount(type_col, amount_col, credit_codes))


def ledger_totals(df: DataFrame, keys: Sequence[str], *,
                  type_col: str = "txn_type", amount_col: str = "amount",
                  debit_codes: Sequence[str] = DEBIT_CODES,
                  credit_codes: Sequence[str] = MONTHLY_CREDIT_CODES,
                  debit_name: str = "debit", credit_name: str = "credit",
                  balance_name: str = "balance", extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Debit total, credit total and their difference per group of ``keys``.

    Rows of any other type add 0 and their amount is never parsed, so a group
    without counted rows gets 0, never null.  Sums are 64-bit.
    """
    debit, credit = debit_credit_columns(type_col, amount_col, debit_codes, credit_codes)
    return (df.groupBy(*keys)
              .agg(F.sum(debit).alias(debit_name), F.sum(credit).alias(credit_name), *extra_aggs)
              .withColumn(balance_name, F.col(debit_name) - F.col(credit_name)))


def period_balance(txns: DataFrame, keys: Sequence[str] = ("account_number", "month", "year"), *,
                   credit_codes: Sequence[str] = MONTHLY_CREDIT_CODES,
                   date_col: str = "txn_date") -> DataFrame:
    """Debit minus credit per account and period labels; nothing carried over."""
    return (ledger_totals(with_period(txns, date_col), keys, credit_codes=credit_codes)
            .select(*keys, "balance"))
