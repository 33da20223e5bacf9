"""Ledger queries against their DuckDB statements, on scale and odd-case data."""

from __future__ import annotations

import pytest

from ledgerloom.plans import ledger
from tests.oracle import assert_same_rows

CASES = [
    (ledger.monthly_balance, ledger.MONTHLY_BALANCE_SQL),
    (ledger.monthly_balance_any_case_credit, ledger.MONTHLY_BALANCE_ANY_CASE_CREDIT_SQL),
    (ledger.month_of_year_balance, ledger.MONTH_OF_YEAR_BALANCE_SQL),
    (ledger.account_balance, ledger.ACCOUNT_BALANCE_SQL),
    (ledger.monthly_txn_count, ledger.MONTHLY_TXN_COUNT_SQL),
    (ledger.monthly_balance_dedup, ledger.MONTHLY_BALANCE_DEDUP_SQL),
    (ledger.account_month_summary, ledger.ACCOUNT_MONTH_SUMMARY_SQL),
    (ledger.product_balance, ledger.PRODUCT_BALANCE_SQL),
    (ledger.txn_period_projection, ledger.TXN_PERIOD_PROJECTION_SQL),
    (ledger.debit_credit_split, ledger.DEBIT_CREDIT_SPLIT_SQL),
    (ledger.balances_by_month_label, ledger.BALANCES_BY_MONTH_LABEL_SQL),
    (ledger.balance_period_order, ledger.BALANCE_PERIOD_ORDER_SQL),
    (ledger.txn_type_profile, ledger.TXN_TYPE_PROFILE_SQL),
    (ledger.late_txn_report, ledger.LATE_TXN_REPORT_SQL),
    (ledger.repeated_txn_lines, ledger.REPEATED_TXN_LINES_SQL),
    (ledger.account_balance_history, ledger.ACCOUNT_BALANCE_HISTORY_SQL),
    (ledger.late_restatements, ledger.LATE_RESTATEMENTS_SQL),
    (ledger.account_open_items, ledger.ACCOUNT_OPEN_ITEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_medium, query, sql):
    assert assert_same_rows(query(spark, sf_medium), sf_medium, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_data(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_payments_settle_the_oldest_charges(spark, tmp_path):
    # Made-up ledger: a payment that predates its charges, a negative debit, a padded sign, a bad date.
    rows = [("1", "05JAN2018", "c", "30"), ("1", "05FEB2018", "D", "100"), ("1", "06MAR2018", "D", "50"),
            ("1", "07APR2018", "D", "-80"), ("1", "08APR2018", "D", "00-5"), ("1", "7APR2018", "D", "999"),
            (None, "01MAY2018", "D", "7"), ("2", "01MAY2018", "D", "7"), ("2", "02MAY2018", "c", "7")]
    spark.createDataFrame(rows, "account_number string, txn_date string, txn_type string, amount string") \
        .write.parquet(f"{tmp_path}/txn_records.parquet")
    assert {tuple(r) for r in ledger.account_open_items(spark, str(tmp_path)).collect()} == {
        ("1", 2018, 3, 50, 35), (None, 2018, 5, 7, 7)}
