"""Position queries against their DuckDB statements, on scale and odd-case data."""

from __future__ import annotations

import pytest

from ledgerloom.plans import positions as P
from tests.oracle import assert_same_rows

CASES = [
    (P.account_filter, P.ACCOUNT_FILTER_SQL),
    (P.account_first_positions, P.ACCOUNT_FIRST_POSITIONS_SQL),
    (P.distinct_accounts, P.DISTINCT_ACCOUNTS_SQL),
    (P.distinct_position_rows, P.DISTINCT_POSITION_ROWS_SQL),
    (P.position_row_count, P.POSITION_ROW_COUNT_SQL),
    (P.latest_positions, P.LATEST_POSITIONS_SQL),
    (P.latest_position_per_account, P.LATEST_POSITION_PER_ACCOUNT_SQL),
    (P.position_key_conflicts, P.POSITION_KEY_CONFLICTS_SQL),
    (P.position_wide_cells, P.POSITION_WIDE_CELLS_SQL),
    (P.position_tall_cells, P.POSITION_TALL_CELLS_SQL),
    (P.catalog_cells, P.CATALOG_CELLS_SQL),
    (P.cell_value_bytes, P.CELL_VALUE_BYTES_SQL),
    (P.position_state_as_of, P.POSITION_STATE_AS_OF_SQL),
    (P.position_cell_changes, P.POSITION_CELL_CHANGES_SQL),
    (P.position_txn_reconciliation, P.POSITION_TXN_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_medium, query, sql):
    assert assert_same_rows(query(spark, sf_medium), sf_medium, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_data(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_wide_state_matches_sql(spark, sf_medium):
    df = P.wide_state(P._positions(spark, sf_medium)).select("row_key", "family", "qualifier", "value")
    assert assert_same_rows(df, sf_medium, P.WIDE_STATE_SQL) > 0


def test_joined_key_collides_where_separator_does_not(spark):
    # Made-up records: accounts 1 and 11 with positions 11 and 1 share the joined key 111.
    rows = [(1, 1, "1", "AA", "11", "10"), (1, 2, "11", "AB", "1", "40"),
            (2, 1, "1", None, "2", "25"), (1, 3, "1", "AC", "2", "20")]
    df = spark.createDataFrame(rows, "batch_id long, seq long, acct_key string, pp_code string, "
                                     "posn string, amount string")
    joined = {(r.row_key, r.qualifier): r.value for r in P.generic_state(df, sep="").collect()}
    assert joined[("111", "ACCT_KEY")] == "11" and joined[("111", "AMOUNT")] == "40"
    separated = {(r.row_key, r.qualifier): r.value for r in P.generic_state(df, sep="_").collect()}
    assert separated[("1_11", "AMOUNT")] == "10" and separated[("11_1", "AMOUNT")] == "40"
    # A null in a later batch keeps the older value; a non-null replaces it.
    assert separated[("1_2", "PP_CODE")] == "AC" and separated[("1_2", "AMOUNT")] == "25"
