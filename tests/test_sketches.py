"""Approximate queries against exact answers computed independently."""

from __future__ import annotations

import duckdb

from ledgerloom.plans import ledger


def _exact(base, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_records AS SELECT * FROM read_parquet('{base}/txn_records.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_account_estimates_within_five_percent(spark, sf_medium):
    exact = {(m, y): n for m, y, n in _exact(sf_medium, """
        SELECT substring(txn_date, 3, 3), substring(txn_date, 6, 4), count(DISTINCT account_number)
        FROM txn_records GROUP BY 1, 2""")}
    got = {(r.month, r.year): r.accounts for r in ledger.approx_accounts_per_month(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_quantiles_are_amounts_within_one_percent_of_rank(spark, sf_medium):
    groups = {}
    for m, y, amount in _exact(sf_medium, """
            SELECT substring(txn_date, 3, 3), substring(txn_date, 6, 4),
                   CAST(regexp_replace(amount, '^0+([+-])', '\\1') AS BIGINT)
            FROM txn_records WHERE txn_type = 'D'"""):
        groups.setdefault((m, y), []).append(amount)
    got = {(r.month, r.year): r for r in ledger.approx_amount_quantiles(spark, sf_medium).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        row = got[key]
        assert row.n == n
        for value, q in ((row.p50, 0.5), (row.p99, 0.99)):
            ranks = [i for i, a in enumerate(amounts) if a == value]
            assert ranks, (key, value)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (key, q, value)
