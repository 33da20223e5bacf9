"""Statements against SQL, and grouped listings against a brute-force reading."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerloom.plans import statements as S
from ledgerloom.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_monthly_statement_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(S.monthly_statement(spark, base), base, S.MONTHLY_STATEMENT_SQL) > 0


def _null_first(v):
    return (0, b"") if v is None else (1, v.encode())


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_account_txn_groups_match_brute_force(spark, folder, request):
    base = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in read_table(spark, base, "txn_records").collect():
        d = r.txn_date
        key = (r.account_number, None if d is None else d[2:5], None if d is None else d[5:9])
        groups[key].append((r.txn_date, r.txn_type, r.amount))
    expected = {k: sorted(v, key=lambda m: tuple(_null_first(x) for x in m)) for k, v in groups.items()}
    got = {(r.account_number, r.month, r.year): ([tuple(m) for m in r.members], r.n)
           for r in S.account_txn_groups(spark, base).collect()}
    assert set(got) == set(expected)
    for k, members in expected.items():
        assert got[k] == (members, len(members)), k


def test_statement_numbers_lines_of_a_hot_account(spark):
    # Made-up ledger: one account holds most rows, spread over many partitions.
    rows = [("A", f"{(i % 28) + 1:02d}JAN2018", "D", "1", f"f{i % 7}", i) for i in range(3000)]
    rows += [("B", "01JAN2018", "c", "5", "f0", 1), (None, None, None, None, "f0", 2)]
    df = spark.createDataFrame(rows, "account_number string, txn_date string, txn_type string, "
                                     "amount string, src_file string, src_line long").repartition(16)
    lines = {(r.account_number, r.month, r.line_no): r.line for r in S.statement_lines(df).collect()}
    a = sorted(n for (acct, m, n) in lines if acct == "A")
    assert a == list(range(1, 3003))
    assert lines[("A", "JAN", 3002)] == "Total Balance for Month JAN = 3000"
    assert lines[("B", "JAN", 3)] == "Total Balance for Month JAN = -5"
    assert lines[(None, None, 2)] == "Txn Type = null Txn Date = null Amount = null"


def test_grouped_text_export_writes_one_line_per_group(spark, sf_small, tmp_dir):
    out = S.grouped_txn_text_export(spark, sf_small, f"{tmp_dir}/text")
    txns = read_table(spark, sf_small, "txn_records")
    n_groups = txns.selectExpr("account_number", "substring(txn_date, 3, 3) AS m").distinct().count()
    values = [r.value for r in out.collect()]
    assert len(values) == n_groups
    assert sum(int(v.split("\t")[2]) for v in values) == txns.count()
