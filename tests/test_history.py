"""Balances and positions over time against their DuckDB statements, and reversals against a plain reading."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import with_previous_row, with_running_total
from ledgerloom.plans import history as H
from ledgerloom.plans import statements
from ledgerloom.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (H.account_average_daily_balance, H.ACCOUNT_AVERAGE_DAILY_BALANCE_SQL),
    (H.monthly_balance_versions, H.MONTHLY_BALANCE_VERSIONS_SQL),
    (H.position_exposure_by_day, H.POSITION_EXPOSURE_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, request):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, base), base, sql) > 0


def plain_reversals(rows) -> list[tuple]:
    """Keep the open charges of each account and amount on a stack."""
    lines = {}
    for r in rows:
        if r.account_number is None or r.txn_type not in ("D", "c") or not re.fullmatch("[+-]?[0-9]+", r.amount or ""):
            continue
        if re.fullmatch("[0-9]{2}[A-Z]{3}[0-9]{4}", r.txn_date or "") and 0 < int(r.amount) < 2 ** 63:
            try:
                day = dt.datetime.strptime(r.txn_date, "%d%b%Y").date()
            except ValueError:
                continue
            lines[r.src_file, r.src_line] = (day, r.src_file, r.src_line), r.account_number, int(r.amount), r.txn_type
    opened, pairs = defaultdict(list), []
    for place, account, amount, kind in sorted(lines.values()):
        if kind == "D":
            opened[account, amount].append(place)
        elif opened[account, amount]:
            pairs.append((account, amount, *opened[account, amount].pop(), *place))
    return sorted(pairs)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_reversals_match_a_plain_reading(spark, folder, request):
    base = request.getfixturevalue(folder)
    expected = plain_reversals(read_table(spark, base, "txn_records").collect())
    assert sorted(map(tuple, H.txn_reversals(spark, base).collect())) == expected
    assert expected


def test_reversals_of_one_busy_account(spark):
    # Made-up ledger: one account and amount hold nearly all rows, some lines twice.
    choice = random.Random(4)
    rows = [("A", "05JAN2018", choice.choice("DDcc"), "7", f"f{i % 3}", i) for i in range(2000)]
    rows += rows[::50] + [("B", "05JAN2018", "c", "7", "f0", 9000), ("B", "06JAN2018", "D", "07", "f0", 9001)]
    txns = spark.createDataFrame(rows, "account_number string, txn_date string, txn_type string, amount string, "
                                       "src_file string, src_line long").repartition(8)
    assert sorted(map(tuple, H.match_reversals(txns).collect())) == plain_reversals(txns.collect())


def test_only_transactions_that_may_have_a_partner_are_sorted(spark, monkeypatch):
    # Made-up ledger: one pair on a day and one over days; then a charge after the last credit, a credit before the
    # first charge, a charge and a credit of different amounts, and rows with nulls.  All lines come twice.
    rows = [("A", "05JAN2018", "D", "7"), ("A", "05JAN2018", "c", "07"), ("A", "09JAN2018", "D", "7"),
            ("B", "05JAN2018", "c", "7"), ("B", "06JAN2018", "D", "7"), ("B", "08JAN2018", "c", "7"),
            ("C", "05JAN2018", "D", "1"), ("C", "06JAN2018", "c", "2"), ("D", "05JAN2018", "D", None),
            (None, "05JAN2018", "D", "7"), (None, "06JAN2018", "c", "7"), ("D", None, "c", "7"), ("D", "05JAN2018", None, "7")]
    txns = spark.createDataFrame([(*row, "f", n) for n, row in enumerate(rows)] * 2,
                                 "account_number string, txn_date string, txn_type string, amount string, "
                                 "src_file string, src_line long")
    lines = []
    monkeypatch.setattr(H, "with_running_total", lambda df, *args: lines.extend(r.src_line for r in df.collect())
                        or with_running_total(df, *args))
    found = sorted(map(tuple, H.match_reversals(txns).collect()))
    assert found == plain_reversals(txns.collect()) and len(found) == 2
    assert sorted(lines) == [0, 1, 4, 5]
    assert H.match_reversals(txns.limit(0)).count() == 0


def test_totals_and_previous_rows_cross_partitions(spark):
    rows = [(None if k % 5 == 0 else "hot" if k % 5 < 4 else f"g{k}", k) for k in range(1000)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(6)
    totals, seen, last = {}, defaultdict(int), {}
    for g, k in rows:
        seen[g] += k
        totals[k], last[g] = (seen[g], last.get(g)), k
    summed = with_running_total(df, ["g"], ["k"], F.col("k"), "total")
    found = with_previous_row(summed, ["g"], ["k"], ["k"], "before").select("k", "total", "before.k").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == totals


def test_busy_account_is_exported_in_parts(spark, tmp_dir):
    rows = [("A", "05JAN2018", "D", str(i), "f", i) for i in range(25)] + [("B", "05JAN2018", "c", "1", "f", 99)]
    txns = spark.createDataFrame(rows, "account_number string, txn_date string, txn_type string, amount string, "
                                       "src_file string, src_line long")
    lines = {(r.value.split("\t")[0], r.part): r.value.split("\t")[2:]
             for r in statements.export_grouped_text(txns, f"{tmp_dir}/text", part_rows=10).collect()}
    assert [len(lines[key]) - 1 for key in sorted(lines)] == [int(lines[key][0]) for key in sorted(lines)] == [10, 10, 5, 1]
    assert [t for part in (1, 2, 3) for t in lines["A", part][1:]] == [f"A,05JAN2018,D,{i}" for i in range(25)]
