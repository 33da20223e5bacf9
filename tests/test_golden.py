"""Small hand-made ledgers and position batches with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import ledger, loads, positions
from ledgerloom.sources.tables import read_table

TXN_SCHEMA = ("account_number string, txn_date string, txn_type string, amount string, src_file string, "
              "src_line bigint, received_at timestamp")
POSITION_SCHEMA = "batch_id bigint, seq bigint, acct_key string, pp_code string, posn string, amount string"

# Made-up ledger: signs, credit-code case, an unparsed amount, a sum past 32 bits.
LEDGER = [("1", "05JAN2018", "D", "100"), ("1", "20JAN2018", "c", "30"), ("1", "21JAN2018", "C", "7"),
          ("1", "02FEB2018", "D", "50"), ("1", "09JAN2019", "D", "11"), ("2", "01APR2018", "c", "40"),
          ("2", "02APR2018", "d", "9"), ("3", "01MAR2018", "X", "n/a"), ("4", "01MAY2018", "D", "2147483647"),
          ("4", "02MAY2018", "D", "1")]
# Made-up position batches: repeated keys, a comma in a value, a null that must not blank a cell,
# short keys that collide when joined without a separator, and keys that cannot be used.
BATCHES = [(1, 1, "1", "AA", "2", "10"), (1, 2, "1", "AB", "2", "20"), (1, 3, "1", "AC", "11", "30"),
           (1, 4, "11", "AD", "1", "40"), (1, 5, "007", "A,E", "1", "50"), (2, 1, "1", None, "2", "25"),
           (2, 2, None, "ZZ", "3", "1"), (2, 3, "1_2", "ZZ", "3", "1")]


@pytest.fixture(scope="module")
def golden_dir(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = [(*r, "f.csv", i, dt.datetime(2018, 6, 1)) for i, r in enumerate(LEDGER, start=2)]
    spark.createDataFrame(rows, TXN_SCHEMA).write.parquet(f"{folder}/txn_records.parquet")
    spark.createDataFrame(BATCHES, POSITION_SCHEMA).write.parquet(f"{folder}/positions.parquet")
    read_table(spark, sf_small, "mapping_catalogs").write.parquet(f"{folder}/mapping_catalogs.parquet")
    spark.createDataFrame([], "acct_key string, pp_code string, txn_type string, amount string") \
        .write.parquet(f"{folder}/product_txns.parquet")
    return folder


def test_ledger_balances(spark, golden_dir):
    monthly = {(r.account_number, r.month, r.year): r.balance
               for r in ledger.monthly_balance(spark, golden_dir).collect()}
    assert monthly == {("1", "JAN", "2018"): 70, ("1", "FEB", "2018"): 50, ("1", "JAN", "2019"): 11,
                       ("2", "APR", "2018"): -40, ("3", "MAR", "2018"): 0, ("4", "MAY", "2018"): 2147483648}
    counts = {(r.account_number, r.month, r.year): r.txn_count
              for r in ledger.monthly_txn_count(spark, golden_dir).collect()}
    assert counts[("1", "JAN", "2018")] == 3 and counts[("2", "APR", "2018")] == 2
    by_month = {(r.account_number, r.month): r.balance
                for r in ledger.month_of_year_balance(spark, golden_dir).collect()}
    assert by_month[("1", "JAN")] == 81
    lifetime = {r.account_number: r.balance for r in ledger.account_balance(spark, golden_dir).collect()}
    assert lifetime == {"1": 154, "2": 0, "3": 0, "4": 2147483648}
    order = [(r.account_number, r.month) for r in
             ledger.balances_by_month_label(spark, golden_dir).orderBy("row_no").collect()]
    assert order == [("2", "APR"), ("1", "FEB"), ("1", "JAN"), ("1", "JAN"), ("3", "MAR"), ("4", "MAY")]


def test_wide_upsert(spark, golden_dir, tmp_path):
    cells = {(r.row_key, r.qualifier): r.value
             for r in loads.position_upsert_load(spark, golden_dir, str(tmp_path / "w")).collect()}
    assert sorted({k for k, _ in cells}, key=lambda k: k.encode()) == ["007_1", "11_1", "1_11", "1_2"]
    assert len(cells) == 12
    assert cells[("1_2", "pp_code")] == "AB" and cells[("1_2", "amount")] == "25"
    assert cells[("007_1", "pp_code")] == "A,E"


def test_tall_catalog_and_generic_layouts(spark, golden_dir, tmp_path):
    tall = loads.position_bulk_load(spark, golden_dir, str(tmp_path / "t")).collect()
    assert len({r.row_key for r in tall}) == len(tall) == 16
    catalog = {(r.row_key, r.qualifier): r.value
               for r in loads.position_catalog_load(spark, golden_dir, str(tmp_path / "c")).collect()}
    # Keyed by account alone, only a null account is unusable; "1_2" is a key like any other.
    assert {k for k, _ in catalog} == {"007", "1", "11", "1_2"}
    # Account 1's last record of batch 2 has no product code, so batch 1's winner's stays.
    assert catalog[("1", "POSN")] == "2" and catalog[("1", "PP_CODE")] == "AC"
    separated = {r.row_key for r in loads.generic_row_upsert(spark, golden_dir).collect()}
    assert separated == {"007_1", "11_1", "1_11", "1_2"}
    joined = {(r.row_key, r.qualifier): r.value
              for r in loads.generic_row_upsert_joined_key(spark, golden_dir).collect()}
    assert {k for k, _ in joined} == {"0071", "111", "12", "1_23"}
    assert joined[("111", "AMOUNT")] == "40"


def test_markers_and_quarantine(spark, golden_dir):
    marks = {(r.batch_id, r.acct_key): r.cell_count
             for r in loads.position_load_markers(spark, golden_dir).collect()}
    assert marks == {(1, "1"): 6, (1, "11"): 3, (1, "007"): 3, (2, "1"): 2}
