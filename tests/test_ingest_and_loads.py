"""Ingest and load jobs: results against DuckDB statements, plus reruns."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ingest as I
from ledgerloom.plans import loads as L
from ledgerloom.plans import positions
from ledgerloom.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (I.txn_csv_ingest, I.TXN_CSV_INGEST_SQL),
    (I.txn_text_ingest, I.TXN_TEXT_INGEST_SQL),
    (I.position_csv_ingest, I.POSITION_CSV_INGEST_SQL),
    (I.product_txn_ingest, I.PRODUCT_TXN_INGEST_SQL),
    (L.position_upsert_load, L.POSITION_UPSERT_LOAD_SQL),
    (L.account_atomic_load, L.ACCOUNT_ATOMIC_LOAD_SQL),
    (L.position_bulk_load, L.POSITION_BULK_LOAD_SQL),
    (L.position_catalog_load, L.POSITION_CATALOG_LOAD_SQL),
    (L.monthly_balance_cells, L.MONTHLY_BALANCE_CELLS_SQL),
    (L.monthly_balance_load, L.MONTHLY_BALANCE_LOAD_SQL),
    (L.position_load_markers, positions.POSITION_LOAD_MARKERS_SQL),
    (L.generic_row_upsert, positions.GENERIC_ROW_UPSERT_SQL),
    (L.generic_row_upsert_joined_key, positions.GENERIC_ROW_UPSERT_JOINED_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_scale_data(spark, sf_medium, query, sql):
    assert assert_same_rows(query(spark, sf_medium), sf_medium, sql) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_data(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def _python_header_read(rows):
    """Brute-force reading of the lines with Python's csv module, file by file."""
    out = []
    for src_file, line_no, value in rows:
        line = value[:-1] if value.endswith("\r") else value
        if line_no == 1 or line.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields = (fields + [None] * 4)[:4]
        out.append((src_file, line_no, *[f if f != "" else None for f in fields]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_header_read_matches_python_csv(spark, folder, request):
    base = request.getfixturevalue(folder)
    lines = read_table(spark, base, "txn_lines").collect()
    expected = _python_header_read([(r.src_file, r.line_no, r.value) for r in lines])
    got = sorted((tuple(r) for r in I.txn_header_read(spark, base).collect()), key=repr)
    assert got == expected


def test_catalog_validate_reasons(spark, sf_medium):
    got = {r.catalog_name: (r.valid, r.reason) for r in I.catalog_validate(spark, sf_medium).collect()}
    assert got["position_by_account"] == (True, None)
    assert got["position_by_account_and_posn"] == (True, None)
    assert got["position_key_mismatch"] == (False, "rowkey")
    assert got["position_unknown_column"] == (False, "unknown_column")
    assert sum(1 for v in got.values() if v == (False, "json")) == 1


def test_monthly_load_rerun_leaves_table_unchanged(spark, sf_small, tmp_dir):
    first = {tuple(r) for r in L.monthly_balance_load(spark, sf_small, tmp_dir).collect()}
    second = {tuple(r) for r in L.monthly_balance_load(spark, sf_small, tmp_dir, batch_id=1).collect()}
    assert first == second and len(first) > 0
    keys = {r[0] for r in first}
    assert len(first) == 4 * len(keys)


def test_upsert_load_rerun_writes_nothing_new(spark, sf_small, tmp_dir):
    first = {tuple(r) for r in L.position_upsert_load(spark, sf_small, tmp_dir).collect()}
    from ledgerloom.operators.store import CellStore
    store = CellStore(spark, tmp_dir)
    cells_before = store.cells().count()
    second = {tuple(r) for r in L.position_upsert_load(spark, sf_small, tmp_dir).collect()}
    assert first == second
    assert store.cells().count() == cells_before
    assert store.marks().groupBy("batch_id", "acct_key").count().where(F.col("count") > 1).count() == 0


def test_staged_tall_cells_are_key_ordered(spark, sf_small, tmp_dir):
    L.position_bulk_load(spark, sf_small, tmp_dir)
    parts = (spark.read.parquet(f"{tmp_dir}/cells").withColumn("_f", F.input_file_name())
             .select("_f", "row_key", "family", "qualifier").collect())
    by_file = {}
    for r in parts:
        by_file.setdefault(r._f, []).append((r.row_key.encode(), r.family.encode(), r.qualifier.encode()))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_catalog_load_marks_winners_without_cells(spark, tmp_dir, sf_small):
    # Made-up positions: account 2's only record has no values.
    from ledgerloom.operators.store import CellStore
    data = f"{tmp_dir}/data"
    read_table(spark, sf_small, "mapping_catalogs").write.parquet(f"{data}/mapping_catalogs.parquet")
    spark.createDataFrame([(1, 1, "1", "AA", "2", "10"), (1, 2, "2", None, None, None)],
                          "batch_id long, seq long, acct_key string, pp_code string, posn string, amount string"
                          ).write.parquet(f"{data}/positions.parquet")
    for _ in range(2):  # a rerun marks nothing again
        assert L.position_catalog_load(spark, data, f"{tmp_dir}/store").count() == 3
        marks = CellStore(spark, f"{tmp_dir}/store", target="catalog").marks().collect()
        assert sorted((r.acct_key, r.cell_count) for r in marks) == [("1", 3), ("2", 0)]


def test_malformed_balance_lines_are_kept_as_written(spark):
    # Made-up lines: one good, one short, one with a quoted amount.
    lines = ["1,05JAN2018,D,10", "1,05JAN2018", '1,05JAN2018,D,"25,000",x\r']
    frame = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no long, value string")
    good, bad = L.parse_balance_lines(frame)
    assert [r.line_no for r in good.collect()] == [0]
    assert sorted((r.value, r.reason) for r in bad.collect()) == sorted([(lines[1], "fields"), (lines[2], "amount")])


def test_landing_files_load_once_with_control_totals(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    # Made-up landing files: header, line ends of both kinds, quotes, blank lines and lines to reject.
    (landing / "a.csv").write_bytes(b"Dummy_ID,Date_of_Txn,Transaction_Type,Amount\r\n1,05JAN2018,D,10\r\n \t\r\n"
                                    b'"1,5",05JAN2018,c,"-4",more\r\n1,05JAN2018,D,"25,000"\r\n')
    (landing / "b.csv").write_bytes(b"7,31FEB2018,D,1\n\n7,05JAN2018,D\njunk\n")

    def totals():
        return {r.src_file[-5:]: tuple(r)[1:] for r in I.load_txn_files(spark, str(landing), out).collect()}

    first = totals()
    assert first == {"a.csv": (5, 1, 1, 2, 1, 6), "b.csv": (4, 0, 1, 0, 3, 0)}
    assert totals() == first
    late = landing / "c.csv"
    late.write_bytes(b"9,05JAN2018,D,3\n")
    os.utime(late, (1_000_000_000, 1_000_000_000))
    assert totals() == first | {"c.csv": (1, 0, 0, 1, 0, 3)}
    lines = spark.read.parquet(f"{out}/lines")
    assert {(r.account_number, r.amount) for r in lines.where("outcome = 'loaded'").collect()} == \
           {("1", 10), ("1,5", -4), ("9", 3)}
    assert sorted(r.reason for r in lines.where("outcome = 'rejected'").collect()) == ["amount", "amount", "date", "date"]


def test_ingest_writes_valid_and_refused_rows_without_sorting(spark, tmp_dir):
    from ledgerloom.sources.files import TXN_RECORD_SCHEMA

    # Made-up transactions, every third of an unknown type.
    rows = [("1", "05JAN2018", "X" if n % 3 == 0 else "D", str(n), "f", n, None) for n in range(30)]
    txns = spark.createDataFrame(rows, TXN_RECORD_SCHEMA)
    txns.write.parquet(f"{tmp_dir}/in/txn_records.parquet")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    seen = spark._jsparkSession.sharedState().statusStore()
    before = seen.executionsCount()
    assert I.txn_csv_ingest(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").count() == 20
    runs = seen.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(before, runs.size())]
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]
    assert writes and not any("Sort" in p for p in writes)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == setting
