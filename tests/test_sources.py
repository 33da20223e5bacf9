"""Landing-file readers on small files the test writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom.plans.ingest import parse_txn_lines, validate_txns
from ledgerloom.sources.files import (
    POSITION_FILE_SCHEMA,
    TXN_FILE_SCHEMA,
    read_csv_by_position,
    read_csv_with_header,
    read_text_lines,
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_csv_bound_by_position_ignores_header_names(spark, tmp_dir):
    # Made-up transactions; the header's names do not match the schema's.
    _write(tmp_dir, "t.csv", "Dummy_ID,Date_of_Txn,Transaction_Type,Amount\r\n"
                             "007,05JAN2018,D,100\r\n7,30FEB2018,c,5\r\n,01MAR2018,C,1\r\n")
    df = read_csv_by_position(spark, tmp_dir, TXN_FILE_SCHEMA)
    rows = [(r.account_number, r.txn_date, r.amount) for r in df.collect()]
    assert (None, "01MAR2018", "1") in rows and ("007", "05JAN2018", "100") in rows
    valid, bad = validate_txns(df.withColumn("src_line", F.lit(0).cast("long"))
                                 .withColumn("received_at", F.lit(None).cast("timestamp")))
    assert [r.account_number for r in valid.collect()] == ["007"]
    assert sorted(r.reason for r in bad.collect()) == ["account", "date"]


def test_position_csv_keeps_commas_and_leading_zeros(spark, tmp_dir):
    # Made-up positions: a quoted comma, a non-ASCII letter, an empty amount.
    _write(tmp_dir, "p.csv", 'ACCT_KEY,PP_CODE,POSN,AMOUNT\n007,"A,E",1,50\n7,ÅBCD,12,\n')
    rows = {r.acct_key: r for r in read_csv_by_position(spark, tmp_dir, POSITION_FILE_SCHEMA).collect()}
    assert rows["007"].pp_code == "A,E" and rows["7"].pp_code == "ÅBCD" and rows["7"].amount is None


def test_header_csv_and_text_lines(spark, tmp_dir):
    # Made-up transaction file with a header line.
    _write(tmp_dir, "h.csv", "Dummy_ID,Date_of_Txn,Transaction_Type,Amount\n1,05JAN2018,D,10\n")
    df = read_csv_with_header(spark, tmp_dir)
    assert df.columns[:4] == ["Dummy_ID", "Date_of_Txn", "Transaction_Type", "Amount"]
    lines = read_text_lines(spark, tmp_dir)
    numbered = lines.selectExpr("src_file", "1 + monotonically_increasing_id() AS line_no", "value")
    parsed, short = parse_txn_lines(numbered)
    assert [(r.account, r.amount) for r in parsed.collect()] == [("1", "10")]
    assert short.count() == 0
