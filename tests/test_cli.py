"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from ledgerloom import cli


def test_cli_runs_a_query_and_a_load(spark, sf_small, tmp_dir):
    assert cli.main(["run", "monthly_balance", "--data", sf_small, "--output", f"{tmp_dir}/mb"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/mb").count() == cli.JOBS["monthly_balance"](spark, sf_small).count()
    assert cli.main(["run", "position_upsert_load", "--data", sf_small, "--output", f"{tmp_dir}/state",
                     "--store", f"{tmp_dir}/store"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/state").count() > 0
    assert spark.read.parquet(f"{tmp_dir}/store/marks").count() > 0


def test_cli_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert {line.split()[0] for line in lines} == set(cli.JOBS)
    assert all(len(line.split()) > 2 for line in lines)


def test_cli_explains_a_plan(spark, sf_small, capsys):
    assert cli.main(["explain", "monthly_balance", "--data", sf_small]) == 0
    assert "HashAggregate" in capsys.readouterr().out


def test_cli_runs_a_stream(spark, sf_small, tmp_dir, capsys):
    read_txns = spark.read.parquet(f"{sf_small}/txn_records.parquet")
    read_txns.write.parquet(f"{tmp_dir}/landing/m0000")
    assert cli.main(["stream", "monthly_balance", "--landing", f"{tmp_dir}/landing/*",
                     "--output", f"{tmp_dir}/out", "--compact-every", "1"]) == 0
    expected = cli.JOBS["monthly_balance"](spark, sf_small).count()
    assert capsys.readouterr().out.strip() == f"monthly_balance: {expected} rows in the result table"


def test_cli_goes_from_csv_files_to_a_typed_table_and_quarantine(spark, tmp_dir, capsys):
    # Made-up landing file: two good lines and one whose amount is no number.
    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/t.csv", "w") as file:
        file.write("Dummy_ID,Date_of_Txn,Transaction_Type,Amount\nA,05JAN2018,D,10\nB,06JAN2018,c,4\nA,07JAN2018,D,n/a\n")
    assert cli.main(["run", "txn_csv_ingest", "--landing", f"{tmp_dir}/csv", "--output", f"{tmp_dir}/valid",
                     "--table", f"{tmp_dir}/table"]) == 0
    rows = spark.read.parquet(f"{tmp_dir}/valid").orderBy("txn_date").collect()
    assert [(r.account_number, str(r.txn_date), r.amount) for r in rows] == [("A", "2018-01-05", 10), ("B", "2018-01-06", 4)]
    refused = spark.read.parquet(f"{tmp_dir}/table").where("outcome = 'quarantine'").collect()
    assert [(r.raw_amount, r.reason) for r in refused] == [("n/a", "amount")]
    assert cli.main(["stream", "monthly_txn_count", "--landing", f"{tmp_dir}/csv", "--format", "csv",
                     "--output", f"{tmp_dir}/counts"]) == 0
    assert "2 rows" in capsys.readouterr().out
