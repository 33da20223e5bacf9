"""Physical plans: no Python in the row path, partial aggregation, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.records import repartition_by_account
from ledgerloom.plans import ledger, positions, statements, store
from ledgerloom.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


QUERIES = [ledger.monthly_balance, ledger.account_month_summary, ledger.monthly_balance_dedup,
           ledger.txn_type_profile, ledger.late_txn_report, ledger.approx_amount_quantiles,
           ledger.account_balance_history, positions.latest_positions, positions.position_key_conflicts,
           positions.position_cell_changes, positions.position_state_as_of,
           positions.catalog_cells, store.position_store_view, store.load_progress_report,
           statements.account_txn_groups]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf_small, query, capsys):
    plan = _plan(query(spark, sf_small), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flagship_aggregates_partially_around_one_exchange(spark, sf_small, capsys):
    plan = _plan(ledger.monthly_balance(spark, sf_small), capsys)
    assert plan.count("Exchange hashpartitioning") == 1 or plan.count("Exchange (") == 1
    assert "partial_sum" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read_schema == ("ReadSchema: struct<account_number:string,txn_date:string,"
                           "txn_type:string,amount:string>")


def test_account_filter_reaches_the_scan(spark, sf_small, capsys):
    plan = _plan(positions.account_filter(spark, sf_small), capsys)
    assert "PushedFilters: [IsNotNull(acct_key), EqualTo(acct_key,007)]" in plan


def test_batch_cutoff_reaches_the_scan(spark, sf_small, capsys):
    plan = _plan(positions.position_state_as_of(spark, sf_small), capsys)
    assert "LessThanOrEqual(batch_id,70)" in plan


def test_first_positions_limit_each_account_before_the_shuffle(spark, sf_small, capsys):
    plan = _plan(positions.account_first_positions(spark, sf_small), capsys)
    # Formatted plans number nodes from the scan upwards.
    partial = re.search(r"\((\d+)\) WindowGroupLimit\nInput[^\n]*\nArguments:[^\n]*, 100, Partial", plan)
    exchange = re.search(r"\((\d+)\) Exchange\n", plan)
    assert partial and exchange and int(partial.group(1)) < int(exchange.group(1))


def test_repartition_by_account_keeps_each_account_in_one_partition(spark, sf_small):
    df = repartition_by_account(read_table(spark, sf_small, "positions"), partitions=7)
    spread = (df.withColumn("_p", F.spark_partition_id()).groupBy("acct_key")
              .agg(F.count_distinct("_p").alias("parts")))
    assert spread.where(F.col("parts") > 1).count() == 0
