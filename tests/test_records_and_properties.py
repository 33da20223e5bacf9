"""Record helpers, key functions, and properties the ledger results must satisfy."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions.keys import period_key, split_period_key
from ledgerloom.operators.ordering import with_global_row_number, with_row_number_in_group
from ledgerloom.operators.records import filter_account, preview, typed_bind
from ledgerloom.plans import ledger
from ledgerloom.sources.tables import read_table


def test_typed_bind_errors_on_a_missing_column(spark):
    # Made-up record with upper-case column names.
    df = spark.createDataFrame([("1", "7")], "ACCT_KEY string, AMOUNT string")
    schema = StructType([StructField("acct_key", StringType()), StructField("amount", LongType())])
    assert typed_bind(df, schema).collect()[0].amount == 7
    with pytest.raises(ValueError):
        typed_bind(df, StructType([StructField("posn", StringType())]))


def test_filter_account_is_exact_text(spark):
    # Made-up account keys that differ only by leading zeros, a space or null.
    df = spark.createDataFrame([("007",), ("7",), (" 007",), (None,)], "acct_key string")
    assert [r.acct_key for r in filter_account(df, "007").collect()] == ["007"]
    assert filter_account(df, None).count() == 1
    assert [r.acct_key for r in preview(df, ["acct_key"], 2).collect()] == [None, " 007"]


def test_period_key_round_trip(spark):
    # Made-up accounts and periods.
    df = spark.createDataFrame([("1", "JAN", "2018"), ("5000000001", "DEC", "2019")], "a string, m string, y string")
    k = df.select(period_key("a", "m", "y").alias("k"))
    a, m, y = split_period_key("k")
    assert [tuple(r) for r in k.select(a, m, y).collect()] == [tuple(r) for r in df.collect()]


def test_balances_add_up_across_groupings(spark, sf_medium):
    monthly = ledger.monthly_balance(spark, sf_medium).agg(F.sum("balance")).first()[0]
    by_month = ledger.month_of_year_balance(spark, sf_medium).agg(F.sum("balance")).first()[0]
    summary = ledger.account_month_summary(spark, sf_medium).agg(
        F.sum("balance"), F.sum("txn_count"), F.sum("other_count")).first()
    counts = ledger.monthly_txn_count(spark, sf_medium).agg(F.sum("txn_count")).first()[0]
    rows = read_table(spark, sf_medium, "txn_records").count()
    assert monthly == by_month == summary[0]
    assert counts == summary[1] == rows


def test_results_do_not_depend_on_input_partitioning(spark, sf_small):
    txns = read_table(spark, sf_small, "txn_records")
    from ledgerloom.operators.ledger import period_balance
    one = sorted((tuple(r) for r in period_balance(txns.coalesce(1)).collect()), key=repr)
    many = sorted((tuple(r) for r in period_balance(txns.repartition(13)).collect()), key=repr)
    assert one == many


keys = st.sampled_from(["a", "b", "hot", None])
rows_strategy = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=50)), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=9))
def test_row_numbers_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)],
                               "k string, v long, id long").repartition(parts)
    numbered, _ = with_row_number_in_group(df, ["k"], [F.col("v"), F.col("id")], "rn")
    got = {r.id: r.rn for r in numbered.collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        members = sorted((v, i) for i, (k, v) in enumerate(rows) if k == key)
        expected.update({i: n for n, (_, i) in enumerate(members, start=1)})
    assert got == expected
    overall = {r.id: r.g for r in with_global_row_number(df, [F.col("v"), F.col("id")], "g").collect()}
    assert sorted(overall.values()) == list(range(1, len(rows) + 1))
    assert [i for i, _ in sorted(overall.items(), key=lambda x: x[1])] == \
        [i for _, i in sorted((v, i) for i, (_, v) in enumerate(rows))]
