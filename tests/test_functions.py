"""Column functions against plain-Python definitions over generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_integer_text, parse_padded_int64, routed_amount
from ledgerloom.functions.dates import month_label, strict_txn_date, year_label

INT64 = (-(2 ** 63), 2 ** 63 - 1)

amount_text = st.one_of(
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.tuples(st.text("0", max_size=3), st.sampled_from(["", "+", "-"]), st.text("0123456789", min_size=1,
                                                                               max_size=12))
    .map(lambda t: t[0] + t[1] + t[2]),
    st.sampled_from(["", " 7", "7 ", "n/a", "10.5", "--1", "+", "1e3", "٣"]),
    st.none(),
)


def py_is_integer_text(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None and INT64[0] <= int(s) <= INT64[1]


def py_padded(s):
    if s is None:
        return None
    m = re.fullmatch(r"0*([+-][0-9]+)", s)
    return int(m.group(1)) if m else int(s)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(amount_text, min_size=1, max_size=40))
def test_integer_text_and_padded_parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    # Parse only text whose padding-free form is valid, as the ledger does on counted rows.
    parseable = is_integer_text(F.regexp_replace("a", "^0+(?=[+-])", ""))
    got = df.select(is_integer_text("a").alias("ok"),
                    F.when(parseable, parse_padded_int64("a")).alias("n")).collect()
    for v, row in zip(values, got):
        assert row.ok == py_is_integer_text(v), v
        unpadded = None if v is None else re.sub(r"^0+(?=[+-])", "", v)
        if py_is_integer_text(unpadded):
            assert row.n == py_padded(v), v


def test_routed_amount_never_reads_uncounted_rows(spark):
    # Made-up rows: uncounted types carry text that would not parse.
    df = spark.createDataFrame([("D", "00-5"), ("c", "7"), ("X", "n/a"), (None, "10.5"), ("D", None)],
                               "t string, a string")
    got = [r.x for r in df.select(routed_amount("t", "a", ["D"]).alias("x")).collect()]
    assert got == [-5, 0, 0, 0, 0]


dates = st.one_of(
    st.tuples(st.integers(0, 39), st.sampled_from(["JAN", "FEB", "Feb", "XYZ", "DEC"]), st.integers(1999, 2025))
    .map(lambda t: f"{t[0]:02d}{t[1]}{t[2]}"),
    st.sampled_from(["", "5JAN2018", "2018-01-05", "29FEB2020", "29FEB2019", "31APR2018"]),
    st.none(),
)
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def py_strict_date(s):
    import datetime as dt
    if s is None or not re.fullmatch(r"[0-9]{2}(%s)[0-9]{4}" % "|".join(MONTHS), s):
        return None
    try:
        return dt.date(int(s[5:9]), MONTHS.index(s[2:5]) + 1, int(s[:2]))
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(dates, min_size=1, max_size=40))
def test_dates_and_period_labels(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = df.select(strict_txn_date("d").alias("p"), month_label("d").alias("m"),
                    year_label("d").alias("y")).collect()
    for v, row in zip(values, got):
        assert row.p == py_strict_date(v), v
        assert row.m == (None if v is None else v[2:5]) and row.y == (None if v is None else v[5:9]), v
