"""Ledger analytics over dated transactions (``txn_records``).

Each transaction is an account, a ``ddMMMyyyy`` date, a type code and an
integer amount, all as text.  Periods are the month label (characters 3 to
5 of the date) and the year (characters 6 to 9), as written.  A debit is
type exactly ``D``; a monthly credit is type exactly ``c``.  Balances are
debit minus credit with nothing carried between periods.

Each query is paired with a DuckDB statement over the same tables that
states its result independently; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import INTEGER_TEXT_PATTERN, parse_padded_int64
from ledgerloom.functions.dates import midnight_utc, strict_txn_date
from ledgerloom.functions.keys import period_key
from ledgerloom.operators.ledger import (
    ACCOUNT_CREDIT_CODES,
    debit_credit_columns,
    ledger_totals,
    period_balance,
    with_period,
)
from ledgerloom.operators.ordering import with_global_row_number
from ledgerloom.sources.tables import read_table

PERIOD_KEYS = ("account_number", "month", "year")


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_records")


# --- balances -------------------------------------------------------------

# A counted amount in DuckDB: zeros before a sign dropped, missing as 0.
AMOUNT_SQL = "coalesce(CAST(regexp_replace(amount, '^0+([+-])', '\\1') AS BIGINT), 0)"

MONTHLY_BALANCE_SQL = f"""
SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM txn_records GROUP BY 1, 2, 3
"""


def monthly_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit minus lower-case credit per account, month label and year."""
    return period_balance(_txns(spark, base_dir))


MONTHLY_BALANCE_ANY_CASE_CREDIT_SQL = f"""
SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type IN ('c', 'C') THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM txn_records GROUP BY 1, 2, 3
"""


def monthly_balance_any_case_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balance where credits are coded either ``c`` or ``C``."""
    return period_balance(_txns(spark, base_dir), credit_codes=("c", "C"))


MONTH_OF_YEAR_BALANCE_SQL = f"""
SELECT account_number, substring(txn_date, 3, 3) AS month,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM txn_records GROUP BY 1, 2
"""


def month_of_year_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance per account and month label with years merged."""
    return period_balance(_txns(spark, base_dir), keys=("account_number", "month"))


ACCOUNT_BALANCE_SQL = f"""
SELECT account_number,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS debit,
       CAST(sum(CASE WHEN txn_type = 'C' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS credit,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'C' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM txn_records GROUP BY 1
"""


def account_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime debit and upper-case credit totals and balance per account."""
    return (ledger_totals(_txns(spark, base_dir), ["account_number"], credit_codes=ACCOUNT_CREDIT_CODES)
            .select("account_number", "debit", "credit", "balance"))


MONTHLY_TXN_COUNT_SQL = """
SELECT substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year, account_number,
       count(*) AS txn_count
FROM txn_records GROUP BY 1, 2, 3
"""


def monthly_txn_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every type per month label, year and account."""
    return (with_period(_txns(spark, base_dir))
            .groupBy("month", "year", "account_number")
            .agg(F.count(F.lit(1)).alias("txn_count")))


MONTHLY_BALANCE_DEDUP_SQL = f"""
SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM (SELECT DISTINCT * FROM txn_records) GROUP BY 1, 2, 3
"""


def monthly_balance_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balance counting each exact duplicate line once.

    The de-duplication shuffles on the whole row (so copies meet in one
    task however hot their account), then the balance aggregates partially
    before its own, much smaller, shuffle.
    """
    return period_balance(_txns(spark, base_dir).distinct())


ACCOUNT_MONTH_SUMMARY_SQL = f"""
SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS debit_total,
       CAST(sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS credit_total,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance,
       count(*) AS txn_count,
       count(*) FILTER (WHERE txn_type IS NULL OR txn_type NOT IN ('D', 'c')) AS other_count
FROM txn_records GROUP BY 1, 2, 3
"""


def account_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit, credit, balance, row count and other-code count in one row."""
    t = F.col("txn_type")
    other = F.when(t.isNull() | ~t.isin("D", "c"), 1).otherwise(0)
    return (ledger_totals(with_period(_txns(spark, base_dir)), PERIOD_KEYS,
                          debit_name="debit_total", credit_name="credit_total",
                          extra_aggs=[F.count(F.lit(1)).alias("txn_count"),
                                      F.sum(other).cast("bigint").alias("other_count")])
            .select(*PERIOD_KEYS, "debit_total", "credit_total", "balance", "txn_count", "other_count"))


PRODUCT_BALANCE_SQL = f"""
SELECT acct_key, pp_code,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS debit,
       CAST(sum(CASE WHEN txn_type = 'C' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS credit,
       CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
          - sum(CASE WHEN txn_type = 'C' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
FROM product_txns GROUP BY 1, 2
"""


def product_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit totals and balance per account and product code."""
    return (ledger_totals(read_table(spark, base_dir, "product_txns"), ["acct_key", "pp_code"],
                          credit_codes=ACCOUNT_CREDIT_CODES)
            .select("acct_key", "pp_code", "debit", "credit", "balance"))


# --- row-level projections ------------------------------------------------

TXN_PERIOD_PROJECTION_SQL = """
SELECT amount, account_number, txn_type, substring(txn_date, 3, 3) AS month,
       substring(txn_date, 6, 4) AS year
FROM txn_records
"""


def txn_period_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction reordered, its date replaced by month label and year."""
    return (with_period(_txns(spark, base_dir))
            .select("amount", "account_number", "txn_type", "month", "year"))


DEBIT_CREDIT_SPLIT_SQL = f"""
SELECT src_file, src_line, account_number, txn_type,
       CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END AS debit,
       CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END AS credit
FROM txn_records
"""


def debit_credit_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's amount routed to a debit or credit column."""
    debit, credit = debit_credit_columns()
    return _txns(spark, base_dir).select("src_file", "src_line", "account_number", "txn_type",
                                         debit.alias("debit"), credit.alias("credit"))


# --- ordered balance listings ----------------------------------------------

BALANCES_BY_MONTH_LABEL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY month ASC NULLS FIRST, account_number ASC NULLS FIRST,
                                      year ASC NULLS FIRST) AS row_no
FROM ({MONTHLY_BALANCE_SQL})
"""


def balances_by_month_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balances numbered alphabetically by month label, account, year."""
    balances = period_balance(_txns(spark, base_dir))
    order = [F.col("month").asc_nulls_first(), F.col("account_number").asc_nulls_first(),
             F.col("year").asc_nulls_first()]
    return (with_global_row_number(balances, order, "row_no")
            .select(*PERIOD_KEYS, "balance", "row_no"))


BALANCE_PERIOD_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY period_key ASC NULLS FIRST, account_number ASC NULLS FIRST,
                                      month ASC NULLS FIRST, year ASC NULLS FIRST) AS row_no
FROM (SELECT *, account_number || month || year AS period_key FROM ({MONTHLY_BALANCE_SQL}))
"""


def balance_period_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balances numbered by the joined text key account+month+year."""
    balances = (period_balance(_txns(spark, base_dir))
                .withColumn("period_key", period_key("account_number", "month", "year")))
    order = [F.col(c).asc_nulls_first() for c in ("period_key", "account_number", "month", "year")]
    return (with_global_row_number(balances, order, "row_no")
            .select(*PERIOD_KEYS, "balance", "period_key", "row_no"))


# --- data-quality and arrival reports --------------------------------------

TXN_TYPE_PROFILE_SQL = """
SELECT txn_type, count(*) AS row_count, count(DISTINCT account_number) AS accounts,
       count(*) FILTER (WHERE amount IS NULL OR NOT regexp_full_match(amount, '[+-]?[0-9]+')) AS bad_amounts
FROM txn_records GROUP BY 1
"""


def txn_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct accounts and unusable amounts per type code as written."""
    amount = F.col("amount")
    bad = F.when(amount.isNull() | ~amount.rlike(INTEGER_TEXT_PATTERN), 1).otherwise(0)
    return (_txns(spark, base_dir).groupBy("txn_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("account_number").alias("accounts"),
                 F.sum(bad).cast("bigint").alias("bad_amounts")))


LATE_TXN_REPORT_SQL = """
WITH valid AS (
  SELECT CAST(strptime(txn_date, '%d%b%Y') AS DATE) AS d, received_at
  FROM txn_records
  WHERE regexp_full_match(txn_date, '[0-9]{2}(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}')
    AND try_strptime(txn_date, '%d%b%Y') IS NOT NULL
), delays AS (
  SELECT d, CAST(floor((epoch(received_at) - epoch(CAST(d AS TIMESTAMP))) / 86400) AS BIGINT) AS delay_days
  FROM valid
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS txn_count,
       count(*) FILTER (WHERE delay_days > 30) AS late_count, CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM delays GROUP BY 1, 2
"""


def late_txn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month of valid dates: rows, rows over 30 days late, worst delay."""
    d = strict_txn_date("txn_date")
    delay = F.floor((F.unix_seconds("received_at") - F.unix_seconds(midnight_utc("_d"))) / F.lit(86400))
    return (_txns(spark, base_dir)
            .select(d.alias("_d"), "received_at")
            .where(F.col("_d").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count(F.when(F.col("_delay") > 30, 1)).alias("late_count"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


_VALID_DATE_SQL = """regexp_full_match(txn_date, '[0-9]{2}(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}')
    AND try_strptime(txn_date, '%d%b%Y') IS NOT NULL"""
_SIGNED_SQL = f"""CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL}
            WHEN txn_type = 'c' THEN -{AMOUNT_SQL}
            ELSE 0 END"""


def _calendar_txns(txns: DataFrame) -> DataFrame:
    """Transactions with a valid date, with calendar ``year`` and ``month`` numbers."""
    d = strict_txn_date("txn_date")
    return (txns.withColumn("_d", d).where(F.col("_d").isNotNull())
            .withColumn("year", F.year("_d")).withColumn("month", F.month("_d")))


ACCOUNT_BALANCE_HISTORY_SQL = f"""
WITH m AS (
  SELECT account_number, CAST(year(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS year,
         CAST(month(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS month,
         CAST(sum({_SIGNED_SQL}) AS BIGINT) AS balance
  FROM txn_records WHERE {_VALID_DATE_SQL} GROUP BY 1, 2, 3)
SELECT *, CAST(sum(balance) OVER (PARTITION BY account_number ORDER BY year, month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_balance
FROM m
"""


def account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and calendar month: the month's balance and the running balance to date.

    Only rows with a valid date can be placed in calendar order.  The
    running sum is a window over an account's months, after aggregation, so
    its size is bounded by the number of months, however busy the account.
    """
    months = ledger_totals(_calendar_txns(_txns(spark, base_dir)), ["account_number", "year", "month"])
    w = (Window.partitionBy("account_number").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("account_number", "year", "month", "balance",
                         F.sum("balance").over(w).alias("running_balance"))


ACCOUNT_OPEN_ITEMS_SQL = f"""
WITH t AS (
  SELECT account_number, CAST(year(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS year,
         CAST(month(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS month, {_SIGNED_SQL} AS signed
  FROM txn_records WHERE {_VALID_DATE_SQL}),
m AS (
  SELECT account_number, year, month, sum(greatest(signed, 0)) AS charges, sum(greatest(-signed, 0)) AS payments
  FROM t GROUP BY 1, 2, 3),
r AS (
  SELECT *, sum(charges) OVER (PARTITION BY account_number ORDER BY year, month) AS charged,
         sum(payments) OVER (PARTITION BY account_number) AS paid FROM m)
SELECT account_number, year, month, CAST(charges AS BIGINT) AS charges,
       CAST(least(charges, charged - paid) AS BIGINT) AS open_amount
FROM r WHERE charges > 0 AND charged > paid
"""


def account_open_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each account still owes, by the month it was charged.

    All payments of an account settle its charges from the oldest month on.
    The windows run over an account's months after aggregation, so a busy
    account is no larger than a quiet one.
    """
    debit, credit = debit_credit_columns()
    signed = F.col("_signed")
    months = (_calendar_txns(_txns(spark, base_dir)).withColumn("_signed", debit - credit)
              .groupBy("account_number", "year", "month")
              .agg(F.sum(F.greatest(signed, F.lit(0))).alias("charges"),
                   F.sum(F.greatest(-signed, F.lit(0))).alias("_payments")))
    account = Window.partitionBy("account_number")
    to_date = account.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unsettled = F.sum("charges").over(to_date) - F.sum("_payments").over(account)
    return (months.withColumn("open_amount", F.least("charges", unsettled))
            .where(F.col("open_amount") > 0)
            .select("account_number", "year", "month", "charges", "open_amount"))


LATE_RESTATEMENTS_SQL = f"""
SELECT account_number, CAST(year(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS year,
       CAST(month(strptime(txn_date, '%d%b%Y')) AS INTEGER) AS month,
       count(*) AS late_rows, CAST(sum({_SIGNED_SQL}) AS BIGINT) AS restated_amount
FROM txn_records
WHERE {_VALID_DATE_SQL}
  AND floor((epoch(received_at) - epoch(CAST(CAST(strptime(txn_date, '%d%b%Y') AS DATE) AS TIMESTAMP))) / 86400) > 30
GROUP BY 1, 2, 3
"""


def late_restatements(spark: SparkSession, base_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per account and calendar month: rows that arrived more than 30 days late and the
    balance change (debit minus credit) they restated after the month was reported."""
    delay = F.floor((F.unix_seconds("received_at") - F.unix_seconds(midnight_utc("_d"))) / F.lit(86400))
    late = _calendar_txns(_txns(spark, base_dir)).where(delay > late_after_days)
    return (ledger_totals(late, ["account_number", "year", "month"],
                          extra_aggs=[F.count(F.lit(1)).alias("late_rows")])
            .select("account_number", "year", "month", "late_rows",
                    F.col("balance").alias("restated_amount")))


REPEATED_TXN_LINES_SQL = """
SELECT src_file, src_line, count(*) AS copies FROM txn_records GROUP BY 1, 2 HAVING count(*) >= 2
"""


def repeated_txn_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing-file lines delivered more than once, with their copy count."""
    return (_txns(spark, base_dir).groupBy("src_file", "src_line")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# --- sketches ---------------------------------------------------------------

def approx_accounts_per_month(spark: SparkSession, base_dir: str,
                              relative_sd: float = 0.01) -> DataFrame:
    """Distinct active accounts per month label and year, estimated.

    HyperLogLog++ keeps a fixed-size sketch per group, merged partially
    before the shuffle, so the cost does not grow with the number of
    accounts.  A relative standard deviation of 1% keeps estimates well
    inside 5% of the exact count.
    """
    return (with_period(_txns(spark, base_dir)).groupBy("month", "year")
            .agg(F.approx_count_distinct("account_number", rsd=relative_sd)
                  .cast("double").alias("accounts")))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of debit amounts per month label and year.

    ``percentile_approx`` returns amounts that occur in the group, with a
    rank error of at most n/accuracy; the row count is exact.
    """
    debits = (with_period(_txns(spark, base_dir)).where(F.col("txn_type") == "D")
              .withColumn("_amount", parse_padded_int64("amount")))
    q = F.percentile_approx("_amount", [0.5, 0.99], accuracy)
    return (debits.groupBy("month", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))
