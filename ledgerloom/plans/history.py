"""Balances and positions over time: daily averages, restated versions, exposure by day, and reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_integer_text, parse_int64
from ledgerloom.functions.dates import strict_txn_date
from ledgerloom.operators.ledger import debit_credit_columns, with_period
from ledgerloom.operators.ordering import with_previous_row, with_running_total
from ledgerloom.plans.ledger import AMOUNT_SQL
from ledgerloom.plans.store import STORED_AMOUNT_PATTERN
from ledgerloom.sources.tables import read_table

_DATE_SQL = """CASE WHEN regexp_full_match(txn_date, '[0-9]{2}(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}')
       THEN CAST(try_strptime(txn_date, '%d%b%Y') AS DATE) END"""

# --- average daily balance ------------------------------------------------------------

ACCOUNT_AVERAGE_DAILY_BALANCE_SQL = f"""
WITH t AS (
  SELECT account_number, {_DATE_SQL} AS day, CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE -{AMOUNT_SQL} END AS change
  FROM txn_records WHERE txn_type IN ('D', 'c')),
d AS (SELECT account_number, day, sum(change) AS change FROM t WHERE day IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT account_number, unnest(generate_series(date_trunc('month', min(day)),
                                                (SELECT last_day(max(day)) FROM d), INTERVAL 1 DAY))::DATE AS day
  FROM d GROUP BY 1),
b AS (
  SELECT days.account_number, days.day,
         sum(coalesce(change, 0)) OVER (PARTITION BY days.account_number ORDER BY days.day) AS balance
  FROM days LEFT JOIN d ON d.account_number IS NOT DISTINCT FROM days.account_number AND d.day = days.day)
SELECT account_number, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(sum(balance) AS DOUBLE) / count(*) AS average_balance
FROM b GROUP BY 1, 2, 3
"""


def account_average_daily_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average balance over all days of each calendar month, from an account's first month to the latest of all.

    A change counts for the days that are left of its month, so transactions
    aggregate to months at once.  The window runs over an account's months.
    """
    debit, credit = debit_credit_columns()
    txns = (read_table(spark, base_dir, "txn_records").where(F.col("txn_type").isin("D", "c"))
            .withColumn("_day", strict_txn_date("txn_date")).where(F.col("_day").isNotNull())
            .withColumn("_change", debit - credit))
    left = F.datediff(F.last_day("_day"), "_day") + 1
    months = (txns.groupBy("account_number", F.trunc("_day", "month").alias("_month"))
              .agg(F.sum("_change").alias("_change"), F.sum(F.col("_change") * left).alias("_weighted")))
    latest = months.agg(F.max("_month")).first()[0]
    account = Window.partitionBy("account_number").orderBy("_month")
    following = F.coalesce(F.lead("_month").over(account), F.add_months(F.lit(latest).cast("date"), 1))
    opening = F.sum("_change").over(account) - F.col("_change")
    # Months up to the next one with transactions keep the closing balance.
    each = F.explode(F.sequence("_month", F.add_months("_next", -1), F.expr("interval 1 month"))).alias("_each")
    days = F.dayofmonth(F.last_day("_each"))
    return (months.withColumn("_opening", opening).withColumn("_next", following)
            .select("account_number", "_month", "_opening", "_change", "_weighted", each)
            .select("account_number", F.year("_each").alias("year"), F.month("_each").alias("month"),
                    F.when(F.col("_each") == F.col("_month"),
                           (F.col("_opening") * days + F.col("_weighted")).cast("double") / days)
                    .otherwise((F.col("_opening") + F.col("_change")).cast("double")).alias("average_balance")))


# --- versions of a monthly balance ------------------------------------------------------

MONTHLY_BALANCE_VERSIONS_SQL = f"""
WITH d AS (
  SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
         CAST(received_at AS DATE) AS day,
         sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} WHEN txn_type = 'c' THEN -{AMOUNT_SQL} ELSE 0 END) AS change
  FROM txn_records GROUP BY 1, 2, 3, 4),
v AS (
  SELECT *, CAST(sum(change) OVER g AS BIGINT) AS balance, row_number() OVER g AS n FROM d
  WINDOW g AS (PARTITION BY account_number, month, year ORDER BY day))
SELECT account_number, month, year, day AS valid_from,
       lead(day) OVER (PARTITION BY account_number, month, year ORDER BY day) AS valid_to, balance
FROM v WHERE n = 1 OR change <> 0
"""


def monthly_balance_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that each monthly balance has had, with the days from and to which it was current.

    Transactions aggregate to one change a day first; the windows run over
    the days on which a month's transactions arrived.
    """
    debit, credit = debit_credit_columns()
    keys = ["account_number", "month", "year"]
    known = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    days = (with_period(read_table(spark, base_dir, "txn_records")).groupBy(*keys, known.alias("valid_from"))
            .agg((F.sum(debit) - F.sum(credit)).alias("_change")))
    group = Window.partitionBy(*keys).orderBy("valid_from")
    versions = (days.withColumn("balance", F.sum("_change").over(group)).withColumn("_n", F.row_number().over(group))
                .where((F.col("_n") == 1) | (F.col("_change") != 0)))
    return versions.select(*keys, "valid_from", F.lead("valid_from").over(group).alias("valid_to"), "balance")


# --- exposure by day ------------------------------------------------------------------

POSITION_EXPOSURE_BY_DAY_SQL = """
WITH m AS (SELECT batch_id, acct_key, CAST(min(marked_at) AS DATE) AS day FROM load_marks WHERE target = 'wide' GROUP BY 1, 2),
days AS (SELECT DISTINCT CAST(marked_at AS DATE) AS day FROM load_marks WHERE target = 'wide'),
v AS (SELECT c.*, m.day FROM position_cells c JOIN m ON c.batch_id = m.batch_id AND c.acct_key = m.acct_key),
held AS (
  SELECT days.day, row_key, qualifier, max_by(value, batch_id) AS value FROM days JOIN v ON v.day <= days.day GROUP BY 1, 2, 3),
r AS (
  SELECT day, row_key, max(value) FILTER (WHERE qualifier = 'pp_code') AS pp_code,
         max(value) FILTER (WHERE qualifier = 'amount') AS amount FROM held GROUP BY 1, 2)
SELECT day, pp_code, count(*) AS positions,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\\.[0-9]{1,2})?')
                              THEN CAST(amount AS DECIMAL(38, 2)) END), 0) AS DECIMAL(38, 2)) AS total_amount
FROM r GROUP BY 1, 2
"""


def position_exposure_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row keys and amounts that the store held per product code at the end of each day with completed loads.

    Each version's first visible day turns cells into a few changes per row
    key, and those into changes per code and day; nothing is stored per row
    key and day.
    """
    day = F.to_date(F.to_utc_timestamp("marked_at", F.current_timezone()))
    marks = read_table(spark, base_dir, "load_marks").where("target = 'wide'").withColumn("day", day)
    shown = marks.groupBy("batch_id", "acct_key").agg(F.min("day").alias("day"))
    versions = read_table(spark, base_dir, "position_cells").join(shown, ["batch_id", "acct_key"])

    def newest(qualifier: str):
        return F.max(F.when(F.col("qualifier") == qualifier, F.struct("batch_id", "value")))

    # A row key's changes, with the version of the highest batch seen so far of either field.
    changes = versions.groupBy("row_key", "day").agg(newest("pp_code").alias("_code"), newest("amount").alias("_amount"))
    so_far = Window.partitionBy("row_key").orderBy("day")
    text = F.max("_amount").over(so_far)["value"]
    amount = F.when(text.rlike(STORED_AMOUNT_PATTERN), text.try_cast("decimal(38,2)"))
    states = changes.select("row_key", "day", F.max("_code").over(so_far)["value"].alias("pp_code"),
                            F.coalesce(amount, F.lit(0).cast("decimal(38,2)")).alias("amount"),
                            F.lead("day").over(so_far).alias("until"))
    moves = F.array(F.struct("day", F.lit(1).alias("rows"), "amount"),
                    F.struct(F.col("until").alias("day"), F.lit(-1).alias("rows"), (-F.col("amount")).alias("amount")))
    moved = (states.select("pp_code", F.explode(moves).alias("_m")).where(F.col("_m.day").isNotNull())
             .groupBy("pp_code", F.col("_m.day").alias("day"))
             .agg(F.sum("_m.rows").alias("rows"), F.sum("_m.amount").alias("amount")))
    code = Window.partitionBy("pp_code").orderBy("day")
    held = moved.select("pp_code", "day", F.sum("rows").over(code).alias("positions"),
                        F.sum("amount").over(code).cast("decimal(38,2)").alias("total_amount"),
                        F.lead("day").over(code).alias("_until"))
    days = [r[0] for r in marks.select("day").distinct().orderBy("day").collect()]  # one row a calendar day
    until = F.coalesce("_until", F.lit("9999-12-31").cast("date"))
    on = F.filter(F.lit(days).cast("array<date>"), lambda d: (d >= F.col("day")) & (d < until))
    return (held.where("positions > 0").select(F.explode(on).alias("day"), "pp_code", "positions", "total_amount"))


# --- reversals ------------------------------------------------------------------------

def txn_reversals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each credit with the charge of the same account and amount that it reverses: the latest one still open."""
    return match_reversals(read_table(spark, base_dir, "txn_records"))


def match_reversals(txns: DataFrame) -> DataFrame:
    """Pair credits with the latest charge before them that no earlier credit reversed.

    Charges open and credits close, like brackets.  Count charges minus
    credits so far: between a charge that lifts the count to a level and the
    next credit that lowers it from there, all others are settled, so the two
    belong together, and at each level charges and credits take turns.  Both
    the count and the look at the row before work in pieces of bounded size.

    Most charges are never reversed, so only transactions that may have a
    partner are sorted: charges up to the last credit of their account and
    amount, and credits from the first charge on.
    """
    same = ["account_number", "amount"]
    charge = F.col("txn_type") == "D"
    open_txns = (txns.where(F.col("account_number").isNotNull() & F.col("txn_type").isin("D", "c")
                            & is_integer_text("amount"))
                 .select("account_number", parse_int64("amount").alias("amount"), strict_txn_date("txn_date").alias("day"),
                         "src_file", "src_line", charge.alias("charge"))
                 .where((F.col("amount") > 0) & F.col("day").isNotNull()))
    spans = (open_txns.groupBy(*same).agg(F.min(F.when(F.col("charge"), F.col("day"))).alias("_first_charge"),
                                          F.max(F.when(~F.col("charge"), F.col("day"))).alias("_last_credit"))
             .where(F.col("_first_charge") <= F.col("_last_credit"))
             .hint("rebalance", *same))  # the few groups left; a task of the join holds no others
    partnered = (open_txns.join(spans, same)
                 .where(F.when(F.col("charge"), F.col("day") <= F.col("_last_credit"))
                        .otherwise(F.col("day") >= F.col("_first_charge")))
                 .drop("_first_charge", "_last_credit").dropDuplicates(["src_file", "src_line"]))
    order = ["day", "src_file", "src_line"]
    counted = with_running_total(partnered, same, order,
                                 F.when(F.col("charge"), 1).otherwise(-1), "level")
    levels = counted.withColumn("level", F.when(F.col("charge"), F.col("level")).otherwise(F.col("level") + 1))
    before = with_previous_row(levels, [*same, "level"], order, [*order, "charge"], "_before")
    return (before.where(~F.col("charge") & F.col("_before.charge"))
            .select("account_number", "amount", F.col("_before.day").alias("charge_date"),
                    F.col("_before.src_file").alias("charge_file"), F.col("_before.src_line").alias("charge_line"),
                    F.col("day").alias("credit_date"), F.col("src_file").alias("credit_file"),
                    F.col("src_line").alias("credit_line")))
