"""Streaming ledger jobs: live balances and counts, validation, closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import midnight_utc, strict_txn_date
from ledgerloom.operators.ledger import debit_credit_columns, ledger_totals, with_period
from ledgerloom.plans.ingest import validate_txns
from ledgerloom.sources.files import TXN_FILE_SCHEMA, TXN_RECORD_SCHEMA, as_txn_records
from ledgerloom.streaming.sinks import EpochTable

PERIOD_KEYS = ["account_number", "month", "year"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def txn_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int = 1,
               fmt: str = "parquet") -> DataFrame:
    """Transaction records arriving as files, oldest file first.

    ``parquet`` files carry the record columns.  ``csv`` files are landing
    files with a header line and four fields bound by position; the record
    gets the file it came from as ``src_file`` and the file's arrival
    (modification) time as ``received_at``, and no line number.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(TXN_RECORD_SCHEMA).parquet(landing_glob)
    if fmt != "csv":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return as_txn_records(reader.schema(TXN_FILE_SCHEMA).option("header", True).option("enforceSchema", True)
                          .csv(landing_glob))


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB unless the session chose a provider.

    Per-account monthly state grows with the number of accounts, so it
    should live on local disk with checkpointed changelogs, not on the heap.
    Counting the state's rows is left out, as it looks up every key once more.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for key, value in ROCKSDB_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _run(df: DataFrame, mode: str, sink, checkpoint_dir: str) -> None:
    query = (df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _compacting_writer(table: EpochTable, keys: list[str], compact_every: int | None):
    """The table's epoch writer, compacting its changelog after every ``compact_every`` epochs."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch, epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            table.compact(keys)
    return write


def monthly_balance_updates(txns: DataFrame) -> DataFrame:
    """Running debit minus credit per account, month and year, updated per micro-batch."""
    debit, credit = debit_credit_columns()
    return (with_period(txns).groupBy(*PERIOD_KEYS)
            .agg(F.sum(debit).alias("_d"), F.sum(credit).alias("_c"))
            .select(*PERIOD_KEYS, (F.col("_d") - F.col("_c")).alias("balance")))


def run_monthly_balance(spark: SparkSession, landing_glob: str, out_dir: str,
                        max_files_per_trigger: int = 1, compact_every: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Keep monthly balances current as files arrive; late rows restate their month.

    Each micro-batch emits the balances it changed; the table holds, per
    period, the latest emitted balance.  ``compact_every`` folds the
    changelog into a snapshot after that many epochs, keeping reads short.
    Returns the table after all available files are processed.
    """
    _use_rocksdb_state(spark)
    table = EpochTable(spark, f"{out_dir}/balances",
                       "account_number string, month string, year string, balance bigint")
    _run(monthly_balance_updates(txn_stream(spark, landing_glob, max_files_per_trigger, fmt)), "update",
         _compacting_writer(table, PERIOD_KEYS, compact_every), f"{out_dir}/_checkpoint")
    return table.latest_by_key(PERIOD_KEYS).select(*PERIOD_KEYS, "balance")


def run_monthly_txn_count(spark: SparkSession, landing_glob: str, out_dir: str,
                          max_files_per_trigger: int = 1, compact_every: int | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Keep per-month transaction counts per account current as files arrive.

    Each micro-batch appends what it adds to the counts, and a count is the
    sum of what was added, so no state grows with the accounts.  A replayed
    micro-batch replaces what it added before.  ``compact_every`` folds the
    changelog into a snapshot after that many epochs.
    Returns the counts after all available files are processed.
    """
    keys = ["month", "year", "account_number"]
    table = EpochTable(spark, f"{out_dir}/counts",
                       "month string, year string, account_number string, txn_count bigint")

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write(with_period(batch).groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count")), epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            table.compact(keys, totals=True)

    _run(txn_stream(spark, landing_glob, max_files_per_trigger, fmt), "append", write, f"{out_dir}/_checkpoint")
    return table.total_by_key(keys).select(*keys, "txn_count")


VALID_TXN_SCHEMA = ("account_number string, txn_date date, txn_type string, amount bigint, "
                    "src_file string, src_line bigint, received_at timestamp")


def run_txn_quarantine(spark: SparkSession, landing_glob: str, out_dir: str,
                       max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Validate arriving transactions: valid rows to a typed table, the rest to quarantine."""
    valid_table = EpochTable(spark, f"{out_dir}/valid", VALID_TXN_SCHEMA)
    bad_table = EpochTable(spark, f"{out_dir}/quarantine", TXN_RECORD_SCHEMA + ", reason string")

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each output reads the micro-batch's files, which costs less than keeping all its rows for the second.
        valid, bad = validate_txns(batch)
        bad_table.write(bad, epoch_id)
        valid_table.write(valid, epoch_id)

    _run(txn_stream(spark, landing_glob, max_files_per_trigger, fmt), "append", write, f"{out_dir}/_checkpoint")
    return valid_table.rows()


def run_txn_once(spark: SparkSession, landing_glob: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Pass on each transaction line once, however often and in whichever micro-batch it arrives.

    Copies of a line (``src_file`` and ``src_line``) share their arrival time,
    so a micro-batch only meets the lines passed on before for its own arrival
    days, read from the output itself.  Nothing else is remembered, no line is
    ever late, and the output holds each line once across restarts.  Lines
    without a file or number can't be told apart and all pass.

    The output has a folder for each arrival month, named by ``arrived``, so
    that its folders stay few; the days in ``day`` let a read skip the rest of a month.
    """
    line = ["src_file", "src_line"]
    passed = EpochTable(spark, f"{out_dir}/lines", TXN_RECORD_SCHEMA + ", day date, arrived date")
    numbered = F.col("src_file").isNotNull() & F.col("src_line").isNotNull()

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = (batch.withColumn("day", F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date")))
                 .withColumn("arrived", F.trunc("day", "month")))
        found = batch.groupBy("day").agg(F.bool_and(numbered).alias("numbered")).collect()  # one row a calendar day
        days = [r["day"] for r in found]
        # Folders of single days, without a ``day`` in their rows, are from earlier versions.
        before = (passed.rows(before_epoch=epoch_id)
                  .where(F.trunc("arrived", "month").isin([*{day.replace(day=1) for day in days}]))
                  .where(F.col("day").isin(days) | F.col("day").isNull()).select(*line))
        lines = batch.where(numbered).dropDuplicates(line).join(before, line, "left_anti").select(*batch.columns)
        if not all(r["numbered"] for r in found):
            lines = lines.unionByName(batch.where(~numbered))
        # Gathered by month, so that a month gets few files however many tasks there are.
        passed.write(lines.hint("rebalance", "arrived"), epoch_id, by=["arrived"])

    _run(txn_stream(spark, landing_glob, max_files_per_trigger), "append", write, f"{out_dir}/_checkpoint")
    return passed.rows().drop("day", "arrived")


def first_open_day(watermark: F.Column) -> F.Column:
    """First day of the month that is still open at a watermark: earlier months ended at or before it, in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(watermark) / 86400).cast("int")), "month")


def run_closed_month_balances(spark: SparkSession, landing_glob: str, out_dir: str,
                              lateness_days: int = 30, max_files_per_trigger: int = 1,
                              fmt: str = "parquet") -> DataFrame:
    """Monthly balances that close once the stream is ``lateness_days`` past a month's end.

    The watermark of a micro-batch is the latest transaction date seen in
    earlier micro-batches minus the allowance.  A row whose month ended at
    or before that watermark arrives too late: it is set aside in a
    ``late`` table and counted nowhere.  Other rows are summed per account,
    month and year within the micro-batch (partially, before any shuffle)
    and the partial sums are appended; a month's balance is the sum of its
    partials, and ``closed`` says whether the final watermark has passed
    the month's end.  Rows without a valid date cannot be placed in a
    month and go to an ``undated`` table.  Each micro-batch writes through
    :class:`EpochTable`, so a replay after a failure changes nothing.

    Spark's own watermark only guarantees that state is evicted, not that
    every late row is dropped, hence the explicit rule.
    """
    partials = EpochTable(spark, f"{out_dir}/partials",
                          "account_number string, month string, year string, debit bigint, credit bigint")
    late = EpochTable(spark, f"{out_dir}/late", TXN_RECORD_SCHEMA)
    undated = EpochTable(spark, f"{out_dir}/undated", TXN_RECORD_SCHEMA)
    record = [c.split(" ")[0] for c in TXN_RECORD_SCHEMA.split(", ")]
    clock = EpochTable(spark, f"{out_dir}/clock", "max_event_time timestamp")
    allowance = F.expr(f"INTERVAL {int(lateness_days)} DAYS")

    # The latest date of earlier micro-batches, in seconds: read once per (re)start, then kept up to date here.
    seen: list[int | None] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        if not seen:
            seen.append(clock.rows(before_epoch=epoch_id).agg(F.unix_seconds(F.max("max_event_time"))).first()[0])
        placed = with_period(batch).withColumn("_date", strict_txn_date("txn_date"))
        on_time = F.col("_date").isNotNull()
        if seen[0] is not None:
            first_day = first_open_day(F.timestamp_seconds(F.lit(seen[0])) - allowance)
            on_time = F.coalesce(F.col("_date") >= first_day, F.lit(False))
        partials.write(ledger_totals(placed.where(on_time), PERIOD_KEYS)
                       .select(*PERIOD_KEYS, "debit", "credit"), epoch_id)
        aside = placed.where(~on_time).persist()  # as a rule few rows
        try:
            undated.write(aside.where(F.col("_date").isNull()).select(*record), epoch_id)
            late.write(aside.where(F.col("_date").isNotNull()).select(*record), epoch_id)
        finally:
            aside.unpersist()
        day = placed.agg(F.max(F.unix_date("_date"))).first()[0]  # reads the dates alone
        latest = None if day is None else day * 86400
        clock.write(spark.range(1, numPartitions=1).select(
            F.timestamp_seconds(F.lit(latest).cast("long")).alias("max_event_time")), epoch_id)
        seen[0] = max((t for t in (seen[0], latest) if t is not None), default=None)

    _run(txn_stream(spark, landing_glob, max_files_per_trigger, fmt), "append", write, f"{out_dir}/_checkpoint")
    latest = clock.rows().agg(F.max("max_event_time")).first()[0]
    final_watermark = F.lit(latest) - allowance if latest is not None else F.lit(None).cast("timestamp")
    month_end = midnight_utc(F.add_months(F.to_date(F.concat(F.lit("01"), "month", "year"), "ddMMMyyyy"), 1))
    return (partials.rows().groupBy(*PERIOD_KEYS)
            .agg(F.sum("debit").alias("_d"), F.sum("credit").alias("_c"))
            .select(*PERIOD_KEYS, (F.col("_d") - F.col("_c")).alias("balance"),
                    F.coalesce(month_end <= final_watermark, F.lit(False)).alias("closed")))
