"""Ingest: bind raw records to typed tables and quarantine what fails.

Every check is a column expression, so valid and quarantined rows come from
one scan with no Python in the row path.  A quarantined row keeps its file
and line, plus the name of the first check it failed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_integer_text, parse_int64
from ledgerloom.functions.dates import strict_txn_date
from ledgerloom.operators.catalogs import validate_catalogs
from ledgerloom.operators.positions import key_problem
from ledgerloom.operators.store import BULK_COMPRESSION
from ledgerloom.session import scratch_path
from ledgerloom.sources.files import (
    POSITION_FILE_HEADER,
    POSITION_FILE_SCHEMA,
    PRODUCT_FILE_SCHEMA,
    TXN_FILE_HEADER,
    TXN_FILE_SCHEMA,
    read_csv_by_position,
    read_txn_files,
)
from ledgerloom.sources.tables import read_parquet_or_empty, read_table, table_columns

TXN_COLUMNS = ["account_number", "txn_date", "txn_type", "amount", "src_file", "src_line", "received_at"]
# Transaction type codes a dated transaction may carry.
TXN_TYPES = ("D", "c", "C")
# Product transaction type codes.
PRODUCT_TXN_TYPES = ("D", "C")


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that is not true, else null."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


@contextmanager
def open_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let a task keep a file open in each of so many partition folders, instead of sorting its rows by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def write_checked(tagged: DataFrame, columns: list[str], typed: dict[str, Column], out_dir: str,
                  quarantine_only: Sequence[str] = ()) -> DataFrame:
    """Write every row once, partitioned by outcome, and return the valid rows.

    ``tagged`` carries a ``reason`` (null when valid).  ``typed`` gives the
    typed value of columns that change type; a quarantined row keeps their
    original text in ``raw_<column>`` instead.  ``quarantine_only`` columns
    (such as the raw line) are kept for quarantined rows only.  One scan of
    the input feeds both outcomes, so ingest reads its input once however
    large it is.  Typed values are computed only for valid rows, so a
    malformed value never fails the job.
    """
    ok = F.col("reason").isNull()
    out = tagged.select(
        *[F.when(ok, typed[c]).alias(c) if c in typed else F.col(c) for c in columns],
        *[F.when(~ok, F.col(c)).alias(f"raw_{c}") for c in typed],
        *[F.when(~ok, F.col(c)).alias(c) for c in quarantine_only],
        "reason", F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"))
    with open_writers(tagged.sparkSession, 2):  # valid and quarantine
        (out.write.mode("errorifexists").option("compression", BULK_COMPRESSION)
         .partitionBy("outcome").parquet(out_dir))
    schema = out.schema
    written = tagged.sparkSession.read.schema(schema).option("basePath", out_dir).parquet(out_dir)
    return written.where(F.col("outcome") == "valid").select(*columns)


# --- dated transactions -----------------------------------------------------

def validate_txns(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid transactions, and the rest with the first failed check.

    Checks, in order: account (present and not empty), date (``ddMMMyyyy``
    with an upper-case month and a real day), type (exactly D, c or C),
    amount (integer text within 64 bits).  Account text is not trimmed.
    """
    tagged = tag_txns(txns)
    valid = (tagged.where(F.col("reason").isNull())
             .withColumn("txn_date", strict_txn_date("txn_date"))
             .withColumn("amount", parse_int64("amount"))
             .select(*TXN_COLUMNS))
    return valid, tagged.where(F.col("reason").isNotNull())


def tag_txns(txns: DataFrame) -> DataFrame:
    """Transactions with ``reason``: the first failed check, null when valid."""
    acct = F.col("account_number")
    return txns.withColumn("reason", first_failure([
        ("account", acct.isNotNull() & (acct != "")),
        ("date", strict_txn_date("txn_date").isNotNull()),
        ("type", F.col("txn_type").isin(*TXN_TYPES)),
        ("amount", is_integer_text("amount")),
    ]))


TXN_CSV_INGEST_SQL = """
SELECT account_number, CAST(strptime(txn_date, '%d%b%Y') AS DATE) AS txn_date, txn_type,
       TRY_CAST(amount AS BIGINT) AS amount, src_file, src_line, received_at
FROM txn_records
WHERE account_number IS NOT NULL AND account_number <> ''
  AND regexp_full_match(txn_date, '[0-9]{2}(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}')
  AND try_strptime(txn_date, '%d%b%Y') IS NOT NULL
  AND txn_type IN ('D', 'c', 'C')
  AND regexp_full_match(amount, '[+-]?[0-9]+') AND TRY_CAST(amount AS BIGINT) IS NOT NULL
"""


def txn_csv_ingest(spark: SparkSession, base_dir: str | None, out_dir: str | None = None,
                   landing: str | None = None) -> DataFrame:
    """Bind dated transactions to a typed table, quarantining invalid rows.

    They come from the CSV files of ``landing`` (a folder or glob) if given,
    else from the table of a data folder.
    """
    tagged = tag_txns(read_txn_files(spark, landing) if landing else read_table(spark, base_dir, "txn_records"))
    typed = {"txn_date": strict_txn_date("txn_date"), "amount": parse_int64("amount")}
    return write_checked(tagged, TXN_COLUMNS, typed, out_dir or scratch_path(spark, "txn-ingest"))


# --- raw text lines -----------------------------------------------------------

HEADER_LINE = ",".join(TXN_FILE_HEADER)


def strip_line_end(value: str | Column = "value") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, "\r$", "")


def tag_txn_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their four text fields and a ``reason`` for short lines.

    A trailing carriage return is dropped and lines equal to the header are
    skipped.  The rest split on every comma with no quoting: pieces 1 to 4
    are account, date, type and amount as written, later pieces are ignored,
    and a line with fewer than four pieces (blank and junk lines included)
    gets the reason ``fields``.
    """
    body = lines.withColumn("_line", strip_line_end("value")).where(F.col("_line") != HEADER_LINE)
    pieces = F.split(F.col("_line"), ",", -1)
    names = ("account", "txn_date", "txn_type", "amount")
    return (body.withColumn("_p", pieces)
            .select("src_file", "line_no", "value",
                    *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(names)],
                    F.when(F.size("_p") < 4, F.lit("fields")).alias("reason")))


TXN_LINE_COLUMNS = ["src_file", "line_no", "account", "txn_date", "txn_type", "amount"]


def parse_txn_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four text fields per line, and the short lines with file, line number and reason."""
    tagged = tag_txn_lines(lines)
    return (tagged.where(F.col("reason").isNull()).select(*TXN_LINE_COLUMNS),
            tagged.where(F.col("reason").isNotNull()).select("src_file", "line_no", "value", "reason"))


TXN_TEXT_INGEST_SQL = """
WITH l AS (SELECT src_file, line_no, regexp_replace(value, '\r$', '') AS line FROM txn_lines),
p AS (SELECT src_file, line_no, string_split(line, ',') AS f FROM l
      WHERE line <> 'Dummy_ID,Date_of_Txn,Transaction_Type,Amount')
SELECT src_file, line_no, f[1] AS account, f[2] AS txn_date, f[3] AS txn_type, f[4] AS amount
FROM p WHERE len(f) >= 4
"""


def txn_text_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw transaction lines into four text fields; quarantine short lines."""
    tagged = tag_txn_lines(read_table(spark, base_dir, "txn_lines"))
    return write_checked(tagged, TXN_LINE_COLUMNS, {}, out_dir or scratch_path(spark, "txn-text-ingest"),
                         quarantine_only=["value"])


def read_lines_as_csv(lines: DataFrame, header: tuple[str, ...] = TXN_FILE_HEADER) -> DataFrame:
    """Lines of CSV files whose line 1 is a header, parsed with quoting.

    Line 1 of each file is dropped whatever it holds and the columns are
    always named by ``header``.  Blank lines are skipped.  A quoted field
    keeps its commas (a doubled quote inside it is one quote); missing and
    empty fields are null; extra fields drop.
    """
    schema = ", ".join(f"{name} string" for name in header)
    line = strip_line_end("value")
    return (lines.where(F.col("line_no") != 1)
            .withColumn("_line", line)
            .where(F.trim(F.col("_line")) != "")
            .select("src_file", "line_no",
                    F.from_csv(F.col("_line"), schema, {"escape": '"'}).alias("_r"))
            .select("src_file", "line_no", *[F.col(f"_r.{name}") for name in header]))


def txn_header_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transaction files read as CSV with a header line, all columns text."""
    return read_lines_as_csv(read_table(spark, base_dir, "txn_lines"))


# --- landing files, once each -----------------------------------------------------

TXN_LOAD_SCHEMA = ("src_file string, value string, account_number string, txn_date date, txn_type string, "
                   "amount bigint, reason string, outcome string")


def classify_txn_lines(lines: DataFrame) -> DataFrame:
    """Every line of transaction files with its ``outcome``: header, blank, loaded or rejected.

    Fields are bound by position and may be quoted.  Loaded lines carry typed
    fields, rejected ones their text and the first check they failed.
    """
    line = F.col("_line")
    parsed = F.from_csv(line, TXN_FILE_SCHEMA, {"escape": '"'})
    kind = F.when(line == HEADER_LINE, "header").when(~line.rlike(r"\S"), "blank")
    tagged = tag_txns(lines.withColumn("_line", strip_line_end("value")).withColumn("_kind", kind)
                      .withColumn("_r", F.when(F.col("_kind").isNull(), parsed))
                      .select("src_file", "value", "_kind", "_r.*"))
    outcome = F.coalesce("_kind", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected"))
    loaded, rejected = F.col("outcome") == "loaded", F.col("outcome") == "rejected"
    return tagged.withColumn("outcome", outcome).select(
        "src_file", F.when(rejected, F.col("value")).alias("value"),
        *[F.when(loaded, typed).alias(name) for name, typed in (
            ("account_number", F.col("account_number")), ("txn_date", strict_txn_date("txn_date")),
            ("txn_type", F.col("txn_type")), ("amount", parse_int64("amount")))],
        F.when(rejected, F.col("reason")).alias("reason"), "outcome")


def load_txn_files(spark: SparkSession, landing: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the transaction files of ``landing`` that are new, and return every file's control totals.

    ``<out_dir>/lines`` gets the typed rows (``outcome=loaded``) and the
    quarantine (``outcome=rejected``).  The file stream's log in
    ``<out_dir>/progress`` remembers files, so a rerun, also after a stop,
    loads none twice.  Per file: its lines, how many were headers, blank,
    loaded and rejected, and the sum of the loaded amounts.
    """
    # Files that arrive late with an old date count too, hence the age limit of a century.
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = (reader.text(landing)
             .select("value", F.col("_metadata.file_path").alias("src_file")))
    (classify_txn_lines(lines).writeStream.format("parquet").partitionBy("outcome")
     .option("path", f"{out_dir}/lines").option("checkpointLocation", f"{out_dir}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    written = read_parquet_or_empty(spark, f"{out_dir}/lines", TXN_LOAD_SCHEMA)
    return written.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.count_if(F.col("outcome") == kind).alias(f"{kind}_lines")
          for kind in ("header", "blank", "loaded", "rejected")],
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_total"))


# --- positions and product transactions ---------------------------------------

POSITION_CSV_INGEST_SQL = """
SELECT * FROM positions WHERE acct_key IS NOT NULL AND posn IS NOT NULL
  AND NOT contains(acct_key, '_') AND NOT contains(posn, '_')
"""


def position_csv_ingest(spark: SparkSession, base_dir: str | None, out_dir: str | None = None,
                        landing: str | None = None) -> DataFrame:
    """Keep position records of a table, or of CSV files, that can be keyed; quarantine the others."""
    records = (read_csv_by_position(spark, landing, POSITION_FILE_SCHEMA) if landing
               else read_table(spark, base_dir, "positions"))
    tagged = records.withColumn("reason", key_problem())
    return write_checked(tagged, records.columns, {}, out_dir or scratch_path(spark, "position-ingest"))


# A quoted field, with doubled quotes inside.
_QUOTED = '"([^"]|"")*"'


def classify_position_lines(lines: DataFrame) -> DataFrame:
    """Lines of position files, headers and blank ones left out, with their four fields and a ``reason``.

    Fields are bound by position and may be quoted; an empty one is null and
    further ones are ignored.  ``reason`` is null for accepted lines: those
    with four fields whose account and position can form a key.
    """
    line = F.col("_line")
    header = ",".join(POSITION_FILE_HEADER)
    body = lines.withColumn("_line", strip_line_end("value")).where((line != header) & line.rlike(r"\S"))
    names = [field.split(" ")[0] for field in POSITION_FILE_SCHEMA.split(", ")]
    fields = body.withColumn("_r", F.from_csv(line, POSITION_FILE_SCHEMA, {"escape": '"'}))
    bound = fields.select(*lines.columns, "_line", *[F.nullif(F.col(f"_r.{name}"), F.lit("")).alias(name) for name in names])
    commas = F.length(F.regexp_replace(F.regexp_replace(line, _QUOTED, ""), "[^,]", ""))
    short = F.when(commas < len(names) - 1, "fields")
    return bound.withColumn("reason", F.coalesce(short, key_problem())).drop("_line")


def tag_product_txns(txns: DataFrame) -> DataFrame:
    """Product transactions with ``reason``: the first failed check, null when valid."""
    acct = F.col("acct_key")
    return txns.withColumn("reason", first_failure([
        ("account", acct.isNotNull() & (acct != "")),
        ("type", F.col("txn_type").isin(*PRODUCT_TXN_TYPES)),
        ("amount", is_integer_text("amount")),
    ]))


PRODUCT_TXN_INGEST_SQL = """
SELECT acct_key, pp_code, txn_type, TRY_CAST(amount AS BIGINT) AS amount FROM product_txns
WHERE acct_key IS NOT NULL AND acct_key <> '' AND txn_type IN ('D', 'C')
  AND regexp_full_match(amount, '[+-]?[0-9]+') AND TRY_CAST(amount AS BIGINT) IS NOT NULL
"""


def product_txn_ingest(spark: SparkSession, base_dir: str | None, out_dir: str | None = None,
                       landing: str | None = None) -> DataFrame:
    """Bind product transactions of a table, or of CSV files, to a typed table, quarantining invalid rows."""
    txns = (read_csv_by_position(spark, landing, PRODUCT_FILE_SCHEMA) if landing
            else read_table(spark, base_dir, "product_txns"))
    tagged = tag_product_txns(txns)
    return write_checked(tagged, ["acct_key", "pp_code", "txn_type", "amount"],
                         {"amount": parse_int64("amount")}, out_dir or scratch_path(spark, "product-ingest"))


# --- catalogs -------------------------------------------------------------------

def source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(source_table, columns)`` of every table that a catalog maps, read from table footers only."""
    named = read_table(spark, base_dir, "mapping_catalogs").select("source_table").dropna().distinct().collect()
    rows = [(name, table_columns(spark, base_dir, name)) for name, in named]
    return spark.createDataFrame(rows, "source_table string, columns array<string>")


def catalog_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each mapping catalog is usable with its source table, and if not why."""
    return validate_catalogs(read_table(spark, base_dir, "mapping_catalogs"),
                             source_columns(spark, base_dir))
