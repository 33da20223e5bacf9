"""Keyed loads: positions and monthly balances written as cells with markers.

Each job computes the cells of every batch as one set-based plan (no loop
over accounts), writes them to a :class:`CellStore` and then writes the
completion markers, and returns the table as readers now see it.  A job
that stops midway leaves the earlier state visible; running it again
finishes the load, and running it once more changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_integer_text
from ledgerloom.functions.dates import month_label, year_label
from ledgerloom.functions.keys import joined_key, stable_row_key
from ledgerloom.operators.catalogs import apply_catalog, read_catalog, validate_catalogs
from ledgerloom.operators.cells import tall_cells, to_cells
from ledgerloom.operators.ledger import ledger_totals
from ledgerloom.operators.positions import batch_winners, split_usable
from ledgerloom.operators.store import CellStore
from ledgerloom.plans.ingest import TXN_LINE_COLUMNS, source_columns, tag_txn_lines
from ledgerloom.plans.ledger import AMOUNT_SQL
from ledgerloom.plans.positions import (
    CATALOG_BY_ACCOUNT,
    WIDE_STATE_SQL,
    WIDE_WINNERS_SQL,
    wide_batch_cells,
)
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_table

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
MONTHLY_FAMILY = "monthly"


def _store_dir(spark: SparkSession, store_dir: str | None, label: str) -> str:
    return store_dir or scratch_path(spark, label)


# --- positions ------------------------------------------------------------------

# The wide-layout loads end in the state of applying every batch in order.
POSITION_UPSERT_LOAD_SQL = WIDE_STATE_SQL
ACCOUNT_ATOMIC_LOAD_SQL = WIDE_STATE_SQL

POSITION_BULK_LOAD_SQL = f"""
WITH {WIDE_WINNERS_SQL},
c AS (
  SELECT batch_id, acct_key || '_' || posn || '_0_account_number' AS row_key, 'account_number' AS qualifier,
         acct_key AS value FROM winners
  UNION ALL SELECT batch_id, acct_key || '_' || posn || '_1_amount', 'amount', amount FROM winners
  WHERE amount IS NOT NULL
  UNION ALL SELECT batch_id, acct_key || '_' || posn || '_2_position', 'position', posn FROM winners
  UNION ALL SELECT batch_id, acct_key || '_' || posn || '_3_pp_code', 'pp_code', pp_code FROM winners
  WHERE pp_code IS NOT NULL)
SELECT row_key, 'position' AS family, qualifier, value FROM c
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC) = 1
"""

POSITION_CATALOG_LOAD_SQL = """
WITH winners AS (
  SELECT * FROM positions WHERE acct_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, acct_key ORDER BY seq DESC) = 1),
c AS (
  SELECT batch_id, acct_key AS row_key, 'POSN' AS qualifier, posn AS value FROM winners WHERE posn IS NOT NULL
  UNION ALL SELECT batch_id, acct_key, 'PP_CODE', pp_code FROM winners WHERE pp_code IS NOT NULL
  UNION ALL SELECT batch_id, acct_key, 'AMOUNT', amount FROM winners WHERE amount IS NOT NULL)
SELECT row_key, 'position' AS family, qualifier, value FROM c
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY batch_id DESC) = 1
"""


def load_wide(spark: SparkSession, records: DataFrame, store_dir: str) -> CellStore:
    """Upsert position batches into the wide layout of ``store_dir`` and mark them."""
    valid, bad = split_usable(records)
    store = CellStore(spark, store_dir, target="wide")
    store.load(wide_batch_cells(valid), quarantined=bad)
    return store


def position_upsert_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert every position batch in the wide layout; one marker per batch and account."""
    store = load_wide(spark, read_table(spark, base_dir, "positions"),
                      _store_dir(spark, store_dir, "wide-store"))
    return store.visible().select(*CELL_COLUMNS)


def position_load_markers(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the wide-layout load and return the completion markers it appended after its cells."""
    store = load_wide(spark, read_table(spark, base_dir, "positions"),
                      _store_dir(spark, store_dir, "marked-store"))
    return store.marks().select("target", "batch_id", "acct_key", "cell_count")


def account_atomic_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Wide-layout load in which each account's cells of a batch appear together.

    Cells of a try are only visible through that try's marker for the batch
    and account, and each marker is written once, after the cells; a rerun
    after a stop skips marked pairs and writes the rest under a new try.
    """
    store = load_wide(spark, read_table(spark, base_dir, "positions"),
                      _store_dir(spark, store_dir, "atomic-store"))
    return store.visible().select(*CELL_COLUMNS)


def position_bulk_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bulk-load position batches in the tall layout, cells staged in key order."""
    valid, bad = split_usable(read_table(spark, base_dir, "positions"))
    winners = batch_winners(valid, ["acct_key", "posn"])
    store = CellStore(spark, _store_dir(spark, store_dir, "tall-store"), target="tall")
    store.load(tall_cells(winners, carry=("batch_id", "acct_key")), sort=True, quarantined=bad)
    return store.visible().select(*CELL_COLUMNS)


def position_catalog_load(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                          catalog_name: str = CATALOG_BY_ACCOUNT, ranges: int | None = None) -> DataFrame:
    """Load positions through a catalog keyed by account; one position per account survives.

    The catalog is validated before anything is written.  Within a batch
    the highest-sequence record of an account wins whatever its position.
    ``ranges`` writes the cells as that many sorted key ranges, the way a
    new keyed table is pre-split; by default Spark sizes the ranges.
    """
    catalogs = read_table(spark, base_dir, "mapping_catalogs")
    check = validate_catalogs(catalogs.where(F.col("catalog_name") == catalog_name),
                              source_columns(spark, base_dir)).first()
    if check is None or not check["valid"]:
        raise ValueError(f"catalog {catalog_name!r} is not usable: {None if check is None else check['reason']}")
    catalog = read_catalog(catalogs, catalog_name)
    records = read_table(spark, base_dir, "positions")
    valid, bad = split_usable(records, ("acct_key",), sep=None)
    winners = batch_winners(valid, ["acct_key"]).persist()  # both the cells and the markers need them
    cells = apply_catalog(winners, catalog, carry=("batch_id", "acct_key"))
    store = CellStore(spark, _store_dir(spark, store_dir, "catalog-store"), target="catalog")
    store.load(cells, quarantined=bad, ranges=ranges, pairs=winners.select("batch_id", "acct_key"))
    winners.unpersist()
    return store.visible().select(*CELL_COLUMNS)


def generic_load(spark: SparkSession, records: DataFrame, store_dir: str,
                 key_parts: tuple[str, ...] = ("acct_key", "posn"), sep: str = "_",
                 family: str = "position", order: tuple[str, str] = ("batch_id", "seq")) -> CellStore:
    """Upsert records of any schema in the generic layout and mark each batch and account.

    Every column other than the ``order`` pair (batch, sequence) becomes a
    cell qualified by its upper-cased name, under the key parts joined by
    ``sep``.  With a separator, key parts holding it are quarantined; with
    ``sep=""`` only null key parts are.  Within a batch the highest sequence
    per row key wins; a null field writes no cell.  The first key part is
    the account the markers are kept for.
    """
    batch_col, seq_col = order
    fields = [(c.upper(), c) for c in records.columns if c not in order]
    valid, bad = split_usable(records, key_parts, sep or None)
    keyed = valid.withColumn("_rk", joined_key(*key_parts, sep=sep))
    winners = batch_winners(keyed, ["_rk"], batch_col=batch_col, order_col=seq_col)
    cells = to_cells(winners.withColumn("batch_id", F.col(batch_col)).withColumn("_acct", F.col(key_parts[0])),
                     F.col("_rk"), family, fields, carry=("batch_id", "_acct"))
    store = CellStore(spark, store_dir, target="generic")
    store.load(cells.withColumnRenamed("_acct", "acct_key"), quarantined=bad)
    return store


def generic_row_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert positions keyed ``{acct_key}_{posn}``, one cell per field name; unusable rows are set aside."""
    store = generic_load(spark, read_table(spark, base_dir, "positions"), _store_dir(spark, store_dir, "generic-store"))
    return store.visible().select(*CELL_COLUMNS)


def generic_row_upsert_joined_key(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert positions keyed by account and position with no separator; coinciding keys compete as one."""
    store = generic_load(spark, read_table(spark, base_dir, "positions"),
                         _store_dir(spark, store_dir, "joined-key-store"), sep="")
    return store.visible().select(*CELL_COLUMNS)


# --- monthly balances -----------------------------------------------------------------

def monthly_cells(balances: DataFrame, account: str = "account_number") -> DataFrame:
    """Four cells per balance in family ``monthly``, under a stable row key.

    The row key hashes account, year and month, so it is the same on every
    run and differs between balances (no clock, no collisions in practice).
    """
    key = stable_row_key(account, "year", "month")
    fields = [("account_number", F.col(account)), ("Month", F.col("month")),
              ("Year", F.col("year")), ("Total_Balance", F.col("balance").cast("string"))]
    return to_cells(balances.withColumn("acct_key", F.col(account)), key, MONTHLY_FAMILY, fields,
                    carry=("acct_key",))


MONTHLY_BALANCE_CELLS_SQL = f"""
WITH b AS (
  SELECT account_number, substring(txn_date, 3, 3) AS month, substring(txn_date, 6, 4) AS year,
         CAST(sum(CASE WHEN txn_type = 'D' THEN {AMOUNT_SQL} ELSE 0 END)
            - sum(CASE WHEN txn_type = 'c' THEN {AMOUNT_SQL} ELSE 0 END) AS BIGINT) AS balance
  FROM txn_records WHERE account_number IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, sha256(to_json([account_number, year, month])) AS row_key FROM b)
SELECT row_key, 'monthly' AS family, 'account_number' AS qualifier, account_number AS value FROM k
UNION ALL SELECT row_key, 'monthly', 'Month', month FROM k
UNION ALL SELECT row_key, 'monthly', 'Year', year FROM k
UNION ALL SELECT row_key, 'monthly', 'Total_Balance', CAST(balance AS VARCHAR) FROM k
"""


def monthly_balance_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly balances of dated transactions as cells of the monthly layout."""
    txns = (read_table(spark, base_dir, "txn_records")
            .where(F.col("account_number").isNotNull() & F.col("txn_date").isNotNull())
            .withColumn("month", month_label("txn_date")).withColumn("year", year_label("txn_date")))
    balances = ledger_totals(txns, ["account_number", "month", "year"])
    return monthly_cells(balances).select(*CELL_COLUMNS)


def parse_balance_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transaction lines ready to total, and malformed lines with a reason.

    A line is malformed when it has fewer than four fields, or when its type
    is exactly D or c and its amount is not integer text.  It is kept as it
    was written.
    """
    bad_amount = F.col("txn_type").isin("D", "c") & ~is_integer_text("amount")
    tagged = tag_txn_lines(lines).withColumn("reason", F.coalesce("reason", F.when(bad_amount, "amount")))
    return (tagged.where(F.col("reason").isNull()).select(*TXN_LINE_COLUMNS),
            tagged.where(F.col("reason").isNotNull()).select("src_file", "line_no", "value", "reason"))


MONTHLY_BALANCE_LOAD_SQL = """
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM txn_lines),
p AS (SELECT string_split(line, ',') AS f FROM l WHERE line <> 'Dummy_ID,Date_of_Txn,Transaction_Type,Amount'),
g AS (SELECT f[1] AS a, f[2] AS d, f[3] AS t, f[4] AS amt FROM p WHERE len(f) >= 4),
ok AS (SELECT * FROM g WHERE NOT (t IN ('D', 'c') AND NOT coalesce(regexp_full_match(amt, '[+-]?[0-9]+')
                                                              AND TRY_CAST(amt AS BIGINT) IS NOT NULL, false))),
b AS (SELECT a, substring(d, 3, 3) AS month, substring(d, 6, 4) AS year,
             CAST(sum(CASE WHEN t = 'D' THEN TRY_CAST(amt AS BIGINT) ELSE 0 END)
                - sum(CASE WHEN t = 'c' THEN TRY_CAST(amt AS BIGINT) ELSE 0 END) AS BIGINT) AS balance
      FROM ok GROUP BY 1, 2, 3),
k AS (SELECT *, sha256(to_json([a, year, month])) AS row_key FROM b)
SELECT row_key, 'monthly' AS family, 'account_number' AS qualifier, a AS value FROM k
UNION ALL SELECT row_key, 'monthly', 'Month', month FROM k
UNION ALL SELECT row_key, 'monthly', 'Year', year FROM k
UNION ALL SELECT row_key, 'monthly', 'Total_Balance', CAST(balance AS VARCHAR) FROM k
"""


def monthly_balance_load(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                         batch_id: int = 1) -> DataFrame:
    """Text lines to monthly balances, bulk-loaded as one unit in the monthly layout."""
    good, bad = parse_balance_lines(read_table(spark, base_dir, "txn_lines"))
    periods = (good.withColumn("month", month_label("txn_date"))
                   .withColumn("year", year_label("txn_date")))
    balances = ledger_totals(periods, ["account", "month", "year"])
    cells = monthly_cells(balances, account="account").withColumn("batch_id", F.lit(batch_id))
    store = CellStore(spark, _store_dir(spark, store_dir, "monthly-store"), target="monthly", unit="load")
    store.load(cells, sort=True, quarantined=bad)
    return store.visible().select(*CELL_COLUMNS)
