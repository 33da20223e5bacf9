"""Queries over position records (``positions``) and their keyed cells.

Positions arrive in load batches; ``(batch_id, seq)`` orders them.  The
layouts are: wide (row key ``{acct}_{posn}``, qualifiers pp_code, position,
amount), tall (one row key per field), generic (qualifiers named after the
fields) and catalog (keyed by account alone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import parse_padded_decimal
from ledgerloom.functions.keys import joined_key
from ledgerloom.operators.catalogs import apply_catalog, read_catalog
from ledgerloom.operators.cells import POSITION_FAMILY, WIDE_FIELDS, cell_bytes, generic_cells, tall_cells, wide_cells
from ledgerloom.operators.ledger import ACCOUNT_CREDIT_CODES, debit_credit_columns
from ledgerloom.operators.positions import (
    POSITION_COLUMNS,
    batch_winners,
    latest_cells,
    latest_fields,
    latest_record,
    split_usable,
    usable_key,
)
from ledgerloom.operators.records import distinct_rows, filter_account, global_count, preview_per_group
from ledgerloom.sources.tables import read_table

CATALOG_BY_ACCOUNT = "position_by_account"


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "positions")


# --- selections and counts -------------------------------------------------

ACCOUNT_FILTER_SQL = "SELECT * FROM positions WHERE acct_key = '007'"


def account_filter(spark: SparkSession, base_dir: str, account: str = "007") -> DataFrame:
    """One account's position records, matched as exact text (the filter reaches the scan)."""
    return filter_account(_positions(spark, base_dir), account)


ACCOUNT_FIRST_POSITIONS_SQL = """
SELECT acct_key, CAST(rank AS INTEGER) AS rank, batch_id, seq, pp_code, posn, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY acct_key ORDER BY batch_id, seq) AS rank FROM positions)
WHERE rank <= 100
"""


def account_first_positions(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Each account's first ``n`` records in load order.

    ``row_number() <= n`` is planned with a partial per-group limit before
    the shuffle, so even the hottest account ships at most ``n`` rows per
    task.
    """
    return (preview_per_group(_positions(spark, base_dir), ["acct_key"], ["batch_id", "seq"], n)
            .select("acct_key", "rank", "batch_id", "seq", "pp_code", "posn", "amount"))


DISTINCT_ACCOUNTS_SQL = "SELECT DISTINCT acct_key FROM positions"


def distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts present in the position input, each once (exact text)."""
    return _positions(spark, base_dir).select("acct_key").distinct()


DISTINCT_POSITION_ROWS_SQL = "SELECT DISTINCT acct_key, pp_code, posn, amount FROM positions"


def distinct_position_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-record duplicates removed, batch and sequence ignored."""
    return distinct_rows(_positions(spark, base_dir), ["acct_key", "pp_code", "posn", "amount"])


POSITION_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM positions"


def position_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of position records, the figure a load reports as written."""
    return global_count(_positions(spark, base_dir))


LATEST_POSITIONS_SQL = """
SELECT batch_id, seq, acct_key, pp_code, posn, amount FROM positions
QUALIFY row_number() OVER (PARTITION BY acct_key, posn ORDER BY batch_id DESC, seq DESC) = 1
"""


def latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest record per account and position: highest batch, then sequence."""
    return latest_record(_positions(spark, base_dir), ["acct_key", "posn"]).select(*POSITION_COLUMNS)


LATEST_POSITION_PER_ACCOUNT_SQL = """
SELECT batch_id, seq, acct_key, pp_code, posn, amount FROM positions
QUALIFY row_number() OVER (PARTITION BY acct_key ORDER BY batch_id DESC, seq DESC) = 1
"""


def latest_position_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """One surviving record per account, whatever its position."""
    return latest_record(_positions(spark, base_dir), ["acct_key"]).select(*POSITION_COLUMNS)


POSITION_KEY_CONFLICTS_SQL = """
SELECT batch_id, acct_key, posn, count(*) AS records, max(seq) AS winning_seq,
       count(DISTINCT {'p': pp_code, 'a': amount}) > 1 AS values_differ
FROM positions GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def position_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once within a batch, with the winning sequence.

    Whether the rows disagree is decided by comparing the smallest and the
    largest (pp_code, amount) pair null-safely, which aggregates partially.
    """
    pair = F.struct("pp_code", "amount")
    return (_positions(spark, base_dir).groupBy("batch_id", "acct_key", "posn")
            .agg(F.count(F.lit(1)).alias("records"), F.max("seq").alias("winning_seq"),
                 (~F.min(pair).eqNullSafe(F.max(pair))).alias("values_differ"))
            .where(F.col("records") >= 2))


# --- cells before any winner is chosen --------------------------------------

_KEYED = "acct_key IS NOT NULL AND posn IS NOT NULL"

POSITION_WIDE_CELLS_SQL = f"""
SELECT batch_id, seq, acct_key || '_' || posn AS row_key, 'position' AS family, 'pp_code' AS qualifier,
       pp_code AS value FROM positions WHERE {_KEYED} AND pp_code IS NOT NULL
UNION ALL
SELECT batch_id, seq, acct_key || '_' || posn, 'position', 'position', posn FROM positions WHERE {_KEYED}
UNION ALL
SELECT batch_id, seq, acct_key || '_' || posn, 'position', 'amount', amount FROM positions
WHERE {_KEYED} AND amount IS NOT NULL
"""


def position_wide_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed record unpivoted into wide-layout cells."""
    keyed = _positions(spark, base_dir).where(usable_key(sep=None))
    return wide_cells(keyed, carry=("batch_id", "seq"))


POSITION_TALL_CELLS_SQL = f"""
SELECT batch_id, seq, acct_key || '_' || posn || '_0_account_number' AS row_key, 'position' AS family,
       'account_number' AS qualifier, acct_key AS value FROM positions WHERE {_KEYED}
UNION ALL
SELECT batch_id, seq, acct_key || '_' || posn || '_1_amount', 'position', 'amount', amount
FROM positions WHERE {_KEYED} AND amount IS NOT NULL
UNION ALL
SELECT batch_id, seq, acct_key || '_' || posn || '_2_position', 'position', 'position', posn
FROM positions WHERE {_KEYED}
UNION ALL
SELECT batch_id, seq, acct_key || '_' || posn || '_3_pp_code', 'position', 'pp_code', pp_code
FROM positions WHERE {_KEYED} AND pp_code IS NOT NULL
"""


def position_tall_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed record unpivoted into tall-layout cells, one row key per field."""
    keyed = _positions(spark, base_dir).where(usable_key(sep=None))
    return tall_cells(keyed, carry=("batch_id", "seq"))


CATALOG_CELLS_SQL = """
SELECT batch_id, seq, acct_key AS row_key, 'position' AS family, 'POSN' AS qualifier, posn AS value
FROM positions WHERE acct_key IS NOT NULL AND posn IS NOT NULL
UNION ALL
SELECT batch_id, seq, acct_key, 'position', 'PP_CODE', pp_code FROM positions
WHERE acct_key IS NOT NULL AND pp_code IS NOT NULL
UNION ALL
SELECT batch_id, seq, acct_key, 'position', 'AMOUNT', amount FROM positions
WHERE acct_key IS NOT NULL AND amount IS NOT NULL
"""


def catalog_cells(spark: SparkSession, base_dir: str, catalog_name: str = CATALOG_BY_ACCOUNT) -> DataFrame:
    """Every record mapped through a catalog into cells, before any winner."""
    catalog = read_catalog(read_table(spark, base_dir, "mapping_catalogs"), catalog_name)
    return apply_catalog(_positions(spark, base_dir), catalog, carry=("batch_id", "seq"))


CELL_VALUE_BYTES_SQL = """
SELECT row_key, qualifier, batch_id, upper(hex(encode(value))) AS value_hex,
       CAST(octet_length(encode(value)) AS INTEGER) AS byte_length
FROM position_cells
"""


def cell_value_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored cell value as its UTF-8 bytes in upper-case hex, and their count."""
    return (cell_bytes(read_table(spark, base_dir, "position_cells"))
            .select("row_key", "qualifier", "batch_id", "value_hex", "byte_length"))


# --- loads applied in batch order ------------------------------------------

_VALID = ("acct_key IS NOT NULL AND posn IS NOT NULL AND NOT contains(acct_key, '_') "
          "AND NOT contains(posn, '_')")


def _winners_sql(condition: str) -> str:
    return f"""
winners AS (
  SELECT * FROM positions WHERE {condition}
  QUALIFY row_number() OVER (PARTITION BY batch_id, acct_key, posn ORDER BY seq DESC) = 1)"""


def _batch_cells_sql(winners: str) -> str:
    return f"""WITH {winners},
batch_cells AS (
  SELECT batch_id, acct_key, acct_key || '_' || posn AS row_key, 'pp_code' AS qualifier, pp_code AS value
  FROM winners WHERE pp_code IS NOT NULL
  UNION ALL SELECT batch_id, acct_key, acct_key || '_' || posn, 'position', posn FROM winners
  UNION ALL SELECT batch_id, acct_key, acct_key || '_' || posn, 'amount', amount FROM winners
  WHERE amount IS NOT NULL)"""


WIDE_WINNERS_SQL = _winners_sql(_VALID)
WIDE_BATCH_CELLS_SQL = _batch_cells_sql(WIDE_WINNERS_SQL)


def wide_batch_cells(records: DataFrame) -> DataFrame:
    """Cells each batch writes in the wide layout: one winner per key and batch."""
    valid, _ = split_usable(records)
    return wide_cells(batch_winners(valid, ["acct_key", "posn"]), carry=("batch_id", "acct_key"))


def wide_state(records: DataFrame) -> DataFrame:
    """Wide-layout table after applying every batch to an empty table.

    Columns: row_key, family, qualifier, value, batch_id (the last writer).
    Winners fold to one record per key first, so few cells are ever made.
    """
    valid, _ = split_usable(records)
    folded = latest_fields(batch_winners(valid, ["acct_key", "posn"]), ["acct_key", "posn"],
                           [field for _, field in WIDE_FIELDS])
    entries = F.array(*[F.struct(F.lit(name).alias("qualifier"), F.col(f"_{field}.value"), F.col(f"_{field}.batch_id"))
                        for name, field in WIDE_FIELDS])
    return (folded.select(joined_key("acct_key", "posn").alias("row_key"), F.lit(POSITION_FAMILY).alias("family"),
                          F.inline(entries))
            .where(F.col("value").isNotNull()))


POSITION_STATE_AS_OF_SQL = f"""
{_batch_cells_sql(_winners_sql("batch_id <= 70 AND " + _VALID))}
SELECT row_key, 'position' AS family, qualifier, value, batch_id FROM batch_cells
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY batch_id DESC) = 1
"""


def position_state_as_of(spark: SparkSession, base_dir: str, batch_id: int = 70) -> DataFrame:
    """Wide-layout state right after ``batch_id``, applied to an empty table."""
    upto = _positions(spark, base_dir).where(F.col("batch_id") <= F.lit(batch_id))
    return wide_state(upto).select("row_key", "family", "qualifier", "value", "batch_id")


POSITION_CELL_CHANGES_SQL = f"""
{WIDE_BATCH_CELLS_SQL},
ordered AS (
  SELECT batch_id, row_key, qualifier, value AS new_value,
         lag(value) OVER (PARTITION BY row_key, qualifier ORDER BY batch_id) AS old_value
  FROM batch_cells)
SELECT batch_id, row_key, qualifier, old_value, new_value FROM ordered
WHERE old_value IS NULL OR old_value <> new_value
"""


def position_cell_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell a batch sets to a new value, with the value it replaced.

    After the per-batch winners, a cell has at most one write per batch, so
    the window over a cell's history is bounded by the number of batches,
    not by how hot its account is.
    """
    cells = wide_batch_cells(_positions(spark, base_dir))
    w = Window.partitionBy("row_key", "qualifier").orderBy("batch_id")
    return (cells.withColumn("old_value", F.lag("value").over(w))
            .where(F.col("old_value").isNull() | (F.col("old_value") != F.col("value")))
            .select("batch_id", "row_key", "qualifier", "old_value", F.col("value").alias("new_value")))


POSITION_LOAD_MARKERS_SQL = f"""
WITH {WIDE_WINNERS_SQL}
SELECT 'wide' AS target, batch_id, acct_key, count(pp_code) + count(posn) + count(amount) AS cell_count
FROM winners GROUP BY batch_id, acct_key
"""


def _generic_sql(sep: str, valid: str) -> str:
    key = f"acct_key || '{sep}' || posn" if sep else "acct_key || posn"
    return f"""
WITH keyed AS (SELECT *, {key} AS rk FROM positions WHERE {valid}),
winners AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY batch_id, rk ORDER BY seq DESC) = 1),
batch_cells AS (
  SELECT batch_id, rk, 'ACCT_KEY' AS qualifier, acct_key AS value FROM winners
  UNION ALL SELECT batch_id, rk, 'PP_CODE', pp_code FROM winners WHERE pp_code IS NOT NULL
  UNION ALL SELECT batch_id, rk, 'POSN', posn FROM winners
  UNION ALL SELECT batch_id, rk, 'AMOUNT', amount FROM winners WHERE amount IS NOT NULL)
SELECT rk AS row_key, 'position' AS family, qualifier, value FROM batch_cells
QUALIFY row_number() OVER (PARTITION BY rk, qualifier ORDER BY batch_id DESC) = 1
"""


GENERIC_ROW_UPSERT_SQL = _generic_sql("_", _VALID)
GENERIC_ROW_UPSERT_JOINED_KEY_SQL = _generic_sql("", "acct_key IS NOT NULL AND posn IS NOT NULL")


def generic_state(records: DataFrame, sep: str = "_") -> DataFrame:
    """Generic-layout table after all batches; ``sep=""`` joins key parts directly.

    With a separator, key parts holding it are quarantined so keys cannot
    collide; without one, records whose joined keys coincide compete as one
    key, exactly as the joined key says.
    """
    valid, _ = split_usable(records, sep=sep or None)
    keyed = valid.withColumn("_rk", F.concat("acct_key", F.lit(sep), "posn"))
    winners = batch_winners(keyed, ["_rk"])
    cells = generic_cells(winners, sep=sep, carry=("batch_id",))
    return latest_cells(cells).select("row_key", "family", "qualifier", "value")


WIDE_STATE_SQL = f"""
{WIDE_BATCH_CELLS_SQL}
SELECT row_key, 'position' AS family, qualifier, value FROM batch_cells
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY batch_id DESC) = 1
"""


# --- reconciliation with product transactions -----------------------------------

POSITION_TXN_RECONCILIATION_SQL = f"""
WITH {WIDE_WINNERS_SQL},
held AS (
  SELECT acct_key, posn, arg_max(pp_code, batch_id) FILTER (WHERE pp_code IS NOT NULL) AS pp_code,
         arg_max(amount, batch_id) FILTER (WHERE amount IS NOT NULL) AS amount
  FROM winners GROUP BY acct_key, posn),
both_sides AS (
  SELECT acct_key, pp_code, 1 AS p, 0 AS t, 0 AS b,
         coalesce(CAST(regexp_replace(amount, '^0+([+-])', '\\1') AS DECIMAL(38, 2)), 0) AS a FROM held
  UNION ALL
  SELECT acct_key, pp_code, 0, 1, CASE
    WHEN txn_type = 'D' THEN coalesce(CAST(regexp_replace(amount, '^0+([+-])', '\\1') AS BIGINT), 0)
    WHEN txn_type = 'C' THEN -coalesce(CAST(regexp_replace(amount, '^0+([+-])', '\\1') AS BIGINT), 0) ELSE 0 END, 0
  FROM product_txns)
SELECT acct_key, pp_code, CAST(sum(p) AS BIGINT) AS position_count, sum(a) AS position_total,
       CAST(sum(t) AS BIGINT) AS txn_count, CAST(sum(b) AS BIGINT) AS txn_balance, sum(a) - sum(b) AS difference
FROM both_sides GROUP BY acct_key, pp_code
"""


def position_txn_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded positions against product transactions, per account and product code.

    Each side is one row per record; both meet in one aggregation, which also
    matches null codes and keeps groups that only one side has.
    """
    valid, _ = split_usable(_positions(spark, base_dir))
    held = latest_fields(batch_winners(valid, ["acct_key", "posn"]), ["acct_key", "posn"], ["pp_code", "amount"])
    debit, credit = debit_credit_columns(credit_codes=ACCOUNT_CREDIT_CODES)
    none = F.lit(0).cast("bigint")
    positions = held.select("acct_key", F.col("_pp_code.value").alias("pp_code"), F.lit(1).alias("_position"),
                            parse_padded_decimal("_amount.value").alias("_amount"), F.lit(0).alias("_txn"),
                            none.alias("_balance"))
    txns = read_table(spark, base_dir, "product_txns").select(
        "acct_key", "pp_code", F.lit(0).alias("_position"), F.lit(0).cast("decimal(38,2)").alias("_amount"),
        F.lit(1).alias("_txn"), (debit - credit).alias("_balance"))
    total = F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)")
    return (positions.unionByName(txns).groupBy("acct_key", "pp_code")
            .agg(F.sum("_position").alias("position_count"), total.alias("position_total"),
                 F.sum("_txn").alias("txn_count"), F.sum("_balance").alias("txn_balance"))
            .withColumn("difference", (F.col("position_total") - F.col("txn_balance")).cast("decimal(38,2)")))
