"""Queries over the existing position store and its completion markers.

``position_cells`` holds every cell version earlier loads wrote and
``load_marks`` the markers written after each (batch, account) load.  A
version is visible only when a ``wide`` marker of its batch and account
exists; per cell the highest visible batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.positions import latest_cells, split_usable
from ledgerloom.operators.store import CellStore, SnapshotTable
from ledgerloom.plans.positions import WIDE_BATCH_CELLS_SQL, wide_batch_cells, wide_state
from ledgerloom.session import scratch_path
from ledgerloom.sources.tables import read_parquet_or_empty, read_table

CELL_KEY = ["row_key", "family", "qualifier"]
STORE_COLUMNS = ["row_key", "family", "qualifier", "value", "batch_id", "acct_key"]
WITHDRAWAL_SCHEMA = "batch_id bigint, withdrawn_at timestamp"


def wide_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """(batch_id, acct_key) pairs with a wide completion marker."""
    return (read_table(spark, base_dir, "load_marks").where(F.col("target") == "wide")
            .select("batch_id", "acct_key"))


def visible_versions(spark: SparkSession, base_dir: str, withdrawals_dir: str | None = None) -> DataFrame:
    """Stored cell versions whose load completed (semi-join, so repeated markers count once).

    With ``withdrawals_dir``, batches that its log withdraws are left out.
    """
    versions = read_table(spark, base_dir, "position_cells").join(
        wide_marks(spark, base_dir), ["batch_id", "acct_key"], "left_semi")
    if withdrawals_dir:
        versions = versions.join(withdrawn_batches(spark, withdrawals_dir), "batch_id", "left_anti")
    return versions


_VISIBLE_SQL = """
visible AS (
  SELECT * FROM position_cells c WHERE EXISTS (
    SELECT 1 FROM load_marks m WHERE m.target = 'wide' AND m.batch_id = c.batch_id AND m.acct_key = c.acct_key))"""

POSITION_STORE_VIEW_SQL = f"""
WITH {_VISIBLE_SQL}
SELECT row_key, family, qualifier, value, batch_id FROM visible
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC) = 1
"""


def position_store_view(spark: SparkSession, base_dir: str, withdrawals_dir: str | None = None) -> DataFrame:
    """The store as readers see it: marked loads only, latest batch per cell."""
    return latest_cells(visible_versions(spark, base_dir, withdrawals_dir)).select(*CELL_KEY, "value", "batch_id")


POSITION_STORE_COMPACTION_SQL = f"""
WITH {_VISIBLE_SQL}
SELECT row_key, family, qualifier, value, batch_id, acct_key FROM visible
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC) = 1
"""


def compacted_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the visible latest version of each cell, all columns kept."""
    return latest_cells(visible_versions(spark, base_dir), carry=["acct_key"]).select(*STORE_COLUMNS)


def compact_store(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the compacted store as a new snapshot and publish it as one unit."""
    table = SnapshotTable(spark, out_dir)
    table.write(compacted_store(spark, base_dir))
    return table.read()


def position_store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the store into a fresh snapshot folder and return the published content."""
    return compact_store(spark, base_dir, scratch_path(spark, "compacted-store"))


ORPHAN_CELLS_SQL = """
SELECT row_key, family, qualifier, value, batch_id, acct_key FROM position_cells c WHERE NOT EXISTS (
  SELECT 1 FROM load_marks m WHERE m.target = 'wide' AND m.batch_id = c.batch_id AND m.acct_key = c.acct_key)
"""


def orphan_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored cells whose (batch, account) load has no wide marker."""
    return (read_table(spark, base_dir, "position_cells")
            .join(wide_marks(spark, base_dir), ["batch_id", "acct_key"], "left_anti")
            .select(*STORE_COLUMNS))


LOAD_PROGRESS_REPORT_SQL = """
WITH cp AS (SELECT DISTINCT batch_id, acct_key FROM position_cells),
mp AS (SELECT DISTINCT batch_id, acct_key FROM load_marks WHERE target = 'wide'),
j AS (SELECT coalesce(cp.batch_id, mp.batch_id) AS batch_id, cp.acct_key IS NOT NULL AS has_cells,
             mp.acct_key IS NOT NULL AS has_mark
      FROM cp FULL OUTER JOIN mp ON cp.batch_id = mp.batch_id AND cp.acct_key = mp.acct_key)
SELECT batch_id, count(*) FILTER (WHERE has_cells) AS accounts,
       count(*) FILTER (WHERE has_cells AND has_mark) AS marked,
       count(*) FILTER (WHERE has_cells AND NOT has_mark) AS unmarked,
       count(*) FILTER (WHERE has_mark AND NOT has_cells) AS markers_without_cells
FROM j GROUP BY batch_id HAVING count(*) FILTER (WHERE has_cells) > 0
"""


def load_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: accounts with cells, how many are marked, and markers without cells."""
    cell_pairs = (read_table(spark, base_dir, "position_cells").select("batch_id", "acct_key")
                  .distinct().withColumn("_cells", F.lit(1)))
    mark_pairs = wide_marks(spark, base_dir).distinct().withColumn("_mark", F.lit(1))
    j = cell_pairs.join(mark_pairs, ["batch_id", "acct_key"], "full_outer")
    has_c, has_m = F.col("_cells").isNotNull(), F.col("_mark").isNotNull()
    return (j.groupBy("batch_id")
            .agg(F.count(F.when(has_c, 1)).alias("accounts"),
                 F.count(F.when(has_c & has_m, 1)).alias("marked"),
                 F.count(F.when(has_c & ~has_m, 1)).alias("unmarked"),
                 F.count(F.when(has_m & ~has_c, 1)).alias("markers_without_cells"))
            .where(F.col("accounts") > 0))


POSITION_STORE_MERGE_SQL = f"""
{WIDE_BATCH_CELLS_SQL}, {_VISIBLE_SQL},
layered AS (
  SELECT row_key, family, qualifier, value, batch_id, 0 AS layer FROM visible
  UNION ALL SELECT row_key, 'position', qualifier, value, batch_id, 1 FROM batch_cells)
SELECT row_key, family, qualifier, value, batch_id FROM layered
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY layer DESC, batch_id DESC) = 1
"""


def merged_state(stored_versions: DataFrame, incoming_cells: DataFrame) -> DataFrame:
    """Incoming batch cells applied on top of stored versions; latest writer per cell."""
    stored = stored_versions.select(*CELL_KEY, "value", "batch_id", F.lit(0).alias("_layer"))
    incoming = incoming_cells.select(*CELL_KEY, "value", "batch_id", F.lit(1).alias("_layer"))
    return (stored.unionByName(incoming).groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("value", "batch_id"), F.struct("_layer", "batch_id")).alias("_v"))
            .select(*CELL_KEY, "_v.value", "_v.batch_id"))


def merge_into_store(spark: SparkSession, base_dir: str, overlay_dir: str) -> DataFrame:
    """Load the incoming position batches on top of the existing store and return the new state.

    The given store tables are never rewritten: incoming cells and their
    markers go to a :class:`CellStore` at ``overlay_dir``, and readers combine
    the existing visible versions with the overlay's marked ones, the overlay
    taking precedence.  Rerunning skips the pairs already marked, so the
    state does not change.
    """
    overlay = CellStore(spark, overlay_dir, target="wide")
    positions = read_table(spark, base_dir, "positions")
    overlay.load(wide_batch_cells(positions), quarantined=split_usable(positions)[1])
    return merged_state(visible_versions(spark, base_dir), overlay.visible_versions())


def position_store_merge(spark: SparkSession, base_dir: str, overlay_dir: str | None = None) -> DataFrame:
    """Visible store with the incoming position batches applied on top (written as an overlay)."""
    return merge_into_store(spark, base_dir, overlay_dir or scratch_path(spark, "merge-overlay"))


POSITION_MERGE_PREVIEW_SQL = f"""
{WIDE_BATCH_CELLS_SQL}, {_VISIBLE_SQL},
stored AS (
  SELECT row_key, family, qualifier, value, batch_id FROM visible
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC) = 1),
incoming AS (
  SELECT row_key, 'position' AS family, qualifier, value, batch_id FROM batch_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY batch_id DESC) = 1)
SELECT i.row_key, i.family, i.qualifier, s.value AS old_value, i.value AS new_value,
       s.batch_id AS old_batch_id, i.batch_id AS new_batch_id
FROM incoming i LEFT JOIN stored s
  ON s.row_key = i.row_key AND s.family = i.family AND s.qualifier = i.qualifier
WHERE s.value IS NULL OR s.value <> i.value
"""


def position_merge_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose visible value the incoming position batches would change, before merging.

    Each row is a cell the merge sets to a new value (or creates), with the
    value and batch readers see now and the value and batch it would get.
    Both sides are one row per cell after their folds, so the join is
    between two tables keyed by cell, never between raw versions.
    """
    stored = latest_cells(visible_versions(spark, base_dir)).select(
        *CELL_KEY, F.col("value").alias("old_value"), F.col("batch_id").alias("old_batch_id"))
    incoming = wide_state(read_table(spark, base_dir, "positions")).select(
        *CELL_KEY, F.col("value").alias("new_value"), F.col("batch_id").alias("new_batch_id"))
    return (incoming.join(stored, CELL_KEY, "left")
            .where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
            .select(*CELL_KEY, "old_value", "new_value", "old_batch_id", "new_batch_id"))


POSITION_LOAD_RESUME_SQL = f"""
{WIDE_BATCH_CELLS_SQL}
SELECT batch_id, row_key, 'position' AS family, qualifier, value FROM batch_cells b
WHERE NOT EXISTS (SELECT 1 FROM load_marks m
                  WHERE m.target = 'wide' AND m.batch_id = b.batch_id AND m.acct_key = b.acct_key)
"""


def resume_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the (batch, account) pairs that have no wide marker yet."""
    cells = wide_batch_cells(read_table(spark, base_dir, "positions"))
    return cells.join(wide_marks(spark, base_dir), ["batch_id", "acct_key"], "left_anti")


def position_load_resume(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Restart a wide load: write and mark only the pairs without a marker; return what was written."""
    resumed = run_position_load_resume(spark, base_dir, store_dir or scratch_path(spark, "resume-store"))
    return resumed.visible_versions().select("batch_id", "row_key", "family", "qualifier", "value")


def run_position_load_resume(spark: SparkSession, base_dir: str, store_dir: str) -> CellStore:
    """Write the unmarked pairs' cells into ``store_dir`` and mark them; unusable rows are set aside."""
    store = CellStore(spark, store_dir, target="wide")
    refused = split_usable(read_table(spark, base_dir, "positions"))[1]
    store.load(resume_cells(spark, base_dir), quarantined=refused)
    return store


# --- withdrawing a batch --------------------------------------------------------

def withdrawn_batches(spark: SparkSession, withdrawals_dir: str) -> DataFrame:
    """The log of withdrawn batches, one row each."""
    return read_parquet_or_empty(spark, withdrawals_dir, WITHDRAWAL_SCHEMA)


def withdraw_batch(spark: SparkSession, withdrawals_dir: str, batch_id: int) -> None:
    """Hide all versions of a batch from readers of the log, or do nothing if they are hidden already.

    The single log row appears when its file is committed, so readers see the
    store with the whole batch or without it.  The cells stay on disk.
    """
    if withdrawn_batches(spark, withdrawals_dir).where(F.col("batch_id") == batch_id).isEmpty():
        (spark.range(0, 1, 1, 1)
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("withdrawn_at"))
         .write.mode("append").parquet(withdrawals_dir))


POSITION_BATCH_WITHDRAWAL_SQL = f"""
WITH {_VISIBLE_SQL},
held AS (
  SELECT * FROM visible QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC) = 1),
after AS (
  SELECT * FROM visible WHERE batch_id <> 38
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC) = 1)
SELECT h.row_key, h.family, h.qualifier, h.value AS old_value, a.value AS new_value, a.batch_id AS new_batch_id
FROM held h LEFT JOIN after a ON a.row_key = h.row_key AND a.family = h.family AND a.qualifier = h.qualifier
WHERE h.batch_id = 38
"""


def withdrawal_effect(versions: DataFrame, batch_id: int) -> DataFrame:
    """Cells that ``batch_id`` holds, with the version that holds once it is gone (null if none)."""
    version = F.struct("value", "batch_id")
    others = F.when(F.col("batch_id") != batch_id, F.col("batch_id"))
    return (versions.groupBy(*CELL_KEY)
            .agg(F.max_by(version, "batch_id").alias("_old"), F.max_by(version, others).alias("_new"))
            .where(F.col("_old.batch_id") == batch_id)
            .select(*CELL_KEY, F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value"),
                    F.col("_new.batch_id").alias("new_batch_id")))


def position_batch_withdrawal(spark: SparkSession, base_dir: str, batch_id: int = 38,
                              withdrawals_dir: str | None = None) -> DataFrame:
    """Withdraw a bad load and list every cell that falls back to an earlier value or disappears.

    Batches that the log withdrew before play no part.  Running it again
    leaves the store as it is and lists the same cells.
    """
    log_dir = withdrawals_dir or scratch_path(spark, "withdrawals")
    withdraw_batch(spark, log_dir, batch_id)
    earlier = withdrawn_batches(spark, log_dir).where(F.col("batch_id") != batch_id)
    return withdrawal_effect(visible_versions(spark, base_dir).join(earlier, "batch_id", "left_anti"), batch_id)


# --- reading the store back as records ----------------------------------------------

STORED_AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"

POSITION_STORE_EXPORT_SQL = f"""
WITH {_VISIBLE_SQL},
held AS (
  SELECT * FROM visible QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY batch_id DESC) = 1)
SELECT row_key, any_value(acct_key) AS acct_key, max(value) FILTER (WHERE qualifier = 'position') AS posn,
       max(value) FILTER (WHERE qualifier = 'pp_code') AS pp_code,
       CAST(max(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') THEN value END)
            FILTER (WHERE qualifier = 'amount') AS DECIMAL(38, 2)) AS amount,
       max(batch_id) AS last_batch_id
FROM held GROUP BY row_key
"""


def records_from_cells(versions: DataFrame) -> DataFrame:
    """One record per row key from wide-layout cell versions, each field from its own latest batch."""
    def latest(qualifier: str):
        return F.max_by("value", F.when(F.col("qualifier") == qualifier, F.col("batch_id")))

    amount = F.col("_amount")
    return (versions.groupBy("row_key")
            .agg(F.max_by("acct_key", "batch_id").alias("acct_key"), latest("position").alias("posn"),
                 latest("pp_code").alias("pp_code"), latest("amount").alias("_amount"),
                 F.max("batch_id").alias("last_batch_id"))
            .select("row_key", "acct_key", "posn", "pp_code",
                    F.when(amount.rlike(STORED_AMOUNT_PATTERN), amount.try_cast("decimal(38,2)")).alias("amount"),
                    "last_batch_id"))


def position_store_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the visible store as a typed table, one record per account and position, and return it."""
    table = SnapshotTable(spark, out_dir or scratch_path(spark, "position-records"))
    table.write(records_from_cells(visible_versions(spark, base_dir)))
    return table.read()


# --- comparing two snapshots ----------------------------------------------------------

POSITION_STORE_SNAPSHOT_DIFF_SQL = """
SELECT coalesce(o.row_key, n.row_key) AS row_key, coalesce(o.family, n.family) AS family,
       coalesce(o.qualifier, n.qualifier) AS qualifier,
       CASE WHEN n.row_key IS NULL THEN 'removed' WHEN o.row_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value, o.batch_id AS old_batch_id, n.batch_id AS new_batch_id
FROM (SELECT * FROM position_snapshots WHERE snapshot = 'current') o
FULL JOIN (SELECT * FROM position_snapshots WHERE snapshot = 'next') n
  ON o.row_key = n.row_key AND o.family = n.family AND o.qualifier = n.qualifier
WHERE o.value IS DISTINCT FROM n.value OR o.batch_id IS DISTINCT FROM n.batch_id
"""


def position_store_snapshot_diff(spark: SparkSession, base_dir: str, old: str = "current",
                                 new: str = "next") -> DataFrame:
    """Cells that differ in value or batch between two published snapshots of a compacted store.

    Both snapshots are read in one scan and meet in one aggregation by cell.
    """
    def side(snapshot: str):
        return F.max(F.when(F.col("snapshot") == snapshot, F.struct("value", "batch_id")))

    before, after = F.col("_old"), F.col("_new")
    return (read_table(spark, base_dir, "position_snapshots").where(F.col("snapshot").isin(old, new))
            .groupBy(*CELL_KEY).agg(side(old).alias("_old"), side(new).alias("_new"))
            .where(~before.eqNullSafe(after))
            .select(*CELL_KEY,
                    F.when(after.isNull(), "removed").when(before.isNull(), "added").otherwise("changed").alias("change"),
                    F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value"),
                    F.col("_old.batch_id").alias("old_batch_id"), F.col("_new.batch_id").alias("new_batch_id")))
