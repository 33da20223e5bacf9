"""Keyed cell tables on Parquet with completion markers and numbered commits.

A store folder holds

* ``cells/attempt=<id>/``: cells ``(row_key, family, qualifier, value,
  acct_key, batch_id)`` written by one try of a load;
* ``marks/attempt=<id>/``: completion markers ``(target, batch_id, acct_key,
  cell_count, marked_at)`` written after that try's cells;
* ``commits/``: one row per published try, written last, with the next free
  number; a compaction's row names the tries that it folded in;
* ``quarantine/attempt=<id>/``: input rows a load refused, with a reason.

Readers take the cells of committed tries only, which they find by folder, so
markers and cells need not be joined.  A try that stops before its commit
stays invisible; a rerun skips the pairs already marked and writes the rest
under a new try, so nothing is ever visible twice or in part.

Per cell the highest batch wins, and for a batch that was loaded again the
try committed last, whenever it began.  A compaction stands for the tries that
it folded in and comes before all others, so a load that was under way
meanwhile keeps its place.  Files are only ever added, never rewritten in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_parquet_or_empty

CELL_SCHEMA = ("row_key string, family string, qualifier string, value string, acct_key string, "
               "batch_id {batch}, attempt string")
MARK_SCHEMA = ("target string, batch_id {batch}, acct_key string, cell_count bigint, "
               "records bigint, marked_at timestamp, attempt string")
COMMIT_SCHEMA = ("target string, attempt string, number bigint, reloads boolean, folded array<string>, "
                 "published_at timestamp")
CELL_KEY = ("row_key", "family", "qualifier")
# Codec for the bulk tables (cells, snapshots): smaller than Spark's default at similar speed.
BULK_COMPRESSION = "zstd"


def new_attempt_id() -> str:
    """A fresh, sortable attempt label that partition discovery keeps as text."""
    return "a" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:8]


class CellStore:
    """A cell table with per-(batch, account) completion markers under ``root``."""

    def __init__(self, spark: SparkSession, root: str, target: str = "wide", unit: str = "account",
                 batch_type: str = "bigint"):
        """``unit`` is ``account`` (one marker per batch and account) or ``load`` (one marker per try).

        Batches apply in the order of their ``batch_id``: numbers, or names
        such as file names with ``batch_type`` ``string``.
        """
        if unit not in ("account", "load"):
            raise ValueError("unit must be 'account' or 'load'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self.unit = unit
        self.batch_type = batch_type

    # -- layout ---------------------------------------------------------
    def _path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def _read(self, kind: str, schema: str) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._path(kind), schema.format(batch=self.batch_type))

    def cells(self) -> DataFrame:
        """Every stored cell version of every attempt, published or not."""
        return self._read("cells", CELL_SCHEMA)

    def marks(self) -> DataFrame:
        """Completion markers of this store's target, of committed tries."""
        return self._marks([row["attempt"] for row in self.commits()])

    def _marks(self, attempts: list[str]) -> DataFrame:
        return self._read("marks", MARK_SCHEMA).where((F.col("target") == self.target) & F.col("attempt").isin(attempts))

    def quarantine(self, schema: str) -> DataFrame:
        """Rows the latest try refused, with their reason.

        Every try checks its whole input again, so the latest try's
        quarantine is complete and earlier tries' copies are ignored.
        """
        rows = self._read("quarantine", schema + ", reason string, attempt string")
        latest = rows.agg(F.max("attempt").alias("attempt"))
        return rows.join(latest, ["attempt"], "left_semi").drop("attempt")

    # -- reading ----------------------------------------------------------
    def commits(self) -> list[Row]:
        """The commit log: one small row per load or compaction."""
        return self._read("commits", COMMIT_SCHEMA).where(F.col("target") == self.target).collect()

    @staticmethod
    def _live(commits: list[Row]) -> list[Row]:
        """The commits whose cells count, the earliest first.

        The log only grows, so the compaction that folded in most stands for
        all others.
        """
        bases = [row for row in commits if row["folded"] is not None]
        base = max(bases, key=lambda row: len(row["folded"]), default=None)
        gone = {row["attempt"] for row in bases} | set(base["folded"] if base else ())
        loads = [row for row in commits if row["attempt"] not in gone]
        return ([base] if base else []) + sorted(loads, key=lambda row: (row["number"], row["attempt"]))

    def _ranked_versions(self, commits: list[Row]) -> DataFrame:
        """Cell versions that count, with ``_rank``, the place of their try among the commits."""
        live = self._live(commits)
        names = [row["attempt"] for row in live]
        # One row per load since the last compaction.
        ranks = F.broadcast(self.spark.createDataFrame(list(zip(names, range(len(names)))), "attempt string, _rank int"))
        cells = self.cells().where(F.col("attempt").isin(names)).join(ranks, "attempt")
        again = [row["attempt"] for row in live if row["reloads"]]
        if not again:
            return cells
        # Pairs loaded again: only their last try counts.
        last = self._marks(again).join(ranks, "attempt").groupBy("batch_id", "acct_key").agg(F.max("_rank").alias("_last"))
        return (cells.join(last, ["batch_id", "acct_key"], "left")
                .where(F.col("_rank") >= F.coalesce("_last", F.lit(0))).drop("_last"))

    def visible_versions(self) -> DataFrame:
        """Cell versions of committed tries, without those that a later load of their batch and account replaced.

        The try is a partition folder, so those that a compaction took over
        are pruned unread.
        """
        return self._ranked_versions(self.commits()).drop("_rank")

    def visible(self) -> DataFrame:
        """The table as readers see it: per cell, the highest batch, and of that the try committed last."""
        return self._newest(self._ranked_versions(self.commits()))

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return (versions.groupBy(*CELL_KEY)
                .agg(F.max_by(F.struct("value", "batch_id", "acct_key"),
                              F.struct("batch_id", "_rank")).alias("_v"))
                .select(*CELL_KEY, "_v.*"))

    def pending(self, batch_cells: DataFrame) -> DataFrame:
        """Cells of (batch, account) pairs that have no marker yet.

        A whole-load store has no per-pair markers, so everything is pending;
        loading it again writes the same values under a later attempt.
        """
        if self.unit == "load":
            return batch_cells
        done = self.marks().select("batch_id", "acct_key")
        return batch_cells.join(done, ["batch_id", "acct_key"], "left_anti")

    # -- writing ----------------------------------------------------------
    def stage(self, batch_cells: DataFrame, attempt: str, sort: bool = False,
              ranges: int | None = None) -> None:
        """Write one try's cells.  ``sort`` lays them out in key order.

        Sorted staging range-partitions on the row key, so files hold
        disjoint, ordered key ranges (the bulk-load layout) and a hot
        account is spread over several files.  ``ranges`` fixes the number
        of key ranges (pre-split regions); by default Spark sizes them.
        """
        cells = batch_cells.select("row_key", "family", "qualifier", "value", "acct_key",
                                   F.col("batch_id").cast(self.batch_type))
        if sort or ranges:
            keys = ("row_key", "family", "qualifier")
            cells = cells.repartitionByRange(ranges, *keys) if ranges else cells.repartitionByRange(*keys)
            cells = cells.sortWithinPartitions(*keys)
        (cells.write.mode("errorifexists").option("compression", BULK_COMPRESSION)
         .parquet(f"{self._path('cells')}/attempt={attempt}"))

    def publish(self, attempt: str, pairs: DataFrame | None = None, reloads: bool = False) -> None:
        """Write one marker per (batch, account) of the try, after its cells exist, then commit it.

        ``pairs`` (batch_id, acct_key, records) names the pairs where some may
        have no cells, and how many input records each load covers.  With
        ``reloads``, pairs that were loaded before are replaced as a whole.
        """
        path = f"{self._path('cells')}/attempt={attempt}"
        written = self.spark.read.schema(CELL_SCHEMA.format(batch=self.batch_type).rsplit(",", 1)[0]).parquet(path)
        if self.unit == "account":
            marks = written.groupBy("batch_id", "acct_key").agg(F.count(F.lit(1)).alias("cell_count"))
            if pairs is not None:
                marks = (pairs.join(marks, ["batch_id", "acct_key"], "left")
                         .withColumn("cell_count", F.coalesce("cell_count", F.lit(0))))
        else:
            # One marker row, written as one file: the load appears as a unit.
            marks = (written.agg(F.count(F.lit(1)).alias("cell_count"))
                     .select(F.lit(None).cast(self.batch_type).alias("batch_id"),
                             F.lit(None).cast("string").alias("acct_key"), "cell_count")
                     .coalesce(1))
        marks = marks.select(F.lit(self.target).alias("target"), "batch_id", "acct_key", "cell_count",
                             (F.lit(None) if pairs is None else F.col("records")).cast("bigint").alias("records"),
                             F.current_timestamp().alias("marked_at"))
        marks.write.mode("errorifexists").parquet(f"{self._path('marks')}/attempt={attempt}")
        self._commit(attempt, reloads=reloads)

    def _commit(self, attempt: str, reloads: bool = False, folded: list[str] | None = None) -> None:
        """Add the try to the log under the next number: one row in one file, so it appears as a whole."""
        number = 1 + max((row["number"] for row in self.commits()), default=0)
        row = (self.target, attempt, number, reloads, folded, _dt.datetime.now(_dt.timezone.utc))
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._path("commits"))

    def write_quarantine(self, rows: DataFrame, attempt: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{self._path('quarantine')}/attempt={attempt}")

    def export_sorted(self, path: str, ranges: int | None = None) -> None:
        """Write the visible table as key-ordered text files for a bulk import elsewhere.

        One line per cell, ``row_key<TAB>family:qualifier<TAB>value``, with
        files holding disjoint key ranges in order and lines sorted within
        each file, the layout key-value stores take for bulk loading.  Tabs
        and newlines inside values are escaped as ``\\t`` and ``\\n``.
        """
        keys = ("row_key", "family", "qualifier")
        cells = self.visible()
        cells = cells.repartitionByRange(ranges, *keys) if ranges else cells.repartitionByRange(*keys)
        escaped = F.regexp_replace(F.regexp_replace(F.col("value"), "\t", "\\\\t"), "\n", "\\\\n")
        (cells.sortWithinPartitions(*keys)
         .select(F.concat_ws("\t", "row_key", F.concat_ws(":", "family", "qualifier"), escaped).alias("value"))
         .write.mode("errorifexists").text(path))

    def compact(self, sort: bool = True) -> str:
        """Rewrite the visible table as one new try that stands for all committed so far.

        Readers then skip the tries folded in, so reading costs one version
        per cell however long the history.  A load that is committed meanwhile
        or later isn't among them and stays visible.  Nothing is deleted:
        markers of older tries still tell later loads which pairs are done,
        and the old folders stay until an operator retires them.
        """
        attempt, commits = new_attempt_id(), self.commits()
        self.stage(self._newest(self._ranked_versions(commits)), attempt, sort=sort)
        self._commit(attempt, folded=sorted(row["attempt"] for row in commits))
        return attempt

    def load(self, batch_cells: DataFrame, sort: bool = False, quarantined: DataFrame | None = None,
             ranges: int | None = None, pairs: DataFrame | None = None) -> str:
        """Stage and publish the cells of every pair not yet marked; returns the attempt.

        ``pairs`` (batch_id, acct_key) names all pairs of the load where some
        may have no cells; those get a marker too.

        A rerun after a stop completes the load; a rerun after completion
        stages and marks nothing new.
        """
        attempt = new_attempt_id()
        if quarantined is not None:
            self.write_quarantine(quarantined, attempt)
        new = None if pairs is None else self.pending(pairs.distinct()).withColumn("records", F.lit(None))
        self.stage(self.pending(batch_cells), attempt, sort=sort, ranges=ranges)
        self.publish(attempt, new)
        return attempt

    def replace(self, batch_cells: DataFrame, pairs: DataFrame) -> str:
        """Load whole (batch, account) pairs, loaded before or not; readers then take only this try's cells for them."""
        attempt = new_attempt_id()
        self.stage(batch_cells, attempt)
        self.publish(attempt, pairs, reloads=True)
        return attempt


class SnapshotTable:
    """A table replaced as a whole: each version is a new folder, published by a log row.

    Readers take the latest published snapshot, so a rewrite is invisible
    until its single publish row is committed.  Earlier snapshots stay on
    disk for readers still using them.
    """

    LOG_SCHEMA = "snapshot string, published_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame) -> str:
        snapshot = new_attempt_id()
        (df.write.mode("errorifexists").option("compression", BULK_COMPRESSION)
         .parquet(f"{self.root}/snapshots/{snapshot}"))
        log = self.spark.createDataFrame([(snapshot,)], "snapshot string").withColumn(
            "published_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        return snapshot

    def current_snapshot(self) -> str | None:
        row = (read_parquet_or_empty(self.spark, f"{self.root}/published", self.LOG_SCHEMA)
               .orderBy(F.col("published_at").desc(), F.col("snapshot").desc()).select("snapshot").first())
        return None if row is None else row["snapshot"]

    def read(self) -> DataFrame:
        snapshot = self.current_snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/snapshots/{snapshot}")
