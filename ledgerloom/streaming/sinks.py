"""Exactly-once micro-batch output on plain Parquet folders.

Spark replays a micro-batch after a failure with the same data and the same
epoch id.  Each try writes ``<root>/epoch=<id>/attempt=<label>/``, and readers
take one try per epoch (the latest), so a replay never duplicates rows and
no file is ever rewritten or removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.store import new_attempt_id
from ledgerloom.sources.tables import read_parquet_or_empty


class EpochTable:
    """Rows written per micro-batch under ``root``, read back once per epoch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch: DataFrame, epoch_id: int, by: Sequence[str] = ()) -> None:
        """Write one try of an epoch; ``by`` names columns to keep in folders of their own."""
        (batch.write.mode("errorifexists").partitionBy(*by)
         .parquet(f"{self.root}/epoch={epoch_id}/attempt={new_attempt_id()}"))

    def writer(self) -> Callable[[DataFrame, int], None]:
        return self.write

    def _all(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.root, f"{self.schema}, epoch bigint, attempt string")

    def _last_tries(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of tries that a later try of their epoch replaced.

        Folder names tell which those are, so no row is read for it; as a rule there are none.
        """
        tries = sorted({(int(epoch), attempt) for file in rows.inputFiles()
                        for epoch, attempt in re.findall(r"/epoch=(\d+)/attempt=(\w+)/", file)})
        replaced = [(attempt,) for (epoch, attempt), (later, _) in zip(tries, tries[1:]) if epoch == later]
        if replaced:
            rows = rows.join(F.broadcast(self.spark.createDataFrame(replaced, "attempt string")), "attempt", "left_anti")
        return rows.drop("attempt")

    def rows(self, before_epoch: int | None = None, with_epoch: bool = False) -> DataFrame:
        """Every row of the latest try of each epoch.

        ``before_epoch`` keeps only earlier epochs; ``with_epoch`` keeps the
        ``epoch`` column.
        """
        rows = self._all()
        if before_epoch is not None:
            rows = rows.where(F.col("epoch") < F.lit(before_epoch))
        kept = self._last_tries(rows)
        return kept if with_epoch else kept.drop("epoch")

    def _base(self) -> tuple[int | None, DataFrame | None]:
        """The latest compacted snapshot: its epoch and rows, if any."""
        log = read_parquet_or_empty(self.spark, f"{self.root}_base/published",
                                    "epoch bigint, snapshot string")
        row = log.orderBy(F.col("epoch").desc(), F.col("snapshot").desc()).first()
        if row is None:
            return None, None
        snap = self.spark.read.schema(self.schema).parquet(f"{self.root}_base/{row['snapshot']}")
        return row["epoch"], snap

    def _since_base(self) -> DataFrame:
        """The latest snapshot's rows, as of its epoch, and every try of later epochs."""
        rows = self._all()
        base_epoch, snapshot = self._base()
        if snapshot is None:
            return rows
        return rows.where(F.col("epoch") > F.lit(base_epoch)).unionByName(
            snapshot.withColumn("epoch", F.lit(base_epoch).cast("bigint")).withColumn("attempt", F.lit("")))

    def latest_by_key(self, keys: Sequence[str]) -> DataFrame:
        """Per key, the row of the latest epoch (and try) that wrote it.

        After :meth:`compact`, the snapshot stands for every epoch up to its
        own and only later epoch folders are read (pruned by partition).
        """
        rows = self._since_base()
        values = [c for c in rows.columns if c not in (*keys, "epoch", "attempt")]
        if len(values) == 1:
            # Numbers alone aggregate by hash, where text or structs would have every row sorted.
            return self._last_tries(rows).groupBy(*keys).agg(F.max_by(values[0], "epoch").alias(values[0]))
        return (rows.groupBy(*keys)
                .agg(F.max_by(F.struct(*values), F.struct("epoch", "attempt")).alias("_v"))
                .select(*keys, "_v.*"))

    def total_by_key(self, keys: Sequence[str]) -> DataFrame:
        """Per key, the sum of each other column over all epochs, for tables whose epochs hold what they add."""
        rows = self._last_tries(self._since_base())
        values = [c for c in rows.columns if c not in (*keys, "epoch")]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    def compact(self, keys: Sequence[str], totals: bool = False) -> int | None:
        """Snapshot the latest row per key and publish it as the new base; returns its epoch.

        With ``totals``, the snapshot holds the sums of :meth:`total_by_key` instead.

        Reads then cost one row per key plus the epochs written since, however
        long the stream has run.  Run it between micro-batches (for example
        every so many epochs inside the batch writer) or while the stream is
        stopped.  Epoch folders are left in place.
        """
        latest_epoch = self._all().agg(F.max("epoch")).first()[0]
        if latest_epoch is None:
            return None
        snapshot = new_attempt_id()
        columns = [c.split(" ")[0] for c in self.schema.split(", ")]
        rows = self.total_by_key(keys) if totals else self.latest_by_key(keys)
        (rows.select(*columns)
         .write.mode("errorifexists").parquet(f"{self.root}_base/{snapshot}"))
        (self.spark.createDataFrame([(latest_epoch, snapshot)], "epoch bigint, snapshot string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}_base/published"))
        return latest_epoch
