"""Streaming wide-layout position upserts, of Parquet batches and of landing files as delivered.

Each run loads what has arrived since the last one and marks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.positions import batch_winners, split_usable
from ledgerloom.operators.cells import wide_cells
from ledgerloom.operators.store import CellStore
from ledgerloom.plans.ingest import classify_position_lines
from ledgerloom.plans.positions import wide_batch_cells
from ledgerloom.streaming.sinks import EpochTable

POSITION_SCHEMA = ("batch_id bigint, seq bigint, acct_key string, pp_code string, posn string, "
                   "amount string")


def position_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Position records arriving as Parquet files under a folder or a glob.

    Under a plain folder, ``batch_id=<n>`` partition folders are discovered.
    """
    reader = spark.readStream.schema(POSITION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in landing_dir for ch in "*?["):
        reader = reader.option("basePath", landing_dir)
    return reader.parquet(landing_dir)


def run_position_upsert(spark: SparkSession, landing_dir: str, store_dir: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Upsert arriving position batches into the wide layout and mark each batch and account.

    Files may arrive in any order, and a batch may be spread over files and
    runs.  Each micro-batch appends its usable records to an exactly-once
    staging table, in a folder per batch, and sets the others aside.  When the
    stream has drained, the batches that grew are read again, no others, and
    every account with more staged records than its marker covers is loaded whole: winners chosen over all its records, cells written, then the
    marker with their number.  Cells fold by batch number, so the table is
    that of applying the batches in order, and a run without new records
    writes nothing new.
    """
    store = CellStore(spark, store_dir, target="wide")
    staged = EpochTable(spark, f"{store_dir}/incoming", POSITION_SCHEMA)
    # Rows that cannot be keyed, set aside as they arrive (once per epoch).
    refused = EpochTable(spark, f"{store_dir}/quarantine", POSITION_SCHEMA + ", reason string")

    def write(batch: DataFrame, epoch_id: int) -> None:
        usable, unusable = split_usable(batch)
        staged.write(usable, epoch_id, by=["batch_id"])
        refused.write(unusable, epoch_id)

    query = (position_stream(spark, landing_dir, max_files_per_trigger).writeStream
             .foreachBatch(write).option("checkpointLocation", f"{store_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()

    pair = ["batch_id", "acct_key"]
    covered = store.marks().groupBy(*pair).agg(F.max("records").alias("covered"))
    # Counting a batch's staged rows reads no column; only names of batches that grew reach the driver.
    known = covered.groupBy("batch_id").agg(F.sum("covered").alias("covered"))
    counts = staged.rows().groupBy("batch_id").agg(F.count(F.lit(1)).alias("records")).join(known, "batch_id", "left")
    grew = [r[0] for r in counts.where(F.col("records") > F.coalesce("covered", F.lit(0))).select("batch_id").collect()]
    if not grew:
        return store.visible().select("row_key", "family", "qualifier", "value")
    records = staged.rows().where(F.col("batch_id").isin(grew))
    arrived = records.groupBy(*pair).agg(F.count(F.lit(1)).alias("records"))
    grown = (arrived.join(covered, pair, "left")
             .where(F.col("records") > F.coalesce("covered", F.lit(0))).drop("covered"))
    store.replace(wide_batch_cells(records.join(grown.select(*pair), pair, "left_semi")), grown)
    return store.visible().select("row_key", "family", "qualifier", "value")


REFUSED_LINE_SCHEMA = "src_file string, value string, reason string"


def run_position_files(spark: SparkSession, landing: str, store_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load position landing files into the wide layout, each file as one batch; return the cells and their files.

    Files apply in the order of their names, whenever they arrive.  Within a
    file the last accepted line per account and position wins.  Large files
    are read in parallel: a line's place is the offset of its block and its
    place in the block.  Rejected lines are set aside with file and reason.
    The stream's log in ``<store_dir>/_checkpoint`` remembers files, so a
    rerun, also after a stop, loads none twice.
    """
    store = CellStore(spark, store_dir, target="wide", batch_type="string")
    refused = EpochTable(spark, f"{store_dir}/quarantine", REFUSED_LINE_SCHEMA)
    # Files that arrive late with an old date count too, hence the age limit of a century.
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(landing).select("value", F.col("_metadata.file_path").alias("src_file"),
                                        F.col("_metadata.file_block_start").alias("block"))

    def load(batch: DataFrame, epoch_id: int) -> None:
        placed = batch.withColumn("place", F.struct("block", F.monotonically_increasing_id()))
        tagged = classify_position_lines(placed)
        refused.write(tagged.where(F.col("reason").isNotNull()).select("src_file", "value", "reason"), epoch_id)
        records = tagged.where(F.col("reason").isNull()).withColumnRenamed("src_file", "batch_id")
        winners = batch_winners(records, ["acct_key", "posn"], order_col="place")
        store.load(wide_cells(winners, carry=("batch_id", "acct_key")))

    (lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{store_dir}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return store.visible().select("row_key", "family", "qualifier", "value", F.col("batch_id").alias("src_file"))
