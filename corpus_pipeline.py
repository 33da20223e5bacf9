"""Clean a corpus and pack it for training.

Five stages run in order.  Each takes all documents that the one before kept;
its result is written as Parquet and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import ngram_join, packing, quality, repeated_text, toxicity
from ledgerloom.llm.texts import saved, tokenizer_text
from ledgerloom.sources.tables import read_table

LIKELY = 0.7   # a document goes when it is toxic, or of low quality, with this probability
PASSAGE = 51   # words of a passage that may stand in the corpus only once


def _with_row(docs: DataFrame) -> DataFrame:
    """doc_id and text beside the whole row, so that no column of ``docs`` can clash with those that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not likely toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(_with_row(docs), model).where(F.col("toxicity") < LIKELY).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not likely of low quality."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(_with_row(docs), model).where(F.col("quality") > 1 - LIKELY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so copies with the same
    doc_id, or without one, are duplicates too.  Texts without words all stay.
    """
    # Saved with one copy of each text.
    rows = saved(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    found = ngram_join.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
    groups = found.select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")  # a row without an id only where no other has one
    first = (rows.select("number", "row.doc_id").join(groups, "number").groupBy("component_id")
             .agg(F.min_by("number", order).alias("number")))
    return rows.join(first, "number", "left_semi").select("row.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; n_chars follows the text.

    Repeated strings of 400 bytes go too, however few words they have.  A character of which only some bytes repeat goes as a whole.
    """
    cut = repeated_text.remove_repeated(_with_row(docs), PASSAGE, characters=True)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = cut.select("row", text.alias("left"))
    changed = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_pieces(packing.document_pieces(docs, tokenizer_text("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
