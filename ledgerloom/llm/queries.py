"""The operators over the tables of a data folder, each with its production settings.

Every function takes (spark, sf_dir) and returns one row per document, page,
vector or piece.  Texts are reduced to digests here; the operators themselves
return the texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (byte_bpe, embedding_dedup, language_id, lm_scoring, ngram_join, packing, quality, quality_rules,
                            repeated_text, toxicity, url_filter)
from ledgerloom.llm.texts import in_fold, tokenizer_text
from ledgerloom.sources.tables import read_table

LIKELY = 0.7   # a score from here on counts as the positive class


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them: counts and digests of both."""
    ranks = byte_bpe.parse_ranks(tokenizer_text("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted outside the held-out third."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.train(docs.where(~held_out), read_table(spark, sf_dir, "labels"))
    return _judged(toxicity.score(docs, model), "toxicity", held_out)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 4, 2)
    model = quality.train(docs.where(~held_out), read_table(spark, sf_dir, "labels"), corpus=docs)
    return _judged(quality.score(docs, model), "quality", held_out)


def _judged(scored: DataFrame, column: str, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(column).alias("score"),
                         (F.col(column) >= LIKELY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as best-fit merging finds."""
    pieces = packing.document_pieces(read_table(spark, sf_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, and by path templates where no rule fits."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep or drop every document by base rules and a learned decision list."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn(docs, read_table(spark, sf_dir, "labels"))
    failed = quality_rules.base_failed()
    return quality_rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a language model and a word baseline fitted outside the held-out seventh."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    scored = lm_scoring.score(docs.withColumn("held_out", held_out), docs.where(~held_out))
    return scored.drop("text")


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link vectors of equal label and a cosine of at least 0.93; keep the first of each component."""
    return embedding_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose five-word n-gram sets have a Jaccard similarity of at least 0.8."""
    return ngram_join.near_duplicates(read_table(spark, sf_dir, "documents"))


def documents_without_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 400-byte string that occurs twice: counts, and a digest and the text of what each document keeps.

    In ``text``, bytes of a character that was cut through show as the replacement character.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeated_text.remove_repeated(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell every document's language with a model fitted outside the held-out quarter.

    ``accepted`` says whether the answer is sure enough; ``lang_pred`` names the likeliest language either way.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.accepted")
