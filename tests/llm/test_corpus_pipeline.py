"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import glob
import os
import random
import string

import corpus_pipeline
from ledgerloom.llm.texts import may_match
from ledgerloom.session import work_dir


def words(seed: int, count: int) -> str:
    """Made-up words of two to four letters: 51 of them take about 200 bytes."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 4))) for _ in range(count))


def test_short_repeated_passages_are_cut(spark):
    """Passages of 51 words go from every document, those of 50 stay, and so does a text of its own."""
    long, short, signs = words(1, 51), words(2, 50), "".join(random.Random(3).choices("klmnop", k=450))
    assert len(long) < 400
    rows = [(1, f"one {long} two"), (2, f"three {long.replace(' ', '  ')} four"), (3, f"five {short} six"),
            (4, f"seven {short} eight"), (5, words(4, 300)), (6, f"nine {signs} end"), (7, f"eleven {signs} stop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert {k: found[k].split() for k in (1, 2, 6, 7)} == {
        1: ["one", "two"], 2: ["three", "four"], 6: ["nineend"], 7: ["elevenstop"]}
    assert {k: found[k] for k in (3, 4, 5)} == {k: dict(rows)[k] for k in (3, 4, 5)}


def test_one_copy_of_a_repeated_row_stays_whole(spark):
    """Made-up deliveries: the same row twice, once more without an id, only without ids, and two texts under one id."""
    twice, nameless, other, near = (words(k, 200) for k in range(5, 9))
    rows = [(None, twice), (2, twice), (2, twice), (None, nameless), (None, nameless), (3, other), (3, near),
            (1, near + " end"), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    found = corpus_pipeline.cut_repeated_text(spark, kept, "").collect()
    expected = [(2, twice), (None, nameless), (3, other), (1, near + " end"), (4, ""), (None, None)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_stages_keep_all_columns(spark, tmp_dir):
    """Made-up documents with columns named like those that stages work with, and a genuine replacement character."""
    names = ["spans", "word_spans", "doc_key", "text_tag", "row_", "row", "share", "toxicity", "quality", "number",
             "removed", "kept", "left"]
    passage = words(1, 60)
    texts = ["bad " + words(2, 80), f"a � é{passage}", f"b � ü{passage}", words(3, 90), words(3, 90) + " end", None]
    docs = spark.createDataFrame([(i, text, *(f"{name} {i}" for name in names)) for i, text in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in names))
    labels = [(i, int(i > 0), int(i == 0)) for i in range(4)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_dir)
        assert kept.columns == docs.columns, name
        for row in kept.collect():
            assert [row[c] for c in names] == [f"{c} {row.doc_id}" for c in names], name
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left[1].startswith("a � ") and left[2].startswith("b � ") and left[5] is None
    assert len(left[1]) < 10


def test_only_texts_with_repeats_travel(spark, tmp_dir):
    """Made-up documents: most texts stand alone, so cutting the few that repeat must not shuffle them all."""
    passage = words(1, 60)
    rows = [(i, words(100 + i, 400) + (f" {passage} end {i}" if i < 4 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents")
    keys = spark.createDataFrame([(i, ) for i in range(4)], "doc_id long")
    keys.write.parquet(f"{tmp_dir}/keys")
    found = spark.read.parquet(f"{tmp_dir}/documents").where(
        may_match(spark.read.parquet(f"{tmp_dir}/keys"), "doc_id")).select("doc_id").collect()
    assert {0, 1, 2, 3} <= {r.doc_id for r in found} and len(found) < 40
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert {k for k, text in rows if cut[k] != text} == {0, 1, 2, 3} and len(cut) == 400


def test_numbered_rows_hold_each_text_once(spark):
    """Made-up documents of random letters, which don't compress: their working copy is about as large as they are."""
    rows = [(i, " ".join("".join(random.Random(i * 1000 + k).choices(string.ascii_letters, k=9)) for k in range(300)))
            for i in range(200)]
    before = set(glob.glob(f"{work_dir(spark)}/numbered-*"))
    corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").count()
    new, = set(glob.glob(f"{work_dir(spark)}/numbered-*")) - before
    assert sum(os.path.getsize(f) for f in glob.glob(f"{new}/*.parquet")) < 1.5 * sum(len(text) for _, text in rows)
