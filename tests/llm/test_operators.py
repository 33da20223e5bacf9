"""The corpus operators on small made-up rows, compared with plain readings of what they promise."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from ledgerloom.llm import (byte_bpe, embedding_dedup, lm_scoring, ngram_join, packing, quality, quality_rules,
                            repeated_text, toxicity, url_filter)
from ledgerloom.llm.texts import labelled_sample, tokenizer_text

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon Éclat übrig naïve 42 x".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: nulls, blanks, copies, near copies, shared passages and a long one."""
    passage, base = prose(1, 90), prose(2, 200)
    near = base.split()
    near[17] = "changed"
    return [None, "", " \n\t", "one", "two words", prose(3, 60), prose(3, 60), base, base, " ".join(near),
            prose(4, 80) + passage + prose(5, 30), passage + "!", "é" * 900, prose(6, 4000), "a\nb c\na\na\n",
            "it's  <|endoftext|> 3.14  ok ", "Ĳ Σας ﬁ ́ x", "again and again and again and again"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, a repeated row, a row without id, and columns whose names operators use."""
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "nobody")]
    return spark.createDataFrame([Row(doc_id=i, text=t, score="mine", n=1, label=None) for i, t in rows],
                                 "doc_id long, text string, score string, n int, label int").repartition(3)


def test_repeated_text(docs):
    rows = docs.select("doc_id", "text").collect()
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    expected = Counter()
    for row, text in zip(rows, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        expected[row.doc_id, bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = repeated_text.remove_repeated(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert found[0].score == "mine"


def test_byte_bpe_matches_tiktoken(docs):
    import tiktoken

    ranks = byte_bpe.parse_ranks(tokenizer_text("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing(docs):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_text("word_bpe_49k.json")
    known = Tokenizer.from_str(vocabulary)
    known.encode_special_tokens = True
    found = packing.pack_pieces(packing.document_pieces(docs, vocabulary)).collect()
    expected = Counter()
    for row in docs.collect():
        ids = np.array([*known.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[row.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    filled: Counter = Counter()
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[row.sequence_id] == row.offset
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / 2048 + 2


def _components(nodes, linked):
    first = {n: n for n in nodes}
    while True:
        new = {n: min([first[n], *(first[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == first:
            return first
        first = new


def test_ngram_join(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (row.text or "").encode().lower())
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    expected = _components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    found = ngram_join.near_duplicates(docs).where("doc_id is not null").collect()
    assert len(found) == docs.count() - 1
    for row in found:
        assert (row.component_id, row.n_shingles) == (expected[row.doc_id], len(sets[row.doc_id]))


def test_embedding_near_duplicates(spark):
    """Made-up vectors: a tight group, copies, other labels and unusable rows."""
    random_ = np.random.Generator(np.random.PCG64(3))
    centre = random_.standard_normal(16)
    vectors = [(centre + random_.standard_normal(16) * s).tolist() for s in np.linspace(0, 0.6, 60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(60, vectors[0], 0), (61, vectors[0], None)]
    rows += [(62, None, 0), (63, [], 0), (64, [0.0] * 16, 0), (65, [float("nan")] * 16, 0), (66, [None] * 16, 0),
             (67, [1.0] * 3, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:61]}
    label = {i: kind for i, _, kind in rows}
    linked = lambda a, b: a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    first = _components(list(label), linked)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(frame).collect()}
    assert {i: r.component_id for i, r in found.items()} == first
    assert {i: r.n_links for i, r in found.items()} == {i: sum(linked(i, j) for j in label) for i in label}


def test_text_statistics_and_rules(docs, spark):
    for row in quality_rules.text_statistics(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))
    assert quality_rules.learn(docs, spark.createDataFrame([], "doc_id long, quality int")) == []


def test_rules_learn_symbols(spark):
    """Made-up documents of which every fourth has a symbol after each word."""
    rows = [(i, prose(i, 70).replace(" ", "% " if i % 4 == 0 else " "), int(i % 4 != 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn(frame.drop("quality"), frame.drop("text"))
    kept = quality_rules.text_statistics(frame).select("quality", quality_rules.verdict(rules).alias("kept")).collect()
    assert all(bool(r.quality) == r.kept for r in kept)


def test_url_rules_and_templates(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "http://x.com/de/3",
            "http://x.com/fr/", "http://notexample.org/es/1", "ftp://org", "http://org/", "http://x.net/de/9"]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    found = sorted(url_filter.judge(frame, rules).collect(), key=lambda r: r.page_id)
    assert [r.rule for r in found] == [None, None, None, "example.org/es/", "example.org/en/1", "com/de/", None,
                                       "org/", None, "org/", None]
    assert [(r.host, r.path) for r in found[:4]] == [("", "")] * 3 + [("a.example.org", "/es/1")]
    assert all(r.verdict in ("allow", "block") for r in found)
    assert url_filter.judge(frame.limit(0), rules).count() == 0


def test_url_templates_differ_in_deep_segments(spark):
    """Made-up sites: only the fourth segment tells spam from ham; other hosts follow their paths."""
    urls = [f"http://h{i % 7}.ruled.net/x/y/{i}/{kind}/{i * 7}" for i in range(60) for kind in ("spam", "ham")]
    urls += [f"http://new.org/x/y/5/{kind}/1" for kind in ("spam", "ham", "other")] + ["http://new.org/x", "http://new.org"]
    pages = spark.createDataFrame([(i, u, "s", "t") for i, u in enumerate(urls)],
                                  "page_id long, url string, share string, template string")
    rules = [("block" if "/spam/" in u else "allow", u.split("://")[1]) for u in urls[:100]]
    found = {r.url: r.verdict for r in url_filter.judge(pages, rules).select("url", "verdict", "share", "template").collect()}
    assert found == {u: "block" if "/spam/" in u else "allow" for u in urls}


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_tell_held_out_texts(spark, module, label):
    """Made-up labels: texts with a telltale word and shape are class 1."""
    rows = [(i, prose(i, 40) + (" DREADFUL!! NONSENSE!!" * 3 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    model = module.train(frame.where("doc_id < 400").drop(label), frame.drop("text"))
    scored = module.score(frame.drop(label).where("doc_id >= 400"), model).collect()
    right = sum((r[label if label == "quality" else "toxicity"] >= 0.5) == (r.doc_id % 3 == 0) for r in scored)
    assert right >= 0.95 * len(scored)
    odd = module.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r[-1] <= 1 for r in odd)


def test_frequent_words_have_vectors_of_their_own(spark):
    """Made-up texts: every vector is the sum over neighbours, a word's own or that of all words that share it."""
    texts = [prose(i, 60) for i in range(5)] + ["often many " * 50, "alone", "", None, "same same same"]
    lines = [line for t in texts for line in quality.word_names((t or "").encode()).tolist()]
    counts = Counter(name for line in lines for name in line)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.name: r.n for r in quality.name_counts(docs, held=20).collect()} == counts
    names, vectors = quality.meaning_vectors(docs, own=12)
    own = names[:-1].tolist()
    assert set(quality.word_names(b"often many")[0].tolist()) <= set(own) and len(own) <= 12
    assert min(counts[name] for name in own) > max(n for name, n in counts.items() if name not in own)
    sums = np.zeros_like(vectors)
    for line in lines:
        for one, other in [*zip(line, line[1:]), *zip(line[1:], line)]:
            row = own.index(one) if one in own else len(names) + (one % (1 << 64) >> 64 - quality.BITS)
            sums[row, (other >> 40) % quality.SIZE] += 1 if other & 1 else -1
    assert vectors == pytest.approx(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1), abs=1e-6)


def test_labelled_sample_has_one_row_for_each_id(spark):
    """Made-up labels: an id with two texts and contradicting labels, a null label, and an unlabelled document."""
    docs = spark.createDataFrame([(1, "bb"), (1, "a"), (2, None), (3, "ccc"), (4, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    found = labelled_sample(docs, labels, "toxic", 10, lambda text: np.array([len(text)]), "int").collect()
    assert sorted(map(tuple, found)) == [(1, 1, [1]), (2, 0, [0])]


def test_language_model(docs):
    data = [(r.text or "").encode() for r in docs.collect()]
    counts = Counter(w for t in data for w in t.lower().split())
    tokens = sum(counts.values()) + len(data)
    over = tokens + len(counts) + 2
    for row in lm_scoring.score(docs.withColumn("text2", docs["text"]), docs).collect():
        words = (row.text2 or "").encode().lower().split()
        base = sum(np.log10((counts[w] + 1) / over) for w in words) + np.log10((len(data) + 1) / over)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words) + 1, len(words) + 1, tokens)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_language_model_probabilities_add_up():
    grams = np.concatenate([lm_scoring._grams(t) for t in (b"the cat sat", b"the cab", b"", b"tttttt")])
    model = lm_scoring.PartialMatching(*np.unique(grams, return_counts=True))
    for context in (b"e ca", b"zzzz", b"\xff" * 4, b"tttt"):
        context = context.rjust(lm_scoring.ORDER, b"\xff")
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert (10 ** model.log_probabilities(every)).sum() == pytest.approx(1)


@pytest.mark.parametrize("nodes", [0, 300])
def test_language_model_larger_than_a_task_keeps_all_pairs(docs, nodes):
    """Rare pairs and new bytes count the same however few pairs are sent to every task."""
    training = docs.where("doc_id % 3 > 0")
    data = [(r.text or "").encode() for r in training.collect()]
    model = lm_scoring.PartialMatching(*np.unique(np.concatenate([*map(lm_scoring._grams, data)]), return_counts=True))
    found = lm_scoring.score(docs.withColumn("text2", docs["text"]), training, nodes=nodes).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.score == pytest.approx(model.score((row.text2 or "").encode()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert repeated_text.remove_repeated(empty).count() == 0
    assert ngram_join.near_duplicates(empty).count() == 0
    assert packing.pack_pieces(packing.document_pieces(empty, tokenizer_text("word_bpe_49k.json"))).count() == 0
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0
    assert quality.score(empty, quality.train(empty, labels)).count() == 0
    assert lm_scoring.score(empty, empty).count() == 0
    assert embedding_dedup.near_duplicates(
        spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_long_words_merge_like_short_ones():
    import tiktoken

    ranks = byte_bpe.parse_ranks(tokenizer_text("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = random.Random(8).choices("aeinrstéth", k=200_000)
    for word in ("".join(letters), "a" * 70_001, "ab" * 150, "thethethe" * 40):
        assert np.frombuffer(byte_bpe._merge(word.encode(), ranks), "<u4").tolist() == known.encode_ordinary(word)


def test_similar_sets_in_tiles(monkeypatch):
    choice = np.random.default_rng(1)
    for _ in range(20):
        monkeypatch.setattr(ngram_join, "_TILE", int(choice.integers(2, 50)))
        monkeypatch.setattr(ngram_join, "_COLUMNS", int(choice.integers(3, 64)))
        base = [choice.integers(0, 400, int(choice.integers(1, 30))) for _ in range(20)]
        sets = [set(base[int(k)].tolist()) | set(choice.integers(0, 500, int(choice.integers(0, 3))).tolist())
                for k in choice.integers(0, 20, 90)]
        flat = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
        cut = int(choice.integers(0, 90))
        for a, b in ((range(90), range(90)), (range(cut), range(cut, 90))):
            found = ngram_join._similar_pairs(flat, np.array([len(s) for s in sets]), np.array(a, int), np.array(b, int))
            assert sorted((i, j) for i, j in zip(*(side.tolist() for side in found)) if i != j) == [
                (i, j) for i in a for j in b if i != j and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]


def test_many_short_texts_take_little_memory():
    """Made-up notices that differ in one word are compared in blocks of bounded size."""
    import tracemalloc

    sets = [ngram_join.ngram_set(b"sorry the page you asked for was not found item%d" % k) for k in range(12_000)]
    every = np.arange(len(sets))
    tracemalloc.start()
    pairs = ngram_join._similar_pairs(np.concatenate(sets), np.array([len(s) for s in sets]), every, every)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not len(pairs[0]) and peak < 150 << 20
