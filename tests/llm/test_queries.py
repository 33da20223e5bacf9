"""The corpus queries over a data folder: folds, counts and digests against plain readings of its tables."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from collections import Counter

import pytest

from ledgerloom.llm import byte_bpe, queries
from ledgerloom.llm.texts import tokenizer_text
from ledgerloom.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, sf_small, "documents").select("doc_id", "text").collect()}


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_round_trip_digests(spark, sf_small, texts):
    import tiktoken

    ranks = byte_bpe.parse_ranks(tokenizer_text("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc_id, text in texts.items():
        ids = known.encode_ordinary(text)
        expected[doc_id] = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text.encode()))
    found = queries.byte_bpe_round_trip(spark, sf_small).collect()
    assert len(found) == len(texts) and {r.doc_id: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("query, folds, held", [
    (queries.document_toxicity, 3, 1), (queries.document_quality, 4, 2), (queries.document_languages, 4, 2)])
def test_held_out_folds_and_scores(spark, sf_small, texts, query, folds, held):
    found = query(spark, sf_small).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: fold(i, folds) == held for i in texts}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    if "predicted" in found[0]:
        assert all(r.predicted == (r.score >= 0.7) for r in found)


def test_word_baseline(spark, sf_small, texts):
    tokens = {i: [*(w.lower() for w in t.encode().split()), None] for i, t in texts.items()}
    counts = Counter(t for i, own in tokens.items() if fold(i, 7) != 2 for t in own)
    total = counts.total()
    for row in queries.document_lm_scores(spark, sf_small).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            fold(row.doc_id, 7) == 2, len(own), sum(t in counts for t in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_base_rules(spark, sf_small, texts):
    found = queries.document_quality_rules(spark, sf_small).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and row.kept)


def test_removed_text(spark, sf_small, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(t[k:k + 400]) for t in data.values() for k in range(len(t) - 399))
    found = queries.documents_without_repeated_text(spark, sf_small).collect()
    assert len(found) == len(texts)
    for row in found:
        text, spans, end = data[row.doc_id], 0, 0
        kept = bytearray()
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[hash(text[k:k + 400])] > 1:
                spans += k > end or not spans
                end = k + 400
                gone[k:end] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(row)[1:5] == (len(text), len(text) - len(kept), spans, sha(kept))
