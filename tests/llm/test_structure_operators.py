"""Conversation repair, language identification and run detection on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm import conversation_repair, language_id, periodic_runs

ORDER = {"": "su", "s": "u", "u": "a", "a": "u"}   # the initials that may follow


def cheapest(symbols: bytes) -> tuple[int, str]:
    """Walk through the turns with every way to edit them, as plain strings."""
    ways = {"": (0, "")}

    def offer(held, last, way):
        held[last] = min(held.get(last, way), way)

    def insert(held):
        for _ in range(2):
            for last, (cost, edits) in list(held.items()):
                for role in set(ORDER[last]) & {"u", "a"}:
                    offer(held, role, (cost + 5, edits + "I"))
        return held

    for symbol in symbols:
        role, fault = "suax"[symbol // 3], symbol % 3
        after = {}
        for last, (cost, edits) in insert(ways).items():
            offer(after, last, (cost + 2, edits + "D"))
            if fault != 1:
                for new, more, edit in ((role, 0, "K"), ("u", 1, "R"), ("a", 1, "R")):
                    if new in ORDER[last]:
                        offer(after, new, (cost + more + 5 * (fault == 2), edits + edit))
        ways = after
    ways = insert(ways)
    return min(ways[last] for last in ("", "a") if last in ways)


def test_cheapest_edits_of_all_short_and_some_long_conversations():
    short = [bytes(s) for n in range(4) for s in product(range(12), repeat=n)]
    choice = random.Random(5)
    long = [bytes(choice.choice((3, 6, 6, 3, 0, 5, 9, 4)) for _ in range(choice.randrange(400))) for _ in range(60)]
    long += [bytes([3, 6]) * 3000, bytes([3]) * 999]
    assert conversation_repair.cheapest_edits(short + long) == [cheapest(s) for s in short + long]


def test_grammar_expands_to_its_input():
    symbols = np.array([1, 1, 1, 2, 1, 2, -1, 1, 1, 1, 1, -1, 3, -1] * 5)
    left, rules = conversation_repair.compress(symbols, 10)

    def expand(symbol):
        return [symbol] if symbol < 10 else expand(rules[symbol - 10][0]) + expand(rules[symbol - 10][1])

    assert [s for symbol in left.tolist() for s in expand(symbol)] == symbols.tolist()
    assert len(left) < len(symbols) / 2


# Made-up chat turns.
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two."), (2, 4, "user", " \t"),
    (3, 5, "user", "Cut off"), (3, None, "assistant", "Starts wrong."), (3, 6, None, None),
    (None, 1, "user", "Nobody."), (None, 2, "user", "Nobody's second."), (4, 1, "tool", "42."), (5, 1, "", "")]


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(*c, "x", 1) for c in CHATS]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, symbols string, cost int")


def test_conversation_repair(chats):
    plans = conversation_repair.plan_repairs(conversation_repair.find_faults(chats)).cache()
    found = {r.conv_id: tuple(r)[1:6] + (r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 1, 4, "KDKD"), 3: (0, 1, 0, 1, 1, 6, "DDD"),
                     None: (0, 0, 0, 0, 1, 1, "KR"), 4: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 1, 0, 0, 0, 2, "D")}
    texts = defaultdict(list)
    for row in conversation_repair.repaired_turns(chats, plans).collect():
        assert row.position == len(texts[row.conv_id])
        texts[row.conv_id].append((row.role, row.text))
    assert texts == {1: [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")],
                     2: [("user", "One?"), ("assistant", "Two.")],
                     None: [("user", "Nobody."), ("assistant", "Nobody's second.")]}


def test_conversation_repair_of_no_turns(chats):
    none = chats.where("false")
    plans = conversation_repair.plan_repairs(conversation_repair.find_faults(none))
    repaired = conversation_repair.repaired_turns(none, plans)
    assert repaired.count() == conversation_repair.conversation_digests(repaired).count() == 0


def test_language_id(spark):
    """Two invented languages with own syllables: held-out texts are told apart, odd ones defined."""
    choice = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi", "ré"], "bb": ["zu", "gel", "ost", "wi"]}

    def text(lang, words):
        return " ".join("".join(choice.choices(syllables[lang], k=3)) for _ in range(words))

    rows = [(i, text(lang, 3 + i % 60), lang, "x") for i in range(300) for lang in ("aa", "bb")]
    rows += [(900, None, "aa", "x"), (901, "12 !", "bb", "x"), (902, text("aa", 20), None, "x"),
             (903, text("bb", 9000), "und", "x"), (904, "", "aa", "x"), (None, text("aa", 9), "aa", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    model = language_id.train(docs.where("doc_id % 3 <> 0 or doc_id >= 900"))
    found = language_id.identify(docs, model).select("doc_id", "lang", "language.*").toDF(
        "doc_id", "lang", "found", "score", "accepted").collect()
    assert len(found) == len(rows)
    assert np.mean([r.found == r.lang for r in found if (r.doc_id or 0) < 900]) > 0.99
    odd = {r.doc_id: (r.found, r.accepted) for r in found if (r.doc_id or 0) >= 900}
    assert odd == {900: ("und", False), 901: ("und", False), 904: ("und", False), 902: ("aa", True), 903: ("bb", True)}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language_id.identify(docs, language_id.train(docs.where("false")))
    assert {r.lang for r in nothing.select("language.lang").collect()} == {"und"}


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_random_texts():
    choice = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(choice.randrange(1, 6)):
            kinds = choice.choice((1, 2, 3, 50))
            words = [choice.randrange(kinds) for _ in range(choice.randrange(choice.choice((1, 40, 300))))]
            if len(words) > 5:
                start = choice.randrange(len(words))
                period = choice.randrange(1, 2 + (len(words) - start) // 4)
                words[start:] = [words[start + i % period] for i in range(len(words) - start)]
            texts.append(words)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), bounds)
        expected = [(k, *run) for k, text in enumerate(texts) for run in plain_runs(text)]
        assert sorted(map(tuple, found.tolist())) == sorted(expected)


def test_collapse_runs(spark, monkeypatch):
    texts = [None, "", " \n", "a b", "x " + "ha " * 9 + "y", "so it goes on " * 4 + "so it", "é\tü " * 5 + "z z z z z z"]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)] + [(4, texts[4], "mine", 1)],
                                 "doc_id long, text string, runs string, found int")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1 and {r.found for r in rows} == {1}
    found = {r.doc_id: ([tuple(run) for run in r.runs], bytes(r.collapsed).decode()) for r in rows}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b"), 4: ([(1, 9, 1)], "x ha y"),
                     5: ([(0, 18, 4)], "so it goes on"), 6: ([(0, 10, 2), (10, 6, 1)], "é ü z")}
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
