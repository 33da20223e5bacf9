"""Removal of long byte strings that occur more than once in a corpus.

The method is prefix doubling as used for suffix arrays: the rank of a string
is a 64-bit name made from the names of its two halves, so names for 1, 2, 4,
... bytes follow from each other, and positions whose name is unique need no
further look.  Sorting every byte position would move many times the corpus,
so Spark ranks in three steps of growing length:

1. Every LENGTH-byte window is represented by the string of about half its
   length with the least name inside it.  Neighbouring windows share it, so they form a run.
   Equal windows have equal representatives; runs with a unique one are done.
2. Runs whose whole text occurs twice are repeated throughout; so are all
   with a representative that only ever stands in one text.
3. In the remaining runs, which lie where a repetition begins or ends, every
   window gets its own rank, and those that occur twice are repeated.

Passages of a number of words are found in the same way, with the hashes of
whole words in place of the names of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import mix, word_bounds, word_hashes
from ledgerloom.llm.texts import may_match, passes, saved, sieve, utf8_values

LENGTH = 400        # bytes of a string that counts as repeated
_CHUNK = 1 << 19    # windows of a text that are named at once
_PLACE = np.uint64((1 << 20) - 1)
_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))
_SPANS = "array<struct<start:bigint,end:bigint>>"
_RUNS = "doc_id long, text_tag int, start long, windows int, least long, whole long"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings made of a left and a right part."""
    name = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    return name ^ name >> np.uint64(31)


def _units(text: bytes, words: int) -> tuple[np.ndarray, int]:
    """What windows of a text consist of, and how many make one: its bytes, or with ``words`` the hashes of its words."""
    flat = np.frombuffer(text, np.uint8)
    return (word_hashes(flat, *word_bounds(flat)), words) if words else (flat, LENGTH)


def _names(units: np.ndarray, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of all strings of ``half`` and of ``window`` units."""
    names, length = _BYTE_NAMES[units] if units.dtype == np.uint8 else units, 1
    while length < half:
        names = _joined(names[:-length], names[length:])
        length *= 2
    return names, _joined(names[:len(units) - window + 1], names[window - half:])


def _runs(units: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows: start, number, name of the representative, name of the whole run; and all window names."""
    half = 1 << (window - 1).bit_length() - 1  # a power of two, at least half of the window
    for at in range(0, len(units) - window + 1, _CHUNK):
        halves, full = _names(units[at:at + _CHUNK + window - 1], window, half)
        # The place in the low bits breaks ties and tells where the least name is.
        least, width = mix(halves) & ~_PLACE | np.arange(len(halves), dtype=np.uint64), 1
        wanted = window - half + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[starts[1:], len(least)]
        place = (least[starts] & _PLACE).astype(np.int64)
        whole = mix(_joined(full[starts], full[ends - 1]) + (ends - starts).astype(np.uint64))
        yield starts + at, ends - starts, halves[place], whole, full


def _find_runs(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The runs of each text; with ``wanted``, a sieve, only those whose representative passes."""
    names = ["doc_id", "text_tag", "start", "windows", "least", "whole"]
    for batch in batches:
        held: list[list[np.ndarray]] = [[] for _ in names]
        for doc_id, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                     utf8_values(batch.column(2))):
            for start, windows, least, whole, _ in _runs(*_units(text, words)):
                if wanted is not None:
                    own = passes(wanted, least)
                    start, windows, least, whole = start[own], windows[own], least[own], whole[own]
                for column, values in zip(held, (np.full(len(start), doc_id), np.full(len(start), tag, np.int32), start,
                                                 windows.astype(np.int32), least.view(np.int64), whole.view(np.int64))):
                    column.append(values)
        if held[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in held], names)


def _rank_windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The name of every window of the given runs of each text."""
    for batch in batches:
        for doc_id, tag, text, open_ in zip(*(batch.column(k).to_pylist() for k in (0, 1)),
                                            utf8_values(batch.column(2)), batch.column(3).to_pylist()):
            wanted = np.array(sorted(open_), np.int64)
            for start, windows, least, _, full in _runs(*_units(text, words)):
                own = np.isin(start, wanted)
                counts = windows[own]
                if not len(counts):
                    continue
                at = np.repeat(start[own] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
                names = mix(full[at - start[0]] ^ mix(np.repeat(least[own], counts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id)), pa.array(np.full(len(at), tag, np.int32)), pa.array(at),
                     pa.array(names.view(np.int64))], ["doc_id", "text_tag", "start", "name"])


def repeated_spans(docs: DataFrame, words: int = 0) -> DataFrame:
    """Spans of ``docs`` (doc_id, text_tag, text) that repeated strings cover.

    Returns doc_id, text_tag and spans, an array of (start, end); the spans of
    an array may overlap.  Texts without repeated strings have no row.  With
    ``words``, strings are passages of so many words, and spans count words.
    """
    window = words or LENGTH
    key = ["doc_id", "text_tag"]
    runs = docs.select(*key, "text").mapInArrow(lambda batches: _find_runs(batches, words), _RUNS)
    shared = saved(runs.groupBy("least").agg(
        F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("differ")).where("n > 1").drop("n"), "shared")
    wanted = sieve(shared.select("least"))
    again = docs.select(*key, "text").mapInArrow(lambda batches: _find_runs(batches, words, wanted), _RUNS)
    # A saved table gets an exchange of its own, so that Spark can split a frequent name's rows.
    met = saved(again.join(shared, "least"), "runs")
    # Where all runs of a representative are the same, they repeat; only the others need a look at their text.
    unsure = met.where("differ")
    kinds = saved(unsure.groupBy("least", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*key, "start")).alias("first")), "kinds")
    twice = met.where("not differ").unionByName(
        unsure.join(kinds.where("n > 1"), ["least", "whole"], "left_semi"), allowMissingColumns=True).select(
        *key, "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    # One run stands for all of equal text; it matters where another text shares the representative.
    open_ = saved(kinds.select("first.*").groupBy(*key).agg(F.collect_set("start").alias("open")), "open-runs")
    windows = saved(docs.select(*key, "text").where(may_match(open_, *key)).join(open_, key).mapInArrow(
        lambda batches: _rank_windows(batches, words), "doc_id long, text_tag int, start long, name long"), "windows")
    names = saved(windows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "names")
    found = windows.join(names, "name", "left_semi").select(*key, "start", (F.col("start") + window).alias("end"))
    return twice.unionByName(found).groupBy(*key).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Maximal spans, in order."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def _in_bytes(text: bytes, spans: list[dict] | None) -> list[dict]:
    """Spans of words as spans of bytes, from the first word's start to the last one's end."""
    if not spans:
        return []
    starts, ends = word_bounds(np.frombuffer(text, np.uint8))
    return [{"start": int(starts[s["start"]]), "end": int(ends[min(s["end"], len(ends)) - 1])}
            for s in spans if s["start"] < len(starts)]


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span with the characters that it cuts through."""
    while start and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def remove_repeated(docs: DataFrame, words: int = 0, characters: bool = False) -> DataFrame:
    """``docs`` with removed, the maximal spans of repeated strings, and kept, the other bytes.

    A byte goes when some LENGTH-byte string that covers it starts anywhere
    else too, in the same or another document; strings never cross documents.
    With ``words``, passages of at least so many words that occur again go too,
    however short they are and whatever space stands between their words.
    With ``characters``, a character of which some bytes go goes as a whole.
    A null text counts as empty.  Repeated rows are copies of each other.
    Existing columns called removed and kept are replaced; all others stay.
    """
    # Null never joins, so rows without an id go by a number of their own.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))
    own = [c for c in docs.columns if c.lower() not in ("removed", "kept")]
    rows = docs.select(key.alias("doc_id"), F.hash("text").alias("text_tag"), "text", F.struct(*own).alias("row"))
    texts = rows.select("doc_id", "text_tag", "text")
    spans = repeated_spans(texts).withColumn("word_spans", F.lit(None).cast(_SPANS))
    if words:
        passages = repeated_spans(texts, words).withColumnRenamed("spans", "word_spans")
        spans = spans.drop("word_spans").join(passages, ["doc_id", "text_tag"], "full")
    spans = saved(spans, "spans")
    touched = may_match(spans, "doc_id", "text_tag")

    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                          ("kept", pa.binary())])
        for texts, spans, word_spans in columns:
            out = []
            for text, own, passages in zip(utf8_values(texts), spans.to_pylist(), word_spans.to_pylist()):
                gone = _merged([*(own or ()), *_in_bytes(text, passages)], len(text))
                if characters:
                    gone = [_whole_characters(text, *span) for span in gone]
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"removed": [{"start": a, "end": b} for a, b in gone], "kept": kept})
            yield pa.array(out, kind)

    done = F.arrow_udf(cut, f"struct<removed:{_SPANS},kept:binary>")
    # Texts without repeated strings stay where they are; only the others travel to their spans.
    whole = rows.where(~touched).withColumns({c: F.lit(None).cast(_SPANS) for c in ("spans", "word_spans")})
    return (rows.where(touched).join(spans, ["doc_id", "text_tag"], "left").unionByName(whole)
            .select("row", done("text", "spans", "word_spans").alias("cut")).select("row.*", "cut.*"))
