"""Packing of tokenised documents into training sequences of fixed capacity.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut.  Each partition fits its pieces best-fit, largest first.  Bins that are nearly full are done; the
others travel as items to the next round, which merges them over fewer
partitions, until what is left fits one partition or merging stops helping.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import saved, utf8_values

CAPACITY = 2048
END_ID = 0
ITEMS_PER_TASK = 60_000   # a packing task holds this many bins at most, on average
NEARLY_FULL = 0.995       # bins filled to this share leave the tree
CACHED_WORDS = 800_000    # word encodings a worker remembers

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>"
_BINS = f"round int, task int, bin int, size int, done boolean, pieces array<{PIECE}>"


class WordEncoder:
    """Encodes text word by word through a cache.

    The tokenizer lower-cases, drops white space and marks word ends, so no
    token spans two words and a text's ids are its words' ids in order.  New
    Latin words are merged by tiktoken over the same merges, with a space as
    the word-end mark; it is several times faster than the tokenizer itself,
    which takes the words in other scripts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer_json)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
        tokens = letters + [letter + end for letter in letters]
        tokens += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks: dict[bytes, int] = {}
        ids = []
        for token in tokens:
            stem = token.removesuffix(end)
            spelled = b"".join(map(byte_of.__getitem__, stem)) + b" " * (stem != token)
            if spelled not in ranks:
                ranks[spelled] = len(ids)
                ids.append(vocab[token])
        self.id_of = np.array(ids, "<u4")
        self.ends_word = np.array([spelled.endswith(b" ") for spelled in ranks])
        self.merge = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.split = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        self.ids: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Put the ids of new words into the cache."""
        latin, parts, counts = [], [], [0]
        for word in words:
            text = word.decode()
            if text.isascii() or max(text) < "\u0250":
                text = text.lower()
                found = [text] if text.isalpha() else self.split(text)
                latin.append(word)
                parts += found
                counts.append(len(found))
            else:
                got = self.tokenizer.encode(text, add_special_tokens=False).ids
                self.ids[word] = np.array(got, "<u4").tobytes()
        if parts:
            tokens = np.array(self.merge(" ".join(parts) + " "))
            ends = np.append(0, np.flatnonzero(self.ends_word[tokens]) + 1)
            at = (4 * ends[np.cumsum(counts)]).tolist()
            ids = self.id_of[tokens].tobytes()
            self.ids.update(zip(latin, map(ids.__getitem__, map(slice, at, at[1:]))))
        else:
            self.ids.update(dict.fromkeys(latin, b""))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words, known = text.split(), self.ids
        new = [w for w in words if w not in known]
        if new:
            if len(known) > CACHED_WORDS:
                known.clear()
                new = words
            self._learn(list(dict.fromkeys(new)))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share the cache."""
    return WordEncoder(tokenizer_json)


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the rest count up from U+0100.
    """
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (chr(c) for c in range(256, 512))
    return [chr(b) if b in itself else next(others) for b in range(256)]


def document_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty
    text is the end id alone.  Repeated rows are packed as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _worker_encoder(tokenizer_json), END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin, fitting largest first into the tightest bin.

    ``room`` has bit r set while some bin has r places left, so the tightest
    bin for an item is the lowest set bit at or above its size.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fits = room >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                room &= ~(1 << left)
            bins[chosen].append(item)
        else:
            left, chosen = capacity, len(bins)
            bins.append([item])
        if left > size:
            by_room[left - size].append(chosen)
            room |= 1 << (left - size)
    return bins


def _packed_round(bins: DataFrame, round_no: int, partitions: int, capacity: int) -> DataFrame:
    full = int(capacity * NEARLY_FULL)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, held = [], []
        for batch in batches:
            sizes += batch.column(0).to_pylist()
            held += batch.column(1).to_pylist()
        task, kind = TaskContext.get().partitionId(), None
        out: list[tuple] = []
        for number, members in enumerate(best_fit(sizes, capacity)):
            at, pieces = 0, []
            for member in members:
                pieces += [p | {"offset": p["offset"] + at} for p in held[member]]
                at += sizes[member]
            out.append((round_no, task, number, at, at >= full, pieces))
        piece = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
        kind = pa.schema([("round", pa.int32()), ("task", pa.int32()), ("bin", pa.int32()),
                          ("size", pa.int32()), ("done", pa.bool_()), ("pieces", pa.list_(piece))])
        for at in range(0, len(out), 10_000):
            columns = zip(*out[at:at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    # Hash partitioning sends a row to the same task again when a lost one is redone.
    first = F.element_at("pieces", 1)
    dealt = bins.select("size", "pieces").repartition(partitions, first["doc_id"], first["piece"])
    return saved(dealt.mapInArrow(pack, _BINS), "packed-bins")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Place every piece: the columns of ``pieces`` plus sequence_id and offset.

    Sequences are gapless from offset 0 and hold at most ``capacity`` tokens.
    An empty input gives an empty result.
    """
    pieces = saved(pieces, "pieces")
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    whole = pieces.where(F.col("length") == capacity).withColumns({
        "round": F.lit(0), "task": F.spark_partition_id(),
        "offset": F.lit(0).cast("long"), "bin": F.monotonically_increasing_id()})
    items = pieces.where(F.col("length") < capacity).select(
        F.col("length").cast("int").alias("size"), F.array(member).alias("pieces"))
    left, done, round_no = items.count(), [], 0
    while left:
        round_no += 1
        partitions = -(-left // items_per_task)
        packed = _packed_round(items, round_no, partitions, capacity)
        items = packed.where(~F.col("done"))
        before, left = left, items.count()
        if partitions == 1 or left > 0.9 * before:
            done.append(packed)
            break
        done.append(packed.where("done"))
    # Bins are numbered within their task and round; whole pieces by row.
    numbered = whole.select("doc_id", "piece", "start", "length", "ids_crc32",
                            F.col("bin").alias("sequence_id"), "offset")
    for packed in done:
        sequence = (F.shiftleft(F.col("round").cast("long") + 64, 56)
                    .bitwiseOR(F.shiftleft(F.col("task").cast("long"), 32)).bitwiseOR(F.col("bin").cast("long")))
        numbered = numbered.unionByName(packed.select(sequence.alias("sequence_id"), F.explode("pieces").alias("p"))
                                        .select("p.*", "sequence_id"))
    return numbered
