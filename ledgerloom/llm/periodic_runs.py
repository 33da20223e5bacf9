"""Find stretches of text that repeat themselves at least four times, and collapse them.

A run is a stretch of words with a smallest period q (words q apart are the
same), at least 4 * q and 6 words long, that no neighbouring word extends.

How far two places of a text agree comes from a difference cover: only suffixes
at covered places are sorted, and any two places reach covered ones after the
same few words, which are compared one by one; from there on a range minimum
over the sorted suffixes' common lengths answers.  A run of period q covers
one of the places 0, q, 2q, ..., so only those are tried for each period.

Tasks work on blocks of whole texts, all places of a block at once.  A block
has some 100,000 words, or one longer text; memory is in proportion to that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import utf8_values

REPEATS, SHORTEST = 4, 6        # a run holds its period so often, and so many words, at least
BLOCK = 100_000                 # words of the texts that are searched together
PAIRS = 1 << 21                 # pairs of places compared at a time
CYCLE = 31
COVER = (0, 1, 3, 8, 12, 18)    # every difference modulo CYCLE is one between two of these


def _shifts() -> np.ndarray:
    """For two remainders, the least number of steps after which both are in the cover."""
    places = np.arange(CYCLE)
    covered = np.isin(places, COVER)
    steps = np.full((CYCLE, CYCLE), CYCLE)
    for step in range(CYCLE - 1, -1, -1):
        both = covered[(places[:, None] + step) % CYCLE] & covered[(places + step) % CYCLE]
        steps[both] = step
    return steps


SHIFTS = _shifts()


class CommonLength:
    """Answers how many words from two places of a sequence on are the same."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0 on."""
        self.size = len(words)
        # Past the end stand words that equal no other, so no comparison leaves the sequence.
        tail = int(words.max(initial=-1)) + 1 + np.arange(2 * CYCLE)
        self.words = np.concatenate([words.astype(np.int64), tail])
        chains = [np.arange(r, self.size + CYCLE, CYCLE) for r in COVER]
        places = np.concatenate(chains)
        # Number the stretches of CYCLE words that begin at covered places by their order.
        names = self.words[places]
        for k in range(1, CYCLE):
            following = self.words[np.minimum(places + k, len(self.words) - 1)]
            names = np.unique(names * (int(self.words.max()) + 2) + following, return_inverse=True)[1]
        # Sort the suffixes by doubling: each level orders twice as many stretches of a chain.
        last = np.repeat(np.cumsum([len(c) for c in chains]), [len(c) for c in chains])
        at, levels, reach = np.arange(len(places)), [names], 1
        while levels[-1].max(initial=-1) + 1 < len(places):
            after = np.where(at + reach < last, levels[-1][np.minimum(at + reach, len(at) - 1)] + 1, 0)
            levels.append(np.unique(levels[-1] * (len(places) + 1) + after, return_inverse=True)[1])
            reach *= 2
        order = np.argsort(levels[-1], kind="stable")
        # What neighbours in that order share: whole stretches by the levels, then single words.
        one, other, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = (one < len(at)) & (other < len(at))
            same = inside & (levels[level][np.where(inside, one, 0)] == levels[level][np.where(inside, other, 0)])
            one, other, shared = one + (same << level), other + (same << level), shared + (same * CYCLE << level)
        first, second = places[order[:-1]] + shared, places[order[1:]] + shared
        shared += self._compare(first, second, np.full(len(first), CYCLE))
        self.rank = np.zeros(self.size + 2 * CYCLE, np.int64)
        self.rank[places[order]] = np.arange(len(order))
        # The least value of every stretch of 1, 2, 4, ... neighbours.
        self.least = [shared.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(shared):
            half, held = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(held[:-half], held[half:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Words that are the same from ``i`` and ``j`` on, up to ``limit``, one by one."""
        same, going = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(CYCLE):
            going = going[limit[going] > k]
            going = going[self.words[np.minimum(i[going] + k, len(self.words) - 1)]
                          == self.words[np.minimum(j[going] + k, len(self.words) - 1)]]
            if not len(going):
                break
            same[going] += 1
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many words from both on are the same."""
        shift = SHIFTS[i % CYCLE, j % CYCLE]
        length = self._compare(i, j, shift)
        far = np.flatnonzero(length == shift)
        a, b = self.rank[i[far] + shift[far]], self.rank[j[far] + shift[far]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            held, mine = self.least[k], level == k
            length[far[mine]] += np.minimum(held[low[mine]], held[high[mine] - (1 << k)])
        return length


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of texts that lie one after the other in ``words``, text k from bounds[k] to bounds[k + 1].

    Returns rows of text, start (in the text), length and period, in that order.
    """
    common = CommonLength(words)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes // REPEATS)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes // REPEATS) - sizes // REPEATS, sizes // REPEATS) + 1
    tries = (sizes[text] - 1) // period      # places 0, q, 2q, ... that have a partner q further on
    found = []
    ends = np.cumsum(tries)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        found.append(_runs_at(common, bounds, text[at:to], period[at:to], tries[at:to]))
        at = to
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    # Multiples of a run's period find the same stretch; its smallest period comes first.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _runs_at(common: CommonLength, bounds: np.ndarray, text: np.ndarray, period: np.ndarray,
             tries: np.ndarray) -> np.ndarray:
    step = np.arange(tries.sum()) - np.repeat(np.cumsum(tries) - tries, tries)
    text, period = np.repeat(text, tries), np.repeat(period, tries)
    place = bounds[text] + step * period
    same = common.words[place] == common.words[place + period]
    text, period, place = text[same], period[same], place[same]
    end = np.minimum(place + common(place, place + period), bounds[text + 1] - period)
    # A run's first place on the grid has more than two periods before it.
    long = end - place >= 2 * period
    text, period, place, end = text[long], period[long], place[long], end[long]
    # The run begins within the period before: halve towards the first place that agrees up to here.
    low, high = np.maximum(place - period, bounds[text]), place.copy()
    while (low < high).any():
        middle = (low + high) // 2
        agrees = middle + common(middle, middle + period) >= place
        low, high = np.where(agrees, low, middle + 1), np.where(agrees, middle, high)
    length = end - high + period
    # Beginning a whole period earlier, the run was found from the place before.
    whole = (length >= np.maximum(SHORTEST, REPEATS * period)) & ((high > place - period) | (high == bounds[text]))
    return np.stack([text, high - bounds[text], length, period], axis=1)[whole]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text without the repeats.

    Runs are structs of start (word number from 0), length and period, by
    start, then period.  A word goes if any run holds it after that run's first
    period; the others are joined by single spaces, as bytes.  Words are what
    stands between white space.  A null text counts as empty; existing columns
    of those names are replaced.
    """

    def blocks(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
        block, size = [], 0
        for text in texts:
            words = text.split()
            if block and size + len(words) > BLOCK:
                yield block
                block, size = [], 0
            block.append(words)
            size += len(words)
        if block:
            yield block

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            runs, kept = [], []
            for block in blocks(utf8_values(column)):
                bounds = np.concatenate([[0], np.cumsum([len(words) for words in block])])
                flat = [word for words in block for word in words]
                numbers = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy()
                found = find_runs(numbers, bounds)
                starts = np.searchsorted(found[:, 0], np.arange(len(block) + 1))
                for k, words in enumerate(block):
                    own = found[starts[k]:starts[k + 1], 1:]
                    runs.append([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()])
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, own[:, 0] + own[:, 2], 1)
                    np.add.at(gone, own[:, 0] + own[:, 1], -1)
                    kept.append(b" ".join(w for w, g in zip(words, np.cumsum(gone).tolist()) if not g) if len(own)
                                else b" ".join(words))
            yield pa.StructArray.from_arrays(
                [pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                 pa.array(kept, pa.binary())], ["runs", "collapsed"])

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"
    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*others, F.inline(F.array(F.arrow_udf(search, kind)("text"))))
