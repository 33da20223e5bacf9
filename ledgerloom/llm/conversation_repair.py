"""Find faults in conversations and repair their structure with the cheapest edits.

A sound conversation is empty, or user and assistant turns taking turns, maybe
after one system turn.  Each turn is first reduced to a symbol: its role's
initial and its first fault.  Spark collects the different symbol sequences;
each task compresses its share with a grammar of repeated pairs and works out
one transfer matrix a rule: the cheapest edits that lead from each state of the
expected order to each other one.  Conversations with the same parts share them.

Turns are taken by turn number (missing ones first), then role, then text, by
bytes.  A conversation's symbols and edits, a few bytes a turn, are held as a
whole; its texts pass by in order and are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.texts import saved

BLANK = b" \t\n\v\f\r"
ROLES = (b"s", b"u", b"a")                    # any other initial is the fourth kind
SOUND, BROKEN, CUT = range(3)                 # a turn's fault: none; blank or duplicate; truncated
START, SYSTEM, USER, ASSISTANT = range(4)     # states: what the repaired conversation ended with so far
NEXT = {START: {0: SYSTEM, 1: USER}, SYSTEM: {1: USER}, USER: {2: ASSISTANT}, ASSISTANT: {1: USER}}
DELETE_COST, REROLE_COST, INSERT_COST, CUT_COST = 2, 1, 5, 5

# Text of edits: a string, or a pair of such texts, shared by all conversations that have the part.
Rope = str | tuple
# From state to state, the cost and the edits of the cheapest way.
Matrix = dict[int, dict[int, tuple[int, Rope]]]


def _before(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            x, y = x[n:], y[n:]
        for stack, part in ((left, x), (right, y)):
            if part:
                stack.extend(part[::-1] if isinstance(part, tuple) else (part,))
    return bool(right)


def _text(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack.extend(part[::-1])
        else:
            parts.append(part)
    return "".join(parts)


def _offer(row: dict[int, tuple[int, Rope]], to: int, cost: int, edits: Rope) -> None:
    """Keep the cheaper way to a state; among equally cheap ones the edits that sort first.

    Edits fix their cost, so of two equally cheap ways for the same turns
    neither begins with the other, and the first stays first whatever follows.
    """
    held = row.get(to)
    if held is None or cost < held[0] or cost == held[0] and _before(edits, held[1]):
        row[to] = cost, edits


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``."""
    joined: Matrix = {}
    for start, row in a.items():
        ways = joined[start] = {}
        for middle, (cost, edits) in row.items():
            for end, (more, further) in b[middle].items():
                _offer(ways, end, cost + more, (edits, further) if edits and further else edits or further)
    return joined


def _insertions() -> Matrix:
    """No insertion, or one or two; more would only lead back to where they began."""
    ways: Matrix = {state: {state: (0, "")} for state in NEXT}
    for state, after in NEXT.items():
        for role in (1, 2):
            if role in after:
                _offer(ways[state], after[role], INSERT_COST, "I")
                for second, end in NEXT[after[role]].items():
                    _offer(ways[state], end, 2 * INSERT_COST, "II")
    return ways


INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> Matrix:
    """The ways past one turn: insert before it, then keep it, give it another role or delete it."""
    role, fault = divmod(symbol, 3)
    ways: Matrix = {}
    for state, after in NEXT.items():
        row = ways[state] = {state: (DELETE_COST, "D")}
        if fault != BROKEN:
            kept = CUT_COST if fault == CUT else 0
            if role in after:
                _offer(row, after[role], kept, "K")
            for new in (1, 2):
                if new in after:
                    _offer(row, after[new], kept + REROLE_COST, "R")
    return product(INSERTIONS, ways)


def compress(symbols: np.ndarray, first: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace repeated neighbouring pairs by new symbols from ``first`` on, most frequent pairs first.

    Pairs holding -1 stay.  Pairs without a common symbol can't overlap, so
    each pass replaces all such pairs.  Returns what is left and the rules.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        left, right = symbols[:-1].astype(np.int64), symbols[1:].astype(np.int64)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        # Of a symbol that repeats itself, every other place starts a pair.
        same = (left == right) & (left >= 0)
        run = np.maximum.accumulate(np.where(same, 0, np.arange(len(same)) + 1))
        at = at[~same[at] | ((at - run[at]) % 2 == 0)]
        pairs, where, counts = np.unique(left[at] << 32 | right[at], return_inverse=True, return_counts=True)
        used: set[int] = set()
        chosen = np.full(len(pairs), -1)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 2:
                break
            pair = int(pairs[k] >> 32), int(pairs[k] & 0xFFFFFFFF)
            if used.isdisjoint(pair):
                used.update(pair)
                chosen[k] = first + len(rules)
                rules.append(pair)
        new = chosen[where]
        if not (new >= 0).any():
            break
        symbols = symbols.copy()
        symbols[at[new >= 0]] = new[new >= 0]
        symbols = np.delete(symbols, at[new >= 0] + 1)
    return symbols, rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """For each sequence of turn symbols, the least cost and its edits, one letter each."""
    joined = np.frombuffer(b"\xff".join(sequences) + b"\xff", np.uint8).astype(np.int64)
    left, rules = compress(np.where(joined == 0xFF, -1, joined), 3 * (len(ROLES) + 1))
    matrices = [turn_matrix(symbol) for symbol in range(3 * (len(ROLES) + 1))]
    for one, other in rules:
        matrices.append(product(matrices[one], matrices[other]))
    found, ways = [], {START: {START: (0, "")}}
    for symbol in left.tolist():
        if symbol >= 0:
            ways = product(ways, matrices[symbol])
            continue
        ends = product(ways, INSERTIONS)[START]
        best: dict[int, tuple[int, Rope]] = {}
        for end in (START, ASSISTANT):
            if end in ends:
                _offer(best, 0, *ends[end])
        found.append((best[0][0], _text(best[0][1])))
        ways = {START: {START: (0, "")}}
    return found


def _map_rows(rows: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass the rows of each partition, in order, through a generator."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed = change(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while part := list(islice(changed, 1000)):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*part), target.types)]
            yield pa.RecordBatch.from_arrays(columns, names=target.names)

    return rows.mapInArrow(run, schema)


def _id_type(rows: DataFrame) -> str:
    return "conv_id " + rows.schema["conv_id"].dataType.simpleString()


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).cast("binary").alias("role"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))


class _Faults:
    """What is counted of one conversation while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.seen = conv_id, bytearray(), set()
        self.first = self.last = self.before = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        told = hashlib.blake2b(b"%d:%b%b" % (len(role), role, text), digest_size=16).digest()
        words, fault = text.rstrip(BLANK), SOUND
        if not words:
            self.blank, fault = self.blank + 1, BROKEN
        elif told in self.seen:
            self.duplicate, fault = self.duplicate + 1, BROKEN
        elif words[-1:] not in (b".", b"!", b"?"):
            self.truncated, fault = self.truncated + 1, CUT
        self.seen.add(told)
        kind = ROLES.index(role[:1]) if role[:1] in ROLES else len(ROLES)
        self.illegal += self.before is not None and (self.before, kind) not in ((0, 1), (1, 2), (2, 1))
        self.before = kind
        self.symbols.append(3 * kind + fault)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, bytes(self.symbols))


def find_faults(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by first fault, wrong neighbours, and the turn symbols.

    A turn is blank, or else a duplicate of an earlier one (role and text), or
    else truncated: its last sign that isn't white space doesn't end a
    sentence.  A null role or text counts as empty, and turns without conv_id
    as one conversation.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        open_one = None
        for conv_id, turn, role, text in rows:
            if open_one is None or conv_id != open_one.conv_id:
                if open_one is not None:
                    yield open_one.row()
                open_one = _Faults(conv_id)
            open_one.add(turn, role, text)
        if open_one is not None:
            yield open_one.row()

    return _map_rows(_in_order(_turns(turns)), read, _id_type(turns) + ", gaps bigint, blank bigint, duplicate bigint, "
                     "truncated bigint, illegal bigint, symbols binary")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``faults`` with the cost and the letters (audit) of each conversation's cheapest edits.

    K keeps a turn, R gives it the role user or assistant, D deletes it (a must
    for blank and duplicate turns) and I inserts an empty one.  Of equally
    cheap edits the letters that sort first are taken.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cheapest_edits(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([cost for cost, _ in found], pa.int64()),
                 pa.array([edits for _, edits in found], pa.string())], ["symbols", "cost", "audit"])

    solved = saved(faults.select("symbols").distinct().mapInArrow(solve, "symbols binary, cost bigint, audit string"),
                   "solved-sequences")
    return faults.join(solved, "symbols").select(*faults.columns, "cost", "audit")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations turn by turn: conv_id, position, edit (K, R or I), role and text.

    All rows of a conversation follow each other in one partition, in order.
    """

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, edits, position, last = None, iter(""), 0, b""

        def edited(role: bytes | None, text: bytes) -> Iterator[tuple]:
            """Apply the edits up to the one for this turn; without a turn, those that are left."""
            nonlocal position, last
            for edit in edits:
                if edit != "D":
                    new = role if edit == "K" else b"assistant" if last == b"u" else b"user"
                    yield conv_id, position, edit, new, b"" if edit == "I" else text
                    position, last = position + 1, new[:1]
                if edit != "I":
                    return

        for key, is_turn, _, role, text in rows:
            if is_turn:
                yield from edited(role, text)
            else:  # a conversation's edits come before its turns
                yield from edited(None, b"")
                conv_id, edits, position, last = key, iter(text.decode()), 0, b""
        yield from edited(None, b"")

    plan = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"),
                        F.lit(b"").alias("role"), F.col("audit").cast("binary").alias("text"))
    every = plan.unionByName(_turns(turns).withColumn("is_turn", F.lit(True)))
    return _map_rows(_in_order(every, "is_turn"), repair,
                     _id_type(turns) + ", position bigint, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, of rows in the order ``repaired_turns`` gives them."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, state = None, None
        for key, position, line in rows:
            if position == 0:
                if state is not None:
                    yield conv_id, state.hexdigest()
                conv_id, state = key, hashlib.sha256(line)
            else:
                state.update(b"\n" + line)
        if state is not None:
            yield conv_id, state.hexdigest()

    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return _map_rows(lines, digest, _id_type(repaired) + ", repaired_sha256 string")
