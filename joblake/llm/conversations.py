"""Repair of conversation structure: blank, repeated and cut-off turns, and roles out of order.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the assistant. The cheapest
edits that make one are found by dynamic programming over four states, named by the last role so far. The step a turn
makes is a small min-plus matrix that depends only on its role and fault. Equal turns in a row are one run, which is crossed
through remembered powers of its matrix; then the choices are unrolled turn by turn.

| Edit | Letter | Cost |
| --- | --- | --- |
| Keep the turn | K | 0, or 5 if it is truncated |
| Give it the role user or assistant | R | 1, or 6 if it is truncated |
| Delete it; blank and repeated turns always go | D | 2 |
| Insert an empty user or assistant turn | I | 5 |

Of equally cheap edits the letters that come first in ASCII win.

Turns are sorted over all tasks, so a conversation of any length is spread over several. For each task only its first and last
conversation can go on elsewhere; their matrices are chained on the driver, two a task. Only the hash of such a conversation's text,
which is a chain itself, is computed in one task, and there block by block.

Null roles and texts count as one space. Turns are taken by number, nulls first, those with equal numbers by role and text. A role
counts by its first letter; those that don't begin with s, u or a (an empty one too) can't be kept. Rows alike in all columns are
repeated turns. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joblake.llm.common import join_checked, prepare_workers
from joblake.sources.tables import materialize

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or re-roled turn.
FOLLOWS = (USER, USER, ASSISTANT, USER)
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
RE_ROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
COST = {"K": 0, "R": RE_ROLE, "D": DELETE, "I": INSERT}
_FAR = 1 << 60
_BLOCK_CHARS = 1 << 22
_ROWS = 100

_SPACE = r"\x20\x09-\x0D"
#: Stands for the role of turns that must go.
_GONE = "x"

_COUNTS = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
_RESULT = "gaps bigint, " + _COUNTS + "repaired_sha256 string"
_PIECE = "part bigint, block bigint, " + _COUNTS + \
    "turns bigint, low bigint, high bigint, first_role string, last_role string, lines string"


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn, in ASCII order; inserting leaves it waiting."""
    found = [("D", DELETE, state), ("I", INSERT, FOLLOWS[state])]
    if symbol != _GONE:
        extra = TRUNCATED if symbol.endswith("!") else 0
        if (state, symbol[0]) in KEEPS:
            found.append(("K", extra, KEEPS[state, symbol[0]]))
        found.append(("R", RE_ROLE + extra, FOLLOWS[state]))
    return found


def _cross(matrix: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Min-plus product: least costs by state before a step, from those after it (the last axis)."""
    return np.minimum((matrix + after[..., None, :]).min(axis=-1), _FAR)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> np.ndarray:
    """Least costs of 2 ** k equal turns by states before and after."""
    if k:
        half = _power(symbol, k - 1)
        return _cross(half, half.T).T
    out = np.full((4, 4), _FAR)
    for state in range(4):
        for letter, cost, to in _options(symbol, state):
            if letter != "I":
                out[state, to] = min(out[state, to], cost)
    for _ in range(4):  # insertions lead from state to state before the turn is handled
        out = np.minimum(out, INSERT + out[list(FOLLOWS)])
    return np.minimum(out, _FAR)


#: Cost of ending by state: the last role must be the assistant's, or there is no turn at all.
AT_END = np.array([0, 2 * INSERT, INSERT, 0])


def before_run(symbol: str, n: int, after: np.ndarray) -> np.ndarray:
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = _cross(_power(symbol, k), after)
    return after


def _within_run(symbol: str, n: int, after: np.ndarray) -> np.ndarray:
    """Least costs after each of the run's turns, the last turn first."""
    out = after[None, :]
    for k in range((n - 1).bit_length()):
        out = np.concatenate([out, _cross(_power(symbol, k), out[:n - len(out)])])
    return out


@lru_cache(maxsize=1 << 14)
def _choice(symbol: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The letters for one turn and the state they lead to. `after` is relative, so few differ."""
    rest, letters = np.array(after), ""
    before = _cross(_power(symbol, 0), rest)
    while True:
        letter, state = next((letter, to) for letter, cost, to in _options(symbol, state)
                             if cost + (before if letter == "I" else rest)[to] == before[state])
        letters += letter
        if letter != "I":
            return letters, state


def unroll(runs: list[tuple[str, int]], state: int, after: np.ndarray) -> tuple[list[str], int]:
    """The letters for each turn of neighbouring runs, and the last state."""
    behind = [after]
    for symbol, n in reversed(runs):
        behind.append(before_run(symbol, n, behind[-1]))
    letters = []
    for (symbol, n), end in zip(runs, behind[-2::-1]):
        costs = _within_run(symbol, n, end)
        for rest in (costs - costs.min(axis=1, keepdims=True)).tolist()[::-1]:
            own, state = _choice(symbol, state, tuple(rest))
            letters.append(own)
    return letters, state


def _turns(rows: DataFrame) -> DataFrame:
    """Distinct turns with how often they stand there, and what is wrong with the first: (..., times, fault)."""
    space = F.lit(" ")
    turns = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("times"))
    turns = turns.withColumn("same", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    # What a role says at several turns: all but the first are repeats.
    again = materialize(turns.groupBy("same").agg(
        F.count("*").alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("first")).where("n > 1"))
    again = again.select("same", F.when(F.col("numbered") == F.col("n"), F.col("first")).alias("first"), F.lit(True).alias("known"))
    late = F.coalesce("known", F.lit(False)) & F.col("turn").isNotNull() & F.coalesce(F.col("turn") > F.col("first"), F.lit(True))
    last = F.regexp_extract("text", rf"([^{_SPACE}])[{_SPACE}]*\z", 1)
    fault = F.when(last == "", "blank").when(late, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return join_checked(turns, again, ["same"]).select("conv_id", "turn", "role", "text", "times", fault.alias("fault"))


class _Segment:
    """Neighbouring turns of one conversation, all that a task has of it."""

    def __init__(self, conv_id, rows: list[tuple]):
        self.conv_id, self.rows, symbols = conv_id, rows, []
        for _, role, _, times, fault in rows:
            gone = fault in ("blank", "duplicate")
            letter = role[:1] if role.startswith(("s", "u", "a")) else "-"
            symbols.append((_GONE if gone else letter + "!" * (fault == "truncated"), 1))
            symbols.append((_GONE, times - 1))  # all further copies are repeats
        self.runs = [(symbol, n) for symbol, group in groupby(symbols, key=lambda x: x[0]) if (n := sum(x[1] for x in group))]

    def matrix(self) -> np.ndarray:
        out = np.where(np.eye(4, dtype=bool), 0, _FAR)  # one row for each state after
        for symbol, n in reversed(self.runs):
            out = before_run(symbol, n, out)
        return out.T

    def facts(self) -> dict:
        """Counts, and what is needed to count over the border to the next segment."""
        count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        role = None
        for _, own, _, times, fault in self.rows:
            if fault:
                count[fault] += 1
            count["blank" if fault == "blank" else "duplicate"] += times - 1
            pairs = [(role, own[:1])] * (role is not None)
            count["illegal"] += sum(_illegal(*x) for x in pairs) + (times - 1) * _illegal(own[:1], own[:1])
            role = own[:1]
        numbers = [x[0] for x in self.rows if x[0] is not None]
        return count | {"turns": len(set(numbers)), "low": min(numbers, default=None), "high": max(numbers, default=None),
                        "first_role": self.rows[0][1][:1], "last_role": role}

    def repaired(self, state: int, after: np.ndarray, ends: bool) -> tuple[str, int, list[str]]:
        """The letters, their cost, and the turns that stay, each with a line end before it."""
        each, last = unroll(self.runs, state, after)
        closing = "I" * int(AT_END[last] // INSERT) if ends else ""
        letters, cost, lines = iter(each), 0, []
        for (_, role, text, times, fault) in self.rows:
            for letter in chain.from_iterable(islice(letters, times)):
                cost += COST[letter] + TRUNCATED * (fault == "truncated" and letter in "KR")
                if letter != "D":
                    state = KEEPS[state, role[:1]] if letter == "K" else FOLLOWS[state]
                    lines.append(f"\n{role if letter == 'K' else ROLE[state]}:{'' if letter == 'I' else text}")
        for _ in closing:
            state = FOLLOWS[state]
            lines.append(f"\n{ROLE[state]}:")
        return "".join(each) + closing, cost + INSERT * len(closing), lines


def _illegal(role: str, following: str) -> bool:
    return role + following not in ("su", "ua", "au")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segment]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield _Segment(conv_id, [row[1:] for row in own])


def _part() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _placed(segments: Iterator[_Segment]) -> Iterator[tuple[int, _Segment]]:
    """Each segment of a task with 0 if it's the first, 1 if it's the last and -1 if it's neither."""
    before, place = None, 0
    for segment in segments:
        if before is not None:
            yield place, before
            place = -1
        before = segment
    if before is not None:
        yield 0 if place == 0 else 1, before


def _mapped(turns: DataFrame, ddl: str, make: Callable[[int, int, _Segment], Iterator[dict]]) -> DataFrame:
    """The rows that `make(task, place, segment)` gives for each segment."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _part()
        rows = chain.from_iterable(make(part, place, segment) for place, segment in _placed(_segments(batches)))
        while some := list(islice(rows, _ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    return turns.mapInArrow(run, ddl)


def _split_conversations(turns: DataFrame) -> dict[tuple[int, int], tuple[int, list[int], bool]]:
    """By (task, place): the state before, the costs after, and whether the conversation ends there.

    Only conversations that several tasks share are listed, so there are at most two entries a task.
    """
    symbols = turns.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), F.lit("").alias("text"), "times", "fault")

    def edges(part: int, place: int, segment: _Segment) -> Iterator[dict]:
        if place >= 0:
            yield {"part": part, "place": place, "key": repr(segment.conv_id), "steps": segment.matrix().ravel().tolist()}

    found = sorted(_mapped(symbols, "part bigint, place bigint, key string, steps array<bigint>", edges).collect())
    shared = [own for _, group in groupby(found, key=lambda r: r.key) if len(own := list(group)) > 1]
    after = {}
    for own in shared:
        costs = AT_END
        for r in reversed(own):
            after[r.part, r.place] = costs.tolist()
            costs = _cross(np.array(r.steps).reshape(4, 4), costs)
    if not after:
        return {}

    def ends(part: int, place: int, segment: _Segment) -> Iterator[dict]:
        if (part, place) in after:
            costs = np.array(after[part, place])
            yield {"part": part, "place": place, "ends": [unroll(segment.runs, state, costs)[1] for state in range(4)]}

    leads = {(r.part, r.place): r.ends for r in _mapped(symbols, "part bigint, place bigint, ends array<bigint>", ends).collect()}
    out = {}
    for own in shared:
        state = START
        for r in own:
            out[r.part, r.place] = (state, after[r.part, r.place], r is own[-1])
            state = leads[r.part, r.place][state]
    return out


def _pieces(part: int, segment: _Segment, state: int, after: np.ndarray, ends: bool) -> Iterator[dict]:
    """The segment's counts and letters, with its repaired text in blocks."""
    audit, cost, lines = segment.repaired(state, after, ends)
    piece = {"conv_id": segment.conv_id, "part": part, "block": 0, "audit": audit, "cost": cost} | segment.facts()
    block, size = [], 0
    for line in lines:
        block.append(line)
        size += len(line)
        if size >= _BLOCK_CHARS:
            yield piece | {"lines": "".join(block)}
            piece, block, size = {"conv_id": segment.conv_id, "part": part, "block": piece["block"] + 1}, [], 0
    yield piece | {"lines": "".join(block)}


def _joined(pieces: Iterable[dict]) -> dict:
    """The result for a conversation from its pieces in order."""
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    turns, low, high, role, audit, started, digest = 0, None, None, None, [], False, hashlib.sha256()
    for piece in pieces:
        if piece.get("audit") is not None:
            for name in out:
                out[name] += piece[name]
            out["illegal"] += role is not None and _illegal(role, piece["first_role"])
            role = piece["last_role"]
            if piece["low"] is not None:
                turns += piece["turns"] - (piece["low"] == high)
                low, high = piece["low"] if low is None else low, piece["high"]
            audit.append(piece["audit"])
        digest.update(piece["lines"][0 if started else 1:].encode())
        started = started or piece["lines"] != ""
        conv_id = piece["conv_id"]
    return {"conv_id": conv_id, "gaps": 0 if low is None else high - low + 1 - turns} | out | {
        "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256), one row a conversation.

    `rows` has (conv_id, turn, role, text). gaps: missing turn numbers. blank, duplicate and truncated: turns by their first fault.
    illegal: neighbouring roles out of order. cost and audit: the cheapest edits. The hash is over the repaired turns as
    `role:text` lines.
    """
    prepare_workers(rows.sparkSession)
    order = ["conv_id", "turn", "role"]
    turns = materialize(_turns(rows).repartitionByRange(*order, F.left("text", F.lit(100))).sortWithinPartitions(*order, "text"))
    split = _split_conversations(turns)
    kind = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, "

    def whole(part: int, place: int, segment: _Segment) -> Iterator[dict]:
        if (part, place) not in split:
            yield _joined(_pieces(part, segment, START, AT_END, True))

    result = _mapped(turns, kind + _RESULT, whole)
    if not split:
        return result

    def shared(part: int, place: int, segment: _Segment) -> Iterator[dict]:
        if (part, place) in split:
            state, after, ends = split[part, place]
            yield from _pieces(part, segment, state, np.array(after), ends)

    schema = to_arrow_schema(StructType.fromDDL(kind + _RESULT))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for _, own in groupby(pieces, key=lambda piece: piece["conv_id"]):
            yield pa.RecordBatch.from_pylist([_joined(own)], schema=schema)

    pieces = _mapped(turns, kind + _PIECE, shared).repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
    return result.unionByName(pieces.mapInArrow(join, kind + _RESULT))
