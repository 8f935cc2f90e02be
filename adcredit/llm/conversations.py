"""Repairs the structure of conversations at the least cost, and says what it changed.

A good conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  The edits are one letter each, and together they are the audit:

- ``K`` keeps a turn.  ``R`` gives it the role user or assistant, for 2.
- ``D`` deletes it, for 3.  Blank turns and repeats of an earlier turn must go.
- ``I`` puts in a turn without text, for 2.
- Any turn that stays although its text breaks off costs 1 more.

Of the cheapest audits the first in the alphabet counts.

The costs are found as by the Viterbi algorithm, from the end back, by rank convergence.  A long
conversation is cut into parts that are worked on at once, each as if the conversation ended with
it.  A fix-up pass then goes through its parts from the last one back and reruns each from the
true costs, only until they differ from the guessed ones by a constant: what lies before can't
change any more.  With the costs known, each part is traced from every state it may start in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adcredit.sources.storage import materialize

SPACE = " \t\n\r\x0b\x0c"
SENTENCE_ENDS = (".", "!", "?")

#: A part ends with the turn that reaches one of these.
PART_TURNS = 20_000
PART_CHARS = 4 << 20
#: Most rows that a task hands on together.
ROWS_OUT = 5000

# What a conversation may have come to: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that fits; there is always one.
FITTING = (USER, USER, ASSISTANT, USER)
#: Cost of ending in each state: what is missing is put in.
AT_END = (0, 4, 2, 0)
#: The state after a turn of each role.
KEEPING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
GOOD_PAIRS = ("su", "ua", "au")

#: A turn as one byte: its role's place here, and 4 more if the text breaks off.
ROLES = "sua?"
DELETED = 8

Costs = tuple[int, ...]


@cache
def step_back(turn: int, after: Costs) -> tuple[Costs, tuple[tuple[str, int, int], ...]]:
    """From the costs after a turn those before it, less their minimum, and the edits from each state.

    Edits are letters, the state they lead to and their cost.  Costs less a constant are few, so
    nearly every call is answered from memory.
    """
    if turn == DELETED:
        return after, tuple(("D", state, 3) for state in range(4))
    role, broken = ROLES[turn % 4], turn // 4
    ways: list[dict[str, tuple[int, int]]] = []  # by letter: the next state and the cost of the edit
    for state in range(4):
        ways.append({"D": (state, 3), "R": (FITTING[state], 2 + broken)})
        if role in KEEPING[state]:
            ways[-1]["K"] = (KEEPING[state][role], broken)
    best = [min(after[to] + cost for to, cost in way.values()) for way in ways]
    for _ in range(3):  # turns put in before this one
        best = [min(cost, 2 + best[FITTING[state]]) for state, cost in enumerate(best)]

    def edits(state: int) -> tuple[str, int, int]:
        for letter in "DIKR":
            if letter == "I" and best[state] == 2 + best[FITTING[state]]:
                more, to, cost = edits(FITTING[state])
                return "I" + more, to, 2 + cost
            if letter in ways[state] and best[state] == after[ways[state][letter][0]] + ways[state][letter][1]:
                return letter, *ways[state][letter]
        raise AssertionError("no edit has the least cost")

    found = tuple(map(edits, range(4)))
    return tuple(x - min(best) for x in best), found


def costs_before(turns: bytes, after: Costs) -> Costs:
    """Costs at the start of some turns, from those at their end."""
    for turn in reversed(turns):
        after = step_back(turn, after)[0]
    return after


def fix_up(turns: bytes, after: Costs, guessed: Costs) -> Costs:
    """:func:`costs_before`, but stops where the costs agree with those that came of a guess.

    ``guessed`` are the costs at the start that :data:`AT_END` leads to.
    """
    guess = AT_END
    for turn in reversed(turns):
        if after == guess:
            return guessed
        after, guess = step_back(turn, after)[0], step_back(turn, guess)[0]
    return after


def trace(turns: bytes, after: Costs) -> list[tuple[tuple[str, int, int], ...]]:
    """For each turn the best edits from every state."""
    found = []
    for turn in reversed(turns):
        after, edits = step_back(turn, after)
        found.append(edits)
    return found[::-1]


@dataclass
class Part:
    """Turns of a conversation that follow each other."""

    conv_id: object
    part: int
    turns: bytearray = field(default_factory=bytearray)
    roles: list[str] = field(default_factory=list)   # of turns that need not go
    texts: list[str] = field(default_factory=list)
    chars: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    places: int = 0                                  # distinct values of turn
    first_turn: int | None = None
    last_turn: int | None = None
    first_role: str | None = None
    last_role: str | None = None

    def add(self, turn: int | None, role: str, text: str, copies: int, repeated: bool) -> None:
        """Takes in equal turns; ``repeated`` if an earlier turn is like them."""
        kind = role[:1]
        if self.last_role is None:
            self.first_role = kind
        else:
            self.illegal += self.last_role + kind not in GOOD_PAIRS
        self.illegal += copies - 1
        self.last_role = kind
        if turn is not None and turn != self.last_turn:
            self.places += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        shown = text.rstrip(SPACE)
        if not shown:
            self.blank += copies
            self.turns += bytes([DELETED]) * copies
            return
        self.duplicate += copies - (not repeated)
        if not repeated:
            broken = not shown.endswith(SENTENCE_ENDS)
            self.truncated += broken
            self.turns.append((ROLES.index(kind) if kind and kind in "sua" else 3) + 4 * broken)
            self.roles.append(role)
            self.texts.append(text)
            self.chars += len(text)
        self.turns += bytes([DELETED]) * (copies - (not repeated))


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "places", "first_turn", "last_turn")
_COUNT_COLUMNS = ", ".join(f"{name} long" for name in _COUNTS) + ", first_role string, last_role string"


def _cut_into_parts(turns: DataFrame) -> DataFrame:
    """Stored parts of all conversations, in order of ``part``; ``guessed`` are the costs at their start."""
    empty = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.col("turn").cast("long")
    # Equal rows are folded, so that no number of copies burdens a task.
    rows = (turns.select("conv_id", place.alias("turn"), F.when(~empty, role).alias("role"), F.when(~empty, text).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumn("text_key", F.md5("text")))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    again = materialize(rows.where("role is not null").groupBy("conv_id", "role", "text_key")
                        .agg(F.min(order).alias("first"), F.count("*").alias("places")).where("places > 1")
                        .select(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("text_key").alias("like"), "first"))
    marked = (rows.join(again, F.expr("conv_id <=> of and role = by and text_key = like"), "left")
              .select("conv_id", "turn", "role", "text", "copies", F.coalesce(order > F.col("first"), F.lit(False)).alias("repeated")))
    ordered = (marked.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 100))
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(
        f"part long, turns binary, guessed binary, roles array<string>, texts array<string>, {_COUNT_COLUMNS}").fields])
    arrow = to_arrow_schema(schema)

    def rows_of(parts: list[Part]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([vars(p) | {"turns": bytes(p.turns), "guessed": bytes(costs_before(p.turns, AT_END))} for p in parts], arrow)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32  # tasks hold ranges in order
        part, done, held = None, [], 0
        for batch in batches:
            for conv_id, turn, role, text, copies, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                full = part is not None and (len(part.turns) >= PART_TURNS or part.chars >= PART_CHARS)
                if part is None or full or part.conv_id != conv_id:
                    if part is not None:
                        done.append(part)
                        held += part.chars
                    if held >= PART_CHARS or len(done) >= ROWS_OUT:
                        yield rows_of(done)
                        done, held = [], 0
                    number += 1
                    part = Part(conv_id, number)
                if role is not None:
                    part.add(turn, role, text, copies, repeated)
        if part is not None:
            yield rows_of([*done, part])

    return materialize(ordered.mapInArrow(run, schema))


def _in_order(parts: DataFrame, last_first: bool = False) -> DataFrame:
    """All parts of a conversation in one task, in order; they must be small rows."""
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part") if last_first else "part")


def _stitch(parts: DataFrame) -> DataFrame:
    """For parts of conversations that have several: the costs at their end and the state they start in."""
    several = parts.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select(F.col("conv_id").alias("of"))
    cut = parts.join(several, F.expr("conv_id <=> of"), "left_semi").select("conv_id", "part", "turns", "guessed")
    with_id = lambda columns: StructType([parts.schema["conv_id"], *StructType.fromDDL(columns).fields])

    def rerun(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, costs = object(), AT_END
        for batch in batches:
            ends = []
            for of, turns, guessed in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "guessed")), strict=True):
                if of != conv_id:
                    conv_id, costs = of, AT_END
                ends.append(bytes(costs))
                costs = fix_up(turns, costs, tuple(guessed))
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "part", "turns"]).columns, pa.array(ends, pa.binary())], names=["conv_id", "part", "turns", "after"])

    def leave(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state in which a part ends, for each one it may start in."""
        for batch in batches:
            left = []
            for turns, after in zip(batch.column("turns").to_pylist(), batch.column("after").to_pylist(), strict=True):
                states = list(range(4))
                for edits in trace(turns, tuple(after)):
                    states = [edits[state][1] for state in states]
                left.append(bytes(states))
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "part", "after"]).columns, pa.array(left, pa.binary())], names=["conv_id", "part", "after", "left"])

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, state = object(), NOTHING
        for batch in batches:
            starts = []
            for of, left in zip(batch.column("conv_id").to_pylist(), batch.column("left").to_pylist(), strict=True):
                if of != conv_id:
                    conv_id, state = of, NOTHING
                starts.append(state)
                state = left[state]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("after"), pa.array(starts, pa.int32())], names=["cut_part", "after", "start"])

    fixed = _in_order(cut, last_first=True).mapInArrow(rerun, with_id("part long, turns binary, after binary"))
    left = fixed.repartition("part").mapInArrow(leave, with_id("part long, after binary, left binary"))
    starts = _in_order(left).mapInArrow(follow, "cut_part long, after binary, start int")
    last = F.max("part").alias("last_part")
    ends = cut.groupBy("conv_id").agg(last).select("last_part")
    return materialize(starts.join(ends, F.col("cut_part") == F.col("last_part"), "left")
                       .select("cut_part", "after", "start", F.col("last_part").isNotNull().alias("ends")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations with the audit of their edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in order of ``turn``,
    then role and text, nulls first.  A null role or text counts as empty.  A row with neither
    turn, role nor text only names its conversation, which may have no turns at all.

    A conversation has one row, or several in order of ``part`` if it is long; ``whole`` tells
    which.  ``repaired`` holds the turns that it has now, as (``role``, ``text``), ``audit`` the
    letters of all edits and ``cost`` what they cost.  ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault, ``illegal`` turns that can't follow the one before, and
    ``places`` distinct values of ``turn``, of which there is the first and the last one.
    """
    parts = _cut_into_parts(turns)
    known = parts.join(_stitch(parts), F.col("part") == F.col("cut_part"), "left").drop("cut_part")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(
        f"part long, whole boolean, audit string, cost long, repaired array<struct<role:string,text:string>>, {_COUNT_COLUMNS}").fields])
    arrow = to_arrow_schema(schema)
    names = {USER: "user", ASSISTANT: "assistant"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for turns, roles, texts, after, state, ends in zip(*(batch.column(c).to_pylist() for c in ("turns", "roles", "texts", "after", "start", "ends")), strict=True):
                whole = after is None
                state = NOTHING if whole else state
                audit, cost, repaired, staying = [], 0, [], iter(zip(roles, texts, strict=True))
                for turn, edits in zip(turns, trace(turns, AT_END if whole else tuple(after)), strict=True):
                    letters, to, spent = edits[state]
                    audit.append(letters)
                    cost += spent
                    if turn == DELETED:
                        continue
                    role, text = next(staying)
                    for letter in letters:
                        if letter == "I":
                            state = FITTING[state]
                            repaired.append((names[state], ""))
                        elif letter != "D":
                            repaired.append((role if letter == "K" else names[to], text))
                    state = to
                if whole or ends:
                    cost += AT_END[state]
                    while AT_END[state]:
                        state = FITTING[state]
                        audit.append("I")
                        repaired.append((names[state], ""))
                made.append((whole, "".join(audit), cost, [{"role": r, "text": t} for r, t in repaired]))
            whole, audit, cost, repaired = zip(*made, strict=True) if made else ((),) * 4
            new = {"whole": whole, "audit": audit, "cost": cost, "repaired": repaired}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in arrow], schema=arrow)

    return known.mapInArrow(run, schema)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    ``gaps`` counts the whole numbers missing between the first and last ``turn``;
    ``repaired_sha256`` is a hash of the repaired turns, written as ``role:text`` lines.  Only the
    texts of conversations in several parts are moved for it.
    """
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")
    rows = repaired.select("conv_id", "part", "audit", *sums, "places", "first_turn", "last_turn", "first_role", "last_role",
                           F.when(F.col("whole"), F.sha2(text, 256)).alias("sha256"), F.when(~F.col("whole") & (F.size("repaired") > 0), text).alias("piece"))
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields])
    arrow = to_arrow_schema(schema)

    def total(rows: Iterable[dict]) -> tuple:
        counts, audit = dict.fromkeys(sums, 0), []
        first = last = role = digest = known = None
        places = 0
        for row in rows:
            for name in sums:
                counts[name] += row[name]
            if role is not None and row["first_role"] is not None:
                counts["illegal"] += role + row["first_role"] not in GOOD_PAIRS
            role = role if row["last_role"] is None else row["last_role"]
            if row["first_turn"] is not None:
                places += row["places"] - (row["first_turn"] == last)
                first, last = row["first_turn"] if first is None else first, row["last_turn"]
            audit.append(row["audit"])
            known = row["sha256"]
            if row["piece"] is not None:
                if digest is None:
                    digest = hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(row["piece"].encode())
        return first, last, places, counts, "".join(audit), known or (digest or hashlib.sha256()).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conv_id, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            first, last, places, counts, audit, sha256 = total(group)
            gaps = 0 if first is None else last - first + 1 - places
            made.append({"conv_id": conv_id, "gaps": gaps, **counts, "audit": audit, "repaired_sha256": sha256})
            if len(made) == ROWS_OUT:
                yield pa.RecordBatch.from_pylist(made, arrow)
                made = []
        yield pa.RecordBatch.from_pylist(made, arrow)

    return _in_order(rows).mapInArrow(run, schema)
