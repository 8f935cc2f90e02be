"""Conversation repair against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import random

import pytest

from adcredit.llm import conversations
from adcredit.llm.conversations import AT_END, costs_before, fix_up, repair_conversations, summarize_repairs
from adcredit.llm.text import read_table

SPACE = " \t\n\r\x0b\x0c"


def plain_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and hash for (turn, role, text) rows, by the least (cost, audit) from each turn on."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows if (t, r, x) != (None,) * 3), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(SPACE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best: dict[str, tuple] = {"": (0, "", ()), "a": (0, "", ()), "s": (4, "II", (("user", ""), ("assistant", ""))), "u": (2, "I", (("assistant", ""),))}
    for (_, role, text), fault in zip(reversed(rows), reversed(faults), strict=True):
        add = lambda cost, letter, turn, rest: (cost + rest[0], letter + rest[1], turn + rest[2])
        now, late = {}, fault == "truncated"
        for state in best:
            ways = [add(3, "D", (), best[state])]
            if fault in ("", "truncated"):
                if (state, role[:1]) in follows:
                    ways.append(add(late, "K", ((role, text),), best[follows[state, role[:1]]]))
                new = "assistant" if state == "u" else "user"
                ways.append(add(2 + late, "R", ((new, text),), best[new[0]]))
            now[state] = min(ways)
        for _ in range(3):
            new = {s: "assistant" if s == "u" else "user" for s in now}
            now = {s: min(now[s], add(2, "I", ((new[s], ""),), now[new[s][0]])) for s in now}
        best = now
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, repaired = best[""]
    kinds = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:], strict=False)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())


def made_up(seed: int, size: int) -> list[tuple]:
    """Made-up turns with every kind of fault."""
    pick = random.Random(seed)
    rows = [(pick.choice([i, i, i, None]), pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
             pick.choice([f"Text {i}.", f"Text {i}.", f"Text {i}", f"Über {i}! \n", "Same.", "", " \t", None])) for i in range(size)]
    return rows + pick.sample(rows, size // 5)


def check(spark, by_id: dict[object, list[tuple]], kind: str) -> None:
    rows = [(c, *row, 1) for c, turns in by_id.items() for row in turns]
    result = summarize_repairs(repair_conversations(spark.createDataFrame(rows, f"conv_id {kind}, turn long, role string, text string, part int"))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in result} == {c: plain_repair(turns) for c, turns in by_id.items()}
    assert len(result) == len(by_id)


@pytest.mark.parametrize("part_turns", [conversations.PART_TURNS, 3])
def test_made_up_faults(spark, monkeypatch, part_turns):
    """Also with conversations cut into many parts, where costs and states are stitched."""
    monkeypatch.setattr(conversations, "PART_TURNS", part_turns)
    cases = {i: made_up(i, i % 12) or [(None, None, None)] for i in range(150)}
    cases |= {None: made_up(7, 20), -1: made_up(8, 400), -2: [(None, None, None)] * 3, -3: [(5, "tool", f"{i}.") for i in range(50)],
              -4: [(i, "user", "") for i in range(40)], -5: [(i, "user", "Again.") for i in range(40)], -6: [(1, "user", "x" * 3_000_000)]}
    check(spark, cases, "long")
    long_one = spark.createDataFrame([(1, i, "user", f"{i}.") for i in range(60)], "conv_id long, turn long, role string, text string")
    assert repair_conversations(long_one).count() >= 60 // part_turns


def test_text_ids_and_no_rows(spark):
    check(spark, {"a": [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], "": [(3, "assistant", "Yes")]}, "string")
    check(spark, {}, "long")


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_given_conversations(spark, data_dir, table):
    by_id: dict[object, list[tuple]] = {}
    for row in read_table(spark, f"{data_dir}/{table}", "conversations").collect():
        by_id.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    check(spark, by_id, "long")


def test_fix_up_reruns_only_until_costs_agree():
    """It gives the costs of a whole rerun, and looks at few turns where those converge."""
    for seed in range(200):
        turns = bytes(random.Random(seed).choices(range(9), k=seed))
        for after in ((0, 4, 2, 0), (2, 2, 0, 2), (0, 0, 2, 0)):
            assert fix_up(turns, after, costs_before(turns, AT_END)) == costs_before(turns, after)
    turns = bytes([1, 2] * 500_000)
    asked = conversations.step_back.cache_info()
    fix_up(turns, (2, 2, 0, 2), costs_before(turns[-1000:], AT_END))
    assert sum(conversations.step_back.cache_info()[:2]) - sum(asked[:2]) < 1100
