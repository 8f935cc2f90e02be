"""The rule cascade against plain counts and the same rules without any order."""

from __future__ import annotations

import re

import numpy as np
import pytest

from adcredit.llm.quality_rules import RULES, Page, base_fails, best_order, judge_texts, keep_clean, plan_cascade
from adcredit.llm.text import read_table

GOOD = "The first line tells what happened.\nA second one, quite unlike it, adds why that was so and who saw it."
#: Made-up texts, each for a reason.
TEXTS = {
    "good": GOOD, "empty": "", "null": None, "spaces": " \t\n\x0b", "short": "Only four words here.",
    "repeated": "one two three four five six " * 9, "just twice": "a b c d e " + " ".join(map(str, range(40))) + " a b c d e",
    "shouted": GOOD.upper(), "symbols": GOOD.replace(" ", " | "), "list": "\n".join(f"- point number {i} of the list" for i in range(9)),
    "lines": "\n".join(["Read more about it here."] * 3 + ["And so on with words."]), "wide space": "a b " * 12, "umlauts": "Überall fließen schöne Flüsse durch große Wälder und kühle Täler, sagt Jörg. " * 1,
    "overlap": "x x x x x x x", "long": " ".join(f"word{i}" for i in range(300_000)),
}


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, repeated, windows = text.split("\n"), set(), {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in windows.values():
        repeated |= {i + k for i in places for k in range(5)} if len(places) > 1 else set()
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_counts_and_verdicts(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in TEXTS.items()] + [("good", GOOD, 2), (None, GOOD, 3)], "doc_id string, text string, kept int")
    rows = judge_texts(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.doc_id or "good"] or ""
        assert tuple(r)[1:7] == plain_counts(text), r.doc_id
        page = Page(text.encode())
        assert r.kept == (not r.base_failed and not any(rule(page) for rule in RULES.values()))
        assert (r.broken is None) == (r.kept or r.base_failed)
    verdicts = {r.doc_id: r.kept for r in rows}
    assert verdicts["good"] and verdicts["umlauts"] and verdicts["long"]
    assert not any(verdicts[x] for x in ("shouted", "symbols", "list", "lines", "repeated", "empty", "null"))
    assert keep_clean(docs).columns == docs.columns
    assert keep_clean(docs).count() == sum(r.kept for r in rows)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_given_documents(spark, data_dir, table):
    docs = read_table(spark, f"{data_dir}/{table}", "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = judge_texts(docs).collect()
    assert len(rows) == len(texts) and all(tuple(r)[1:7] == plain_counts(texts[r.doc_id]) for r in rows)
    good = {r.doc_id: r.quality for r in read_table(spark, f"{data_dir}/{table}", "labels").where("quality is not null").collect()}
    kept = lambda label: np.mean([r.kept for r in rows if good.get(r.doc_id) == label and r.n_words >= 10])
    assert kept(1) > 0.97 and kept(0) < 0.2


def test_order_takes_rejections_per_second():
    """The costly rule that rejects most waits for cheap ones that reject less."""
    broken = np.array([[1, 1, 0, 0]] * 6 + [[1, 0, 0, 0]] * 2 + [[0, 0, 1, 0]] * 1 + [[0, 0, 0, 0]] * 3, bool)
    seconds = np.tile([10.0, 1.0, 1.0, 0.5], (12, 1))
    assert best_order(["a", "b", "c", "d"], broken, seconds) == ["b", "c", "a", "d"]


def test_order_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sorted(plan_cascade(docs)) == sorted(RULES) and judge_texts(docs).count() == 0


def test_cascade_stops_at_the_first_broken_rule():
    asked = []
    rules = {n: lambda p, n=n: asked.append(n) or n == "b" for n in "abc"}
    from adcredit.llm.quality_rules import first_broken
    assert first_broken(Page(b"x"), rules, ["b", "a", "c"]) == "b" and asked == ["b"]
    assert base_fails(Page(b"x"))
