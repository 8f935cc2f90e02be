"""Hard negatives against a search of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcredit.llm import negatives
from adcredit.llm.negatives import Anchor, Rows, encode, hard_negatives, turns


def brute_force(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """All results of the rows (id, label, vector) with unique ids."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(anchors & usable.keys()):
        label, vector = usable[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == label and i != a][:5]:
            fits = [i for i in ranked if usable[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:5], 1)]
    return out


def made_up(n: int, width: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [(i, rng.randrange(4), [(x + rng.gauss(0, 0.7)) / 4 for x in rng.choice(centres)], "clash") for i in range(n)]


SCHEMA = "vec_id long, label int, embedding array<float>, vector string"


@pytest.mark.parametrize(("width", "slice_rows"), [(3, 1024), (64, 50), (100, 90)])
def test_matches_all_pairs(spark, monkeypatch, width, slice_rows):
    monkeypatch.setattr(negatives, "LEAST_SLICE", slice_rows)
    monkeypatch.setattr(negatives, "ROWS_PER_ANCHOR", 1)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 13)
    rows = made_up(400, width, width)
    same = rows[7][2]
    # Many equal vectors tie; the odd ones take no part.
    rows += [(400 + i, i % 3, same, "n") for i in range(150)]
    rows += [(600, None, same, "n"), (601, 1, None, "n"), (602, 1, [float("nan")] * width, "n"), (603, 1, [float("inf"), *same[1:]], "n"),
             (604, 1, [None, *same[1:]], "n"), (None, 1, same, "n"), (606, 2, [0.0] * width, "n"), (607, 2, [-x for x in same], "n")]
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v], clash) for i, label, v, clash in rows]
    got = hard_negatives(spark.createDataFrame(rows + rows[:60], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, set(range(0, 700, 10))))


def test_short_and_shared_rows(spark):
    """A shorter vector ends in zeros; of rows with one id the smallest counts."""
    rows = [(0, 1, [1.0, 1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.9, 0.0], ""), (2, 3, [1.0, 0.0], ""), (3, 2, [], "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 230 * 256)]


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []


def test_intervals_hold_the_scores():
    """No row with a wanted score is filtered out, and most others are."""
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(0, 1 / 8, (3000, 64))).astype(np.int64)
    rows = Rows(np.arange(3000), np.zeros(3000), vectors, *encode(vectors))
    kept = wanted = 0
    for i in range(40):
        scores = vectors @ vectors[i]
        low = np.sort(scores)[-30]
        anchor = Anchor(i, 0, vectors[i], turns(vectors[i:i + 1])[0], np.array([low]), np.array([1 << 62]), [None])
        found = anchor.may_match(rows, np.ones(3000, bool))
        assert set(np.flatnonzero(scores >= low)) <= set(found.tolist())
        kept, wanted = kept + len(found), wanted + 30
    assert kept < 0.1 * 40 * 3000 and wanted <= kept
