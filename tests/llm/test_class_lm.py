"""Class model: counts against plain ones, probabilities that sum to one, better than single words."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcredit.llm import class_lm
from adcredit.llm.class_lm import Bigrams, exchange_classes, exchange_size, language_model_report, score_held_out, score_texts, train_classes

SCHEMA = "doc_id long, text string, score string"


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def plain_scores(rows: list, train: set) -> dict:
    counts = Counter(t for i, text, _ in rows if i in train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return {i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)))
            for i, t, _ in rows}


@pytest.mark.parametrize(("share", "size"), [(10**6, (1000, 48)), (60, (12, 5)), (1, (5, 200))])
def test_base_scores_match_plain_counts(spark, monkeypatch, share, size):
    monkeypatch.setattr(class_lm, "HEAD_SHARE", share)
    monkeypatch.setattr(class_lm, "exchange_size", lambda chars: size)
    rng = random.Random(4)
    pool = ["The", "the", "Été", "a b", *map(str, range(40))]
    rows = [(i, " ".join(pool[min(43, int(rng.expovariate(0.2)))] for _ in range(rng.randrange(60))), "x") for i in range(40)]
    rows += [(40, None, None), (41, "", None), (42, "new words here " * 50, None), (3, rows[3][1], "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = score_held_out(docs, F.col("doc_id") % 4 == 2).collect()
    once = [r for r in rows]
    expected = plain_scores(once, {i for i, _, _ in rows if i % 4 != 2})
    assert len(got) == len(rows)
    for r in got:
        n_tokens, n_known, train, base = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, train)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0


def test_probabilities_of_the_next_token_sum_to_one(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat and the dog ran to a cat " * 3 + f"w{i}", None) for i in range(30)], SCHEMA)
    model = train_classes(docs)
    words = [r.word.decode() for r in model.counts.collect()] + ["never-seen"]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(i, w, None) for i, w in enumerate(words)], SCHEMA), model).collect()}
    end, follows = model.classes[-1], model.follows
    chance = [10 ** (scores[i] - follows[model.classes[model.place.get(w.encode(), -2)], end]) for i, w in enumerate(words)]
    assert sum(chance) + 10 ** follows[end, end] == pytest.approx(1, abs=0.02)


def test_exchange_finds_planted_classes():
    """Words of two made-up kinds that always alternate."""
    pairs = np.zeros((22, 22))
    rng = np.random.default_rng(1)
    for _ in range(20_000):
        a, b = rng.integers(0, 10), rng.integers(10, 20)
        pairs[a, b] += 1
        pairs[b, a] += 1
    of = exchange_classes(Bigrams(22, *np.nonzero(pairs), pairs[pairs > 0]), classes=2)
    assert len(set(of[:10])) == 1 and len(set(of[10:20])) == 1 and of[0] != of[10]


def test_words_outside_the_exchange_join_the_class_of_their_kind(spark, monkeypatch):
    """Made-up words of two kinds that alternate; only the most frequent ones are clustered first."""
    monkeypatch.setattr(class_lm, "HEAD_SHARE", 50)
    rng = random.Random(3)
    pick = lambda kind: f"{kind}{min(rng.randrange(40), rng.randrange(40), rng.randrange(40))}"
    texts = [" ".join(f"{pick('a')} {pick('b')}" for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    model = train_classes(docs, (8, 2))
    words = {r.word.decode(): (r.n, r["class"]) for r in model.counts.collect()}
    assert {w: n for w, (n, _) in words.items()} == Counter(" ".join(texts).split())
    kinds = {kind: Counter() for kind in "ab"}
    for word, (n, of) in words.items():
        kinds[word[0]][of] += n
    (a, in_a), (b, in_b) = (kinds[k].most_common(1)[0] for k in "ab")
    assert a != b and min(in_a / kinds["a"].total(), in_b / kinds["b"].total()) > 0.95
    # Rare words have the right neighbours too: a class hardly ever follows itself.
    assert 10 ** model.follows[a, a] < 0.05 and 10 ** model.follows[b, b] < 0.05


def test_classes_beat_single_words_on_held_out_texts(spark, data_dir):
    rows = language_model_report(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    assert score_held_out(docs.limit(0), F.lit(False)).count() == 0
    row = score_held_out(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


@pytest.mark.parametrize("size", [(30, 6), (400, 300)])
def test_scores_match_a_plain_class_model(spark, monkeypatch, size):
    """With the classes that were found, counted and multiplied out one token at a time."""
    monkeypatch.setattr(class_lm, "HEAD_SHARE", 200)
    monkeypatch.setattr(class_lm, "exchange_size", lambda chars: size)
    rng = random.Random(9)
    texts = [" ".join(f"w{min(rng.randrange(600), rng.randrange(600))}" for _ in range(rng.randrange(80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(3, texts[3], None)], SCHEMA)
    held_out = F.col("doc_id") % 5 == 1
    model = train_classes(docs.where(~held_out))
    table = {bytes(r.word): (r["class"], r.n) for r in model.counts.collect()}
    learned = [tokens(t) for i, t in [*enumerate(texts), (3, texts[3])] if i % 5 != 1]
    end, never = model.classes[-1], model.classes[-2]
    of = lambda t: end if t == b"\n" else table.get(t, (never, 0))[0]
    n = lambda t: len(learned) if t == b"\n" else table.get(t, (never, 0))[1]
    steps = Counter(step for text in learned for step in zip([end, *map(of, text)], map(of, text), strict=False))
    sizes = Counter({end: len(learned) + 1, never: 1})
    for c, count in table.values():
        sizes[c] += count + 1
    kinds = len(model.sizes)
    leaving = Counter()
    for (a, _), count in steps.items():
        leaving[a] += count
    chance = lambda a, t: (steps[a, of(t)] + 0.1) / (leaving[a] + 0.1 * kinds) * (n(t) + 1) / sizes[of(t)]
    wanted = {i: sum(math.log10(chance(a, t)) for a, t in zip([end, *map(of, tokens(text))], tokens(text), strict=False)) for i, text in enumerate(texts)}
    for r in score_held_out(docs, held_out).collect():
        assert r.score == pytest.approx(wanted[r.doc_id], abs=1e-6)


def test_exchange_grows_with_the_corpus():
    sizes = [exchange_size(10**x) for x in range(3, 15)]
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(sizes, sizes[1:], strict=False))
