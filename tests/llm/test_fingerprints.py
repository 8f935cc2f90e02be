"""Multiset fingerprints: order, insertion and deletion, and likeness, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from adcredit.llm.fingerprints import compare_versions, decode, delete, encode, fingerprint_documents, insert, likeness, vector


def lines(rng: random.Random, n: int) -> list[bytes]:
    return [" ".join("".join(rng.choice("abcde") for _ in range(4)) for _ in range(rng.randrange(1, 12))).encode() for _ in range(n)]


def test_order_insertion_and_deletion():
    rng = random.Random(1)
    for _ in range(50):
        all_lines = lines(rng, rng.randrange(2, 40))
        whole = encode(vector(b"\n".join(all_lines)))
        cut = rng.randrange(len(all_lines))
        some, rest = b"\n".join(all_lines[:cut]), b"\n".join(all_lines[cut:])
        assert insert(encode(vector(some)), rest) == whole and delete(whole, rest) == encode(vector(some))
        rng.shuffle(all_lines)
        assert encode(vector(b"\n".join(all_lines))) == whole
        assert encode(vector(b"\n".join(all_lines[1:]))) != whole
    assert encode(vector(b"a\na\nb")) != encode(vector(b"a\nb\nb"))


def test_likeness_follows_what_is_shared():
    rng = random.Random(2)
    a, b = lines(rng, 200), lines(rng, 200)
    near = lambda x, y: likeness(vector(b"\n".join(x)), vector(b"\n".join(y)))
    assert near(a, a) == 1 and near(a, b) < 0.3
    assert 0.35 < near(a, a[:100] + b[:100]) < 0.65 < near(a, a[:180] + b[:20])
    assert near([], []) == 1 and near(a, []) == 0


def test_odd_rows(spark):
    rows = [(1, "a b\nc", "x"), (2, "c\na b", "x"), (3, None, None), (4, "", None), (None, "a b\nc", None), (1, "a b\nc", "x"), (5, "word " * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = fingerprint_documents(docs).collect()
    by_id = {r.doc_id: r.fingerprint for r in got}
    assert len(got) == len(rows) and by_id[1] == by_id[2] == by_id[None] and by_id[3] == by_id[4] == encode(vector(b""))
    assert not decode(by_id[3]).any()
    pairs = compare_versions(docs.selectExpr("doc_id", "text", "lead(text) over (order by doc_id) as next"), ("next",)).collect()
    assert {r.next_fingerprint for r in pairs if r.doc_id == 3} == {by_id[4]} and all(0 <= r.near_next <= 1 for r in pairs)
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_likeness_is_close_to_that_of_all_trigrams():
    """Also for long, repetitive texts, whose counts are large."""
    def exact(x: bytes, y: bytes) -> float:
        a, b = (Counter(g for line in t.split(b"\n") for w in [line.split()] for g in zip(w, [*w[1:], b""], [*w[2:], b"", b""], strict=False)) for t in (x, y))
        dot = lambda p, q: sum(n * q[g] for g, n in p.items())
        return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5

    rng = random.Random(3)
    many, more = lines(rng, 400), lines(rng, 400)
    story = b"\n".join(lines(rng, 3) * 40_000)
    pairs = [(b"spam " * 40_000, b"spam " * 20_000), (story, story[:len(story) // 2]), (b"\n".join(many), b"\n".join(many[:200] + more[:200])),
             (b"\n".join(many), b"\n".join(more)), (b"ham " * 90_000 + b"\n".join(many), b"\n".join(many))]
    for x, y in pairs:
        assert abs(likeness(vector(x), vector(y)) - exact(x, y)) < 0.25
    assert all(likeness(vector(x), vector(y)) > 0.99 for x, y in pairs[:2])
