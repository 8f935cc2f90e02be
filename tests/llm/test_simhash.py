"""SimHash groups against brute force over all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from adcredit.llm.simhash import connected_components, fingerprint, link_fingerprints, near_duplicates


def brute_groups(fps: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable over links of at most ``radius`` bits."""
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if group[j] < group[i] and ((fps[i] ^ fps[j]) & (2**64 - 1)).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "a B c d", "a b c d e", "x y " * 300, "ÉA b c\x0bd É e f g"])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text.encode()) & (2**64 - 1) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(60):
        words = [rng.choice(base) for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(rng.choice([1, 1, 3])):
            rows.append((len(rows), " ".join(words), "clash"))
            words[rng.randrange(len(words))] = rng.choice(base)
    rows += [(len(rows), None, "n"), (len(rows) + 1, "", "n"), (len(rows) + 2, rows[0][1], "copy"), (None, "lonely text", "n")]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = near_duplicates(docs).collect()
    expected = brute_groups({i: plain_fingerprint(t or "") for i, t, _ in rows if i is not None}, 4)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {i: plain_fingerprint(t or "") for i, t, _ in rows}


@pytest.mark.parametrize("tree_size", [3, 1000])
def test_dense_shards_link_like_brute_force(spark, tree_size):
    """Fingerprints a few bits around some centres, so shards are large and are cut into trees."""
    rng = random.Random(tree_size)
    fps = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(40):
            fps.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 6]))))
    signed = [x - 2**64 if x >> 63 else x for x in fps]
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    got = {r.node: r.root for r in connected_components(link_fingerprints(df, tree_size=tree_size)).collect()}
    expected = brute_groups({x: x for x in signed}, 4)
    assert {x: got.get(x, x) for x in signed} == expected


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    roots = connected_components(links).collect()
    assert len(roots) == 300 and {r.root for r in roots} == {0}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
