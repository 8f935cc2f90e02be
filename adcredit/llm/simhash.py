"""Near-duplicates by SimHash: fingerprints that differ in few bits, found with BK-trees.

Each document gets a 64-bit fingerprint of its word shingles.  Equal fingerprints are
folded first, so thousands of exact copies weigh as one.  The distinct ones are dealt
into shards that share some blocks of bits: with ``radius + shared`` blocks, two
fingerprints within ``radius`` bits agree in at least ``shared`` of them, so every pair
to be linked meets in a shard.  A shard's fingerprints form a BK-tree, whose children
hang on edges named for their Hamming distance to the parent, and a query only follows
the edges within the radius.  A large shard is cut into trees of a bounded size, and
each tree is sent to all blocks of queries of its shard.

Links are joined into components by passing the smallest label along a forest of
links, all as DataFrame jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm.text import map_texts, read_table, unused_names
from adcredit.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Most fingerprints of one BK-tree.
TREE_SIZE = 20_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority of that bit over its shingles' XXH64.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    first, last = [0, *ends[:-shingle]], ends[shingle - 1:] or ends[-1:]
    hashed = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(first, last, strict=False)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashed), 1 << 16):
        block = np.array(hashed[i:i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashed)).tobytes(), "big", signed=True)


def tree_links(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Place of each point of a BK-tree, with the places of the queries within ``radius`` bits.

    All queries go down the tree together: at a node, those that may have matches below
    an edge follow it, so a node costs one vector operation instead of one per query.
    """
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        below, asking = todo.pop()
        root, rest = below[0], below[1:]
        from_query = np.bitwise_count(queries[asking] ^ points[root]).astype(np.int16)
        yield int(root), asking[from_query <= radius]
        edges = np.bitwise_count(points[rest] ^ points[root])
        for edge in np.unique(edges):
            follow = asking[np.abs(from_query - int(edge)) <= radius]
            if len(follow):
                todo.append((rest[edges == edge], follow))


def shard_forest(points: np.ndarray, queries: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected between a tree and its queries (None: the tree's own)."""
    everyone = points if queries is None else np.concatenate([points, queries])
    first = 0 if queries is None else len(points)
    labels = np.arange(len(everyone))
    for point, near in tree_links(points, everyone[first:], radius):
        met = np.append(labels[near + first], labels[point])
        if (met != met[0]).any():
            labels[np.isin(labels, met)] = met.min()
    moved = np.flatnonzero(labels != np.arange(len(everyone)))
    return everyone[moved], everyone[labels[moved]]


def _shard_keys(fp: Column, radius: int, shared: int) -> Column:
    """The fingerprint's shards: a hash of each choice of ``shared`` blocks of its bits."""
    n = radius + shared
    cuts = [64 * i // n for i in range(n + 1)]
    keys = []
    for choice in combinations(range(n), shared):
        mask = sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in choice)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def link_fingerprints(fps: DataFrame, radius: int = MAX_BITS, shared: int = 2, tree_size: int = TREE_SIZE) -> DataFrame:
    """Forest of links (``a``, ``b``) between the distinct fingerprints ``fp`` within ``radius`` bits.

    Two fingerprints are connected by the returned links exactly if they are by links of
    at most ``radius`` bits.  ``shared`` trades copies for smaller shards: 2 suits up to
    some hundred million fingerprints, 3 or 4 beyond that.
    """
    keyed = fps.select("fp", F.explode(_shard_keys(F.col("fp"), radius, shared)).alias("shard"))
    sizes = keyed.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    # A shard of several trees: each fingerprint is in one tree and asks all others once.
    trees = F.ceil(F.col("size") / tree_size).cast("int")
    mine = F.pmod(F.xxhash64("fp"), trees).cast("int")
    dealt = (keyed.join(sizes, "shard")
             .select("fp", "shard", mine.alias("mine"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("other"))
             .select("fp", "shard", F.least("mine", "other").alias("tree"), F.greatest("mine", "other").alias("block"),
                     (F.col("mine") <= F.col("other")).alias("in_tree")))
    group = ["shard", "tree", "block"]
    sorted_rows = (dealt.select(F.xxhash64(*group).alias("task_key"), "fp", "in_tree")
                   .repartition("task_key").sortWithinPartitions("task_key", F.desc("in_tree"), "fp"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            yield forest(*(x[:whole] for x in held))
            held = [x[whole:] for x in held]
        yield forest(*held)

    def forest(keys: np.ndarray, fp: np.ndarray, in_tree: np.ndarray) -> pa.RecordBatch:
        """Links of the whole shards in sorted rows."""
        links = [(np.empty(0, np.uint64),) * 2]
        ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys))
        for first, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
            inside, points = in_tree[first:end], fp[first:end].view(np.uint64)
            if len(points) > 1 and inside.any():
                links.append(shard_forest(points[inside], None if inside.all() else points[~inside], radius))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return sorted_rows.mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for links (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger neighbours to
    its smallest one, then its smaller neighbours.  The links always form at most one row
    per node and neighbour, and the number of rounds grows with the logarithm of a
    component's width.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            both = both.union(edges.select(F.least("a", "b"), F.greatest("a", "b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        tied = both.join(low, "a").where("b > a" if larger else "b <= a").select(F.col("b").alias("x"), "low")
        if not larger:
            tied = tied.union(low.select("a", "low"))
        return tied.where("x <> low").select(F.col("x").alias("a"), F.col("low").alias("b")).distinct()

    state = None
    edges = links.where("a <> b").distinct()
    while True:
        edges = materialize(star(star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``root`` (one for each group) and ``component_id`` of each row."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"fp": pa.array([fingerprint(t, shingle) for t in texts], pa.int64())}

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hashed = materialize(map_texts(rows, work, "fp bigint", keep=("doc_id", "text_hash")))
    distinct = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("doc")))
    # The links are stored, so that the trees are searched once.
    roots = connected_components(materialize(link_fingerprints(distinct.select("fp"), radius)))
    with_root = materialize(distinct.join(roots, distinct.fp == roots.node, "left")
                            .select("fp", "doc", F.coalesce("root", "fp").alias("root")))
    # Stored too: the join can then be split at a group with very many fingerprints.
    names = materialize(with_root.groupBy("root").agg(F.min("doc").alias("component_id")))
    return (hashed.join(with_root.join(names, "root").select("fp", "root", "component_id"), "fp")
            .select("doc_id", "text_hash", "fp", "root", "component_id"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  A null text counts
    as empty; empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    stay, and rows with a null ``doc_id`` take part but never name a component.
    """
    return (_grouped(docs, shingle, radius)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates.

    Of a group's rows that repeat that ``doc_id`` one stays.  A group without any ``doc_id``
    stays whole, since none of its rows can be named.  Rows are told apart by ``doc_id`` and
    text, so texts that share an id, or have none, are judged each by its own group.
    """
    of, text_hash, group = unused_names(docs, "found_id", "found_hash", "found_root")
    found = materialize(_grouped(docs, shingle, radius)
                        .select(F.col("doc_id").alias(of), F.col("text_hash").alias(text_hash), F.col("root").alias(group), "component_id"))
    same = F.expr(f"doc_id <=> {of} and xxhash64(text) = {text_hash}")
    drop = found.where(f"component_id is not null and not {of} <=> component_id").select(of, text_hash).distinct()
    kept = docs.join(drop, same, "left_anti")
    named = found.where(f"{of} = component_id")
    several = named.groupBy(group).agg(F.count("*").alias("rows")).where("rows > 1").select(group)
    if several.isEmpty():
        return kept
    repeated = materialize(named.join(several, group).select(of, text_hash, group).distinct())
    return (kept.join(repeated, same, "left_anti")
            .unionByName(kept.join(repeated, same).dropDuplicates([group]).select(*docs.columns)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents, to keep one of each in a training corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
