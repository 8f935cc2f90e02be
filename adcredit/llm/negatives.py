"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors are put on an integer grid, so scores are exact and ties are settled alike everywhere.
Each vector is rotated and described by the signs of its coordinates, one bit each, and by how
far it lies along that code; what is left of it is rotated again and gets a code of its own, ``LEVELS`` times over.
A popcount of the code with the bits of an anchor gives an estimate of the score.  By the
inequality of Cauchy and Schwarz, the part that the codes leave can't move the score by more than
its length allows.  Only rows whose interval reaches the wanted scores are scored in integers, so
the filter never changes a result.

Anchors are dealt into blocks and all rows into slices, and a task compares one block with one
slice.  It holds its anchors and their best rows so far, never a slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adcredit.sources.storage import materialize

#: A component x becomes floor(GRID * x).
GRID = 256
#: One-bit codes of a vector: the first of itself, each further one of what the codes before leave.
LEVELS = 6
#: Bits of an anchor's coordinates in the popcounts.
PLANES = 8
SEED = 20

#: Most anchors of a task, and how many rows each of them meets there.
BLOCK_ANCHORS = 16_384
ROWS_PER_ANCHOR = 16
LEAST_SLICE = 1024
#: Longest vector on the grid, so that every score is exact as a double and 100 times it as a long.
LONGEST = 2.0**26


def rotate(vectors: np.ndarray) -> np.ndarray:
    """A fixed random rotation: signs are flipped and the Hadamard transform mixes all coordinates, three times."""
    size = 1 << max(6, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for flips in np.random.default_rng(SEED).choice([-1.0, 1.0], (3, size)):
        out *= flips / np.sqrt(size)
        for step in (1 << i for i in range(size.bit_length() - 1)):
            a, b = np.moveaxis(out.reshape(len(out), -1, 2, step), 2, 0)
            out = np.stack([a + b, a - b], axis=2).reshape(len(out), size)
    return out


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass(frozen=True)
class Rows:
    """Encoded vectors; ``codes``, ``along`` and ``left`` have a column for each level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray   # integers
    codes: np.ndarray     # bits of the signs, in words of 64
    along: np.ndarray     # length of what is coded along its code
    left: np.ndarray      # length of what the code leaves

    def take(self, which: np.ndarray) -> Rows:
        return Rows(*(x[which] for x in (self.ids, self.labels, self.vectors, self.codes, self.along, self.left)))


def turns(vectors: np.ndarray) -> np.ndarray:
    """Each vector rotated once for the first level, twice for the second and so on."""
    found = [rotate(vectors)]
    while len(found) < LEVELS:
        found.append(rotate(found[-1]))
    return np.stack(found, axis=1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``codes``, ``along`` and ``left`` of integer vectors."""
    rest, codes, along, left = vectors, [], [], []
    for _ in range(LEVELS):
        rest = rotate(rest)
        side = 1 / np.sqrt(rest.shape[1])
        up = rest >= 0
        codes.append(_packed(up))
        along.append(np.abs(rest).sum(axis=1) * side)
        rest -= np.where(up, side, -side) * along[-1][:, None]
        left.append(np.linalg.norm(rest, axis=1))
    return np.stack(codes, axis=1), np.stack(along, axis=1), np.stack(left, axis=1)


@dataclass
class Anchor:
    """An anchor, the score ranges in which it looks for rows, and the best rows found so far."""

    row_id: int
    label: int
    vector: np.ndarray
    turned: np.ndarray              # the vector rotated once, twice and so on
    lows: np.ndarray                # smallest and largest score of each range
    highs: np.ndarray
    names: list[int | None]         # the positive behind each range
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def __post_init__(self) -> None:
        self.length = float(np.linalg.norm(self.vector))
        self.least, self.most = self.lows.min(), self.highs.max()
        low, high = self.turned.min(axis=1, keepdims=True), self.turned.max(axis=1, keepdims=True)
        step = np.maximum((high - low) / (2**PLANES - 1), 1e-300)
        steps = np.rint((self.turned - low) / step).astype(np.uint8)
        kept = low + step * steps
        self.bits = [_packed(np.stack([np.ones(len(x), bool), *(x >> i & 1 for i in range(PLANES))])) for x in steps]
        self.weights = np.hstack([low, step * 2.0**np.arange(PLANES)])
        self.totals, self.errors = kept.sum(axis=1), np.linalg.norm(self.turned - kept, axis=1) + 1e-9 * self.length

    def may_match(self, rows: Rows, open_: np.ndarray) -> np.ndarray:
        """Places of the open rows whose score may lie in a range and among the best."""
        at = np.flatnonzero(open_)
        guess, unsure = np.zeros(len(at)), np.full(len(at), 1e-6)
        for level in range(LEVELS):
            common = np.bitwise_count(rows.codes[at, level][:, None] & self.bits[level]).sum(axis=2, dtype=np.int64)
            on_code = (2 * (common @ self.weights[level]) - self.totals[level]) / np.sqrt(self.turned.shape[1])
            along = rows.along[at, level]
            guess += along * on_code
            unsure += along * self.errors[level]
            # What is left is at right angles to the code, so only the anchor's part across the code meets it.
            across = np.sqrt(np.maximum(self.length**2 - np.maximum(np.abs(on_code) - self.errors[level], 0)**2, 0))
            width = unsure + (across + 1e-9 * self.length) * rows.left[at, level]
            stay = (guess + width >= self.least) & (guess - width <= self.most)
            at, guess, unsure = at[stay], guess[stay], unsure[stay]
        return at

    def meet(self, rows: Rows, same_label: bool, most: int) -> int:
        """Takes in the rows of a batch; returns how many it scored."""
        fits = (rows.labels == self.label) == same_label
        at = self.may_match(rows, fits & (rows.ids != self.row_id))
        if not len(at):
            return 0
        scores = np.append(self.scores, rows.vectors[at] @ self.vector)
        ids = np.append(self.ids, rows.ids[at])
        order = np.lexsort((ids, -scores))
        self.scores, self.ids = scores[order], ids[order]
        first = self.in_ranges(most)
        needed = np.unique(np.concatenate(first))
        # A range that is full asks for scores as good as its last one.
        self.least = min(self.scores[x[-1]] if len(x) == most else low for x, low in zip(first, self.lows, strict=True))
        self.scores, self.ids = self.scores[needed], self.ids[needed]
        return len(at)

    def in_ranges(self, most: int) -> list[np.ndarray]:
        """Places of the best rows of each range."""
        return [np.flatnonzero((self.scores >= a) & (self.scores <= b))[:most] for a, b in zip(self.lows, self.highs, strict=True)]


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Stored codes of all usable rows, one for each ``vec_id``.

    Rows without id or label, and vectors that are null or have a null or non-finite component,
    take no part.  Of rows that share an id, that with the smallest label and vector counts.  A
    vector shorter than others counts as ending in zeros.
    """
    known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & known)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    whole = F.struct(F.col("label").cast("long").alias("label"), "embedding")
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("row"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("embedding")
            sizes = found.value_lengths().to_numpy(zero_copy_only=False)
            grid = np.zeros((len(found), width))
            grid[np.arange(width) < sizes[:, None]] = np.floor(GRID * found.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            if len(grid) and np.linalg.norm(grid, axis=1).max() > LONGEST:
                raise ValueError(f"a vector is longer than {LONGEST / GRID:.0f}, so its scores aren't exact; scale the vectors")
            codes, along, left = encode(grid)
            pack = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pack(grid.astype(np.int32)), pack(codes), pack(np.stack([along, left], axis=1))],
                                             names=["vec_id", "label", "vector", "codes", "lengths"])

    return materialize(single.select("vec_id", "row.label", "row.embedding")
                       .mapInArrow(run, "vec_id long, label long, vector binary, codes binary, lengths binary"))


def _rows(batch: pa.RecordBatch) -> Rows:
    held = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch), -1)
    lengths = held("lengths", np.float64).reshape(len(batch), 2, LEVELS)
    return Rows(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), held("vector", np.int32).astype(np.int64),
                held("codes", np.uint64).reshape(len(batch), LEVELS, -1), lengths[:, 0], lengths[:, 1])


def best_in_ranges(encoded: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each anchor and range of scores the ``most`` best other rows of its label, or of other labels.

    ``anchors`` are encoded rows with ``ranges``, an array of (``positive_id``, ``low``, ``high``).
    Returns ``anchor_id``, ``positive_id``, ``high``, ``rank``, ``found_id`` and ``score``.
    """
    n_rows, n_anchors = encoded.count(), anchors.count()
    blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))
    slices = max(1, n_rows // max(LEAST_SLICE, ROWS_PER_ANCHOR * min(n_anchors, BLOCK_ANCHORS)))
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    columns = ["vec_id", "label", "vector", "codes", "lengths"]
    of_anchors = anchors.select(*columns, "ranges", part(blocks).alias("block"), each(slices).alias("slice"))
    of_rows = encoded.select(*columns, F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"), each(blocks).alias("block"), part(slices).alias("slice"))
    dealt = (of_anchors.union(of_rows).withColumn("task", F.col("block") * slices + F.col("slice"))
             .repartitionById(blocks * slices, "task").sortWithinPartitions(F.col("ranges").isNull(), "vec_id")
             .select(*columns, "ranges"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking: list[Anchor] = []
        for batch in batches:
            cut = len(batch) - batch.column("ranges").null_count
            if cut:
                rows = _rows(batch.slice(0, cut))
                turned = turns(rows.vectors)
                for i, ranges in enumerate(batch.column("ranges").slice(0, cut).to_pylist()):
                    lows, highs = (np.array([r[x] for r in ranges], np.int64) for x in ("low", "high"))
                    asking.append(Anchor(int(rows.ids[i]), int(rows.labels[i]), rows.vectors[i], turned[i], lows, highs, [r["positive_id"] for r in ranges]))
            if cut < len(batch):
                rows = _rows(batch.slice(cut))
                for anchor in asking:
                    anchor.meet(rows, same_label, most)
        made = [(a.row_id, name, high, found, score) for a in asking
                for name, high, places in zip(a.names, a.highs.tolist(), a.in_ranges(most), strict=True)
                for found, score in zip(a.ids[places].tolist(), a.scores[places].tolist(), strict=True)]
        columns = zip(*made, strict=True) if made else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "positive_id", "high", "found_id", "score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return (dealt.mapInArrow(run, "anchor_id long, positive_id long, high long, found_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive, in order of ``rank``.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``embedding``; :func:`encode_vectors`
    says which rows take part.  A row's score is its inner product with the anchor on the integer
    grid; higher scores come first, ties by smaller ``vec_id``.  An anchor's positives are its
    best other rows of the same label.  The negatives of a positive are the best rows of other
    labels whose scores lie between ``least_percent`` of its score and its score.  Anchors
    without a positive or negative have no row.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    encoded = encode_vectors(vectors)
    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    anchors = encoded.where(is_anchor)
    near = best_in_ranges(encoded, anchors.withColumn("ranges", everything), True, positives)
    low = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    ranges = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("positive_id"), low.alias("low"), F.col("score").alias("high"))).alias("ranges"))
    asking = materialize(anchors.join(ranges, anchors.vec_id == ranges.anchor_id).drop("anchor_id"))
    return (best_in_ranges(encoded, asking, False, negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")))
