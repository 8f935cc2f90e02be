"""Quality classifier: a convolutional network over a document's bytes, in numpy.

A document is cut into overlapping chunks that cover all of it.  Learned filters slide over
the embedded bytes of a chunk, and their mean responses, with a measure of how closely the
chunk repeats itself, go through a second layer of filters.  The strongest response of each
over all chunks decides, so one bad stretch of a long document counts, wherever it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm.text import in_fold, keep_texts, map_texts, read_table, sample_by_label

CHUNK = 512
STRIDE = 384
LAGS = 64

#: Most texts of each label to learn from.
SAMPLE_TEXTS = 1200
#: Chunks of a text that one step of learning looks at.
SHOWN = 6

#: Documents with a lower score are rejected.
ACCEPT = 0.3

EMBED, STEP, FILTERS, UNITS = 8, 4, 16, 12
_PAD = (np.arange(CHUNK) % 251).astype(np.uint8)  # never repeats itself within the lags


def cut_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping chunks of the texts, their filled lengths, and each text's first chunk."""
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum([0, *sizes[:-1]])
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // STRIDE))
    first = np.cumsum([0, *counts[:-1]])
    nth = np.arange(counts.sum()) - np.repeat(first, counts)
    # The last chunk of a long text ends with it.
    start = np.minimum(nth * STRIDE, np.repeat(np.maximum(sizes - CHUNK, 0), counts)) + np.repeat(offsets, counts)
    data = np.frombuffer(b"".join([*texts, _PAD.tobytes()]), np.uint8)
    chunks = sliding_window_view(data, CHUNK)[start]
    filled = np.repeat(np.minimum(sizes, CHUNK), counts)
    for i in np.flatnonzero(filled < CHUNK):
        chunks[i, filled[i]:] = _PAD[filled[i]:]
    return chunks, filled, first


def repetition(chunks: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Share of a chunk's runs of four bytes that also begin at one of the ``LAGS`` places before."""
    wide = chunks.astype(np.uint32)
    runs = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
    runs = (runs * np.uint32(0x9E3779B1) >> 16).astype(np.uint16)  # compared faster; one in 65,536 matches by chance
    again = np.zeros(runs.shape, bool)
    for lag in range(1, LAGS + 1):
        again[:, lag:] |= runs[:, lag:] == runs[:, :-lag]
    whole = np.maximum(filled - 3, 0)
    again &= np.arange(runs.shape[1]) < whole[:, None]
    return (again.sum(axis=1) / np.maximum(whole, 32)).astype(np.float32)


class QualityNet:
    """The network; ``weights`` are learned by ``fit_quality``."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shape = {"embed": (256, EMBED), "conv": (2 * STEP * EMBED, FILTERS), "conv_bias": (FILTERS,),
                 "dense": (FILTERS + 1, UNITS), "dense_bias": (UNITS,), "out": (UNITS,), "out_bias": (1,)}
        self.weights = {k: (rng.standard_normal(s) * (0 if "bias" in k else s[0] ** -0.5 if k != "embed" else 0.5)).astype(np.float32)
                        for k, s in shape.items()}

    def chunk_features(self, chunks: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Mean response of each filter in each chunk."""
        w = self.weights
        half = STEP * EMBED
        steps = w["embed"][chunks].reshape(len(chunks), CHUNK // STEP, half)
        response = steps[:, :-1] @ w["conv"][:half] + steps[:, 1:] @ w["conv"][half:] + w["conv_bias"]
        windows = np.maximum(1, filled // STEP - 1)
        inside = (np.arange(CHUNK // STEP - 1) < windows[:, None])[:, :, None]
        active = (response > 0) & inside
        return np.where(active, response, 0).sum(axis=1) / windows[:, None], (steps, active, windows)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text."""
        w = self.weights
        chunks, filled, first = cut_chunks(texts)
        units = np.empty((len(chunks), UNITS), np.float32)
        for i in range(0, len(chunks), 256):  # blocks that stay in the cache
            part, n = chunks[i:i + 256], filled[i:i + 256]
            seen = np.column_stack([self.chunk_features(part, n)[0], repetition(part, n)]).astype(np.float32)
            units[i:i + 256] = np.maximum(0, seen @ w["dense"] + w["dense_bias"])
        return 1 / (1 + np.exp(-(np.maximum.reduceat(units, first) @ w["out"] + w["out_bias"]).astype(np.float64)))

    def gradients(self, chunks: np.ndarray, filled: np.ndarray, repeats: np.ndarray, first: np.ndarray,
                  good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch of texts."""
        w, half = self.weights, STEP * EMBED
        mean, (steps, active, windows) = self.chunk_features(chunks, filled)
        seen = np.column_stack([mean, repeats]).astype(np.float32)
        units = np.maximum(0, seen @ w["dense"] + w["dense_bias"])
        ends = np.append(first[1:], len(chunks))
        strongest = np.stack([a + units[a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
        pooled = np.take_along_axis(units, strongest, axis=0)
        error = ((1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30))) - good) / len(good)).astype(np.float32)
        d_units = np.zeros_like(units)
        np.add.at(d_units, (strongest, np.arange(UNITS)), error[:, None] * w["out"])
        d_units *= units > 0
        d_mean = (d_units @ w["dense"].T)[:, :FILTERS] / windows[:, None]
        d_response = (active * d_mean[:, None, :]).astype(np.float32)
        flat = d_response.reshape(-1, FILTERS)
        d_steps = np.zeros_like(steps)
        d_steps[:, :-1] += d_response @ w["conv"][:half].T
        d_steps[:, 1:] += d_response @ w["conv"][half:].T
        by_byte = d_steps.reshape(-1, EMBED)
        d_embed = np.stack([np.bincount(chunks.reshape(-1), by_byte[:, j], 256) for j in range(EMBED)], axis=1)
        d_conv = np.concatenate([steps[:, :-1].reshape(-1, half).T @ flat, steps[:, 1:].reshape(-1, half).T @ flat])
        return {"embed": d_embed, "conv": d_conv, "conv_bias": flat.sum(axis=0), "dense": seen.T @ d_units,
                "dense_bias": d_units.sum(axis=0), "out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}


def fit_quality(good: list[bytes], bad: list[bytes], prior: float, epochs: int = 6, batch: int = 48, rate: float = 0.01) -> QualityNet:
    """Learns by Adam, then shifts the scores to the ``prior`` of good texts.

    An epoch shows as many good as bad texts, so those of the smaller class come more than once.
    Of each it takes up to ``SHOWN`` chunks, drawn anew from the whole text every time.
    """
    net, rng = QualityNet(), np.random.default_rng(2)
    chunks, filled, first = cut_chunks([*good, *bad])
    repeats = np.concatenate([repetition(chunks[i:i + 256], filled[i:i + 256]) for i in range(0, len(chunks), 256)])
    counts = np.diff(np.append(first, len(chunks)))
    larger = max(len(good), len(bad))
    shown = np.concatenate([np.resize(np.arange(len(good)), larger), len(good) + np.resize(np.arange(len(bad)), larger)])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(shown)
        for i in range(0, len(order), batch):
            texts = order[i:i + batch]
            drawn = [first[t] + (np.arange(counts[t]) if counts[t] <= SHOWN else rng.choice(counts[t], SHOWN, replace=False)) for t in texts]
            rows = np.concatenate(drawn)
            starts = np.cumsum([0, *map(len, drawn[:-1])])
            found = net.gradients(chunks[rows], filled[rows], repeats[rows], starts, (texts < len(good)).astype(np.float32))
            step += 1
            for k, g in found.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net.weights[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    prior = min(max(prior, 0.01), 0.99)
    net.weights["out_bias"] += np.float32(np.log(prior / (1 - prior)))
    return net


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityNet | float:
    """A network fitted to a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad.  If only one of them
    occurs, nothing can be told apart, and the result is a constant score.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    counts = {r.label: r.rows for r in marked.groupBy("label").agg(F.count("*").alias("rows")).collect()}
    sample = sample_by_label(docs.select("doc_id", "text"), marked, SAMPLE_TEXTS)
    if not sample.get(0) or not sample.get(1):
        return float(0 not in counts)
    return fit_quality(sample[1], sample[0], counts[1] / sum(counts.values()))


def scores_of(texts: list[bytes], net: QualityNet | float) -> np.ndarray:
    return np.full(len(texts), net) if isinstance(net, float) else net.scores(texts)


def score_quality(docs: DataFrame, net: QualityNet | float) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good, for whole texts.

    A null text counts as empty; an empty text is scored like any other.
    """
    return map_texts(docs, lambda texts: {"score": pa.array(scores_of(texts, net), pa.float64())}, "score double")


def keep_accepted(docs: DataFrame, net: QualityNet | float) -> DataFrame:
    """The documents with a score of at least ``ACCEPT``."""
    return keep_texts(docs, lambda texts: pa.array(scores_of(texts, net) >= ACCEPT))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text alone; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").where(~held_out)
    return (score_quality(docs, learn_quality(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")))
