"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes, learned from a bounded
sample of its texts.  A context predicts the next byte by how often it followed; what it
has not seen escapes to the context one byte shorter, with the escape probability of PPM's
method C and without the bytes that the longer context would have coded itself.  The
statistics are frozen after learning, so a text's exact code length under a language is a
sum over its bytes, and the language with the shortest code is the prediction.

For scoring, the trees are laid out as one table: the row is the longest context that any
language knows, the columns are the next byte's code length in each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm.text import in_fold, keep_texts, map_texts, read_table, sample_by_label

#: Most texts of each language to learn from.
SAMPLE_TEXTS = 400

#: A context of two or three bytes is kept if some language has seen it so often; rarer ones escape to a shorter one.
MIN_SEEN = 6
ORDER = 3
BLOCK = 1 << 19
UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTables:
    """Frozen trees: symbol of each byte, context of three symbols, bits of a symbol in a context."""

    languages: list[str]
    symbols: np.ndarray   # (256,) int32
    contexts: np.ndarray  # (size ** 3,) int32
    bits: np.ndarray      # (contexts * size, languages) float32

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for a text."""
        size = int(self.symbols.max()) + 1
        total = np.zeros(len(self.languages))
        data = np.frombuffer(bytes(ORDER) + text, np.uint8)
        for start in range(0, len(text), BLOCK):
            s = self.symbols[data[start:start + BLOCK + ORDER]]
            context = self.contexts[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            total += self.bits.take(context * size + s[3:], axis=0).sum(axis=0, dtype=np.float64)
        return total


def learn_contexts(samples: dict[str, list[bytes]]) -> ContextTables:
    """Context trees of the languages, from their sample texts."""
    languages = sorted(samples)
    joined = {lang: np.frombuffer(bytes(ORDER) + bytes(ORDER).join(samples[lang]), np.uint8) for lang in languages}
    used = np.unique(np.concatenate([np.zeros(1, np.uint8), *joined.values()]))
    size = len(used) + 1  # the last symbol stands for all bytes not in the sample
    symbols = np.full(256, size - 1, np.int32)
    symbols[used] = np.arange(len(used))
    unseen_bytes = max(1, 256 - len(used))

    texts = [symbols[joined[lang]].astype(np.int64) for lang in languages]
    uniform = np.full(size, 1 / 256)
    uniform[-1] = unseen_bytes / 256
    # Distributions of the contexts of each order, as (context, language, symbol), from the shortest up.
    rows, number = [np.tile(uniform, (1, len(languages), 1))], np.zeros(size ** ORDER, np.int32)
    parent_of = np.zeros(1, np.int64)  # row of the context one shorter, for each key of the order
    for order in range(ORDER + 1):
        keys = [sum((t[ORDER - k:len(t) - k] * size ** (k - 1) for k in range(1, order + 1)), np.zeros(len(t) - ORDER, np.int64)) for t in texts]
        seen = [np.unique(k, return_counts=True) for k in keys]  # only contexts that occur, not all that could
        kept = np.unique(np.concatenate([found[n >= (MIN_SEEN if order > 1 else 1)] for found, n in seen]))
        place = np.full(size ** order, -1, np.int64)
        place[kept] = np.arange(len(kept))
        counts = np.zeros((len(kept), len(languages), size))
        for i, (k, t) in enumerate(zip(keys, texts, strict=True)):
            at = place[k]
            np.add.at(counts, (at[at >= 0], i, t[ORDER:][at >= 0]), 1)
        shorter = np.concatenate(rows)[parent_of[kept % len(parent_of)]]
        total, kinds = counts.sum(axis=2, keepdims=True), (counts > 0).sum(axis=2, keepdims=True)
        rest = np.where(counts > 0, 0, shorter)
        left = rest.sum(axis=2, keepdims=True)
        escaped = kinds / np.maximum(total + kinds, 1) * rest / np.maximum(left, 1e-12)
        coded = np.where(left > 0, counts / np.maximum(total + kinds, 1) + escaped, counts / np.maximum(total, 1))
        first = sum(map(len, rows))
        rows.append(np.where(total > 0, coded, shorter))
        row_of = np.where(place >= 0, place + first, parent_of[np.arange(size ** order) % len(parent_of)])
        parent_of = row_of
    number[:] = parent_of
    table = np.concatenate(rows)
    table[:, :, -1] /= unseen_bytes
    bits = -np.log2(np.maximum(table, 1e-12)).astype(np.float32).transpose(0, 2, 1).reshape(-1, len(languages))
    # Contexts are looked up with the earliest symbol first, and numbered with the latest first.
    cube = number.reshape(size, size, size)
    return ContextTables(languages, symbols, np.ascontiguousarray(cube).reshape(-1), np.ascontiguousarray(bits))


def language_of(text: bytes, tables: ContextTables | None) -> tuple[str, float]:
    """A text's language, and its probability if all languages were as likely before."""
    if tables is None or not any(map(str.isalpha, text.decode())):
        return UNKNOWN, 0.0
    bits = tables.code_lengths(text)
    best = int(bits.argmin())
    return tables.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def identify_languages(docs: DataFrame, tables: ContextTables | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each document.

    A text that is null or has no letter gets ``und`` and 0, as do all if no language could
    be learned.  Ties go to the first language in alphabetical order.
    """
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        names, scores = zip(*[language_of(text, tables) for text in texts], strict=True)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_texts(docs, work, "lang_pred string, score double")


def keep_identified(docs: DataFrame, tables: ContextTables | None) -> DataFrame:
    """The documents that are in some language."""
    return keep_texts(docs, lambda texts: pa.array([language_of(t, tables)[0] != UNKNOWN for t in texts], pa.bool_()))


def learn_languages(docs: DataFrame) -> ContextTables | None:
    """Context tables from a bounded sample of the rows (``doc_id``, ``text``, ``lang``) with a language."""
    samples = sample_by_label(docs.select("doc_id", "text", F.col("lang").alias("label")), None, SAMPLE_TEXTS)
    samples = {lang: texts for lang, texts in samples.items() if texts}
    return learn_contexts(samples) if samples else None


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text alone; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
