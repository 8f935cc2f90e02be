"""Document fingerprints: a homomorphic hash of a document's paragraphs as a multiset.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo 2**32.  The order of paragraphs does not matter, and a paragraph
is inserted or deleted by adding or subtracting its vector, without the rest of the text.

The vector has two parts.  The first 16 numbers are a cryptographic hash of the paragraph:
they tell whether two documents have the same paragraphs.  The other 128 are a count sketch
of its word trigrams: their angle tells how much two documents have in common.  A text would need
2**31 equal trigrams to overflow it.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adcredit.llm.text import map_texts

EXACT, SKETCH = 16, 128
_BREAK = zlib.crc32(b"\0")


def vector(text: bytes) -> np.ndarray:
    """Sum of the vectors of a text's paragraphs, which are its lines with a character in them."""
    lines = [line for line in text.split(b"\n") if line]
    hashes = np.frombuffer(b"".join([blake2b(line).digest() for line in lines]), "<u4")
    exact = hashes.reshape(-1, EXACT).sum(axis=0, dtype=np.uint32)
    words = text.replace(b"\n", b" \0 ").split()
    # Trigrams begin at each word and do not go on past their paragraph's end.
    word = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    word = np.concatenate([word, np.full(2, _BREAK, np.uint64)])
    here, second, third = word[:-2], word[1:-1].copy(), word[2:].copy()
    third[second == _BREAK] = _BREAK
    gram = (here * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F) + third
    gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    gram = gram[here != _BREAK] >> np.uint64(56)
    cells = np.bincount(gram.astype(np.int64), minlength=2 * SKETCH)
    sketch = (cells[:SKETCH] - cells[SKETCH:]).astype(np.uint32)
    return np.concatenate([exact, sketch])


def encode(vec: np.ndarray) -> str:
    return vec.astype("<u4").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), "<u4")


def insert(fingerprint: str, paragraphs: bytes) -> str:
    """The fingerprint after more paragraphs were added anywhere in the document."""
    return encode(decode(fingerprint) + vector(paragraphs))


def delete(fingerprint: str, paragraphs: bytes) -> str:
    """The fingerprint after some of the document's paragraphs were taken out."""
    return encode(decode(fingerprint) - vector(paragraphs))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine of two documents' sketches from 0 to 1; 1 for equal fingerprints."""
    if (a == b).all():
        return 1.0
    x, y = (v[EXACT:].astype(np.int32).astype(np.float64) for v in (a, b))
    size = float(x @ x) * float(y @ y)
    return min(1.0, max(0.0, float(x @ y) / size ** 0.5)) if size else 0.0


def fingerprint_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``fingerprint`` of each text in hex; null or empty: all zeros."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([encode(vector(t)) for t in texts], pa.string())}

    return map_texts(docs, work, "fingerprint string", keep)


def compare_versions(docs: DataFrame, versions: tuple[str, ...], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprints a text and compares it with other texts in its row.

    For each column named in ``versions`` the result has ``<name>_fingerprint`` and
    ``near_<name>``, the likeness of its fingerprint to that of ``text``.
    """
    texts = ("text", *versions)

    def run(batches):
        from adcredit.llm.text import utf8_groups
        last: dict[bytes, np.ndarray] = {}

        def remembered(text: bytes) -> np.ndarray:
            # A row's other version is often the text of the row after it.
            if text not in last:
                if len(last) >= 4:
                    last.pop(next(iter(last)))
                last[text] = vector(text)
            return last[text]

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = zip(*[[t for _, group in utf8_groups(part, c) for t in group] for c in texts], strict=True)
                made = [[remembered(t) for t in row] for row in rows]
                out = {c: part.column(c) for c in keep}
                out["fingerprint"] = pa.array([encode(v[0]) for v in made], pa.string())
                for i, name in enumerate(versions, 1):
                    out[f"{name}_fingerprint"] = pa.array([encode(v[i]) for v in made], pa.string())
                    out[f"near_{name}"] = pa.array([likeness(v[0], v[i]) for v in made], pa.float64())
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(*keep, *texts)
    schema = rows.select(*keep).schema.add("fingerprint", "string")
    for name in versions:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    return rows.mapInArrow(run, schema)
