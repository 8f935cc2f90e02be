"""SentencePiece encoding and decoding of texts with merge-type (BPE) vocabularies.

A text is cut at its spaces, since no piece of the vocabulary goes on past a space, and
each segment is encoded by an agenda: all adjacent pairs of symbols that form a piece wait
in order of score, the best is merged, and the pairs it makes join the agenda.  A worker
remembers the segments it has met, so frequent words are encoded once.

Every text is also encoded by the sentencepiece library, and a difference ends the job: a vocabulary with features not covered here cannot give wrong ids unnoticed.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adcredit.llm.text import map_texts, read_table

SPACE = "▁"  # how pieces write a space

#: Segments that a worker remembers twice over, and the longest of them.
REMEMBERED = 400_000
REMEMBERED_CHARS = 40


class PieceCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, model: str):
        self.library = lib = SentencePieceProcessor(model_file=model)
        ids = range(lib.get_piece_size())
        pieces = [lib.id_to_piece(i) for i in ids]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.order = {p: -lib.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.bytes = {int(pieces[i][3:-1], 16): i for i in ids if lib.is_byte(i)}
        if len(self.bytes) < 256 or any(map(lib.is_unused, ids)) or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{model}: needs byte fallback, no unused pieces and no piece with a space inside")
        written = [b"" if lib.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in self.bytes.items():
            written[i] = bytes([value])
        self.written = pa.array(written, pa.binary())
        self.segments = _Segments(self)

    def encode_segment(self, text: str) -> list[int]:
        """Ids of a segment, whose spaces are written as in pieces."""
        parts: list[str] = list(text)
        order, n = self.order, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(score, i, pair) for i in range(n - 1) if (score := order.get(pair := parts[i] + parts[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            # A pair is stale if either of its symbols has since grown or gone.
            if right >= n or not parts[left] or parts[left] + parts[right] != merged:
                continue
            parts[left], parts[right] = merged, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                if (score := order.get(pair := merged + parts[end])) is not None:
                    heapq.heappush(agenda, (score, left, pair))
            if (start := before[left]) >= 0 and (score := order.get(pair := parts[start] + merged)) is not None:
                heapq.heappush(agenda, (score, start, pair))
        ids: list[int] = []
        for part in filter(None, parts):
            known = self.ids.get(part)
            ids += [known] if known is not None else [self.bytes[b] for b in part.encode()]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers in a row."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if "  " not in text and text[-1] != " " and text[0] != " ":
            return b"".join(map(self.segments.__getitem__, text.split(" ")))
        return b"".join(self.segments[s[1:]] for s in re.findall(" +[^ ]*", " " + text))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, as the library's ``decode`` gives it."""
        return self.decode_texts(np.array(ids, np.int32), np.array([0, len(ids)]))[0]

    def decode_texts(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids in a row, cut at ``ends``."""
        written = self.written.take(pa.array(ids))
        data = written.buffers()[2].to_pybytes() if len(ids) else b""
        cuts = np.append(0, np.cumsum(pc.binary_length(written).to_numpy()))[ends].tolist()
        texts = []
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            try:
                texts.append(data[a:b].decode().removeprefix(" "))
            except UnicodeDecodeError:  # bytes that form no character
                texts.append(self.library.decode(ids[ends[i]:ends[i + 1]].tolist()))
        return texts


class _Segments(dict):
    """Ids of segments by their text, without the space that each begins with."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec
        self.before: dict[str, bytes] = {}  # those that were met until this became full

    def __missing__(self, text: str) -> bytes:
        ids = self.before.get(text) or array("i", self.codec.encode_segment(SPACE + text.replace(" ", SPACE))).tobytes()
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[text] = ids
        return ids


@lru_cache(maxsize=2)
def codec_of(model: str) -> PieceCodec:
    """The worker's codec for a vocabulary file."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: each text's ids, and the text that they decode to.

    ``model`` is the path of a vocabulary file that every executor can open.  A null text
    counts as empty and has no ids.  Begin and end ids are not added.
    """
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        codec = codec_of(model)
        strings = [t.decode() for t in texts]
        packed = [codec.encode(t) for t in strings]
        ids = np.frombuffer(b"".join(packed), np.int32)
        sizes = [len(p) // 4 for p in packed]
        checked = codec.library.encode(strings, num_threads=1)
        if sizes != list(map(len, checked)) or not np.array_equal(ids, np.fromiter(chain.from_iterable(checked), np.int32, len(ids))):
            raise ValueError(f"{model}: the library encodes a text differently")
        ends = np.cumsum([0, *sizes]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), "decoded": pa.array(codec.decode_texts(ids, ends), pa.string())}

    return map_texts(docs, work, "ids array<int>, decoded string")


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Digests of encoded texts that tell whether two runs gave the same ids and texts."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; ``model`` is by default a file in TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(encode_pieces(read_table(spark, folder, "documents"), model))
