"""Piece codec against the sentencepiece library, on made-up and random texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from adcredit.llm import pieces
from adcredit.llm.pieces import codec_of, encode_pieces, piece_digests, piece_report
from adcredit.llm.text import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "a", " a", "a ", "  two  spaces   and more  ", "line\nbreak \n\n x\t\ty\r", "▁ sign ▁▁x▁", "<s> </s> <unk> <0x41>",
         "日本語のテキスト 😀👩‍👩‍👧 \u0000 ﻿ �", "é é ﬁ ½ Ａ", "x" * 5000, "ab " * 3000, " " * 999, "  　 nbsp"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_codec_equals_the_library(library):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("aehtnr  .▁\nßé日😀") for _ in range(rng.randrange(60))) for _ in range(500)]
    codec = codec_of(MODEL)
    for text in texts:
        ids = memoryview(codec.encode(text)).cast("i").tolist() if text else []
        assert ids == library.encode(text), repr(text[:50])
        assert codec.decode(ids) == library.decode(ids), repr(text[:50])


def test_decode_of_any_ids(library):
    rng = random.Random(4)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randrange(9))]
        assert codec_of(MODEL).decode(ids) == library.decode(ids)


def test_frame_and_odd_rows(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(99, None, None), (None, "a", None), (1, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = piece_digests(encode_pieces(docs, MODEL)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = {i: t for i, t, _ in rows}[row.doc_id] or ""
        ids = library.encode(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_a_difference_in_any_text_ends_the_job(monkeypatch):
    """The codec is made to go wrong on one word, which only the last text holds."""
    def work_of(docs, work, schema):
        return work

    monkeypatch.setattr(pieces, "map_texts", work_of)
    codec = pieces.PieceCodec(MODEL)
    monkeypatch.setattr(pieces, "codec_of", lambda model: codec)
    codec.segments["wrong"] = codec.segments["right"]
    work = encode_pieces(None, MODEL)
    assert len(work([b"a text", b"another"])["ids"]) == 2
    with pytest.raises(ValueError, match="differently"):
        work([b"a text", b"another", b"a wrong one"])


def test_whole_table(spark, data_dir, library):
    counts = {r.doc_id: r.n_tokens for r in piece_report(spark, f"{data_dir}/sf0.001").collect()}
    texts = read_table(spark, f"{data_dir}/sf0.001", "documents").collect()
    assert counts == {r.doc_id: len(library.encode(r.text or "")) for r in texts}
