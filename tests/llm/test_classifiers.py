"""Quality and language classifiers: held-out accuracy, and results on odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from adcredit.llm.language import identify_languages, language_report, learn_contexts, learn_languages
from adcredit.llm.quality import QualityNet, cut_chunks, learn_quality, quality_report, repetition, score_quality
from adcredit.llm.text import read_table, sample_by_label


def test_held_out_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = quality_report(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert np.mean(right[0]) > 0.9 and np.mean(right[1]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_language(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = language_report(spark, folder).where("held_out").join(read_table(spark, folder, "documents"), "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_gradients_match_differences():
    net = QualityNet(3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    texts, good = [b"plain words in a row " * 40, b"x|y " * 9, b"another text &&& " * 70], np.array([1, 0, 1.])
    chunks, filled, first = cut_chunks(texts)
    repeats = repetition(chunks, filled)

    def loss() -> float:
        p = net.scores(texts)
        return float(-np.mean(good * np.log(p) + (1 - good) * np.log(1 - p)))

    found = net.gradients(chunks, filled, repeats, first, good)
    for name, place in [("embed", (ord(" "), 2)), ("conv", (5, 3)), ("conv", (40, 1)), ("dense", (2, 4)), ("dense", (16, 1)), ("out", (4,)), ("out_bias", (0,))]:
        before, step = net.weights[name][place], 1e-2
        net.weights[name][place] = before + step
        up = loss()
        net.weights[name][place] = before - step
        down = loss()
        net.weights[name][place] = before
        assert found[name][place] == pytest.approx((up - down) / (2 * step), abs=2e-4, rel=0.05), name


def test_chunks_cover_whole_texts():
    for n in (0, 1, 511, 512, 513, 900, 5000):
        text = bytes(i % 7 + 65 for i in range(n))
        chunks, filled, first = cut_chunks([b"before", text, b"after"])
        own = slice(first[1], first[2])
        assert filled[own].tolist() == [min(n, 512)] * len(chunks[own])
        assert b"".join(chunks[own][0][:filled[own][0]].tobytes() for _ in range(1)) == text[:512]
        assert chunks[own][-1][:min(n, 512)].tobytes() == text[-512:]
        assert len(chunks[own]) * 384 + 128 >= n


def test_context_probabilities_sum_to_one():
    tables = learn_contexts({"a": [b"abracadabra " * 20], "b": [b"the cat sat on the mat " * 20]})
    size = int(tables.symbols.max()) + 1
    chance = np.exp2(-tables.bits.astype(float)).reshape(-1, size, 2)
    chance[:, -1] *= 256 - (size - 1)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-3)
    short, long = tables.code_lengths(b"abracadabra abracadabra"), tables.code_lengths(b"the cat sat on the mat")
    assert short[0] < short[1] and long[1] < long[0]


def test_odd_rows(spark):
    rows = [(1, "the words of the text", "en", 1), (2, None, None, None), (3, "", "en", 0), (4, "12 !? 34", "de", 1),
            (None, "der text und die worte", "de", None), (1, "the words of the text", "en", 1), (6, "the " * 300_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "de"), (1, "en"), (1, "en"), (2, "und"), (3, "und"), (4, "und"), (6, "en")]
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    labels = docs.selectExpr("doc_id", "score as quality")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, learn_quality(docs, labels)).collect())
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels.where("quality = 0"))).collect()} == {0.0}
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).count() == 0
    assert identify_languages(docs.limit(0), learn_languages(docs.limit(0))).count() == 0


def test_sample_is_bounded_and_whole(spark):
    """Neither missing nor repeated ids bring more rows to the driver, and texts aren't cut."""
    rows = spark.range(20_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "concat('text ', id, repeat(' and so on', 500)) AS text", "CAST(id % 2 AS INT) AS label")
    same = spark.range(5000).selectExpr("7L AS doc_id", "concat('other ', id) AS text", "2 AS label")
    found = sample_by_label(rows.unionByName(same), None, 50)
    assert {label: len(texts) for label, texts in found.items()} == {0: 50, 1: 50, 2: 50}
    assert all(t.count(b"so on") == 500 for t in found[0])
    found = sample_by_label(same.drop("label"), same.select("doc_id", "label"), 50)
    assert len(found[2]) == 50
    copies = sample_by_label(spark.range(5000).selectExpr("1L AS doc_id", "'copy' AS text", "'a' AS label"), None, 50)
    assert copies == {"a": [b"copy"]}


def test_scores_match_a_plain_forward_pass():
    net, text = QualityNet(5), b"Some words, then | more | of them. " * 60 + b"x" * 700
    w = {k: v.astype(float) for k, v in net.weights.items()}
    best = np.full(w["out"].shape, -np.inf)
    starts = [*range(0, len(text) - 512, 384), len(text) - 512]
    for start in starts:
        chunk = text[start:start + 512]
        embedded = w["embed"][list(chunk)]
        responses = [np.maximum(0, embedded[i:i + 8].reshape(-1) @ w["conv"] + w["conv_bias"]) for i in range(0, 505, 4)]
        again = sum(any(chunk[i:i + 4] == chunk[i - lag:i - lag + 4] for lag in range(1, min(i, 64) + 1)) for i in range(509)) / 509
        best = np.maximum(best, np.maximum(0, np.append(np.mean(responses, axis=0), again) @ w["dense"] + w["dense_bias"]))
    assert net.scores([b"before", text])[1] == pytest.approx(1 / (1 + np.exp(-(best @ w["out"] + w["out_bias"][0]))), abs=1e-5)


def test_code_length_matches_a_plain_coder():
    """Escapes of method C with exclusion, one byte at a time."""
    samples = {"a": [b"abracadabra and so on " * 9, b"abba "], "b": [b"bread and butter " * 9]}
    tables, text = learn_contexts(samples), b"abracadabra? bread"
    for i, lang in enumerate(tables.languages):
        data = bytes(3) + bytes(3).join(samples[lang])
        counts = defaultdict(Counter)
        for at in range(3, len(data)):
            for order in range(4):
                counts[data[at - order:at]][data[at]] += 1
        seen = lambda context: max(sum(c for at in range(3, len(d)) for c in [d[at - len(context):at] == context])
                                   for d in (bytes(3) + bytes(3).join(t) for t in samples.values()))
        kept = cache(lambda context: seen(context) >= (6 if len(context) > 1 else 1))

        @cache
        def chance(context: bytes) -> np.ndarray:
            shorter = np.full(256, 1 / 256) if not context else chance(context[1:])
            own = np.array([counts[context][b] for b in range(256)], float)
            if not own.any() or not kept(context):
                return shorter
            rest = np.where(own > 0, 0, shorter)
            kinds = (own > 0).sum()
            return (own + kinds * rest / rest.sum()) / (own.sum() + kinds)

        padded = bytes(3) + text
        assert tables.code_lengths(text)[i] == pytest.approx(-sum(np.log2(chance(padded[at - 3:at])[padded[at]]) for at in range(3, len(padded))), rel=1e-3)
