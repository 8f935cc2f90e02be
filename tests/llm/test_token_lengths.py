"""Token counts against the tokenizer itself, and the histogram against plain sums."""

from __future__ import annotations

import os
import random

from adcredit.llm.token_lengths import count_tokens, counter_of, length_histogram, token_length_report, truncated_total

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_equal_the_tokenizer():
    rng = random.Random(5)
    counter = counter_of(RANKS)
    texts = ["", " ", "a ", " a", "it's they'll 's 's", "x" * 3000, "a \n b", "a\n b", "\n\n a  b   c"]
    texts += ["".join(rng.choice("aeT's1.\n\t   é日") for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        assert counter.count(text) == len(counter.encoding.encode_ordinary(text)), repr(text)


def test_histogram_matches_plain_sums(spark):
    rng = random.Random(6)
    lengths = [rng.choice([0, 5, 5, 1023, 1024, rng.randrange(9000)]) for _ in range(500)]
    hist = length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens long"))
    rows = hist.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-9
    assert truncated_total(hist, 700) == sum(min(n, 700) for n in lengths)


def test_odd_rows_and_whole_table(spark, data_dir):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "two words", 2), (3, "", 3)], "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in count_tokens(docs, RANKS).collect()) == [0, 0, 0, 2]
    assert length_histogram(count_tokens(docs.limit(0), RANKS)).count() == 0
    report = token_length_report(spark, f"{data_dir}/sf0.001").collect()
    assert sum(r.documents for r in report) == 200
