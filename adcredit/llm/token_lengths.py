"""Token counts: an exact histogram of encoded lengths, with suffix sums for every limit.

Documents are counted by their number of tokens, which is all that the corpus's total,
its quantiles and its size under any context limit depend on.  The sums over longer
documents are taken in two levels, within bands of lengths and over the bands, so no task
sorts all lengths.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adcredit.llm.text import map_texts, read_table
from adcredit.sources.storage import materialize

#: How the vocabulary's texts are split before its merges: contractions, then letters,
#: digits or signs with a leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BAND = 1024
REMEMBERED = 400_000


class TokenCounter(dict):
    """Number of tokens of words with their leading space, remembered by the worker."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> int:
        n = len(self.encoding.encode_ordinary(" " + word))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 40:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text.  The pattern always splits before a single space, so the words add up."""
        if "  " in text:
            return len(self.encoding.encode_ordinary(text))
        first, *words = text.split(" ")
        return len(self.encoding.encode_ordinary(first)) + sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def counter_of(ranks_file: str) -> TokenCounter:
    """The worker's counter for a vocabulary file."""
    return TokenCounter(ranks_file)


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document; a null text has none."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        counter = counter_of(ranks_file)
        return {"n_tokens": pa.array([counter.count(t.decode()) for t in texts], pa.int64())}

    return map_texts(docs, work, "n_tokens bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row for each length ``n_tokens`` that occurs, with what a context limit of that length keeps.

    ``documents`` have exactly this length and ``longer_documents`` more; ``share`` is the part
    of all documents that fit, so the first row with ``share >= q`` is the q-quantile.
    ``truncated_tokens`` is what remains when every document is cut at this length, and the
    last row's is the corpus's total.
    """
    # Stored, as it is read twice and holds a row for each length at most.
    sizes = materialize(counts.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                        .withColumn("band", F.floor(F.col("n_tokens") / BAND)))
    longest_first = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    all_bands = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (sizes.groupBy("band").agg(F.sum("documents").alias("docs"), F.sum(F.col("documents") * F.col("n_tokens")).alias("tokens"))
             .select("band", *[F.coalesce(F.sum(c).over(longest_first), F.lit(0)).alias(f"later_{c}") for c in ("docs", "tokens")],
                     *[F.sum(c).over(all_bands).alias(f"all_{c}") for c in ("docs", "tokens")]))
    above = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_docs") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.col("later_tokens") + F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(above), F.lit(0))
    return (sizes.join(bands, "band").withColumn("longer_documents", longer).withColumn("longer_tokens", longer_tokens)
            .select("n_tokens", "documents", "longer_documents", (1 - F.col("longer_documents") / F.col("all_docs")).alias("share"),
                    (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("n_tokens")).alias("truncated_tokens")))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain when every document is cut at ``limit``, which need not occur as a length."""
    return histogram.agg(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents"))).first()[0] or 0


def token_length_report(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """The histogram of all documents; ``ranks_file`` is by default a file in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(count_tokens(read_table(spark, folder, "documents"), ranks_file))
