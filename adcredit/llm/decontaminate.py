"""Benchmark decontamination by winnowing.

A benchmark text leaks into a document where a window of its words occurs there.  To find
such documents without comparing all windows, both sides keep only the smallest hash of
word 4-grams in every window; equal windows keep equal hashes, so every shared window
leaves a common fingerprint.  Documents with a common fingerprint are then read again,
and the hits are extended to all whole windows that they share with the benchmark.

All steps are DataFrame functions.  Only fingerprints and windows are shuffled, never
whole texts; the benchmark's side is broadcast while its counted size allows, and joined
by key beyond that.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adcredit.llm.text import read_table, unused_names
from adcredit.sources.storage import materialize

WINDOW_WORDS = 13
GRAM_WORDS = 4
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Most benchmark rows to broadcast: some 30 MB of fingerprints or windows.
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Words of a lower-cased text: runs of ASCII letters and digits and all other characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_later(values: Column, later: int, join) -> Column:
    """Joins each value with the one ``later`` places on; the last ones have none."""
    return F.zip_with(values, F.slice(values, F.lit(later + 1), F.greatest(F.size(values) - later, F.lit(0))), join)


def _spread(df: DataFrame, column: str, width: int, join) -> DataFrame:
    """Joins each value with the ``width - 1`` after it, in steps that double what is joined."""
    done = 1
    while done < width:
        step = min(done, width - done)
        df = df.withColumn(column, _with_later(F.col(column), step, join))
        done += step
    return df


def add_fingerprints(df: DataFrame, span: int, name: str) -> DataFrame:
    """Adds the winnowed hashes of ``words`` that every shared run of ``span`` words has in common."""
    gram = min(GRAM_WORDS, span)
    df = df.withColumn(name, F.transform("words", lambda w: F.xxhash64(w)))
    df = _spread(df, name, gram, lambda a, b: F.xxhash64(a, b))
    df = _spread(df, name, span - gram + 1, lambda a, b: F.least(a, b))
    return df.withColumn(name, F.array_distinct(name))


def _fingerprinted(df: DataFrame, spans: list[int]) -> DataFrame:
    for span in spans:
        df = add_fingerprints(df, span, f"span_{span}")
    return df


def _small(df: DataFrame) -> DataFrame:
    """A broadcast hint for a stored table of a counted, small size."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _windows(df: DataFrame, keys: list[str], span: Column) -> DataFrame:
    """Each window of ``span`` words as a string, with its first word's place from 0."""
    starts = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span))
    return (df.select(*keys, "words", span.alias("span"), F.explode(starts).alias("start"))
            .select(*keys, "span", "start", F.array_join(F.slice("words", F.col("start") + 1, F.col("span")), " ").alias("window")))


#: Joins rows with the keys of found ones, which have names of their own.
_SAME = "doc_id <=> found_id and text_hash = found_hash"


def _found_keys(df: DataFrame, *more: str) -> DataFrame:
    return df.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), *more)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in each document.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words within any occurrence of
    a window), ``n_items`` and ``items`` (ids of the items found, sorted as strings).  An
    item of fewer than ``window`` words is one window; a text without words has none and
    matches nothing.  There is one row for each distinct ``doc_id`` and text, so a repeated
    row counts once.
    """
    items = materialize(benchmark.select("item_id", "text", words_of(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
                        .withColumn("span", F.least(F.size("words"), F.lit(window))))
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # at most ``window`` values
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    key = ["doc_id", "text_hash"]
    if not spans:
        return (rows.select(*key, F.size(words_of(F.col("text"))).cast("long").alias("n_words")).distinct()
                .select("*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items")))

    fingerprints = F.concat(*[F.col(f"span_{span}") for span in spans])
    wanted = materialize(_fingerprinted(items.select("words"), spans)
                         .select(F.explode(fingerprints).alias("fp")).distinct())
    found = (_fingerprinted(rows.select(*key, words_of(ascii_lower(F.col("text"))).alias("words")), spans)
             .select(*key, F.size("words").alias("n_words"), F.explode_outer(fingerprints).alias("fp"))
             .join(_small(wanted.withColumn("known", F.lit(True))), "fp", "left")
             .groupBy(*key).agg(F.max("n_words").cast("long").alias("n_words"), F.max("known").alias("known")))
    found = materialize(found)

    again = (rows.join(_found_keys(found.where("known")), F.expr(_SAME), "left_semi").dropDuplicates(key)
             .select(*key, words_of(ascii_lower(F.col("text"))).alias("words")))
    passages = materialize(_windows(items, ["item_id"], F.col("span")).groupBy("span", "window")
                           .agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))
    places = again.withColumn("one", F.explode(F.array(*map(F.lit, spans))))
    hits = _windows(places, key, F.col("one")).join(_small(passages), ["span", "window"])

    before = Window.partitionBy(*key).orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    leaks = (hits.select(*key, "items", new.alias("new"))
             .groupBy(*key).agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = F.array().cast("array<string>")
    return (found.join(_found_keys(leaks, "n_hit", "items"), F.expr(_SAME), "left")
            .select(*key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", none).alias("items")))


#: A document is contaminated if a benchmark's words make up at least one in so many of its own.
SHARE = 20


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the share of their words it makes up."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which the benchmark makes up less than one word in twenty."""
    of, text_hash = unused_names(docs, "found_id", "found_hash")
    found = find_contamination(docs, benchmark).where(contaminated()).select(F.col("doc_id").alias(of), F.col("text_hash").alias(text_hash))
    return docs.join(found, F.expr(f"doc_id <=> {of} and xxhash64(text) = {text_hash}"), "left_anti")
