"""License scan: ordered signature rules over whole texts.

Every rule is a hand-written regular expression behind a keyword: the keyword is looked
up first, all keywords in one pass over the text, and only texts that hold it meet
the expression.  Detections that overlap are settled by priority: one that lies within the
words of a detection of a higher rank is dropped, so "Apache License, Version 2.0" is
reported once as ``apache-2.0`` and not also as ``apache``.  Three base phrases are
always reported with all their places.

The scan is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm.license_rules import RULES
from adcredit.llm.text import map_texts, read_table

#: Phrases whose every place is reported, with their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Bytes of a word: ASCII letters and digits, and all bytes of other characters.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_IN_WORD = rb"[0-9a-z\x80-\xff]"

_SPAN = pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64())])
_SPAN_DDL = "array<struct<label:string,priority:int,first_word:bigint,last_word:bigint>>"


def compile_pattern(pattern: str) -> re.Pattern[bytes]:
    """A rule's expression over UTF-8 text: whole words, and any gap where it has a space."""
    body = pattern.encode().replace(b" ?", b"\x00").replace(b" ", _GAP).replace(b"\x00", b"(?:" + _GAP + b")?")
    return re.compile(b"(?<!" + _IN_WORD + b")(?:" + body + b")(?!" + _IN_WORD + b")", re.DOTALL)


def rules_by_keyword() -> dict[tuple[bytes, ...], list[tuple[str, int, re.Pattern[bytes]]]]:
    """The compiled rules under the words that a text must hold for them."""
    rules = defaultdict(list)
    for label, priority, keyword, pattern in RULES:
        rules[tuple(re.findall(rb"[0-9a-z]+", keyword.encode()))].append((label, priority, compile_pattern(pattern)))
    return dict(rules)


def suppress(found: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """Drops every (label, priority, first, last) within one that ranks higher.

    Rank is by priority, then length, then place, then label, so that ties have one result.
    """
    longest = max((last - first for _, _, first, last in found), default=0)
    kept, ends = [], {}  # ends: the furthest last word of the kept ones by first word
    for span in sorted(set(found), key=lambda s: (-s[1], s[2] - s[3], s[2], s[0])):
        _, _, first, last = span
        if not any(ends.get(i, -1) >= last for i in range(first - longest, first + 1)):
            kept.append(span)
            ends[first] = max(last, ends.get(first, -1))
    return sorted(kept, key=lambda s: (s[2], s[3], s[0]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of each document, as word intervals.

    Returns ``doc_id``, ``n_words``, ``phrases`` (all places of the base phrases) and
    ``detections`` (those of the rules, after suppression); words count from 0.  A null
    or empty text has no words and two empty lists.  Repeated rows are each scanned.
    """
    rules = rules_by_keyword()
    keywords = ahocorasick.Automaton()
    for word in {word for words in rules for word in words}:
        keywords.add_word(word.decode(), word)
    keywords.make_automaton()
    phrases = [(label, phrase.split()[-1].encode(), compile_pattern(phrase)) for phrase, label in PHRASES]

    def spans_of(text: bytes) -> tuple[int, list, list]:
        is_word = _WORD[np.frombuffer(text, np.uint8)]
        starts = is_word.copy()
        starts[1:] &= ~is_word[:-1]
        low = text.lower()

        def span(label: str, priority: int, match: re.Match[bytes]) -> tuple[str, int, int, int]:
            first = int(np.count_nonzero(starts[:match.start()]))
            return label, priority, first, first + int(np.count_nonzero(starts[match.start():match.end()])) - 1

        base = [span(label, 100, m) for label, keyword, find in phrases if keyword in low for m in find.finditer(low)]
        there = {word for _, word in keywords.iter(low.decode())}
        found = [span(label, priority, m) for words, group in rules.items() if there.issuperset(words)
                 for label, priority, find in group for m in find.finditer(low)]
        return int(np.count_nonzero(starts)), sorted(base, key=lambda s: s[2]), suppress(found)

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        words, base, found = zip(*map(spans_of, texts), strict=True)
        rows = lambda column: [[dict(zip(("label", "priority", "first_word", "last_word"), s, strict=True)) for s in spans] for spans in column]
        return {"n_words": pa.array(words, pa.int64()), "phrases": pa.array(rows(base), pa.list_(_SPAN)),
                "detections": pa.array(rows(found), pa.list_(_SPAN))}

    return map_texts(docs, work, f"n_words bigint, phrases {_SPAN_DDL}, detections {_SPAN_DDL}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, for review before a corpus is released.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the base phrases;
    ``labels`` adds the rules' labels.  ``score`` is the confidence of the surest
    detection, its priority in hundredths, and 0 without any.
    """
    scan = scan_licenses(read_table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("phrases.first_word")
    return scan.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "detections.label")).alias("labels"),
        (F.coalesce(F.array_max(F.concat("phrases.priority", "detections.priority")), F.lit(0)) / 100.0).alias("score"),
        "detections")
