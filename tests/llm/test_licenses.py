"""License scan: rules on made-up texts, places against a plain count, odd rows."""

from __future__ import annotations

import re
from re import _parser as parser

import pytest

from adcredit.llm.license_rules import RULES
from adcredit.llm.licenses import compile_pattern, license_report, scan_licenses, suppress

# Made-up texts with license statements.
TEXTS = {
    1: "MIT License\n\nCopyright (c) 2020. The MIT-License again.",
    2: "Licensed under the Apache License, Version 2.0.",
    3: "GNU General\nPublic   License, either version 3",
    4: "permit license; mit licenses; émit license",
    5: "",
    6: None,
    7: "All rights reserved. " * 5000,
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("licenses"))
    rows = [(i, t, "x") for i, t in TEXTS.items()] + [(2, TEXTS[2], "x"), (None, TEXTS[1], None)]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
    return license_report(spark, folder).collect()


def test_base_phrases_and_rules(report):
    got = {r.doc_id: r for r in report if r.doc_id}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 6, "mit")
    assert got[2].labels == "apache,apache-2.0" and got[2].base_labels == "apache"
    assert got[3].labels == "gpl,gpl-3.0" and got[3].n_words == 7
    assert (got[4].n_base, got[4].base_labels, got[4].first_word) == (0, "", None)
    assert got[7].labels == "all-rights-reserved" and len(got[7].detections) == 5000
    assert 0 < got[7].score < got[2].score <= 1


def test_empty_null_and_repeated_rows(report):
    for i in (5, 6):
        row = next(r for r in report if r.doc_id == i)
        assert (row.n_words, row.n_base, row.labels, row.score) == (0, 0, "", 0.0)
    assert sum(r.doc_id == 2 for r in report) == 2
    assert next(r for r in report if r.doc_id is None).n_base == 2


def test_word_counts_match_a_plain_count(report):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    for row in report:
        if row.doc_id:
            assert row.n_words == len(word.findall(TEXTS[row.doc_id] or ""))


def test_contained_detections_are_suppressed():
    inner, outer, later = ("apache", 60, 3, 4), ("apache-2.0", 80, 2, 6), ("mit", 60, 9, 10)
    assert suppress([inner, later, outer, outer]) == [outer, later]
    assert suppress([("b", 60, 1, 2), ("a", 60, 1, 2)]) == [("a", 60, 1, 2)]


def spellings(parsed) -> list[str]:
    """All texts of a parsed expression, with a repeated part as short and as long as once more."""
    texts = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(v) if str(k) == "LITERAL" else "7" for k, v in value if str(k) != "NEGATE"]
        elif name == "ANY":
            more = ["q"]
        elif name == "SUBPATTERN":
            more = spellings(value[-1])
        elif name == "BRANCH":
            more = [text for branch in value[1] for text in spellings(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value
            more = [text * n for n in sorted({least, min(least + 1, most)}) for text in spellings(inner)] if least else ["", *spellings(inner)]
        else:
            raise AssertionError(name)
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_rule_passes_its_keyword_on_all_spellings():
    assert len(RULES) > 220
    for label, priority, keyword, pattern in RULES:
        find = compile_pattern(pattern)
        needed = re.findall("[0-9a-z]+", keyword)
        assert 0 < priority <= 100 and needed
        for text in spellings(parser.parse(pattern)):
            assert find.search(text.encode()), (label, text)
            assert all(word in text for word in needed), (label, keyword, text)


@pytest.mark.parametrize(("text", "label"), [("CreativeML Open RAIL-M", "openrail"), ("PSF licence", "python"), ("Ruby licence", "ruby"),
                                             ("Apache License, Version 2.0", "apache-2.0"), ("GPL v2", "gpl-2.0")])
def test_names_are_found(spark, text, label):
    row = scan_licenses(spark.createDataFrame([(1, f"See {text}; it holds.")], "doc_id long, text string")).first()
    assert [d.label for d in row.detections] == [label]


def test_phrase_places_match_a_plain_search(report):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for row in report:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id or 1] or ""))
        places = sorted((i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        assert row.n_base == len(places) and row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty).count() == 0
