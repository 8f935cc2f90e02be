"""Shared visitors and exact visitors at any level against plain sets."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from adcredit.plans import reach
from plain_model import PAID, day, rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("table", FOLDERS)
@pytest.mark.parametrize("period", [(None, None), (dt.date(2024, 4, 1), dt.date(2024, 4, 9))])
def test_channel_visitor_overlap(spark, data_dir, table, period):
    first, last = period
    visitors = defaultdict(set)
    for s in rows(f"{data_dir}/{table}", "sessions"):
        if None not in (s["visitor_id"], s["visit_date"], s["source"]) and (first is None or first <= s["visit_date"].date() <= last):
            visitors[s["source"]].add(s["visitor_id"])
    wanted = {(a, b): len(visitors[a] & visitors[b]) for a, b in combinations(sorted(visitors, key=str.encode), 2)}
    found = reach.channel_visitor_overlap(spark, f"{data_dir}/{table}", first, last).collect()
    assert len(found) == len(wanted) and {(r.source_a, r.source_b): r.shared_visitors for r in found} == wanted


def test_overlap_of_large_sources_is_close(spark):
    """400,000 made-up visitors of one source, a tenth of them shared with another."""
    sessions = spark.range(600_000).selectExpr(
        "CAST(id AS STRING) AS visitor_id", "TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_dt_interval(id % 20) AS visit_date",
        "inline(CASE WHEN id < 360000 THEN array(struct('a')) WHEN id < 400000 THEN array(struct('a'), struct('b')) ELSE array(struct('b')) END) AS source")
    row = reach.shared_visitors(reach.source_sketches(sessions)).first()
    assert abs(row.shared_visitors - 40_000) <= max(0.05 * 40_000, 0.005 * 600_000)


@pytest.mark.parametrize("table", FOLDERS)
def test_visitors_at_any_level(spark, data_dir, table):
    wanted = defaultdict(set)
    for s in rows(f"{data_dir}/{table}", "sessions"):
        if s["medium"] in PAID:
            channel = s["source"], s["medium"], s["campaign"]
            for by_day in (True, False):
                for depth in range(4):
                    wanted[by_day, depth, day(s["visit_date"]) if by_day else None, *channel[:depth], *[None] * (3 - depth)].add(s["visitor_id"])
    found = reach.visitors_at_any_level(spark, f"{data_dir}/{table}").collect()
    assert len(found) == len(wanted)
    assert {tuple(r)[:6]: r.visitors_count for r in found} == {k: len(v - {None}) for k, v in wanted.items()}


def test_many_visitors_fill_several_bitmaps(spark):
    sessions = spark.range(100_000).selectExpr("CAST(id % 70000 AS STRING) AS visitor_id", "TIMESTAMP_NTZ'2024-03-01 00:00:00' AS visit_date",
                                               "CAST(id % 3 AS STRING) AS source", "'cpc' AS medium", "CAST(NULL AS STRING) AS campaign")
    counts = {(r.by_day, r.utm_source): r.visitors_count for r in reach.count_at_levels(reach.visitor_bitmaps(sessions)).where("channel_depth < 2").collect()}
    assert counts[True, None] == counts[False, None] == 70_000
    assert counts[True, "0"] == len({i % 70000 for i in range(0, 100_000, 3)})


def test_scattered_visitors_have_small_bitmaps(spark):
    """2,000 made-up visitors who each come on three of a hundred days."""
    sessions = spark.range(6000).selectExpr("CAST(id % 2000 AS STRING) AS visitor_id", "TIMESTAMP_NTZ'2024-03-01 00:00:00' + make_dt_interval(CAST(id * 37 % 101 AS INT)) AS visit_date",
                                            "'a' AS source", "'cpc' AS medium", "CAST(NULL AS STRING) AS campaign")
    bitmaps = reach.visitor_bitmaps(sessions).collect()
    assert sum(8 if isinstance(r.visitors, int) else len(r.visitors) for r in bitmaps) <= 16 * 6000
