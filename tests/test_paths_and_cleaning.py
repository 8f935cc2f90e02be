"""Frequent channel paths and cleaned sessions against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter
from itertools import combinations, groupby

import pytest

from adcredit import schemas
from adcredit.plans.paths import frequent_channel_paths, shortened
from adcredit.sources.cleaning import write_clean_sessions
from adcredit.sources.tables import read_sessions
from plain_model import Model, rows, sold

FOLDERS = ["sf0.001", "odd"]


def contains(journey: list[str], path: tuple[str, ...]) -> bool:
    left = iter(journey)
    return all(s in left for s in path)


@pytest.mark.parametrize("table", [*FOLDERS, "sf0.01"])
def test_frequent_channel_paths(spark, data_dir, table):
    model, bought = Model(f"{data_dir}/{table}"), {}
    for lead in filter(sold, model.leads):
        if lead["visitor_id"] is not None and lead["created_at"]:
            bought[lead["visitor_id"]] = min(lead["created_at"], bought.get(lead["visitor_id"], dt.datetime.max))
    journeys = []
    for visitor, time in bought.items():
        clicks = sorted((c[0], c[1]) for c in model.clicks[visitor] if c[0] and c[1] is not None and c[0] <= time)
        if clicks:
            journeys.append([source for source, _ in groupby(c[1] for c in clicks)])
    least, wanted = max(2, len(journeys) / 20), {}
    sources = {s for j in journeys for s in j}
    level = [(s,) for s in sources]
    while level:  # a path can only be frequent if it is without its last source
        counts = {path: sum(contains(j, path) for j in journeys) for path in level}
        frequent = {path: n for path, n in counts.items() if n >= least}
        wanted |= {path: (n, n / len(journeys)) for path, n in frequent.items() if len(path) > 1}
        level = [(*path, s) for path in frequent for s in sources]
    found = frequent_channel_paths(spark, f"{data_dir}/{table}").collect()
    assert {tuple(r.path): (r.buyers, r.share) for r in found} == wanted and len(found) == len(wanted)


def test_shortened_journeys_contain_the_same_short_paths():
    rng = random.Random(3)
    for _ in range(300):
        journey = rng.choices("abcd"[:rng.randrange(1, 5)], k=rng.randrange(25))
        whole = [s for s, _ in groupby(journey)]
        for longest in (1, 2, 3):
            kept = shortened(journey, longest)
            paths = lambda j, n: {tuple(p) for k in range(1, n + 1) for p in combinations(j, k)}
            assert paths(kept, longest) >= {p for p in paths(whole, longest)} and len(kept) <= len(whole)
    assert len(shortened(["a", "b"] * 50_000, 3)) < 10


@pytest.mark.parametrize("table", FOLDERS)
def test_clean_sessions(spark, data_dir, scratch, table):
    sessions = read_sessions(spark, f"{data_dir}/{table}/sessions.parquet")
    clean = lambda v: None if v is None else unicodedata.normalize("NFC", v.strip().lower()) or None
    names, wanted, unusable = [f.name for f in schemas.SESSIONS.fields], set(), Counter()
    for s in rows(f"{data_dir}/{table}", "sessions"):
        day = s["visit_date"] and s["visit_date"].date()
        reason = ("no visitor" if s["visitor_id"] is None else "no time" if day is None else
                  None if dt.date(2024, 3, 1) <= day <= dt.date(2024, 5, 31) else "outside the period")
        if reason:
            unusable[reason] += 1
        else:
            wanted.add(tuple(clean(s[n]) if n in ("source", "medium", "campaign") else s[n] for n in names))
    cleaned = write_clean_sessions(sessions, f"{scratch}/clean", f"{scratch}/rejects")
    found = [tuple(r) for r in cleaned.collect()]
    assert set(found) == wanted and len(found) == len(wanted)
    assert Counter(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()) == unusable
    again = write_clean_sessions(cleaned, f"{scratch}/again", f"{scratch}/none")
    assert {tuple(r) for r in again.collect()} == wanted and spark.read.parquet(f"{scratch}/none").isEmpty()


def test_spellings_become_one(spark, scratch):
    made_up = ["Café ", "café", " CAFÉ\t", "  ", None]
    rows_ = [("v", dt.datetime(2024, 3, 1), None, value, "CPC", None, None) for value in made_up]
    found = write_clean_sessions(spark.createDataFrame(rows_, schemas.SESSIONS), f"{scratch}/clean", f"{scratch}/rejects").collect()
    assert sorted((r.source or "", r.medium) for r in found) == [("", "cpc"), ("café", "cpc")]
