"""Journey reports against plain Python that looks at all clicks of every lead."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from adcredit.plans import journeys
from plain_model import FAR, PAID, Model, last, rows, sold

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def by_key(found, width):
    table = {tuple(r)[:width]: tuple(r)[width:] for r in found}
    assert len(table) == len(found)
    return table


def same(found, wanted):
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def monday(time):
    return time.date() - dt.timedelta(time.weekday())


def test_changed_winners(spark, folder, model):
    late = defaultdict(set)
    for s in rows(folder, "late_sessions"):
        if s["medium"] in PAID and s["visit_date"]:
            late[s["visitor_id"]].add((s["visit_date"], s["source"], s["medium"], s["campaign"]))
    rank = lambda c: (FAR - c[0], last(*c[1:]))
    old, new = defaultdict(set), defaultdict(set)
    for lead in model.leads:
        old[lead["lead_id"]].update(lead["pairs"])
        if lead["visitor_id"] and lead["created_at"]:
            new[lead["lead_id"]].update(c for c in late[lead["visitor_id"]] if c[0] <= lead["created_at"])
    wanted = {}
    for lead_id, clicks in new.items():
        before, after = min(old[lead_id], key=rank, default=None), min(clicks | old[lead_id], key=rank, default=None)
        if before != after:
            wanted[lead_id,] = (*(before or (None,) * 4), *after, (before or after)[0].date())
    assert by_key(journeys.attribution_changes(spark, folder).collect(), 1) == wanted


def test_multi_touch_attribution(spark, folder, model):
    purchases, revenue = defaultdict(lambda: [0, 0, 0.0]), defaultdict(lambda: [None] * 3)
    for lead in filter(sold, model.attributed):
        clicks = sorted(set(lead["pairs"]), key=lambda c: (c[0], last(*c[1:])))
        parts = [(0, clicks[0], 1), (1, lead["click"], 1), *[(2, c, 1 / len(clicks)) for c in clicks]]
        for which, click, part in parts:
            purchases[click[1:]][which] += part
            if lead["amount"] is not None:
                revenue[click[1:]][which] = (revenue[click[1:]][which] or 0) + part * lead["amount"]
    found = by_key(journeys.multi_touch_attribution(spark, folder).collect(), 3)
    same({k: v[:3] for k, v in found.items()}, {k: tuple(v) for k, v in purchases.items()})
    for k, v in found.items():
        for a, b in zip(v[3:], revenue[k], strict=True):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b))


def test_markov_attribution(spark, folder, model):
    visits = defaultdict(list)
    for s in {tuple(s.values()): s for s in model.sessions}.values():
        if s["medium"] in PAID and s["visitor_id"] is not None and s["visit_date"]:
            visits[s["visitor_id"]].append((s["visit_date"], last(s["source"]), s["source"]))
    leads = defaultdict(list)
    for lead in model.leads:
        if lead["created_at"]:
            leads[lead["visitor_id"]].append(lead["created_at"])
    steps, converted = Counter(), 0
    for visitor, path in visits.items():
        path.sort(key=lambda p: p[:2])
        stop = min((x for x in leads[visitor] if x >= path[0][0]), default=None)
        states = ["start", *[("source", p[2]) for p in path if stop is None or p[0] <= stop], "loss" if stop is None else "won"]
        converted += stop is not None
        steps.update(zip(states, states[1:]))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(without=None):
        odds = defaultdict(float, won=1.0)
        for _ in range(3000):
            now = defaultdict(float, won=1.0)
            for (a, b), n in steps.items():
                now[a] += n / leaving[a] * (0 if b == without else odds[b])
            done = all(abs(now[s] - odds[s]) < 1e-13 for s in now)
            odds = now
            if done:
                break
        return odds["start"]

    sources = [s for s in leaving if s != "start"]
    effects = {s[1]: 1 - chance(s) / chance() for s in sources}
    wanted = {(s,): (e, converted * e / sum(effects.values())) for s, e in effects.items()}
    found = by_key(journeys.markov_attribution(spark, folder).collect(), 1)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, abs=1e-6)


def test_removal_effects_without_conversions():
    steps = [(("start", None), ("source", "a"), 2), (("source", "a"), ("loss", None), 2)]
    assert journeys.removal_effects(steps) == {"a": 0.0}
    assert journeys.removal_effects([]) == {}


def test_cohort_payback(spark, folder, model):
    cohort = {}
    for visitor, click in model.paid:
        if visitor is not None and click[0]:
            cohort[visitor] = min(cohort.get(visitor, dt.date.max), monday(click[0]))
    sizes, cost = Counter(cohort.values()), {}
    for ad in model.ads:
        if ad["campaign_date"] and ad["daily_spent"] is not None:
            week = monday(ad["campaign_date"])
            cost[week] = cost.get(week, 0) + ad["daily_spent"]
    sales = {(week, 0): [0, 0] for week in sizes}
    for lead in filter(sold, model.attributed):
        week = cohort[lead["visitor_id"]]
        sale = sales.setdefault((week, (monday(lead["created_at"]) - week).days // 7), [0, 0])
        sale[0] += 1
        sale[1] += lead["amount"] or 0
    wanted = {}
    for week, since in sales:
        earned = sum(v[1] for (w, s), v in sales.items() if w == week and s <= since)
        spent = cost.get(week)
        wanted[week, since] = (sizes[week], spent, sales[week, since][0], earned, earned / spent if spent else None)
    found = by_key(journeys.cohort_payback(spark, folder).collect(), 2)
    assert found == wanted


def test_lead_purchase_score(spark, folder, model):
    wanted = {}
    for lead in model.leads:
        if lead["lead_id"] is not None:
            now = True if sold(lead) else False if lead["closing_reason"] is not None else None
            wanted[lead["lead_id"]] = max(now, wanted.get(lead["lead_id"]), key=lambda x: (x is not None, x))
    found = journeys.lead_purchase_score(spark, folder).collect()
    assert len(found) == len(wanted) and {r.lead_id: r.purchased for r in found} == wanted
    assert all(0 <= r.score <= 1 for r in found)
    closed = [(r.purchased, r.score) for r in found if r.purchased is not None]
    share = sum(y for y, _ in closed) / len(closed)
    loss = lambda pairs: -sum(math.log(p if y else 1 - p) for y, p in pairs) / len(closed)
    assert loss(closed) <= 1.01 * loss([(y, share) for y, _ in closed])
