"""Conversion curve, campaign outlook and ranges of chance against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from adcredit.plans import chance, outlook
from adcredit.plans.outlook import expected_leads, survival_curve
from plain_model import Model, last, sold, total

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def outcomes(model) -> list[tuple]:
    """(channel of the entry, days, converted) of each visitor."""
    end, leads, found = max(x["created_at"] for x in model.leads if x["created_at"]), defaultdict(list), []
    for lead in model.leads:
        if lead["created_at"]:
            leads[lead["visitor_id"]].append(lead["created_at"])
    for visitor, clicks in model.clicks.items():
        known = [c for c in clicks if c[0]]
        if visitor is not None and known:
            time, *channel = min(known, key=lambda c: (c[0], last(*c[1:])))
            lead = min((x for x in leads[visitor] if x >= time), default=None)
            if time <= end:
                found.append((tuple(channel), ((lead or end) - time) // dt.timedelta(days=1), lead is not None))
    return found


def plain_curve(visitors: list[tuple]) -> dict[int, tuple]:
    stay, curve = 1.0, {}
    for days in sorted({d for _, d, converted in visitors if converted}):
        at_risk, converted = sum(d >= days for _, d, _ in visitors), sum(d == days and c for _, d, c in visitors)
        stay *= 1 - converted / at_risk
        curve[days] = at_risk, converted, pytest.approx(1 - stay, abs=1e-9)
    return curve


def test_lead_survival_curve(spark, folder, model):
    found = {r.days: tuple(r)[1:] for r in outlook.lead_survival_curve(spark, folder).collect()}
    assert found and found == plain_curve(outcomes(model))


def test_campaign_lead_outlook(spark, folder, model):
    visitors = outcomes(model)
    curve = {d: c[2].expected for d, c in plain_curve(visitors).items()}
    so_far = lambda days: max((share for d, share in curve.items() if d <= days), default=0.0)
    wanted = defaultdict(lambda: [0, 0, 0.0])
    for channel, days, converted in visitors:
        row, lead = wanted[channel], converted and days <= 60
        row[0] += 1
        row[1] += lead
        row[2] += lead if converted else (so_far(60) - so_far(days)) / (1 - so_far(days)) if days < 60 else 0
    found = {tuple(r)[:3]: tuple(r)[3:] for r in outlook.campaign_lead_outlook(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for channel, row in wanted.items():
        assert found[channel] == pytest.approx(tuple(row), abs=1e-6)
    assert sum(r[2] for r in found.values()) == pytest.approx(so_far(60) * len(visitors))


def test_curve_without_leads_and_when_all_convert(spark):
    schema = "utm_source string, utm_medium string, utm_campaign string, days long, converted boolean"
    assert survival_curve(spark.createDataFrame([("a", "cpc", None, 3, False)], schema)).count() == 0
    everyone = spark.createDataFrame([("a", "cpc", None, 3, True), ("a", "cpc", None, 70, True)], schema)
    assert [tuple(r) for r in survival_curve(everyone).orderBy("days").collect()] == [(3, 2, 1, 0.5), (70, 1, 1, 1.0)]
    assert tuple(expected_leads(everyone).first())[3:] == (2, 1, 1.0)
    assert expected_leads(spark.createDataFrame([], schema)).count() == 0


def test_funnel_confidence_intervals(spark, folder, model):
    """Bounds lie where those of a plain bootstrap do, with every visitor drawn one by one."""
    amounts, known = defaultdict(Counter), [v for v in model.clicks if v is not None]
    for lead in filter(sold, model.attributed):
        if None not in lead["click"][1:] and lead["amount"] is not None:
            amounts[lead["click"][1]][lead["visitor_id"]] += lead["amount"]
    rng = np.random.default_rng(5)
    costs = defaultdict(list)
    for (_, source, *_), _, cost, *_ in model.funnel(lambda time: time and time.date()):
        costs[source].append(cost)
    rows = chance.funnel_confidence_intervals(spark, folder).collect()
    assert {r.utm_source: r.total_cost for r in rows} == {s: total(c) for s, c in costs.items()}
    for r in rows:
        paid = np.array(list(amounts[r.utm_source].values()))
        assert r.revenue == (paid.sum() if len(paid) else None)
        if not len(paid):
            assert r.revenue_low is None and r.revenue_high is None and r.roi_low is None
            continue
        share = np.full(len(paid), 1 / len(known))
        draws = rng.multinomial(len(known), [*share, max(0.0, 1 - share.sum())], 20_000)[:, :-1] @ paid
        a, b, c, d = np.percentile(draws, [1, 5, 95, 99])
        assert a <= r.revenue_low <= b and c <= r.revenue_high <= d
        if r.total_cost:
            assert r.roi_low == pytest.approx(100 * (r.revenue_low - r.total_cost) / r.total_cost)
        else:
            assert r.roi_low is None


def test_times_drawn_follow_the_poisson_distribution():
    drawn = chance.times_drawn(np.arange(500, dtype=np.int64) * 7919, 2000)
    assert drawn.mean() == pytest.approx(1, abs=0.01) and drawn.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(drawn[:50])[np.triu_indices(50, 1)]).max() < 0.12
