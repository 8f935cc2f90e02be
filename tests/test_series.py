"""Changes of level and response to spend against plain searches."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from adcredit.plans import series
from adcredit.plans.series import fit_response, level_runs
from plain_model import PAID, rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def plain_runs(values: list[int]) -> list[int]:
    """Best segmentation in exact numbers, by the least (cost, runs, cuts) from each day on."""
    n = len(values)
    price = Fraction(sum((a - b)**2 for a, b in zip(values, values[1:])), n - 1) * Fraction(math.log(n))
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best = {n: (Fraction(0), 0, ())}
    for a in range(n - 7, -1, -1):
        best[a] = min((squares[b] - squares[a] - Fraction((sums[b] - sums[a])**2, b - a) + price + best[b][0], best[b][1] + 1, (b, *best[b][2]))
                      for b in range(a + 7, n + 1) if b in best)
    return [0, *best[0][2][:-1]]


def test_level_runs_are_the_best():
    rng = random.Random(6)
    for case in range(60):
        jumps = [rng.choice([0, 0, 5, 40]) for _ in range(4)]
        values = [jumps[i * 4 // 50] + rng.randrange(1 + case % 9) for i in range(rng.choice([14, 15, 30, 50]))]
        assert level_runs(np.array(values, float)) == plain_runs(values)
    assert level_runs(np.full(40, 3.0)) == [0]
    assert level_runs(np.array([0.0] * 20 + [9.0] * 20)) == [0, 20]


def daily(folder: str) -> dict[tuple, dict]:
    found = defaultdict(lambda: defaultdict(set))
    for s in rows(folder, "sessions"):
        if s["visit_date"] and s["visitor_id"] is not None:
            found[s["source"], "visitors"][s["visit_date"].date()].add(s["visitor_id"])
            if s["medium"] in PAID:
                found[s["source"], "paid"][s["visit_date"].date()].add(s["visitor_id"])
    counts = {k: {d: len(v) for d, v in days.items()} for k, days in found.items()}
    for ad in rows(folder, "vk_ads") + rows(folder, "ya_ads"):
        if ad["daily_spent"] is not None:
            days = counts.setdefault((ad["utm_source"], "spend"), {})
            days[ad["campaign_date"].date()] = days.get(ad["campaign_date"].date(), 0) + ad["daily_spent"]
    return counts


@pytest.mark.parametrize("table", FOLDERS)
def test_traffic_change_points(spark, data_dir, table):
    wanted = {}
    for (source, measure), days in daily(f"{data_dir}/{table}").items():
        if len(days) >= 14 and measure != "paid":
            order = sorted(days)
            values = [days[d] for d in order]
            starts = [*plain_runs(values), len(values)]
            mean = lambda a, b: sum(values[a:b]) / (b - a)
            for a, b, c in zip(starts, starts[1:], starts[2:]):
                wanted[source, measure, order[b]] = pytest.approx((mean(a, b), mean(b, c)))
    found = series.traffic_change_points(spark, f"{data_dir}/{table}").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == wanted and len(found) == len(wanted)


@pytest.mark.parametrize("table", FOLDERS)
def test_spend_response(spark, data_dir, table):
    counts = daily(f"{data_dir}/{table}")
    found = {r.utm_source: tuple(r)[1:] for r in series.spend_response(spark, f"{data_dir}/{table}").collect()}
    assert found.keys() == {s for s, measure in counts if measure == "spend"}
    for source, (days, decay, slope, half_life) in found.items():
        spend, visitors = counts[source, "spend"], counts.get((source, "paid"), {})
        calendar = [min(spend) + dt.timedelta(i) for i in range((max(spend) - min(spend)).days + 1)]
        x, y = [spend.get(d, 0) for d in calendar], np.array([visitors.get(d, 0) for d in calendar], float)
        assert days == len(calendar)
        if days < 5 or len(set(x)) == 1 or len(set(y)) == 1:
            assert (decay, slope, half_life) == (None, None, None)
            continue
        fits = []
        for c in range(100):
            pressure = []
            for spent in x:
                pressure.append(spent + c / 100 * (pressure[-1] if pressure else 0))
            line = np.polyfit(pressure, y, 1)
            fits.append((((np.polyval(line, pressure) - y)**2).sum(), c / 100, line[0]))
        assert (decay, slope) == pytest.approx(min(fits)[1:], rel=1e-6)
        assert half_life == pytest.approx(math.log(0.5) / math.log(decay) if decay else 0)


def test_planted_response_is_found():
    rng = np.random.default_rng(2)
    spend = rng.integers(0, 1000, 90).astype(float)
    pressure = np.zeros(90)
    for i in range(90):
        pressure[i] = spend[i] + 0.7 * (pressure[i - 1] if i else 0)
    assert fit_response(spend, 5 + 0.02 * pressure) == pytest.approx((0.7, 0.02))
    assert fit_response(spend[:4], pressure[:4]) is None and fit_response(spend, np.ones(90)) is None
