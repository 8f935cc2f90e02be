"""The reports worked out row by row in plain Python, to compare the Spark results with.

Everything is in memory: each lead looks at all clicks of its visitor.  ``expected(folder)``
maps a report's name to its rows as tuples, in no order.
"""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from itertools import groupby

import pyarrow.dataset as ds

PAID = {"cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"}
PERIOD = (dt.date(2024, 5, 1), dt.date(2024, 5, 31))
FAR = dt.datetime(9999, 1, 1)


def rows(folder: str, table: str) -> list[dict]:
    return ds.dataset(f"{folder}/{table}.parquet").to_table().to_pylist()


def last(*values):
    """Sort key with missing values last."""
    return tuple((v is None, "" if v is None else v) for v in values)


def sold(lead: dict) -> bool:
    return lead["closing_reason"] == "Успешная продажа" or lead["status_id"] == 142


def day(time):
    return time and time.date()


def total(values):
    """Sum of the known values; none if all are missing."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def percentile(values: list[float], q: float) -> float | None:
    """Value at a share of the ranks, interpolated."""
    if not values:
        return None
    ordered, at = sorted(values), q * (len(values) - 1)
    low = int(at)
    return ordered[low] + (ordered[min(low + 1, len(ordered) - 1)] - ordered[low]) * (at - low)


def divided(a, b):
    return None if a is None or not b else a / b


class Model:
    def __init__(self, folder: str):
        self.sessions, self.leads = rows(folder, "sessions"), rows(folder, "leads")
        self.ads = rows(folder, "vk_ads") + rows(folder, "ya_ads")
        # A click is (time, source, medium, campaign).
        self.paid = [(s["visitor_id"], (s["visit_date"], s["source"], s["medium"], s["campaign"])) for s in self.sessions if s["medium"] in PAID]
        self.clicks = defaultdict(list)
        for visitor, click in self.paid:
            self.clicks[visitor].append(click)
        for lead in self.leads:
            lead["pairs"] = [c for c in self.clicks[lead["visitor_id"]] if lead["visitor_id"] and c[0] and lead["created_at"] and c[0] <= lead["created_at"]]
            lead["click"] = min(lead["pairs"], key=self.rank, default=None)
        credited = sorted((x for x in self.leads if x["click"]), key=lambda x: last(x["lead_id"]))
        self.attributed = [min(same, key=lambda x: (FAR - x["click"][0], last(x["created_at"], x["amount"], x["closing_reason"], x["status_id"], x["visitor_id"])))
                           for _, same in groupby(credited, key=lambda x: last(x["lead_id"]))]
        self.touch = {v: min(c, key=lambda x: (x[0] is not None, self.rank(x))) for v, c in self.clicks.items() if c}
        self.visits, self.spend = self.by_grain(day), self.cost(day)

    @staticmethod
    def rank(click):
        return FAR - (click[0] or FAR), last(*click[1:])

    def by_grain(self, bucket) -> dict:
        """Distinct visitors for each bucket of time and channel."""
        found = defaultdict(set)
        for visitor, (time, *channel) in self.paid:
            found[(bucket(time), *channel)].add(visitor)
        return {grain: len(visitors - {None}) for grain, visitors in found.items()}

    def cost(self, bucket) -> dict:
        found = defaultdict(list)
        for ad in self.ads:
            found[(bucket(ad["campaign_date"]), ad["utm_source"], ad["utm_medium"], ad["utm_campaign"])].append(ad["daily_spent"])
        return {grain: total(v) for grain, v in found.items()}

    def lead_totals(self, bucket) -> dict:
        found = defaultdict(list)
        for x in self.attributed:
            found[(bucket(x["click"][0]), *x["click"][1:])].append(x)
        return {grain: (sum(x["lead_id"] is not None for x in xs), sum(map(sold, xs)), total(x["amount"] for x in xs if sold(x))) for grain, xs in found.items()}

    def funnel(self, bucket) -> list[tuple]:
        """(grain, visitors, cost, leads, purchases, revenue); a missing key has no cost and no leads."""
        cost, leads = self.cost(bucket), self.lead_totals(bucket)
        return [(g, n, *((None, 0, 0, None) if None in g else (cost.get(g), *leads.get(g, (0, 0, None))))) for g, n in self.by_grain(bucket).items()]

    def last_touch_funnel(self) -> list[tuple]:
        found = defaultdict(list)
        for visitor, (time, *channel) in self.touch.items():
            found[(day(time), *channel)].append((visitor, time))
        taken = defaultdict(list)
        for lead in self.leads:
            time = self.touch.get(lead["visitor_id"], (None,))[0] if lead["visitor_id"] else None
            if time and lead["created_at"] and lead["created_at"] >= time:
                taken[lead["visitor_id"]].append(lead)
        out = []
        for grain, visitors in found.items():
            leads = [x for v, _ in visitors if v for x in taken[v]]
            named = [x for x in leads if x["lead_id"] is not None]
            out.append((grain, sum(v is not None for v, _ in visitors), None if None in grain else self.spend.get(grain),
                        len(named), sum(map(sold, named)), total(x["amount"] for x in leads if sold(x))))
        return out

    def untouched(self, converters: set) -> list[tuple]:
        """Last touch of visitors who are not converters; the unknown visitor only if there are none."""
        return [(v, *click) for v, click in self.touch.items() if (v not in converters if v else not converters)]


def rolled_up(funnel: list[tuple], keys) -> list[tuple]:
    found = defaultdict(list)
    for grain, *measures in funnel:
        found[keys(grain)].append(measures)
    return [(*key, *[total(m) for m in zip(*rows_)]) for key, rows_ in found.items()]


def with_costs(row: tuple) -> tuple:
    visitors, cost, leads, purchases, revenue = row[-5:]
    gain = None if cost is None or revenue is None else 100 * (revenue - cost)
    return *row, divided(cost, visitors), divided(cost, leads), divided(cost, purchases), divided(gain, cost)


def as_text(row: tuple) -> tuple:
    write = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.") + f"{v.microsecond // 1000:03}" if isinstance(v, dt.datetime) else None if v is None else str(v)
    return tuple(map(write, row))


def expected(folder: str) -> dict[str, list[tuple]]:
    m = Model(folder)
    daily, touched = m.funnel(day), m.last_touch_funnel()
    funnel_row = lambda r: (r[0][0], r[1], *r[0][1:], *r[2:])
    flat = lambda f: [(*g, *rest) for g, *rest in f]
    lead = lambda x: (x["lead_id"], x["created_at"], x["amount"], x["closing_reason"], x["status_id"])
    credited = [(x["visitor_id"], *x["click"], *lead(x)) for x in m.attributed]
    others = [(*row, *[None] * 5) for row in m.untouched({x["visitor_id"] for x in m.attributed})]
    inside = lambda time: time is not None and PERIOD[0] <= time.date() <= PERIOD[1]

    groups = defaultdict(list)
    for x in m.leads:
        if x["click"]:
            groups[x["lead_id"], x["created_at"]].append(x["click"])
    clicks = {key: min(found, key=m.rank) for key, found in groups.items()}
    lags = {key: (key[1] - click[0]) / dt.timedelta(days=1) for key, click in clicks.items()}
    by_channel, by_day = defaultdict(list), defaultdict(int)
    for key, lag in lags.items():
        by_channel[clicks[key][1:]].append(lag)
        by_day[int(lag)] += 1

    by_lead, created = defaultdict(list), defaultdict(lambda: defaultdict(bool))
    for x in m.leads:
        by_lead[x["lead_id"]].append(x)
        if x["created_at"] and x["lead_id"] is not None:
            created[day(x["created_at"])][x["lead_id"]] |= x["click"] is not None
        elif x["created_at"]:
            created[day(x["created_at"])]
    unattributed = []
    for lead_id, same in by_lead.items():
        if not any(x["click"] for x in same):
            first = min(same, key=lambda x: last(x["created_at"], x["visitor_id"]))
            visitor, time = first["visitor_id"], first["created_at"]
            cause = ("missing_key" if visitor is None or time is None else
                     "before_first_paid_click" if any(c[0] for c in m.clicks[visitor]) else "no_paid_session")
            unattributed.append((lead_id, visitor, time, cause))

    spend_days = defaultdict(list)
    for grain, cost in m.spend.items():
        spend_days[grain[0]].append((cost, None not in grain and grain in m.visits))
    reconciled = [(d, a := total(c for c, _ in x), b := total(c for c, hit in x if hit), (a or 0) - (b or 0)) for d, x in spend_days.items()]
    touch_of = {g: r for g, *r in touched}
    monday = lambda time: time and time.date() - dt.timedelta(days=time.weekday())
    unpaid = {day(s["visit_date"]) for s in m.sessions if s["medium"] not in PAID}
    result = {
        "paid_sessions": [(v, *c) for v, c in m.paid],
        "visitor_last_paid_touch": [(v, *c) for v, c in m.touch.items()],
        "prior_click_pairs": [(x["lead_id"], x["visitor_id"], x["created_at"], *c) for x in m.leads for c in x["pairs"]],
        "attributed_leads": [(x["lead_id"], x["visitor_id"], *lead(x)[1:], *x["click"]) for x in m.attributed],
        "non_converter_last_touch": m.untouched({x["visitor_id"] for x in m.leads if x["click"]}),
        "unattributed_leads": unattributed,
        "lead_last_click_time": [(*key, click[0]) for key, click in clicks.items()],
        "attribution_coverage_daily": [(d, len(ids), sum(ids.values()), divided(sum(ids.values()), len(ids))) for d, ids in created.items()],
        "last_paid_click": credited + others,
        "last_paid_click_period": [r for r in credited if inside(r[6])] + [r for r in others if inside(r[1])],
        "paid_visitors_by_grain": [(*g, n) for g, n in m.visits.items()],
        "daily_spend_by_grain": [(*g, c) for g, c in m.spend.items()],
        "lead_totals_by_grain": [(*g, *n) for g, n in m.lead_totals(day).items()],
        "campaign_funnel_daily": list(map(funnel_row, daily)),
        "campaign_funnel_period": [(g[0], *r, *g[1:]) for g, *r in daily if g[0] and PERIOD[0] <= g[0] <= PERIOD[1]],
        "campaign_funnel_totals": rolled_up(daily, lambda g: g[1:]),
        "source_funnel_daily": rolled_up(daily, lambda g: g[:2]),
        "campaign_roi": list(map(with_costs, rolled_up(daily, lambda g: g[1:]))),
        "channel_roi": list(map(with_costs, rolled_up(daily, lambda g: g[1:2]))),
        "campaign_funnel_weekly": flat(m.funnel(monday)),
        "campaign_funnel_monthly": flat(m.funnel(lambda time: time and time.date().replace(day=1))),
        "last_touch_funnel": list(map(funnel_row, touched)),
        "funnel_model_comparison": [(*g, n, (t := touch_of.get(g, (0, None, 0, 0, None)))[0], leads, t[2], revenue, t[4]) for g, n, _, leads, _, revenue in daily],
        "days_to_lead": [(*key, lag) for key, lag in lags.items()],
        "conversion_lag_p90": [(percentile(list(lags.values()), 0.9),)],
        "conversion_lag_percentiles": [(q, percentile(list(lags.values()), q)) for q in (0.5, 0.75, 0.9, 0.95, 0.99)],
        "conversion_lag_by_channel": [(*c, len(v), statistics.median(v), percentile(v, 0.9)) for c, v in by_channel.items()],
        "conversion_lag_histogram": [(d, n, sum(k for e, k in by_day.items() if e <= d) / len(lags)) for d, n in by_day.items()],
        "spend_reconciliation": reconciled,
        "spend_without_visits": [(*g, c) for g, c in m.spend.items() if None in g or g not in m.visits],
    }
    result["export_last_paid_click_csv"] = list(map(as_text, result["last_paid_click"]))
    result["export_campaign_funnel_csv"] = list(map(as_text, result["campaign_funnel_daily"]))
    result["marketing_dashboard_refresh"] = [("last_paid_click", len(credited + others)), ("campaign_funnel_daily", len(daily)),
                                             ("conversion_lag_p90", 1), ("organic_visitors_daily", len(unpaid))]
    return result
