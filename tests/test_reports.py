"""The main reports on the hand-made tables, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from adcredit.plans import attribution, funnel, lag, traffic
from fixture_tables import SALE, t, write_tables

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")))


def test_last_paid_click_rows_and_order(spark, folder):
    rows = attribution.last_paid_click(spark, folder).collect()
    got = [(r.visitor_id, r.visit_date, r.utm_source, r.utm_medium, r.utm_campaign, r.lead_id, r.amount)
           for r in rows]
    assert got == [
        ("v1", t(1, 10), "yandex", "cpc", "a", "L1", 1000),
        ("v1", t(3, 10), "vk", "cpc", "b", "L2", 500),
        ("v2", t(1, 12), "yandex", "cpc", "a", "L3", 40),
        ("v3", t(1, 9), "yandex", "cpc", "a", None, None),
        ("v5", t(2, 0), "vk", "cpc", "b", "L5", None),
        ("v4", t(5, 0), "telegram", "tg", None, None, None),
    ]
    l1 = rows[0]
    assert (l1.created_at, l1.closing_reason, l1.status_id) == (t(2, 10), SALE, 143)


def test_top_k_cuts_the_ordered_detail(spark, folder):
    rows = attribution.last_paid_click_top10(spark, folder, k=2).collect()
    assert [r.lead_id for r in rows] == ["L1", "L2"]


def test_campaign_funnel_daily(spark, folder):
    rows = [tuple(r) for r in funnel.campaign_funnel_daily(spark, folder).collect()]
    assert rows == [
        (D(2023, 6, 1), 3, "yandex", "cpc", "a", 200, 2, 1, 1000),
        (D(2023, 6, 2), 1, "vk", "cpc", "b", None, 1, 1, None),
        (D(2023, 6, 2), 1, "yandex", "cpc", "a", None, 0, 0, None),
        (D(2023, 6, 3), 1, "vk", "cpc", "b", 50, 1, 1, 500),
        (D(2023, 6, 5), 1, "telegram", "tg", None, None, 0, 0, None),
    ]


def test_last_touch_funnel(spark, folder):
    rows = [tuple(r) for r in funnel.last_touch_funnel(spark, folder).collect()]
    assert rows == [
        (D(2023, 6, 3), 1, "vk", "cpc", "b", 50, 1, 1, 500),
        (D(2023, 6, 1), 2, "yandex", "cpc", "a", 200, 1, 0, None),
        (D(2023, 6, 2), 1, "vk", "cpc", "b", None, 1, 1, None),
        (D(2023, 6, 5), 1, "telegram", "tg", None, None, 0, 0, None),
    ]


def test_conversion_lag_p90_interpolates(spark, folder):
    # Lags are 0, 1, 2.5 and 10 days; rank 0.9 * 3 = 2.7 gives 2.5 + 0.7 * 7.5.
    (row,) = lag.conversion_lag_p90(spark, folder).collect()
    assert row.dias_percentil_90 == pytest.approx(7.75, abs=1e-9)


def test_days_to_lead(spark, folder):
    got = {r.lead_id: r.days_to_lead for r in lag.days_to_lead(spark, folder).collect()}
    assert got == pytest.approx({"L1": 1.0, "L2": 2.5, "L3": 0.0, "L5": 10.0})


def test_organic_visitors_daily(spark, folder):
    rows = [tuple(r) for r in traffic.organic_visitors_daily(spark, folder).collect()]
    assert rows == [(D(2023, 6, 1), 2), (D(2023, 6, 4), 1)]


def test_the_two_funnel_models_differ_as_designed(spark, folder):
    rows = {(r.visit_date, r.utm_source): r for r in funnel.funnel_model_comparison(spark, folder).collect()}
    first = rows[(D(2023, 6, 1), "yandex")]
    # L1 is credited on June 1 by the daily funnel but lost by the last-touch one,
    # because v1 clicked again after it.
    assert (first.daily_leads, first.touch_leads) == (2, 1)
    assert (first.daily_revenue, first.touch_revenue) == (1000, None)


def test_unattributed_leads_causes(spark, folder):
    got = {r.lead_id: r.cause for r in attribution.unattributed_leads(spark, folder).collect()}
    assert got == {"L4": "before_first_paid_click", "L6": "no_paid_session"}


def test_spend_reconciliation(spark, folder):
    got = {r.visit_date: (r.total_spend, r.funnel_cost, r.unmatched)
           for r in traffic.spend_reconciliation(spark, folder).collect()}
    assert got == {D(2023, 6, 1): (200, 200, 0), D(2023, 6, 3): (50, 50, 0),
                   D(2023, 6, 5): (7, None, 7), D(2023, 6, 9): (99, None, 99)}
