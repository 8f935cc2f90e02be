"""Degenerate inputs: empty tables, NULL keys, repeated rows and NULL times."""

from __future__ import annotations

import datetime as dt

import pytest

from adcredit.plans import attribution, funnel, lag, traffic
from fixture_tables import LEADS, SALE, SESSIONS, VK_ADS, YA_ADS, t, write_tables

D = dt.date


def folder_with(spark, tmp_path, **tables):
    return write_tables(spark, str(tmp_path), **tables)


def test_no_sessions(spark, tmp_path):
    f = folder_with(spark, tmp_path, sessions=[])
    assert attribution.last_paid_click(spark, f).count() == 0
    assert funnel.campaign_funnel_daily(spark, f).count() == 0
    assert traffic.organic_visitors_daily(spark, f).count() == 0
    assert [tuple(r) for r in lag.conversion_lag_p90(spark, f).collect()] == [(None,)]
    assert [tuple(r) for r in lag.conversion_lag_percentiles(spark, f).collect()] == [
        (0.5, None), (0.75, None), (0.9, None), (0.95, None), (0.99, None)]


def test_no_leads(spark, tmp_path):
    f = folder_with(spark, tmp_path, leads=[])
    detail = attribution.last_paid_click(spark, f).collect()
    # One row per paid visitor, all without a lead.
    assert sorted(r.visitor_id for r in detail) == ["v1", "v2", "v3", "v4", "v5"]
    assert all(r.lead_id is None for r in detail)
    rows = funnel.campaign_funnel_daily(spark, f).collect()
    assert all(r.leads_count == 0 and r.purchases_count == 0 and r.revenue is None for r in rows)


def test_null_visitor_only_kept_when_nothing_is_attributed(spark, tmp_path):
    sessions = SESSIONS + [(None, t(1, 11), "/", "yandex", "cpc", "a", None)]
    with_leads = folder_with(spark, tmp_path / "a", sessions=sessions)
    assert all(r.visitor_id is not None for r in attribution.last_paid_click(spark, with_leads).collect())
    no_leads = folder_with(spark, tmp_path / "b", sessions=sessions, leads=[])
    assert any(r.visitor_id is None for r in attribution.last_paid_click(spark, no_leads).collect())


def test_grain_visited_only_by_null_visitors_counts_zero(spark, tmp_path):
    sessions = SESSIONS + [(None, t(7, 11), "/", "vk", "cpm", "c", None)]
    f = folder_with(spark, tmp_path, sessions=sessions)
    rows = {(r.visit_date, r.utm_medium): r for r in funnel.campaign_funnel_daily(spark, f).collect()}
    assert rows[(D(2023, 6, 7), "cpm")].visitors_count == 0


def test_paid_session_without_time(spark, tmp_path):
    # v3's timeless paid session never wins a lead but is v3's last touch.
    sessions = SESSIONS + [("v3", None, "/", "vk", "cpm", "z", None)]
    leads = LEADS + [("L7", "v3", t(1, 9, 30), 10, None, 143)]
    f = folder_with(spark, tmp_path, sessions=sessions, leads=leads)
    detail = {r.lead_id: r for r in attribution.last_paid_click(spark, f).collect()}
    assert detail["L7"].visit_date == t(1, 9) and detail["L7"].utm_campaign == "a"
    touch = {r.visitor_id: r for r in attribution.visitor_last_paid_touch(spark, f).collect()}
    assert touch["v3"].visit_date is None and touch["v3"].utm_campaign == "z"


def test_lead_without_time_is_never_attributed(spark, tmp_path):
    leads = LEADS + [("L8", "v1", None, 5, SALE, 142)]
    f = folder_with(spark, tmp_path, leads=leads)
    assert "L8" not in {r.lead_id for r in attribution.attributed_leads(spark, f).collect()}
    causes = {r.lead_id: r.cause for r in attribution.unattributed_leads(spark, f).collect()}
    assert causes["L8"] == "missing_key"


def test_repeated_lead_row(spark, tmp_path):
    leads = LEADS + [LEADS[0]]
    f = folder_with(spark, tmp_path, leads=leads)
    assert [r.lead_id for r in attribution.attributed_leads(spark, f).collect()].count("L1") == 1
    daily = {(r.visit_date, r.utm_source): r for r in funnel.campaign_funnel_daily(spark, f).collect()}
    assert daily[(D(2023, 6, 1), "yandex")].leads_count == 2  # L1 and L3, each once
    pairs = attribution.prior_click_pairs(spark, f).where("lead_id = 'L1'").count()
    assert pairs == 2  # the two L1 rows, each with its one eligible click


def test_sale_with_null_lead_id(spark, tmp_path):
    leads = LEADS + [(None, "v3", t(1, 9, 30), 77, SALE, 142)]
    f = folder_with(spark, tmp_path, leads=leads)
    row = {(r.visit_date, r.utm_source): r for r in funnel.campaign_funnel_daily(spark, f).collect()}[
        (D(2023, 6, 1), "yandex")]
    # Counts a purchase and its revenue but not a lead.
    assert (row.leads_count, row.purchases_count, row.revenue) == (2, 2, 1077)


def test_winning_click_with_null_campaign_loses_its_lead_in_the_funnel(spark, tmp_path):
    sessions = SESSIONS + [("v2", t(1, 12), "/", "vk", "cpc", None, None)]
    leads = LEADS + [("L9", "v2", t(1, 13), 10, None, 143)]
    f = folder_with(spark, tmp_path, sessions=sessions, leads=leads)
    won = {r.lead_id: r for r in attribution.attributed_leads(spark, f).collect()}
    # vk sorts before yandex at the same instant, so the NULL-campaign click wins.
    assert won["L9"].utm_source == "vk" and won["L9"].utm_campaign is None
    rows = funnel.campaign_funnel_daily(spark, f).where("utm_campaign IS NULL AND utm_source = 'vk'").collect()
    assert [r.leads_count for r in rows] == [0]


def test_same_spend_row_in_both_feeds_counts_twice(spark, tmp_path):
    f = folder_with(spark, tmp_path, vk_ads=VK_ADS + [YA_ADS[0]])
    got = {r.visit_date: r.total_cost for r in funnel.daily_spend_by_grain(spark, f).where(
        "utm_source = 'yandex'").collect()}
    assert got == {D(2023, 6, 1): 300}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, tmp_path, zone):
    f = folder_with(spark, tmp_path)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        (row,) = lag.conversion_lag_p90(spark, f).collect()
        assert row.dias_percentil_90 == pytest.approx(7.75, abs=1e-9)
        assert attribution.last_paid_click(spark, f).first().visit_date == t(1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_period_detail_is_the_whole_history_detail_cut_by_day(spark, tmp_path):
    f = folder_with(spark, tmp_path)
    start, end = D(2023, 6, 2), D(2023, 6, 5)
    got = [tuple(r) for r in attribution.last_paid_click_period(spark, f, start, end).collect()]
    full = attribution.last_paid_click(spark, f).collect()
    expected = [tuple(r) for r in full
                if (r.lead_id is not None and start <= r.created_at.date() <= end)
                or (r.lead_id is None and r.visit_date is not None and start <= r.visit_date.date() <= end)]
    assert got == expected
    by_lead = {r[5]: r for r in got if r[5] is not None}
    # L1 is created inside the window but credited to a click from before it.
    assert set(by_lead) == {"L1", "L2"} and by_lead["L1"][1] == t(1, 10)
    # v4's only lead precedes every click, so v4 stays a visitor without a lead.
    assert [r[0] for r in got if r[5] is None] == ["v4"]
