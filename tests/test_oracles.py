"""Every report over the sample tables against a plain version of it.

Attribution and funnels are compared with the row-by-row model in plain_model.py, traffic
and audits with the DuckDB SQL beside their code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import Counter

import duckdb
import pytest

from adcredit.plans import attribution, dashboard, exports, funnel, lag, traffic
from adcredit.sources import ingest
from adcredit.sources.storage import read_published, shared_root
from plain_model import expected

TABLES = ["sessions", "leads", "vk_ads", "ya_ads"]


def _sql_constants():
    out = {}
    for module in (attribution, funnel, lag, traffic, exports, dashboard, ingest):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                report = name[:-4].lower()
                if hasattr(module, report):
                    out[report] = (getattr(module, report), getattr(module, name))
    return out


REPORTS = _sql_constants()


def _norm(v):
    if isinstance(v, float) and not math.isnan(v) and v != 0:
        return round(v, 9 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, tables, name):
    folder, con = tables
    fn, sql = REPORTS[name]
    got = fn(spark, folder).collect()
    expected = con.execute(sql).fetchall()
    assert _bag(got) == _bag(expected)


MODULES = (attribution, funnel, lag, traffic, exports, dashboard)
MODELLED = ["paid_sessions", "visitor_last_paid_touch", "prior_click_pairs", "attributed_leads", "non_converter_last_touch",
            "unattributed_leads", "lead_last_click_time", "attribution_coverage_daily", "last_paid_click", "last_paid_click_period",
            "paid_visitors_by_grain", "daily_spend_by_grain", "lead_totals_by_grain", "campaign_funnel_daily", "campaign_funnel_period",
            "campaign_funnel_totals", "source_funnel_daily", "campaign_roi", "channel_roi", "campaign_funnel_weekly",
            "campaign_funnel_monthly", "last_touch_funnel", "funnel_model_comparison", "days_to_lead", "conversion_lag_p90",
            "conversion_lag_percentiles", "conversion_lag_by_channel", "conversion_lag_histogram", "spend_reconciliation",
            "spend_without_visits", "export_last_paid_click_csv", "export_campaign_funnel_csv", "marketing_dashboard_refresh"]


def report_of(name: str):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def modelled(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, expected(folder)


@pytest.mark.parametrize("name", MODELLED)
def test_report_matches_plain_model(spark, modelled, name):
    folder, results = modelled
    assert _bag(report_of(name)(spark, folder).collect()) == _bag(results[name])


def _last(value, down=False):
    """Sort key with missing values last."""
    return value is None, 0 if value is None else -value if down else value


def test_ordered_reports_keep_their_order(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    detail = attribution.last_paid_click(spark, folder).collect()
    keys = [(_last(r.amount, True), _last(r.visit_date), *[(x is None, x or "") for x in (r.utm_source, r.utm_medium, r.utm_campaign, r.visitor_id, r.lead_id)])
            for r in detail]
    assert keys == sorted(keys)
    assert attribution.last_paid_click_top10(spark, folder).collect() == detail[:10]
    touched = funnel.last_touch_funnel(spark, folder).collect()
    keys = [(_last(r.revenue, True), _last(r.visit_date), -r.visitors_count) for r in touched]
    assert keys == sorted(keys)
    assert funnel.last_touch_funnel_top15(spark, folder).collect() == touched[:15]
    daily = [(_last(r.visit_date), -r.visitors_count) for r in funnel.campaign_funnel_daily(spark, folder).collect()]
    assert daily == sorted(daily)


def test_medium_filters_reach_the_scan(spark, data_dir):
    for report in (attribution.paid_sessions, attribution.organic_sessions):
        plan = report(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        pushed = plan.split("PushedFilters: [")[1].split("ReadSchema")[0]
        assert "In(medium" in pushed


def test_dashboard_refresh_replaces_its_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = f"{shared_root(spark)}/adcredit/marketing_dashboard"
    first = dashboard.marketing_dashboard_refresh(spark, folder).collect()
    assert dashboard.marketing_dashboard_refresh(spark, f"{folder}/").collect() == first
    name = hashlib.sha256(folder.encode()).hexdigest()[:16]
    for table, count in first:
        assert read_published(spark, f"{root}/{name}/{table}").count() == count
