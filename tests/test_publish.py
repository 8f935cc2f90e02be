"""Published tables, batch application and zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from adcredit.functions.columns import epoch_micros
from adcredit.plans import attribution, funnel, lag, traffic
from adcredit.plans.dashboard import refresh_dashboard
from adcredit.plans.incremental import apply_batches
from adcredit.sources.storage import publish, read_published
from adcredit.sources.tables import MarketingTables
from fixture_tables import write_tables


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_publish_replaces_the_live_version_whole(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_published(spark, table) is None
    publish(spark.range(3), table)
    publish(spark.range(5, 7), table)
    assert sorted(r.id for r in read_published(spark, table).collect()) == [5, 6]


def test_dashboard_refresh_publishes_the_four_reports(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    out = str(tmp_path / "dash")
    counts = {r.table_name: r.row_count for r in refresh_dashboard(MarketingTables.load(spark, folder), out).collect()}
    expected = {
        "last_paid_click": attribution.last_paid_click(spark, folder),
        "campaign_funnel_daily": funnel.campaign_funnel_daily(spark, folder),
        "conversion_lag_p90": lag.conversion_lag_p90(spark, folder),
        "organic_visitors_daily": traffic.organic_visitors_daily(spark, folder),
    }
    for name, df in expected.items():
        live = read_published(spark, f"{out}/{name}")
        assert counts[name] == live.count()
        assert bag(live.collect()) == bag(df.collect())


def test_apply_batches_in_order_equals_the_daily_funnel(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    t = MarketingTables.load(spark, folder)
    early = MarketingTables(t.sessions.where("day(visit_date) <= 2"), t.leads.where("day(created_at) <= 2"),
                            t.vk_ads.where("day(campaign_date) <= 2"), t.ya_ads.where("day(campaign_date) <= 2"))
    late = MarketingTables(t.sessions.where("NOT day(visit_date) <= 2 OR visit_date IS NULL"),
                           t.leads.where("NOT day(created_at) <= 2 OR created_at IS NULL"),
                           t.vk_ads.where("NOT day(campaign_date) <= 2"), t.ya_ads.where("NOT day(campaign_date) <= 2"))
    got = apply_batches(spark, str(tmp_path / "store"), {"b": late, "a": early})
    assert bag(got.collect()) == bag(funnel.campaign_funnel_daily(spark, folder).collect())


def test_epoch_micros_is_exact_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # A wall-clock time that does not exist in New York (clocks jump at 2:00).
        ts = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
        df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
        got = df.select(epoch_micros("ts").alias("us")).first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
