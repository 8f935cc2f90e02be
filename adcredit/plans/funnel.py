"""Funnel reports: visitors, cost, leads, purchases and revenue per day and UTM channel.

Two attribution models are offered.  The *daily funnel* books each lead on the day
and channel of its last paid click at or before the lead, and counts a visitor in
every grain they visited.  The *last-touch funnel* counts each visitor once, on
their latest paid session, with all their leads created at or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day, month_start, week_start
from adcredit.operators import attribution as attr
from adcredit.operators import metrics, touches
from adcredit.schemas import GRAIN, UTM
from adcredit.sources.tables import MarketingTables

PERIOD_START = dt.date(2024, 5, 1)
PERIOD_END = dt.date(2024, 5, 31)


# ---------------------------------------------------------------- builders

def daily_funnel(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG,
                 rows: DataFrame | None = None) -> DataFrame:
    """Unordered daily funnel, one row per grain with paid sessions.

    ``rows`` may pass in already computed lead rows with their winning clicks.
    """
    paid = touches.paid_sessions(t.sessions, cfg)
    visits = metrics.paid_visitors_by_grain(paid)
    spend = metrics.daily_spend_by_grain(t.ads)
    rows = attr.credited_lead_rows(t.leads, paid, cfg) if rows is None else rows
    attributed = attr.attributed_leads(rows)
    return metrics.stitch_funnel(visits, spend, metrics.lead_totals_by_grain(attributed, cfg))


def last_touch_funnel_rows(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unordered last-touch funnel, one row per grain of a visitor's last paid touch."""
    paid = touches.paid_sessions(t.sessions, cfg)
    measures = metrics.last_touch_measures(touches.visitor_last_paid_touch(paid), t.leads, cfg)
    return metrics.add_cost(measures, metrics.daily_spend_by_grain(t.ads))


# Calendar periods of the period funnels: output column and the bucket of a timestamp.
PERIODS = {"week": ("week_start", week_start), "month": ("month_start", month_start)}


def period_funnel(t: MarketingTables, period: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel per calendar ``period`` ('week' or 'month') and channel.

    Visitors are distinct per period, cost is summed per period and channel, and
    leads, purchases and revenue are summed from the daily funnel's days of the
    period.  Each fact is reduced to the period grain before the joins.
    """
    col, bucket = PERIODS[period]
    paid = touches.paid_sessions(t.sessions, cfg)
    visits = (paid.groupBy(bucket("visit_date").alias(col), *UTM)
              .agg(F.count_distinct("visitor_id").alias("visitors_count")))
    spend = (t.ads.groupBy(bucket("campaign_date").alias(col), *UTM)
             .agg(F.sum("daily_spent").cast("bigint").alias("total_cost")))
    attributed = attr.attributed_leads(attr.credited_lead_rows(t.leads, paid, cfg))
    leads = (metrics.lead_totals_by_grain(attributed, cfg).groupBy(bucket("visit_date").alias(col), *UTM)
             .agg(F.sum("leads_count").alias("leads_count"),
                  F.sum("purchases_count").alias("purchases_count"),
                  F.sum("revenue").alias("revenue")))
    keys = [col, *UTM]
    out = visits.join(spend, on=keys, how="left").join(leads, on=keys, how="left")
    return out.select(
        *keys, "visitors_count", "total_cost",
        F.coalesce("leads_count", F.lit(0)).cast("bigint").alias("leads_count"),
        F.coalesce("purchases_count", F.lit(0)).cast("bigint").alias("purchases_count"),
        F.col("revenue").cast("bigint").alias("revenue"),
    )


def weekly_funnel(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly funnel per channel (weeks start on Monday)."""
    return period_funnel(t, "week", cfg)


# ---------------------------------------------------------------- reports

def paid_visitors_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paid visitors per day and UTM channel."""
    t = MarketingTables.load(spark, folder)
    return metrics.paid_visitors_by_grain(touches.paid_sessions(t.sessions)).select(*GRAIN, "visitors_count")


def approx_paid_visitors_by_grain(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paid visitors per grain (fixed-size sketches)."""
    paid = touches.paid_sessions(MarketingTables.load(spark, folder).sessions)
    return (paid.groupBy(day("visit_date").alias("visit_date"), *UTM)
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("approx_visitors")))


def daily_spend_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per day and UTM channel across both ad platforms."""
    return metrics.daily_spend_by_grain(MarketingTables.load(spark, folder).ads)


def lead_totals_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed leads, purchases and revenue per day and channel of the winning click."""
    t = MarketingTables.load(spark, folder)
    paid = touches.paid_sessions(t.sessions)
    attributed = attr.attributed_leads(attr.credited_lead_rows(t.leads, paid))
    return metrics.lead_totals_by_grain(attributed).select(
        *GRAIN, "leads_count", "purchases_count", "revenue")


def campaign_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel per UTM channel, leads booked on the winning click's day."""
    return daily_funnel(MarketingTables.load(spark, folder)).orderBy(*metrics.funnel_order())


def campaign_funnel_period(spark: SparkSession, folder: str,
                           start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Daily funnel rows of a date window, attributed over the whole history.

    The window filters the finished rows by visit day; Catalyst pushes it into the
    visit and spend aggregates but not below the attribution window, so clicks
    before the window still win leads created in it.
    """
    f = daily_funnel(MarketingTables.load(spark, folder))
    return (f.where(F.col("visit_date").between(F.lit(start), F.lit(end)))
            .select("visit_date", "visitors_count", "total_cost", "leads_count", "purchases_count",
                    "revenue", *UTM)
            .orderBy(*metrics.funnel_order()))


def campaign_funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period totals per UTM channel, rolled up from the daily funnel."""
    f = daily_funnel(MarketingTables.load(spark, folder))
    return metrics.rollup_funnel(f, UTM).select(
        *UTM, "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue")


def source_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per traffic source, rolled up from the daily funnel."""
    f = daily_funnel(MarketingTables.load(spark, folder))
    return metrics.rollup_funnel(f, ["visit_date", "utm_source"]).select(
        "visit_date", "utm_source", "visitors_count", "total_cost", "leads_count", "purchases_count",
        "revenue")


def campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per visitor, lead and purchase, and return on spend, per UTM channel."""
    f = daily_funnel(MarketingTables.load(spark, folder))
    return metrics.with_unit_costs(metrics.rollup_funnel(f, UTM).select(
        *UTM, "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"))


def channel_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per visitor, lead and purchase, and return on spend, per traffic source."""
    f = daily_funnel(MarketingTables.load(spark, folder))
    return metrics.with_unit_costs(metrics.rollup_funnel(f, ["utm_source"]).select(
        "utm_source", "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue"))


def campaign_funnel_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly funnel per UTM channel, visitors counted once per week."""
    return weekly_funnel(MarketingTables.load(spark, folder))


def campaign_funnel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly funnel per UTM channel, visitors counted once per calendar month."""
    return period_funnel(MarketingTables.load(spark, folder), "month")


def last_touch_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel where each visitor counts once, on their latest paid session."""
    return last_touch_funnel_rows(MarketingTables.load(spark, folder)).orderBy(*metrics.last_touch_order())


def last_touch_funnel_top15(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The k last-touch funnel rows with the most revenue."""
    return (last_touch_funnel_rows(MarketingTables.load(spark, folder))
            .orderBy(*metrics.last_touch_order()).limit(k))


def funnel_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel beside the last-touch funnel per grain (NULL keys match NULL keys)."""
    t = MarketingTables.load(spark, folder)
    daily = daily_funnel(t).select(
        *GRAIN, F.col("visitors_count").alias("daily_visitors"), F.col("leads_count").alias("daily_leads"),
        F.col("revenue").alias("daily_revenue"))
    touch = last_touch_funnel_rows(t).select(
        *[F.col(c).alias(f"_t_{c}") for c in GRAIN],
        F.col("visitors_count").alias("touch_visitors"), F.col("leads_count").alias("touch_leads"),
        F.col("revenue").alias("touch_revenue"))
    cond = [daily[c].eqNullSafe(touch[f"_t_{c}"]) for c in GRAIN]
    out = daily.join(touch, on=cond, how="left")
    return out.select(
        *GRAIN,
        "daily_visitors", F.coalesce("touch_visitors", F.lit(0)).cast("bigint").alias("touch_visitors"),
        "daily_leads", F.coalesce("touch_leads", F.lit(0)).cast("bigint").alias("touch_leads"),
        "daily_revenue", "touch_revenue",
    )
