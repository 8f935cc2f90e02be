"""Exports of the attribution detail and the daily funnel as CSV for dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import metrics
from adcredit.plans.attribution import attribution_detail
from adcredit.plans.funnel import daily_funnel
from adcredit.sources.csv_sink import read_csv_as_text, write_csv
from adcredit.sources.storage import job_folder
from adcredit.sources.tables import MarketingTables


def export_last_paid_click_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the attribution detail to a new CSV folder; returns the records read back as text."""
    detail = attribution_detail(MarketingTables.load(spark, folder))
    target = write_csv(detail, f"{job_folder(spark, 'export_last_paid_click_csv')}/last_paid_click")
    return read_csv_as_text(spark, target, detail.columns)


def export_campaign_funnel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the daily campaign funnel to a new CSV folder; returns the records read back as text."""
    funnel = daily_funnel(MarketingTables.load(spark, folder)).orderBy(*metrics.funnel_order())
    target = write_csv(funnel, f"{job_folder(spark, 'export_campaign_funnel_csv')}/campaign_funnel_daily")
    return read_csv_as_text(spark, target, funnel.columns)
