"""Conversion-lag reports: days from the last paid click to lead creation.

A lag is measured per distinct (lead_id, created_at) that has a paid click of its
visitor at or before it, from the latest such click, in exact microseconds turned
into fractional days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.operators import attribution as attr
from adcredit.operators.percentiles import approx_percentile, exact_percentiles, percentiles_or_null
from adcredit.plans.attribution import lead_rows
from adcredit.schemas import UTM
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

LAG_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def lag_groups(t: MarketingTables) -> DataFrame:
    """One row per (lead_id, created_at) group with its winning click and ``days_to_lead``."""
    return attr.lead_groups(lead_rows(t))


def days_to_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional days from the last paid click to each lead group's creation."""
    return lag_groups(MarketingTables.load(spark, folder)).select("lead_id", "created_at", "days_to_lead")


def conversion_lag_p90(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 90th percentile (continuous, interpolated) of the lags; NULL without leads."""
    lags = lag_groups(MarketingTables.load(spark, folder))
    return percentiles_or_null(lags, "days_to_lead", [0.9]).select(F.col("value").alias("dias_percentil_90"))


def conversion_lag_percentiles(spark: SparkSession, folder: str,
                               quantiles: Sequence[float] = LAG_QUANTILES) -> DataFrame:
    """Exact continuous percentiles of the lags at several quantiles, one row each."""
    lags = lag_groups(MarketingTables.load(spark, folder))
    return percentiles_or_null(lags, "days_to_lead", quantiles).select(
        "quantile", F.col("value").alias("days"))


def conversion_lag_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of the lags per winning channel, with the group count."""
    lags = materialize(lag_groups(MarketingTables.load(spark, folder)).select(
        *[F.col(f"_click.{c}").alias(c) for c in UTM], "days_to_lead"))
    counts = lags.groupBy(*UTM).agg(F.count(F.lit(1)).alias("leads"))
    pct = exact_percentiles(lags, "days_to_lead", [0.5, 0.9], by=UTM, stored=True)
    wide = pct.groupBy(*UTM).agg(
        F.max(F.when(F.col("quantile") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("quantile") == 0.9, F.col("value"))).alias("p90"))
    cond = [counts[c].eqNullSafe(wide[c]) for c in UTM]
    out = counts.join(wide, on=cond, how="left")
    return out.select(*[counts[c] for c in UTM], "leads", "p50", "p90")


def conversion_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lead groups per whole day of lag, with the cumulative share reached.

    The running share is a window over the per-day table, which has one row per
    distinct whole-day lag and so stays small whatever the number of leads.
    """
    lags = lag_groups(MarketingTables.load(spark, folder))
    per_day = lags.groupBy(F.floor("days_to_lead").cast("bigint").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("leads"))
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_day.select(
        "lag_days", "leads",
        (F.sum("leads").over(upto).cast("double") / F.sum("leads").over(everything)).alias("cumulative_share"),
    ).orderBy("lag_days")


def approx_conversion_lag_p90(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """90th percentile of the lags from a mergeable quantile sketch in bounded memory."""
    return approx_percentile(lag_groups(MarketingTables.load(spark, folder)), "days_to_lead", 0.9, accuracy).select(
        F.col("value").alias("days_p90"))
