"""Funnel measures per grain (day and UTM channel) and their assembly.

Each fact is aggregated to the grain on its own before any join, so spend is never
multiplied by visits or leads, and the joins that stitch the funnel together run on
pre-aggregated tables of one row per grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day, is_purchase
from adcredit.schemas import FUNNEL_COLUMNS, GRAIN, UTM
from adcredit.sources.storage import materialize


def paid_visitors_by_grain(paid: DataFrame) -> DataFrame:
    """Distinct non-NULL paid visitors per grain; NULL keys group together."""
    return (paid.groupBy(day("visit_date").alias("visit_date"), *UTM)
            .agg(F.count_distinct("visitor_id").alias("visitors_count")))


def daily_spend_by_grain(ads: DataFrame) -> DataFrame:
    """Spend per (day of campaign_date, utm_*): every row adds, NULL spend is ignored."""
    return (ads.groupBy(day("campaign_date").alias("visit_date"), *UTM)
            .agg(F.sum("daily_spent").cast("bigint").alias("total_cost")))


def lead_totals_by_grain(attributed: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads, purchases and revenue booked on the winning click's grain.

    leads_count counts non-NULL lead IDs; purchases_count counts every purchase row,
    the NULL lead ID included; revenue is NULL when the grain has no purchase.
    """
    sale = is_purchase(cfg=cfg)
    return (attributed.groupBy(day("visit_date").alias("visit_date"), *UTM)
            .agg(F.count("lead_id").alias("leads_count"),
                 F.count_if(sale).alias("purchases_count"),
                 F.sum(F.when(sale, F.col("amount"))).cast("bigint").alias("revenue")))


def stitch_funnel(visits: DataFrame, spend: DataFrame, lead_totals: DataFrame) -> DataFrame:
    """Daily funnel: visited grains decide which rows exist.

    Plain equality joins, so a grain with a NULL key gets no cost and no leads, and
    spend on grains without a paid visit is left out.  Missing counts become 0;
    missing cost and revenue stay NULL.
    """
    out = (visits.join(spend, on=GRAIN, how="left")
           .join(lead_totals, on=GRAIN, how="left"))
    return out.select(
        "visit_date", "visitors_count", *UTM, "total_cost",
        F.coalesce("leads_count", F.lit(0)).cast("bigint").alias("leads_count"),
        F.coalesce("purchases_count", F.lit(0)).cast("bigint").alias("purchases_count"),
        "revenue",
    )


def funnel_order() -> list:
    """Daily funnel order: day, most visitors first, channel; NULLs last."""
    return [F.col("visit_date").asc_nulls_last(), F.col("visitors_count").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in UTM], F.col("revenue").desc_nulls_last()]


def last_touch_measures(touches: DataFrame, leads: DataFrame,
                        cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last-touch funnel measures per grain, without the cost.

    Each visitor has one touch (their latest paid session) and takes every leads row
    of theirs created at or after it.  The touches are stored first, so that AQE can
    split the join at a visitor with very many leads, and leads are summed straight to
    the grain, never by visitor.
    """
    sale = is_purchase(cfg=cfg)
    grain = [day("visit_date").alias("visit_date"), *UTM]
    touches = materialize(touches)
    visits = touches.select(*grain, F.col("visitor_id").isNotNull().cast("bigint").alias("visitors_count"))
    timed = touches.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    taken = (leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
             .join(timed, on="visitor_id", how="inner").where("created_at >= visit_date")
             .groupBy(*grain).agg(
                 F.count("lead_id").alias("leads_count"),
                 F.count(F.when(sale, F.col("lead_id"))).alias("purchases_count"),
                 F.sum(F.when(sale, F.col("amount"))).alias("revenue")))
    return (visits.unionByName(taken, allowMissingColumns=True).groupBy(*GRAIN).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("visitors_count", "leads_count", "purchases_count")],
        F.sum("revenue").cast("bigint").alias("revenue")))


def add_cost(measures: DataFrame, spend: DataFrame) -> DataFrame:
    """Left join of grain spend onto funnel measures, in the funnel's column order."""
    return measures.join(spend, on=GRAIN, how="left").select(*FUNNEL_COLUMNS)


def last_touch_order() -> list:
    """Last-touch funnel order: most revenue first, then day, visitors, channel; NULLs last."""
    return [F.col("revenue").desc_nulls_last(), F.col("visit_date").asc_nulls_last(),
            F.col("visitors_count").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in UTM]]


def rollup_funnel(funnel: DataFrame, keys: list) -> DataFrame:
    """Sums daily funnel rows over ``keys``: counts add; cost and revenue stay NULL if all NULL."""
    return funnel.groupBy(*keys).agg(
        F.sum("visitors_count").cast("bigint").alias("visitors_count"),
        F.sum("total_cost").cast("bigint").alias("total_cost"),
        F.sum("leads_count").cast("bigint").alias("leads_count"),
        F.sum("purchases_count").cast("bigint").alias("purchases_count"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def with_unit_costs(totals: DataFrame) -> DataFrame:
    """Cost per visitor, lead and purchase, and return on spend in percent.

    Each is NULL when an operand is NULL or the divisor is 0.
    """
    cost = F.col("total_cost").cast("double")
    return totals.select(
        *totals.columns,
        F.try_divide(cost, F.nullif(F.col("visitors_count"), F.lit(0))).alias("cpu"),
        F.try_divide(cost, F.nullif(F.col("leads_count"), F.lit(0))).alias("cpl"),
        F.try_divide(cost, F.nullif(F.col("purchases_count"), F.lit(0))).alias("cppu"),
        F.try_divide((F.col("revenue") - F.col("total_cost")).cast("double") * F.lit(100.0),
                     F.nullif(cost, F.lit(0.0))).alias("roi"),
    )
