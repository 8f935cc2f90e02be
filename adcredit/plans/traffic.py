"""Traffic, spend and data-quality reports.

Organic visitors per day, how organic traffic moves with ad spend, where spend
cannot reach the funnel, and audits of the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import AD_FEEDS
from adcredit.functions.columns import day, is_paid
from adcredit.operators import audits, metrics, touches
from adcredit.schemas import GRAIN, UTM
from adcredit.sources.tables import MarketingTables, tag_ad_feeds


def organic_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per day among unpaid sessions (NULL day is one row)."""
    return (touches.organic_sessions(sessions)
            .groupBy(day("visit_date").alias("visit_date"))
            .agg(F.count_distinct("visitor_id").alias("organic_visitors")))


def daily_total_spend(ads: DataFrame) -> DataFrame:
    return ads.groupBy(day("campaign_date").alias("visit_date")).agg(
        F.sum("daily_spent").cast("bigint").alias("total_spend"))


def organic_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per day arriving through unpaid channels."""
    sessions = MarketingTables.load(spark, folder).sessions
    return organic_visitors(sessions).orderBy(F.col("visit_date").asc_nulls_last())


def approx_organic_visitors_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct organic visitors per day."""
    sessions = MarketingTables.load(spark, folder).sessions
    return (touches.organic_sessions(sessions)
            .groupBy(day("visit_date").alias("visit_date"))
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("approx_organic_visitors")))


def organic_vs_paid_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: paid, organic and both-kinds visitors beside total ad spend.

    Sessions are first reduced to one row per (day, visitor) with two flags (a
    partial aggregate), so the per-day counts need no distinct aggregation.
    """
    t = MarketingTables.load(spark, folder)
    paid = is_paid("medium")
    per_visitor = (t.sessions.where(F.col("visit_date").isNotNull())
                   .groupBy(day("visit_date").alias("visit_date"), "visitor_id")
                   .agg(F.max(paid).alias("_p"), F.max(~paid).alias("_o")))
    known = F.col("visitor_id").isNotNull()
    per_day = per_visitor.groupBy("visit_date").agg(
        F.count_if(known & F.col("_p")).alias("paid_visitors"),
        F.count_if(known & F.col("_o")).alias("organic_visitors"),
        F.count_if(known & F.col("_p") & F.col("_o")).alias("both_visitors"),
    )
    return (per_day.join(daily_total_spend(t.ads), on="visit_date", how="left")
            .select("visit_date", "paid_visitors", "organic_visitors", "both_visitors", "total_spend"))


def organic_spend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Sample Pearson correlation of daily organic visitors and daily ad spend.

    Days need both an unpaid session and a non-NULL spend total.  NULL with fewer
    than two days or when either series is constant.
    """
    t = MarketingTables.load(spark, folder)
    organic = organic_visitors(t.sessions.where(F.col("visit_date").isNotNull()))
    spend = daily_total_spend(t.ads).where(F.col("total_spend").isNotNull())
    both = organic.join(spend, on="visit_date", how="inner").select(
        F.col("organic_visitors").cast("double").alias("x"), F.col("total_spend").cast("double").alias("y"))
    stats = both.agg(F.count(F.lit(1)).alias("days"), F.corr("x", "y").alias("_r"),
                     F.min("x").alias("_x0"), F.max("x").alias("_x1"),
                     F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    defined = (F.col("days") >= 2) & (F.col("_x0") < F.col("_x1")) & (F.col("_y0") < F.col("_y1"))
    return stats.select(F.col("days").cast("bigint").alias("days"),
                        F.when(defined, F.col("_r")).alias("pearson"))


def _paid_grains(sessions: DataFrame) -> DataFrame:
    return (touches.paid_sessions(sessions)
            .select(day("visit_date").alias("visit_date"), *UTM)
            .distinct())


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per spend day: total spend, the part that reaches the daily funnel, and the rest.

    Spend reaches the funnel when its day and channel equal a paid session's
    (NULL never equal).  Spend is reduced to grain totals before the match.
    """
    t = MarketingTables.load(spark, folder)
    spend = metrics.daily_spend_by_grain(t.ads)
    matched = spend.join(_paid_grains(t.sessions).withColumn("_hit", F.lit(True)), on=GRAIN, how="left")
    per_day = matched.groupBy("visit_date").agg(
        F.sum("total_cost").cast("bigint").alias("total_spend"),
        F.sum(F.when(F.col("_hit"), F.col("total_cost"))).cast("bigint").alias("funnel_cost"),
    )
    return per_day.select(
        "visit_date", "total_spend", "funnel_cost",
        (F.coalesce("total_spend", F.lit(0)) - F.coalesce("funnel_cost", F.lit(0))).cast("bigint").alias("unmatched"),
    )


def spend_without_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Spend groups no funnel row can show: no paid session on the same day and channel."""
    t = MarketingTables.load(spark, folder)
    spend = metrics.daily_spend_by_grain(t.ads)
    return spend.join(_paid_grains(t.sessions), on=GRAIN, how="left_anti").select(*GRAIN, "total_cost")


def top_active_visitors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k visitor IDs with the most paid sessions, with their lead rows."""
    t = MarketingTables.load(spark, folder)
    return audits.top_active_visitors(touches.paid_sessions(t.sessions), t.leads, k)


def medium_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw medium value with its sessions, visitors and paid classification."""
    return audits.medium_value_audit(MarketingTables.load(spark, folder).sessions)


def lead_duplicates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lead IDs exported more than once and whether their copies disagree."""
    return audits.lead_duplicates_audit(MarketingTables.load(spark, folder).leads)


def sessions_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the kinds of dirty sessions rows that change attribution."""
    return audits.sessions_quality_report(MarketingTables.load(spark, folder).sessions)


def ad_spend_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of suspicious rows per ad spend feed and check."""
    t = MarketingTables.load(spark, folder)
    tagged = tag_ad_feeds(**{AD_FEEDS[0]: t.vk_ads, AD_FEEDS[1]: t.ya_ads})
    return audits.ad_spend_quality_report(tagged, AD_FEEDS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UNPAID = "(medium IS NULL OR medium NOT IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'))"
_PAID = "COALESCE(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), FALSE)"
_LOOKS_PAID = "COALESCE(lower(trim(medium)) IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), FALSE)"

ORGANIC_VISITORS_DAILY_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_date, COUNT(DISTINCT visitor_id) AS organic_visitors
FROM sessions WHERE """ + _UNPAID + """
GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

ORGANIC_VS_PAID_DAILY_SQL = """
WITH per_visitor AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, visitor_id,
           BOOL_OR(""" + _PAID + """) AS p, BOOL_OR(NOT """ + _PAID + """) AS o
    FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2
),
spend AS (
    SELECT CAST(campaign_date AS DATE) AS visit_date, CAST(SUM(daily_spent) AS BIGINT) AS total_spend
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1
)
SELECT v.visit_date,
       COUNT(v.visitor_id) FILTER (WHERE v.p) AS paid_visitors,
       COUNT(v.visitor_id) FILTER (WHERE v.o) AS organic_visitors,
       COUNT(v.visitor_id) FILTER (WHERE v.p AND v.o) AS both_visitors,
       ANY_VALUE(s.total_spend) AS total_spend
FROM per_visitor AS v LEFT JOIN spend AS s ON s.visit_date = v.visit_date
GROUP BY v.visit_date"""

ORGANIC_SPEND_CORRELATION_SQL = """
WITH o AS (
    SELECT CAST(visit_date AS DATE) AS d, COUNT(DISTINCT visitor_id) AS x
    FROM sessions WHERE visit_date IS NOT NULL AND """ + _UNPAID + """ GROUP BY 1
),
s AS (
    SELECT CAST(campaign_date AS DATE) AS d, SUM(daily_spent) AS y
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1
),
j AS (SELECT CAST(o.x AS DOUBLE) AS x, CAST(s.y AS DOUBLE) AS y FROM o JOIN s ON s.d = o.d WHERE s.y IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS days,
       CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(x, y) END AS pearson
FROM j"""

TOP_ACTIVE_VISITORS_SQL = """
WITH c AS (
    SELECT visitor_id, COUNT(*) AS paid_sessions FROM sessions
    WHERE visitor_id IS NOT NULL AND medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
    GROUP BY 1
)
SELECT c.visitor_id, c.paid_sessions,
       (SELECT COUNT(*) FROM leads AS l WHERE l.visitor_id = c.visitor_id) AS lead_rows
FROM c ORDER BY c.paid_sessions DESC, c.visitor_id ASC LIMIT 20"""

MEDIUM_VALUE_AUDIT_SQL = """
SELECT medium, COUNT(*) AS sessions, COUNT(DISTINCT visitor_id) AS visitors,
       """ + _PAID + """ AS is_paid, """ + _LOOKS_PAID + """ AS looks_paid
FROM sessions GROUP BY medium"""

LEAD_DUPLICATES_AUDIT_SQL = """
SELECT lead_id, COUNT(*) AS rows,
       COUNT(DISTINCT (lead_id, visitor_id, created_at, amount, closing_reason, status_id)) AS distinct_rows,
       COUNT(DISTINCT (lead_id, visitor_id, created_at, amount, closing_reason, status_id)) > 1 AS conflicting
FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id HAVING COUNT(*) >= 2"""

SESSIONS_QUALITY_REPORT_SQL = """
WITH c AS (
    SELECT COUNT(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor_id,
           COUNT(*) FILTER (WHERE visit_date IS NULL) AS null_visit_date,
           COUNT(*) FILTER (WHERE medium IS NULL OR medium = '') AS null_medium,
           COUNT(*) FILTER (WHERE NOT """ + _PAID + """ AND """ + _LOOKS_PAID + """) AS unpaid_lookalike,
           COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sessions)) AS repeated_rows
    FROM sessions
)
SELECT 'null_visitor_id' AS check_name, CAST(null_visitor_id AS BIGINT) AS bad_rows FROM c
UNION ALL SELECT 'null_visit_date', null_visit_date FROM c
UNION ALL SELECT 'null_medium', null_medium FROM c
UNION ALL SELECT 'unpaid_lookalike', unpaid_lookalike FROM c
UNION ALL SELECT 'repeated_rows', repeated_rows FROM c"""

AD_SPEND_QUALITY_REPORT_SQL = """
WITH feeds AS (
    SELECT 'vk_ads' AS feed, * FROM vk_ads UNION ALL SELECT 'ya_ads' AS feed, * FROM ya_ads
),
names AS (SELECT UNNEST(['vk_ads', 'ya_ads']) AS feed),
c AS (
    SELECT n.feed,
           COUNT(f.feed) FILTER (WHERE f.daily_spent IS NULL) AS null_spent,
           COUNT(f.feed) FILTER (WHERE f.daily_spent = 0) AS zero_spent,
           COUNT(f.feed) FILTER (WHERE f.daily_spent < 0) AS negative_spent,
           COUNT(f.feed) FILTER (WHERE f.utm_campaign IS NULL) AS null_campaign,
           COUNT(f.feed) FILTER (WHERE f.campaign_date <> CAST(CAST(f.campaign_date AS DATE) AS TIMESTAMP)) AS not_midnight,
           COUNT(f.feed) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feeds AS g WHERE g.feed = n.feed)) AS repeated_rows
    FROM names AS n LEFT JOIN feeds AS f ON f.feed = n.feed
    GROUP BY n.feed
)
UNPIVOT c ON null_spent, zero_spent, negative_spent, null_campaign, not_midnight, repeated_rows
INTO NAME check_name VALUE bad_rows"""
