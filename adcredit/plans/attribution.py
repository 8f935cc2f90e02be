"""Attribution reports: paid/organic split, winning clicks and the attribution detail.

Each public report takes ``(spark, folder)``, reads the input tables from the folder
and returns a lazy DataFrame.  The lower-case builders beside them take DataFrames,
so other reports and jobs compose them without re-reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day, is_purchase
from adcredit.operators import attribution as attr
from adcredit.operators import touches
from adcredit.schemas import UTM
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

PERIOD_START = dt.date(2024, 5, 1)
PERIOD_END = dt.date(2024, 5, 31)

#: Pairs of one visitor's leads and clicks that a task may form by itself.
PAIRS_AT_ONCE = 20_000_000


# ---------------------------------------------------------------- builders

def lead_rows(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every leads row with its winning paid click (``_click``, NULL when none)."""
    return attr.credited_lead_rows(t.leads, touches.paid_sessions(t.sessions, cfg), cfg)


def attribution_detail(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG,
                       rows: DataFrame | None = None) -> DataFrame:
    """Unordered detail: one row per attributed lead and one per paid visitor without one.

    A visitor counts as converted when one of the attributed leads (one per lead_id)
    is theirs.  ``rows`` may pass in already computed (stored) :func:`lead_rows`.
    The attributed leads feed both the rows and the non-converter test, so when
    they are computed here they are stored once rather than attributed twice.
    """
    paid = touches.paid_sessions(t.sessions, cfg)
    if rows is None:
        attributed = materialize(attr.attributed_leads(attr.credited_lead_rows(t.leads, paid, cfg)))
    else:
        attributed = attr.attributed_leads(rows)
    non_conv = attr.non_converter_last_touch(paid, attributed.select("visitor_id"))
    return attr.detail_rows(attributed, non_conv)


def attribution_detail_in_period(t: MarketingTables, start: dt.date, end: dt.date,
                                 cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Detail rows of one date window, computed over the whole history.

    Lead rows are kept by creation day and visitor rows by visit day.  The cut is
    applied to the finished rows, so earlier clicks still win and leads outside the
    window still make their visitor a converter.
    """
    paid = touches.paid_sessions(t.sessions, cfg)
    attributed = materialize(attr.attributed_leads(attr.credited_lead_rows(t.leads, paid, cfg)))
    non_conv = attr.non_converter_last_touch(paid, attributed.select("visitor_id"))
    lo, hi = F.lit(start), F.lit(end)
    return attr.detail_rows(attributed.where(day("created_at").between(lo, hi)),
                            non_conv.where(day("visit_date").between(lo, hi)))


def click_pairs(leads: DataFrame, paid: DataFrame, most: int = PAIRS_AT_ONCE) -> DataFrame:
    """Pairs each lead row with the paid clicks of its visitor at or before its creation.

    The output is the product of a visitor's leads and clicks.  Where that is more than ``most``
    pairs, the visitor's clicks are dealt into pieces and the leads go to each of them, so that
    a shared visitor ID is spread over many tasks.  A piece has no fewer clicks than the visitor
    has leads, which keeps the copies of leads below the number of clicks.
    """
    leads = leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL").select("lead_id", "visitor_id", "created_at")
    clicks = paid.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
    count = lambda df, name: df.groupBy("visitor_id").agg(F.count("*").alias(name))
    busy = materialize(count(leads, "asked").join(count(clicks, "clicked"), "visitor_id").where(F.col("asked") * F.col("clicked") > most)
                       .selectExpr("visitor_id", f"CAST(ceil(clicked / greatest(asked, {most} / asked)) AS BIGINT) AS pieces"))
    asked = leads.join(busy, "visitor_id", "left").selectExpr("*", "explode(sequence(0L, coalesce(pieces, 1L) - 1)) AS piece").drop("pieces")
    dealt = clicks.join(busy, "visitor_id", "left").selectExpr("*", "row % coalesce(pieces, 1L) AS piece")
    return (dealt.join(asked, ["visitor_id", "piece"]).where("visit_date <= created_at")
            .select("lead_id", "visitor_id", "created_at", "visit_date", *UTM))


# ---------------------------------------------------------------- reports

def paid_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions through an exact paid medium, channel named as UTM columns."""
    return touches.paid_sessions(MarketingTables.load(spark, folder).sessions)


def organic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions through an unpaid, unknown or NULL medium; the exact complement of paid_sessions."""
    return touches.organic_sessions(MarketingTables.load(spark, folder).sessions)


def visitor_last_paid_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's latest paid session, whatever their leads."""
    return touches.visitor_last_paid_touch(touches.paid_sessions(MarketingTables.load(spark, folder).sessions))


def prior_click_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every lead row with every paid click of its visitor at or before its creation."""
    t = MarketingTables.load(spark, folder)
    return click_pairs(t.leads, touches.paid_sessions(t.sessions))


def attributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead_id credited to its last paid click at or before its creation."""
    rows = lead_rows(MarketingTables.load(spark, folder))
    return attr.attributed_leads(rows).select(
        "lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id",
        "visit_date", "utm_source", "utm_medium", "utm_campaign")


def non_converter_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Latest paid session of each visitor none of whose lead rows has an eligible click."""
    t = MarketingTables.load(spark, folder)
    paid = touches.paid_sessions(t.sessions)
    rows = attr.credited_lead_rows(t.leads, paid)
    converters = materialize(rows.where(F.col("_click").isNotNull()).select("visitor_id").distinct())
    return attr.non_converter_last_touch(paid, converters)


def unattributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads none of whose rows can be credited to a paid click, with the cause.

    The cause is read from the lead's first row by (created_at, visitor_id):
    a missing key, a visitor without any timed paid session, or a lead created
    before the visitor's first paid click.
    """
    t = MarketingTables.load(spark, folder)
    paid = touches.paid_sessions(t.sessions)
    rows = attr.credited_lead_rows(t.leads, paid)
    first = F.struct(F.col("created_at").isNull().alias("a0"), F.col("created_at").alias("a"),
                     F.col("visitor_id").isNull().alias("b0"), F.col("visitor_id").alias("b"))
    per_lead = (rows.groupBy("lead_id")
                .agg(F.max(F.col("_click").isNotNull()).alias("_credited"), F.min(first).alias("_f"))
                .where(~F.col("_credited"))
                .select("lead_id", F.col("_f.b").alias("visitor_id"), F.col("_f.a").alias("created_at")))
    # Stored, so that AQE can split the join at a visitor with very many leads.
    timed = materialize(paid.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
                        .select("visitor_id").distinct()).withColumn("_has_paid", F.lit(True))
    out = per_lead.join(timed, on="visitor_id", how="left")
    cause = (F.when(F.col("visitor_id").isNull() | F.col("created_at").isNull(), F.lit("missing_key"))
             .when(F.col("_has_paid").isNull(), F.lit("no_paid_session"))
             .otherwise(F.lit("before_first_paid_click")))
    return out.select("lead_id", "visitor_id", "created_at", cause.alias("cause"))


def lead_purchase_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each leads row marked as a purchase (exact sale reason or status 142) or not."""
    leads = MarketingTables.load(spark, folder).leads
    return leads.select("lead_id", "closing_reason", "status_id", is_purchase().alias("is_purchase"))


def lead_last_click_time(spark: SparkSession, folder: str) -> DataFrame:
    """Latest paid click at or before each distinct (lead_id, created_at)."""
    groups = attr.lead_groups(lead_rows(MarketingTables.load(spark, folder)))
    return groups.select("lead_id", "created_at", "last_click")


def attribution_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead creation day: distinct lead IDs, how many can be credited, and the share."""
    rows = lead_rows(MarketingTables.load(spark, folder))
    per_lead_day = (rows.where(F.col("created_at").isNotNull())
                    .groupBy(day("created_at").alias("created_date"), "lead_id")
                    .agg(F.max(F.col("_click").isNotNull()).alias("_credited")))
    daily = per_lead_day.groupBy("created_date").agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(F.col("_credited"), F.col("lead_id"))).alias("attributed"),
    )
    return daily.select("created_date", "leads", "attributed",
                        F.try_divide(F.col("attributed").cast("double"), F.col("leads")).alias("share"))


def last_paid_click(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution detail: attributed leads and paid visitors without one, ordered by amount."""
    return attribution_detail(MarketingTables.load(spark, folder)).orderBy(*attr.detail_order())


def last_paid_click_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first k rows of the attribution detail (a distributed top-k, no global sort)."""
    return attribution_detail(MarketingTables.load(spark, folder)).orderBy(*attr.detail_order()).limit(k)


def last_paid_click_period(spark: SparkSession, folder: str,
                           start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Attribution detail of one month, attributing with the whole history."""
    return attribution_detail_in_period(MarketingTables.load(spark, folder), start, end).orderBy(
        *attr.detail_order())


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORGANIC_SESSIONS_SQL = """
SELECT visitor_id, visit_date, source, medium, campaign FROM sessions
WHERE medium IS NULL OR medium NOT IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"""

LEAD_PURCHASE_FLAGS_SQL = """
SELECT lead_id, closing_reason, status_id,
       COALESCE(closing_reason = 'Успешная продажа', FALSE) OR COALESCE(status_id = 142, FALSE) AS is_purchase
FROM leads"""
