"""Data-quality audits of the raw exports: counts of the rows that move attribution results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import is_paid, looks_paid


def _stack(counts: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turns a one-row table of counts into one (label, value) row per column."""
    args = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.select(F.expr(f"stack({len(names)}, {args}) as ({label}, {value})"))


def sessions_quality_report(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of dirty sessions rows, one row per check, 0 when none.

    One shuffle: rows are first counted per distinct full row (a partial aggregate,
    which also yields the repeated-row count), and every check is a sum over that.
    """
    distinct = sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_c"))
    m = F.col("medium")
    totals = distinct.agg(
        F.sum(F.when(F.col("visitor_id").isNull(), F.col("_c")).otherwise(0)).alias("null_visitor_id"),
        F.sum(F.when(F.col("visit_date").isNull(), F.col("_c")).otherwise(0)).alias("null_visit_date"),
        F.sum(F.when(m.isNull() | (m == ""), F.col("_c")).otherwise(0)).alias("null_medium"),
        F.sum(F.when(~is_paid("medium", cfg) & looks_paid("medium", cfg), F.col("_c")).otherwise(0)).alias("unpaid_lookalike"),
        F.sum(F.col("_c") - 1).alias("repeated_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ["null_visitor_id", "null_visit_date", "null_medium", "unpaid_lookalike", "repeated_rows"]])
    return _stack(totals, totals.columns, "check_name", "bad_rows")


AD_CHECKS = ["null_spent", "zero_spent", "negative_spent", "null_campaign", "not_midnight", "repeated_rows"]


def ad_spend_quality_report(tagged_ads: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Suspicious spend rows per feed and check; all feed x check rows appear, 0 when none.

    ``tagged_ads`` is the union of the feeds with a ``feed`` column.
    """
    cols = [c for c in tagged_ads.columns if c != "feed"]
    distinct = tagged_ads.groupBy("feed", *cols).agg(F.count(F.lit(1)).alias("_c"))
    spent, ts = F.col("daily_spent"), F.col("campaign_date")
    checks = {
        "null_spent": spent.isNull(),
        "zero_spent": spent == 0,
        "negative_spent": spent < 0,
        "null_campaign": F.col("utm_campaign").isNull(),
        "not_midnight": ts.isNotNull() & (ts != ts.cast("date").cast("timestamp_ntz")),
    }
    aggs = []
    names = []
    for feed in feeds:
        in_feed = F.col("feed") == F.lit(feed)
        for name in AD_CHECKS:
            alias = f"{feed}.{name}"
            if name == "repeated_rows":
                amount = F.when(in_feed, F.col("_c") - 1)
            else:
                amount = F.when(in_feed & F.coalesce(checks[name], F.lit(False)), F.col("_c"))
            aggs.append(F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias(alias))
            names.append(alias)
    totals = distinct.agg(*aggs)
    stacked = _stack(totals, names, "_key", "bad_rows")
    return stacked.select(
        F.split_part("_key", F.lit("."), F.lit(1)).alias("feed"),
        F.split_part("_key", F.lit("."), F.lit(2)).alias("check_name"),
        "bad_rows",
    )


def medium_value_audit(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw medium value (NULL as one row) with its traffic and how attribution treats it."""
    return sessions.groupBy("medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
    ).select("medium", "sessions", "visitors",
             is_paid("medium", cfg).alias("is_paid"), looks_paid("medium", cfg).alias("looks_paid"))


def lead_duplicates_audit(leads: DataFrame) -> DataFrame:
    """Lead IDs exported more than once, with how many of their copies differ.

    Rows are counted per distinct full row first (NULL equal to NULL), then per ID.
    """
    per_row = (leads.where(F.col("lead_id").isNotNull())
               .groupBy(*leads.columns).agg(F.count(F.lit(1)).alias("_c")))
    per_id = per_row.groupBy("lead_id").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return (per_id.where(F.col("rows") >= 2)
            .select("lead_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")))


def top_active_visitors(paid: DataFrame, leads: DataFrame, k: int = 20) -> DataFrame:
    """The k visitors with the most paid sessions, with their number of lead rows.

    The top k is taken first (each partition keeps its own k best, and one task
    merges those lists, ``TakeOrderedAndProject``), then lead rows are counted for
    those k only, with the k IDs broadcast.
    """
    counts = (paid.where(F.col("visitor_id").isNotNull())
              .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("paid_sessions")))
    top = counts.orderBy(F.col("paid_sessions").desc(), F.col("visitor_id").asc()).limit(k)
    lead_rows = (leads.join(F.broadcast(top.select("visitor_id")), on="visitor_id", how="left_semi")
                 .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("lead_rows")))
    return (top.join(lead_rows, on="visitor_id", how="left")
            .select("visitor_id", "paid_sessions",
                    F.coalesce("lead_rows", F.lit(0)).cast("bigint").alias("lead_rows"))
            .orderBy(F.col("paid_sessions").desc(), F.col("visitor_id").asc()))
