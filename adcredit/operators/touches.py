"""Session-level operators: the paid/organic split and each visitor's last paid touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import click_rank_sql, mediums_sql


def paid_sessions(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions with an exact paid medium, channel renamed to ``utm_*``.

    The IN-list filter is pushed into the Parquet scan.
    """
    return sessions.where(f"medium IN ({mediums_sql(cfg)})").selectExpr(
        "visitor_id", "visit_date", "source AS utm_source", "medium AS utm_medium", "campaign AS utm_campaign")


def organic_sessions(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact complement of :func:`paid_sessions`: unpaid, unknown or NULL medium, also by a pushed filter."""
    return sessions.where(f"medium IS NULL OR medium NOT IN ({mediums_sql(cfg)})").select(
        "visitor_id", "visit_date", "source", "medium", "campaign")


def visitor_last_paid_touch(paid: DataFrame) -> DataFrame:
    """Each visitor's latest paid session (NULL visitor_id is one visitor).

    A session with an unknown time counts as the latest; same-instant sessions go to
    the smallest channel.  Written as a grouped ``min`` over a ranking struct rather
    than a window, so the partial aggregate collapses a very active visitor on the
    map side before the shuffle.
    """
    best = paid.groupBy("visitor_id").agg(F.expr(f"min({click_rank_sql(null_time_first=True)})").alias("_t"))
    return best.selectExpr("visitor_id", "_t.visit_date", "_t.utm_source", "_t.utm_medium", "_t.utm_campaign")
