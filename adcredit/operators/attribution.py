"""Last-paid-click attribution of leads, built on the as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit import schemas
from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import days_between_sql, sort_keys
from adcredit.operators.asof import attach_last_click
from adcredit.operators.touches import visitor_last_paid_touch

WINNER_COLUMNS = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]


def credited_lead_rows(leads: DataFrame, paid: DataFrame,
                       cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every leads row with ``_click``: its winning paid click, or NULL when none.

    A row's eligible clicks are paid sessions of its (non-NULL) visitor at or before
    its ``created_at``; the latest wins, same-instant ties go to the smallest channel.
    """
    return attach_last_click(leads.select(*schemas.LEAD_COLUMNS), paid, cfg=cfg)


def attributed_leads(rows: DataFrame) -> DataFrame:
    """One row per attributed lead_id (NULL is one id) from :func:`credited_lead_rows`.

    Among rows sharing a lead_id the latest winning click wins, then the smallest
    (created_at, amount, closing_reason, status_id, visitor_id), NULLs last.  A grouped ``min``
    over an ordering struct keeps this a partial aggregate, so repeated IDs are
    combined before the shuffle.
    """
    pick = ("min(named_struct('a', _click._neg_us, "
            "'b0', created_at IS NULL, 'b', created_at, 'c0', amount IS NULL, 'c', amount, "
            "'d0', closing_reason IS NULL, 'd', closing_reason, 'e0', status_id IS NULL, 'e', status_id, "
            "'f', visitor_id, 'k', _click))")
    best = rows.where("_click IS NOT NULL").groupBy("lead_id").agg(F.expr(pick).alias("p"))
    return best.selectExpr(
        "lead_id", "p.f AS visitor_id", "p.b AS created_at", "p.c AS amount",
        "p.d AS closing_reason", "p.e AS status_id",
        *[f"p.k.{c} AS {c}" for c in WINNER_COLUMNS],
    )


def lead_groups(rows: DataFrame) -> DataFrame:
    """Distinct (lead_id, created_at) with a credited row, and their winning click.

    ``_click`` is the best click over the group's rows; ``days_to_lead`` is the
    fractional day count from that click to ``created_at``.
    """
    g = (rows.where("_click IS NOT NULL")
         .groupBy("lead_id", "created_at")
         .agg(F.min("_click").alias("_click")))
    return g.selectExpr(
        "lead_id", "created_at", "_click", "_click.visit_date AS last_click",
        f"{days_between_sql('_click.visit_date', 'created_at')} AS days_to_lead",
    )


def non_converter_last_touch(paid: DataFrame, converters: DataFrame) -> DataFrame:
    """Latest paid session of each visitor who is not among ``converters``.

    ``converters`` holds a ``visitor_id`` column.  A NULL visitor never equals a
    converter, so the NULL-visitor touch is kept only when there is no converter at
    all (the SQL ``NOT IN`` rule); that check is a join on a one-row flag.  Converters are
    made distinct first, so each map task sends a visitor with many leads once.
    """
    touch = visitor_last_paid_touch(paid)
    kept = touch.join(converters.select("visitor_id").where("visitor_id IS NOT NULL").distinct(),
                      on="visitor_id", how="left_anti")
    any_converter = converters.selectExpr("1 AS _any").limit(1)
    flagged = kept.selectExpr("*", "CASE WHEN visitor_id IS NULL THEN 1 END AS _any")
    return (flagged.join(F.broadcast(any_converter), on="_any", how="left_anti")
            .drop("_any"))


def detail_rows(attributed: DataFrame, non_converters: DataFrame) -> DataFrame:
    """Attribution detail: attributed leads plus non-converters padded with typed NULLs."""
    pad = non_converters.selectExpr(
        "visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign",
        "CAST(NULL AS STRING) AS lead_id", "CAST(NULL AS TIMESTAMP_NTZ) AS created_at",
        "CAST(NULL AS INT) AS amount", "CAST(NULL AS STRING) AS closing_reason",
        "CAST(NULL AS BIGINT) AS status_id",
    )
    return attributed.select(*schemas.DETAIL_COLUMNS).unionByName(pad)


def detail_order() -> list:
    """Detail sort: amount descending, then click time, channel and IDs, NULLs last."""
    return sort_keys([("amount", True), ("visit_date", False), ("utm_source", False), ("utm_medium", False),
                      ("utm_campaign", False), ("visitor_id", False), ("lead_id", False)])
