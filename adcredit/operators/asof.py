"""Backward as-of join: each lead row with the best paid click at or before it.

Spark has no as-of join, and joining every lead with every earlier click of its
visitor and then ranking forms leads x clicks rows per visitor, which is quadratic
for a bot or a shared proxy ID.  This operator never forms pairs.  It cuts time into
fixed slices (``bucket_seconds``) and answers each lead from two parts:

1. *Inside its slice.*  Clicks and leads are unioned and sorted per
   (visitor, slice); a running ``min`` of the click ranking struct gives every lead
   the best click at or before it within the slice.  The largest sort is one
   visitor's traffic in one slice, so a hot visitor is spread over many tasks.
2. *Earlier slices.*  Clicks are pre-aggregated to the best click per
   (visitor, slice) with a partial aggregate (map-side combine), then a running
   ``min`` per visitor over slice order carries the best click of all earlier
   slices to each slice that holds a lead.  That table has one row per visitor and
   non-empty slice, bounded by the time span rather than by traffic.

The winner is the smaller of the two, compared as ranking structs (see
:func:`adcredit.functions.columns.click_rank`): latest time, then the smallest
(source, medium, campaign) with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import click_rank_sql, epoch_micros_sql, q

# Rows that can never match (NULL visitor or time) are spread over this many
# synthetic slices so they do not pile up in one window partition.
_UNMATCHABLE_SPREAD = 4096


def attach_last_click(left: DataFrame, clicks: DataFrame, *, time_col: str = "created_at",
                      key: str = "visitor_id", cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``_click``, the ranking struct of the best click at or before ``time_col``.

    ``left`` keeps all its rows and columns; ``_click`` is NULL when the row has a
    NULL key or time, or no click of its key at or before it.  ``clicks`` needs
    ``key`` (a string), ``visit_date`` and ``utm_source/medium/campaign``; clicks with a
    NULL key or time never win.
    """
    slice_us = int(cfg.bucket_seconds) * 1_000_000
    left_cols = left.columns
    k, t = q(key), q(time_col)

    # Spark 4.1 takes the union of two inputs shuffled by one key as still dealt by that key, even
    # where adaptive execution has merged their partitions differently, and then windows miss
    # rows.  A computed key on one side makes it shuffle the union.
    c = clicks.where(f"{k} IS NOT NULL AND visit_date IS NOT NULL").selectExpr(
        f"concat({k}, '') AS {k}",
        f"CAST(floor({epoch_micros_sql('visit_date')} / {slice_us}) AS BIGINT) AS _b",
        "visit_date AS _t",
        "0 AS _kind",
        f"{click_rank_sql()} AS _k",
    )

    ok = f"({k} IS NOT NULL AND {t} IS NOT NULL)"
    spread = f"-1 - pmod(xxhash64({', '.join(q(x) for x in left_cols)}), {_UNMATCHABLE_SPREAD})"
    lrows = left.selectExpr(
        *[q(x) for x in left_cols],
        f"CASE WHEN {ok} THEN CAST(floor({epoch_micros_sql(time_col)} / {slice_us}) AS BIGINT)"
        f" ELSE {spread} END AS _b",
        f"{t} AS _t",
        "1 AS _kind",
        f"{ok} AS _ok",
    )

    # Part 1: best click inside the lead's own slice, clicks ordered before leads at equal times.
    in_slice = Window.partitionBy(key, "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_in = (c.unionByName(lrows, allowMissingColumns=True)
               .withColumn("_in", F.min("_k").over(in_slice))
               .where("_kind = 1"))

    # Part 2: best click of all earlier slices.  Per-slice best clicks (kind 1) and
    # the slices holding leads (kind 0) are reduced by one partial aggregate, then a
    # running min per visitor in slice order carries earlier slices forward; lead
    # slices sort before click slices of the same number, so they see only earlier ones.
    slices = c.selectExpr(k, "_b", "1 AS _kind", "_k").unionByName(
        lrows.where("_ok").selectExpr(k, "_b", "0 AS _kind", "CAST(NULL AS " + c.schema["_k"].dataType.simpleString()
                                      + ") AS _k"))
    earlier = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prev = (slices.groupBy(key, "_b", "_kind").agg(F.min("_k").alias("_k"))
            .withColumn("_prev", F.min("_k").over(earlier))
            .where("_kind = 0")
            .selectExpr(k, "_b", "_prev"))

    return with_in.join(prev, on=[key, "_b"], how="left").selectExpr(
        *[q(x) for x in left_cols], "CASE WHEN _ok THEN least(_in, _prev) END AS _click")
