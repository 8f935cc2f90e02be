"""Exact continuous percentiles without gathering all values in one task.

``percentile_cont`` at q sorts the n values and interpolates linearly between the
values at zero-based positions floor(r) and ceil(r), r = q * (n - 1).  Spark's
``percentile`` aggregate is exact but keeps every distinct value of a group in one
buffer, merged by one task, so it does not survive a large input.

Here the target positions are found by narrowing, never by sorting a whole group:

1. every value gets two order-preserving keys, log-spaced in ``1 + |value|``: a
   coarse one (256 per doubling, about 0.3% of the value wide) and a fine one
   (2^24 per doubling).  Values are counted per coarse key with a partial
   aggregate; a running sum over that table (a few thousand rows per group) gives
   each coarse key its rank range, and each target rank is passed to the coarse key
   that holds it, as an offset inside it;
2. only inside those coarse keys, values are counted per fine key and a running sum
   (at most 65,536 rows per coarse key) passes each target on to its fine key;
3. only inside those fine keys, values are counted per distinct value and a running
   sum in value order finds the value at each target rank;
4. the two values around each rank are interpolated.

A fine key spans 2^-24 of a doubling, so even when a third of all values sit in one
coarse key (for example lags of a few minutes), the last sort holds only the
distinct values of a sliver of it.  The narrow (group, value, keys) table is read
by every step, so it is stored once in the shared checkpoint folder rather than
computed again from the input's plan; so are the small tables that link the steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.sources.storage import materialize

# Keys per doubling of (1 + |value|) at the coarse and the fine level.
_COARSE_PER_OCTAVE = 2 ** 8
_FINE_PER_OCTAVE = 2 ** 24


def value_key(v: Column, per_octave: int = _COARSE_PER_OCTAVE) -> Column:
    """Order-preserving log-spaced key of a double, ``per_octave`` keys per doubling."""
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(float(per_octave)))
    return F.when(v < 0, -mag - 1).otherwise(mag).cast("bigint")


def _target(quantile: Column, side: Column, offset: Column, frac: Column) -> Column:
    return F.struct(quantile.alias("quantile"), side.alias("side"), offset.alias("offset"), frac.alias("frac"))


def _group_targets(quantiles: Sequence[float]) -> Column:
    """Targets of a group of ``_n`` values: for each quantile the ranks around it."""
    items = []
    for q in quantiles:
        r = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        frac = r - F.floor(r)
        for side, rank in ((0, F.floor(r)), (1, F.ceil(r))):
            items.append(_target(F.lit(float(q)), F.lit(side), rank.cast("bigint"), frac))
    return F.array(*items)


def _narrow(counts: DataFrame, within: list[str], key: str, wanted: DataFrame) -> DataFrame:
    """Passes each wanted offset to the ``key`` row of ``counts`` that holds it.

    ``counts`` has ``within + [key, "_cnt"]``; ``wanted`` has ``within + ["_want"]``.
    A running sum of counts in ``key`` order inside each ``within`` group gives each
    row its offset range [start, end); the result has ``within + [key, "_want"]``
    with offsets made relative to the row.
    """
    upto = Window.partitionBy(*within).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = (counts.join(wanted, on=within)
              .withColumn("_end", F.sum("_cnt").over(upto))
              .withColumn("_start", F.col("_end") - F.col("_cnt")))
    inside = F.filter("_want", lambda t: (t["offset"] >= F.col("_start")) & (t["offset"] < F.col("_end")))
    moved = F.transform(inside, lambda t: _target(t["quantile"], t["side"], t["offset"] - F.col("_start"),
                                                  t["frac"]))
    return ranged.select(*within, key, moved.alias("_want")).where(F.size("_want") > 0)


def exact_percentiles(values: DataFrame, value: str, quantiles: Sequence[float],
                      by: Sequence[str] = (), *, stored: bool = False) -> DataFrame:
    """Continuous percentiles of ``value`` per group ``by``: columns ``*by, quantile, value``.

    NULL values are skipped and NULL group keys form groups of their own.  Groups
    without values produce no rows; use :func:`percentiles_or_null` for a
    one-row-per-quantile global result.  ``stored`` says that ``values`` is already
    stored (checkpointed or a table), so it is read several times instead of stored
    again.
    """
    group_cols = list(by)
    # One struct key: struct equality treats NULL fields as equal, so NULL groups join.
    g = [F.struct(*group_cols).alias("_g")] if group_cols else [F.lit(0).alias("_g")]
    v = (values.where(F.col(value).isNotNull())
         .select(*g, F.col(value).cast("double").alias("_v"))
         .withColumn("_k1", value_key(F.col("_v"), _COARSE_PER_OCTAVE))
         .withColumn("_k2", value_key(F.col("_v"), _FINE_PER_OCTAVE)))
    if not stored:
        v = materialize(v)

    # The coarse counts and the targets of each level are small (groups x keys and
    # groups x targets) but each is read twice, so each is stored once.
    coarse = materialize(v.groupBy("_g", "_k1").agg(F.count(F.lit(1)).alias("_cnt")))
    groups = (coarse.groupBy("_g").agg(F.sum("_cnt").alias("_n"))
              .select("_g", _group_targets(quantiles).alias("_want")))
    want1 = materialize(_narrow(coarse, ["_g"], "_k1", groups))

    fine = (v.join(want1.select("_g", "_k1"), on=["_g", "_k1"], how="left_semi")
            .groupBy("_g", "_k1", "_k2").agg(F.count(F.lit(1)).alias("_cnt")))
    want2 = materialize(_narrow(fine, ["_g", "_k1"], "_k2", want1))

    exact = (v.join(want2.select("_g", "_k1", "_k2"), on=["_g", "_k1", "_k2"], how="left_semi")
             .groupBy("_g", "_k1", "_k2", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    hits = _narrow(exact, ["_g", "_k1", "_k2"], "_v", want2)

    picked = hits.select("_g", "_v", F.explode("_want").alias("_t"))
    ends = picked.groupBy("_g", F.col("_t.quantile").alias("quantile")).agg(
        F.max(F.when(F.col("_t.side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_t.side") == 1, F.col("_v"))).alias("_hi"),
        F.max("_t.frac").alias("_frac"),
    )
    return ends.select(*[F.col(f"_g.{c}").alias(c) for c in group_cols], "quantile",
                       (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value"))


def percentiles_or_null(values: DataFrame, value: str, quantiles: Sequence[float], *,
                        stored: bool = False) -> DataFrame:
    """Global percentiles, one row per quantile; ``value`` is NULL when there are no values."""
    base = values.sparkSession.createDataFrame([(float(q),) for q in quantiles], "quantile double")
    found = exact_percentiles(values, value, quantiles, (), stored=stored)
    return base.join(found, on="quantile", how="left")


#: Shares at which the sketch is read; the two that matter depend on the number of values.
SKETCH_STEPS = 2000


def approx_percentile(df: DataFrame, column: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row with ``value``, a continuous percentile from a sketch; NULL without values.

    ``percentile_approx`` keeps a summary of fixed size per task and merges them, but it
    returns one of the values.  With few values the neighbours lie far apart, so the two
    next to the wanted rank are read from the sketch and interpolated.
    """
    shares = F.array(*[F.lit(i / SKETCH_STEPS) for i in range(SKETCH_STEPS + 1)])
    sketch = df.agg(F.count(column).alias("n"), F.percentile_approx(column, shares, accuracy).alias("at"))
    rank = q * (F.col("n") - 1)
    near = lambda r: F.element_at("at", (F.round((r + 0.5) / F.col("n") * SKETCH_STEPS) + 1).cast("int"))
    low, high = near(F.floor(rank)), near(F.ceil(rank))
    return sketch.select(F.when(F.col("n") > 0, low + (high - low) * (rank - F.floor(rank))).alias("value"))
