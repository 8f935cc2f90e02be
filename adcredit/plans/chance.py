"""How far revenue and return on spend could differ by chance alone.

A bootstrap draws the visitors anew thousands of times.  Here each visitor is drawn a number of
times that follows the Poisson distribution and comes from a hash of the visitor and the redraw,
so all redraws are made in one pass over the sales, and a repeated task gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import is_purchase
from adcredit.operators import attribution as attr
from adcredit.operators import metrics, touches
from adcredit.plans.funnel import daily_funnel
from adcredit.schemas import UTM
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

#: With 2,000 redraws a bound of 2.5% lies between 1.8% and 3.2% in nineteen of twenty cases.
REDRAWS = 2000
LOW, HIGH = 0.025, 0.975
#: Chance of being drawn at most 0, 1, 2 ... times, up to where it can't be told from 1.
_DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 18)]))
#: Sources whose redraws a task holds at once, and visitors that it draws together.
HELD_SOURCES = 500
TOGETHER = 256


def times_drawn(seeds: np.ndarray, redraws: int) -> np.ndarray:
    """How often each visitor is drawn in each redraw, from one 64-bit hash for each."""
    mixed = seeds.view(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(_DRAWN, (mixed ^ mixed >> np.uint64(31)) / 2.0**64, side="right")


def redrawn_sums(amounts: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """``source``, ``redraw`` and ``total``: the sum of ``amount`` over redrawn visitors.

    ``amounts`` has a row for each ``source`` and ``visitor_id``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            held = list(totals)
            return pa.RecordBatch.from_arrays(
                [pa.array([s for s in held for _ in range(redraws)], pa.string()), pa.array(np.tile(np.arange(redraws, dtype=np.int32), len(held))),
                 pa.array(np.concatenate([np.empty(0), *totals.values()]))], names=["source", "redraw", "total"])

        for batch in batches:
            for part in (batch.slice(i, TOGETHER) for i in range(0, len(batch), TOGETHER)):
                drawn = times_drawn(part.column("seed").to_numpy(), redraws)
                amount, sources = part.column("amount").to_numpy(), np.array(part.column("source").to_pylist(), object)
                for source in set(sources.tolist()):
                    mine = np.array([s == source for s in sources])
                    totals[source] = totals.get(source, 0.0) + amount[mine] @ drawn[mine]
                if len(totals) > HELD_SOURCES:
                    yield rows()
                    totals.clear()
        yield rows()

    seeded = amounts.select("source", F.xxhash64("visitor_id").alias("seed"), F.col("amount").cast("double").alias("amount"))
    return seeded.mapInArrow(run, "source string, redraw int, total double").groupBy("source", "redraw").agg(F.sum("total").alias("total"))


def revenue_ranges(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, cost and return of each source, each with the range in which 95% of all redraws lie.

    Only sales that the daily funnel counts take part, which needs a fully named channel.
    """
    paid = touches.paid_sessions(t.sessions, cfg)
    sales = attr.attributed_leads(attr.credited_lead_rows(t.leads, paid, cfg)).where(is_purchase(cfg=cfg))
    named = sales.where(" AND ".join(f"{c} IS NOT NULL" for c in UTM)).where("amount IS NOT NULL")
    by_visitor = named.groupBy(F.col("utm_source").alias("source"), "visitor_id").agg(F.sum("amount").alias("amount"))
    bounds = redrawn_sums(by_visitor).groupBy("source").agg(
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY total)").alias(name) for name, q in (("revenue_low", LOW), ("revenue_high", HIGH))])
    totals = metrics.with_unit_costs(metrics.rollup_funnel(daily_funnel(t, cfg), ["utm_source"]))
    gain = lambda bound: F.try_divide((F.col(bound) - F.col("total_cost")) * 100.0, F.col("total_cost"))
    return (totals.join(materialize(bounds), F.col("utm_source") == F.col("source"), "left")
            .select("utm_source", "revenue", "revenue_low", "revenue_high", "total_cost", "roi",
                    gain("revenue_low").alias("roi_low"), gain("revenue_high").alias("roi_high")))


def funnel_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Range of chance around each traffic source's revenue and return on spend."""
    return revenue_ranges(MarketingTables.load(spark, folder))
