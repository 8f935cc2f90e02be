"""Distinct visitors where counts can't be added up: across sources, days and channels.

Both reports first store a summary that can be merged: sketches of the visitors of each day and
source, or exact bitmaps of those of each day and channel.  Any period or level is then answered
from the summary, without the sessions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day
from adcredit.operators import touches
from adcredit.schemas import GRAIN, UTM
from adcredit.sources.storage import job_folder, materialize, store_columns
from adcredit.sources.tables import read_sessions, table_path

#: A sketch keeps up to 2**SKETCH_SIZE hashes.  Up to that many visitors it is exact; beyond, a count of
#: shared visitors is off by a 400th of all visitors of the two sources or less, in nineteen of twenty cases.
SKETCH_SIZE = 16


# ---------------------------------------------------------------- shared visitors

def source_sketches(sessions: DataFrame) -> DataFrame:
    """A Theta sketch of the visitors of each day and source."""
    known = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL AND source IS NOT NULL")
    return (known.groupBy(day("visit_date").alias("visit_date"), "source")
            .agg(F.expr(f"theta_sketch_agg(visitor_id, {SKETCH_SIZE})").alias("visitors")))


def shared_visitors(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Visitors that each two sources share from the ``first`` to the ``last`` day, by default all.

    Pairs are formed of sources, never of visitors.  Only the sources' names are broadcast for
    it; the result has about half their number squared as rows.
    """
    inside = (F.lit(True) if first is None else F.col("visit_date") >= F.lit(first)) & (F.lit(True) if last is None else F.col("visit_date") <= F.lit(last))
    whole = materialize(sketches.where(inside).groupBy("source").agg(F.expr(f"theta_union_agg(visitors, {SKETCH_SIZE})").alias("visitors")))
    a, b = (whole.select(F.col("source").alias(f"source_{x}"), F.col("visitors").alias(x)) for x in "ab")
    pairs = a.select("source_a").join(F.broadcast(b.select("source_b")), F.col("source_a") < F.col("source_b"))
    return (pairs.join(a, "source_a").join(b, "source_b")
            .selectExpr("source_a", "source_b", "CAST(theta_sketch_estimate(theta_intersection(a, b)) AS DOUBLE) AS shared_visitors"))


def channel_visitor_overlap(spark: SparkSession, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """How many visitors each two traffic sources have in common, from stored daily sketches."""
    stored = f"{job_folder(spark, 'source_sketches')}/daily"
    source_sketches(read_sessions(spark, table_path(folder, "sessions"))).write.parquet(stored)
    return shared_visitors(spark.read.parquet(stored), first, last)


# ---------------------------------------------------------------- exact visitors at any level

def number_visitors(grains: DataFrame) -> DataFrame:
    """A whole number for each ``visitor_id``.

    Visitors who first came on the same day through the same channel have numbers in a row, so
    the bitmaps of a day and channel are few and dense.
    """
    first = grains.where("visitor_id IS NOT NULL").groupBy("visitor_id").agg(F.min(F.struct(*GRAIN)).alias("first"))
    in_order = first.repartitionByRange("first", F.xxhash64("visitor_id")).sortWithinPartitions("first")
    return materialize(in_order.select("visitor_id", F.monotonically_increasing_id().alias("number")))


def visitor_bitmaps(sessions: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bitmaps of the paid visitors of each day and channel, one for each ``bucket`` of 64 visitor numbers.

    Most visitors of a day first came on another one, so larger bitmaps would be nearly empty.
    """
    grains = store_columns(touches.paid_sessions(sessions, cfg).select("visitor_id", day("visit_date").alias("visit_date"), *UTM).distinct(), "visitor_grains")
    return (grains.join(number_visitors(grains), "visitor_id", "left")
            .groupBy(*GRAIN, F.expr("number DIV 64").alias("bucket"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(number % 64 AS INT)))").alias("visitors")))


def count_at_levels(bitmaps: DataFrame) -> DataFrame:
    """Distinct visitors for all roll-ups of day and channel; columns outside a level are NULL.

    Each level is counted by itself, so that a task holds the groups of one level only.
    """
    def level(by_day: bool, depth: int) -> DataFrame:
        kept = GRAIN[:1] * by_day + UTM[:depth]
        keys = [F.lit(by_day).alias("by_day"), F.lit(depth).alias("channel_depth"), *kept]
        merged = bitmaps.groupBy(*kept, "bucket").agg(F.bit_or("visitors").alias("visitors"))
        counted = merged.groupBy(*keys).agg(F.coalesce(F.sum(F.bit_count("visitors")), F.lit(0)).cast("bigint").alias("visitors_count"))
        return counted.select("by_day", "channel_depth", *[F.col(c) if c in kept else F.lit(None).cast(bitmaps.schema[c].dataType).alias(c) for c in GRAIN], "visitors_count")

    return reduce(DataFrame.unionByName, [level(by_day, depth) for by_day in (True, False) for depth in range(len(UTM) + 1)])


def visitors_at_any_level(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct paid visitors by day or over all days, for all channels, a source, medium or campaign."""
    return count_at_levels(materialize(visitor_bitmaps(read_sessions(spark, table_path(folder, "sessions")))))
