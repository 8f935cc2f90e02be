"""Sequences of traffic sources that many buyers passed through before their first purchase."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import is_purchase
from adcredit.operators import touches
from adcredit.operators.running import slice_sql
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

#: A path is frequent if this share of all buyers took it, and at least so many of them.
LEAST_SHARE = 0.05
LEAST_BUYERS = 2
ROWS_OUT = 5000


def shortened(sources: Iterable[str], longest: int) -> list[str]:
    """A part of a journey that contains the same paths of up to ``longest`` sources as the whole.

    A visit is only needed if some path that short ends there for the first time.  ``due`` has the
    length of the shortest such path for each source, if it came next.  So a shared computer that
    switches between the same sources all day keeps a few visits.
    """
    kept: list[str] = []
    due: dict[str, int] = {}
    shortest = 1  # for sources that didn't come yet
    for source in sources:
        length = due.get(source, shortest)
        if length > longest or (kept and kept[-1] == source):
            continue
        kept.append(source)
        due = {other: min(n, length + 1) for other, n in due.items()}
        due[source] = length + 1
    return kept


def journeys(clicks: DataFrame, longest: int) -> DataFrame:
    """``sources`` of each ``visitor_id`` in order, shortened in time slices first and then as a whole."""
    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            made = []
            for key, group in groupby(stream, key=lambda row: row[:len(keys)]):
                made.append((*key, shortened((s for row in group for s in row[-1]), longest)))
                if len(made) == ROWS_OUT:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names=names)
                    made = []
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True) if made else [[]] * len(types), types, strict=True)], names=names)

        names, types = [*keys, "sources"], [{"visitor_id": pa.string(), "slice": pa.int64()}[k] for k in keys] + [pa.list_(pa.string())]
        return rows.mapInArrow(run, ", ".join(f"{k} {'string' if k == 'visitor_id' else 'long'}" for k in keys) + ", sources array<string>")

    in_slice = (clicks.repartition("visitor_id", "slice").sortWithinPartitions("visitor_id", "slice", "visit_date", "source")
                .select("visitor_id", "slice", F.array("source").alias("sources")))
    slices = joined(in_slice, ["visitor_id", "slice"]).repartition("visitor_id").sortWithinPartitions("visitor_id", "slice")
    return joined(slices.select("visitor_id", "sources"), ["visitor_id"])


def frequent_paths(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paths of two or more sources in the journeys of at least ``LEAST_SHARE`` of all buyers.

    A journey has the sources of a buyer's paid clicks up to the first purchase.  A path may leave
    out sources between its own.  ``path``, the ``buyers`` who took it and their ``share``.
    """
    spark = t.sessions.sparkSession
    sales = (t.leads.where(is_purchase(cfg=cfg)).where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
             .groupBy("visitor_id").agg(F.min("created_at").alias("bought")))
    clicks = materialize(touches.paid_sessions(t.sessions, cfg).where("utm_source IS NOT NULL").join(materialize(sales), "visitor_id").where("visit_date <= bought")
                         .selectExpr("visitor_id", slice_sql("visit_date", cfg.bucket_seconds), "visit_date", "utm_source AS source").distinct())
    by_length = clicks.groupBy("visitor_id").agg(F.count("*").alias("clicks")).groupBy("clicks").agg(F.count("*").alias("buyers")).orderBy(F.desc("clicks"))
    buyers = by_length.agg(F.sum("buyers")).first()[0] or 0
    least = max(LEAST_BUYERS, ceil(LEAST_SHARE * buyers - 1e-6))
    if buyers < least:
        return spark.createDataFrame([], "path array<string>, buyers long, share double")
    # No frequent path is longer than the journeys of so many buyers.
    seen = longest = 0
    for row in by_length.toLocalIterator():
        seen, longest = seen + row.buyers, row.clicks
        if seen >= least:
            break
    sequences = materialize(journeys(clicks, longest).select(F.transform("sources", lambda s: F.array(s)).alias("sequence")))
    mined = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    return mined.where("size(sequence) > 1").select(F.flatten("sequence").alias("path"), F.col("freq").alias("buyers"), (F.col("freq") / buyers).alias("share"))


def frequent_channel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of traffic sources that buyers often pass through before their first purchase."""
    return frequent_paths(MarketingTables.load(spark, folder))
