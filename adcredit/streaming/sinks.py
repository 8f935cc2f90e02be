"""Exactly-once upserts of streaming results into published tables.

``foreachBatch`` hands each micro-batch to :class:`KeyedTable`, which merges the
batch's rows into the live version by key (NULL keys equal) and publishes the
result as a new version named after the batch id.  Spark replays a failed batch
with the same id and data, and a batch whose id is not above the live version's is
skipped, so restarts neither lose nor double rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.sources.storage import current_version, new_version, read_text, write_text_atomic, write_version


def version_batch(version: str | None) -> int:
    """Micro-batch id recorded in a version name ``b<id>-<suffix>``, or -1."""
    if not version:
        return -1
    return int(version.split("-", 1)[0][1:])


class KeyedTable:
    """A published table kept current from a stream of keyed updates."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def read(self) -> DataFrame | None:
        v = current_version(self.spark, self.path)
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replaces the rows whose keys appear in ``updates`` and adds new keys."""
        live = current_version(self.spark, self.path)
        if batch_id <= version_batch(live):
            return
        if live is None:
            merged = updates
        else:
            stored = self.spark.read.parquet(f"{self.path}/v={live}")
            cond = [stored[k].eqNullSafe(updates[k]) for k in self.keys]
            merged = stored.join(updates, on=cond, how="left_anti").unionByName(updates.select(*stored.columns))
        version = new_version(f"b{batch_id}")
        write_version(merged, self.path, version)
        write_text_atomic(self.spark, f"{self.path}/_CURRENT", version)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the merge reads it twice
        try:
            self.upsert(batch, batch_id)
        finally:
            batch.unpersist()


class DailyVisitors:
    """Distinct visitors per day, kept current from a stream of (``visit_date``, ``visitor_id``).

    The pairs seen so far are a table with a folder per batch, partitioned by day.  A batch
    reads only the days that it touches, adds the pairs that are new, and counts those days
    again.  A manifest names the folder of each batch; a replayed batch gets a new folder
    and ignores what its first attempt wrote.
    """

    PAIRS = "visitor_id string, visit_date date"

    def __init__(self, spark: SparkSession, path: str, count_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = count_column
        self.counts = KeyedTable(spark, f"{self.path}/counts", ["visit_date"])

    def read(self) -> DataFrame | None:
        return self.counts.read()

    def _pairs(self, folders: Sequence[str], days: DataFrame) -> DataFrame:
        """Stored pairs of the given days; other days' partitions are not read."""
        if not folders:
            return self.spark.createDataFrame([], self.PAIRS)
        known = [r.visit_date for r in days.collect()]  # at most one row per calendar day
        inside = F.col("visit_date").isin([d for d in known if d is not None])
        return (self.spark.read.schema(f"{self.PAIRS}, batch string").option("basePath", f"{self.path}/pairs").parquet(*folders)
                .where(inside | F.col("visit_date").isNull() if None in known else inside).drop("batch"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= version_batch(current_version(self.spark, self.counts.path)):
            return
        pairs = batch.select("visitor_id", "visit_date").distinct().persist()
        try:
            days = pairs.select("visit_date").distinct()
            manifest = json.loads(read_text(self.spark, f"{self.path}/_PAIRS.json") or "{}")
            before = {k: folder for k, folder in manifest.items() if int(k) < batch_id}
            stored = self._pairs(list(before.values()), days).selectExpr("visitor_id AS _v", "visit_date AS _d")
            folder = f"{self.path}/pairs/batch={new_version(f'b{batch_id}')}"
            (pairs.join(stored, F.expr("visitor_id <=> _v AND visit_date <=> _d"), "left_anti")
             .write.partitionBy("visit_date").parquet(folder))
            after = {**before, str(batch_id): folder}
            write_text_atomic(self.spark, f"{self.path}/_PAIRS.json", json.dumps(after))
            counted = self._pairs(list(after.values()), days).groupBy("visit_date").agg(F.count("visitor_id").alias(self.column))
            self.counts(counted, batch_id)
        finally:
            pairs.unpersist()
