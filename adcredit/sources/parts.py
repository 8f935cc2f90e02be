"""Tables in parts, for jobs that keep results current batch by batch.

Rows are dealt into parts, for example by day or by a hash of the visitor.  A batch reads
and writes only the parts that it touches.  All tables of one folder change together: a
batch writes new folders, and one small file that names the live ones is then replaced in
one step.  A stop before that leaves the old state, and a batch that was applied is known
by its id, so running it again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.sources.storage import child_folders, read_text, write_text_atomic

MANIFEST = "_MANIFEST.json"

#: Folders that a part may grow to before they are written as one.
MOST_FOLDERS = 24


def by_hash(column: str, parts: int) -> Column:
    """Deals rows into so many parts by a hash of a column."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("string")


def by_day(column: str = "visit_date") -> Column:
    """One part for each day, and one for rows without any."""
    return F.coalesce(F.col(column).cast("date").cast("string"), F.lit("none"))


def parts_of(df: DataFrame, part: Column) -> list[str]:
    """The parts that a table's rows are in: as many as there are days or hash values."""
    return sorted(r.part for r in df.select(part.alias("part")).distinct().collect())


class PartTables:
    """The tables of one folder as they were when it was opened, and changes to them."""

    def __init__(self, spark: SparkSession, root: str, most_folders: int = MOST_FOLDERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_folders = most_folders
        text = read_text(spark, f"{self.root}/{MANIFEST}")
        self.state = json.loads(text) if text else {"batches": [], "tables": {}}

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.state["batches"]

    def folders(self, table: str) -> dict[str, list[str]]:
        """The live folders of each part of a table."""
        return self.state["tables"].setdefault(table, {})

    def read(self, table: str, schema, parts: Sequence[str] | None = None) -> DataFrame:
        """Rows of the given parts (None: all); no other part's files are opened."""
        live = self.folders(table)
        paths = [f"{folder}/part={p}" for p in (live if parts is None else parts) for folder in live.get(p, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, table: str, df: DataFrame, part: Column) -> tuple[str, list[str]]:
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        # Rebalancing gathers a part's rows in few files, and still splits a very large part.
        df.withColumn("part", part).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
        return folder, [name.removeprefix("part=") for name in child_folders(self.spark, folder) if name.startswith("part=")]

    def append(self, table: str, df: DataFrame, part: Column) -> DataFrame:
        """Adds rows and returns them, as stored where possible; a part in too many folders is written again as one."""
        added = df
        live = self.folders(table)
        full = [p for p, folders in live.items() if len(folders) >= self.most_folders]
        if full:
            df = df.unionByName(self.read(table, df.schema, full))
        folder, written = self._write(table, df, part)
        for p in written:
            live[p] = [folder] if p in full else [*live.get(p, []), folder]
        return added if full else self.spark.read.schema(added.schema).parquet(folder).select(*added.columns)

    def replace(self, table: str, df: DataFrame, part: Column, parts: Sequence[str]) -> None:
        """Puts ``df`` in place of all rows of the given parts."""
        folder, written = self._write(table, df, part)
        live = self.folders(table)
        for p in parts:
            live.pop(p, None)
        live.update({p: [folder] for p in written})

    def commit(self, batch_id: str) -> None:
        """Makes the changes live, as the result of one batch."""
        self.state["batches"].append(batch_id)
        write_text_atomic(self.spark, f"{self.root}/{MANIFEST}", json.dumps(self.state))
