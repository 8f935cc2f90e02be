"""Documents as Arrow batches: what the operators with Python tasks share.

A task sees its rows as a stream of Arrow batches and works on a few megabytes of text
at a time, so its memory depends neither on the partition nor on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adcredit.sources.tables import table_path

#: Texts handed on together hold at most this many bytes, unless a single one is longer.
GROUP_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the input folder."""
    return spark.read.parquet(table_path(folder, name))


def utf8_groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch as UTF-8 in small groups, each with its first row; null is empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    first, held = 0, 0
    for row, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > GROUP_BYTES:
            yield first, texts.slice(first, row - first).to_pylist()
            first, held = row, 0
        held += size
    if first < len(texts):
        yield first, texts.slice(first).to_pylist()


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], dict[str, pa.Array]], schema: str,
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` with the columns that ``work`` makes of the texts.

    ``work`` gets a list of UTF-8 texts and returns an Arrow array of as many values for
    each column of ``schema``, a DDL string.
    """
    rows = docs.select(*keep, text)
    out = StructType([*rows.select(*keep).schema.fields, *StructType.fromDDL(schema).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in utf8_groups(batch, text):
                made = work(texts)
                kept = [batch.column(c).slice(first, len(texts)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *made.values()], names=[*keep, *made])

    return rows.mapInArrow(run, out)


def keep_texts(docs: DataFrame, work: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``work`` gives true, with all columns as they were."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in utf8_groups(batch):
                yield batch.slice(first, len(texts)).filter(work(texts))

    return docs.mapInArrow(run, docs.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one of ``folds`` fixed parts of a corpus; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def _thinned(rows: DataFrame, counts: dict[object, int], per_label: int, *key: str) -> DataFrame:
    """About 1.3 times ``per_label`` rows of each ``label``, or all if there are fewer, by a hash of ``key``."""
    steps = 1 << 30
    chance = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(steps, 1 + int(1.3 * steps * per_label / n)))])
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(steps)) < chance[F.col("label")])


def _label_counts(rows: DataFrame, *key: str) -> dict[object, int]:
    """About how many different keys each ``label`` has."""
    return {r.label: r.n for r in rows.groupBy("label").agg(F.approx_count_distinct(F.xxhash64(*key)).alias("n")).collect()}


def sample_by_label(docs: DataFrame, labels: DataFrame | None, per_label: int) -> dict[object, list[bytes]]:
    """A bounded sample of labelled texts, for fitting a classifier.

    ``docs`` has ``doc_id`` and ``text``; ``label`` is a column of it or, by ``doc_id``, of
    ``labels``.  At most ``per_label`` whole texts for each label, chosen by a hash of id and text.
    Equal rows count as one, so neither repeated nor missing ids let more come to the driver.
    Rows with a null label or a text without characters are left out.
    """
    if labels is None:
        rows = docs.where("label is not null")
    else:
        # Labels are thinned before the join too, so it sends a small table to the documents.
        marked = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
        counts = _label_counts(marked, "doc_id")
        if not counts:
            return {}
        rows = docs.join(F.broadcast(_thinned(marked, counts, per_label, "doc_id").distinct()), "doc_id")
    rows = rows.where("length(text) > 0").select("doc_id", "label", "text")
    counts = _label_counts(rows, "doc_id", "text")
    if not counts:
        return {}
    chosen = _thinned(rows, counts, per_label, "doc_id", "text").distinct().collect()
    found: dict[object, list[bytes]] = {label: [] for label in sorted(counts)}
    for row in sorted(chosen, key=lambda r: xxhash.xxh64_intdigest(f"{r.doc_id} {r.text}")):
        if len(found[row.label]) < per_label:
            found[row.label].append(row.text.encode())
    return found
