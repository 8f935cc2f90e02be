"""Where jobs write tables, and atomic publication of whole tables.

Jobs that write take their output folder from the caller.  The report-style entry
points, which only get a data folder, write under the shared folder the cluster
names in ``spark.checkpoint.dir``; a local session without that setting gets a fresh
temporary folder, a cluster session gets an error instead.

A published table is a folder of immutable versions plus a small ``_CURRENT`` file
naming the live version.  A run writes a new version completely, then replaces the
pointer with one atomic file rename, so readers and reruns see either the old or
the new table, never a partial or doubled one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    When it is unset on a local master a fresh temporary folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="adcredit-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and returns it read back.

    For intermediates that one plan would otherwise compute several times (Spark
    does not share a subplan between branches of a query).  The reliable checkpoint
    also cuts the lineage, so a lost executor re-reads the stored files instead of
    re-running the joins behind them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/adcredit/{job}/{uuid.uuid4().hex}"


def store_columns(df: DataFrame, job: str) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: far smaller for tables of many repeated texts.

    The rows come back in no order, and dealt anew by file size.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file on any Hadoop file system, or None if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Replaces a small text file in one step: write a sibling file, then rename over it."""
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    # FileContext.rename with OVERWRITE replaces the target atomically where the store allows it.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_kind = jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
    opts = jvm.java.lang.reflect.Array.newInstance(rename_kind, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, p, opts)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Name of the live version of a published table, or None before the first publish."""
    text = read_text(spark, f"{table}/{POINTER}")
    return text.strip() if text else None


def new_version(label: str) -> str:
    """A version name no other run uses: a readable label plus a random suffix."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, table: str, version: str) -> str:
    """Writes ``df`` as a new version folder of ``table`` without making it live."""
    path = f"{table}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(df: DataFrame, table: str, label: str = "run") -> str:
    """Writes ``df`` as a new version of ``table`` and then makes it the live version.

    Each call writes a folder of its own, so a rerun after a stop never sees or
    touches a half-written version; the pointer only moves once the write is done.
    """
    version = new_version(label)
    path = write_version(df, table, version)
    write_text_atomic(df.sparkSession, f"{table}/{POINTER}", version)
    return path


def read_published(spark: SparkSession, table: str) -> DataFrame | None:
    """The live version of a published table, or None before the first publish."""
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table}/v={v}")

