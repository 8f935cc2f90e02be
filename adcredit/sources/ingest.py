"""Loading the raw exports into typed tables, keeping every row.

Each loader reads with the declared schema (so digit-only IDs stay text and times
stay without zone), writes Parquet, and checks the row count written against the
count read.  The read count comes from an ``Observation`` on the write itself, so
the source is scanned once; the written count is one aggregate over the new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adcredit.config import AD_FEEDS
from adcredit.sources.storage import job_folder
from adcredit.sources.tables import read_ad_spend, read_leads, read_sessions, table_path, tag_ad_feeds


class RowCountMismatch(RuntimeError):
    """The written table does not hold the rows that were read."""


def _counts(by: str | None, values: Sequence[str]) -> list:
    aggs = [F.count(F.lit(1)).alias("rows")]
    if by is not None:
        aggs += [F.count_if(F.col(by) == F.lit(v)).alias(f"rows_{v}") for v in values]
    return aggs


def write_checked(df: DataFrame, target: str, by: str | None = None, values: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` to a new folder ``target`` as Parquet and verifies the row counts.

    With ``by`` and ``values`` the counts are also checked per value of that column
    (e.g. per feed).  Raises :class:`RowCountMismatch` on any difference and returns
    the written table, read back.
    """
    obs = Observation("rows_read")
    df.observe(obs, *_counts(by, values)).write.mode("errorifexists").parquet(target)
    written = df.sparkSession.read.parquet(target)
    read_counts = dict(obs.get)
    written_counts = written.agg(*_counts(by, values)).first().asDict()
    if read_counts != written_counts:
        raise RowCountMismatch(f"{target}: read {read_counts}, wrote {written_counts}")
    return written


def load_sessions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Sessions export at ``source`` to the typed sessions table at ``target``."""
    return write_checked(read_sessions(spark, source), target)


def load_leads(spark: SparkSession, source: str, target: str) -> DataFrame:
    """CRM lead export at ``source`` to the typed leads table at ``target``."""
    return write_checked(read_leads(spark, source), target)


def load_ad_spend(spark: SparkSession, sources: dict[str, str], target: str) -> DataFrame:
    """Both platforms' spend exports to one spend table tagged by ``feed``, counts checked per feed."""
    feeds = {name: read_ad_spend(spark, path) for name, path in sources.items()}
    return write_checked(tag_ad_feeds(**feeds), target, by="feed", values=list(sources))


# ---------------------------------------------------------------- jobs over a data folder

def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Loads ``sessions`` from a data folder into a new typed table; returns the written rows."""
    return load_sessions(spark, table_path(folder, "sessions"), f"{job_folder(spark, 'ingest_sessions')}/sessions")


def ingest_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads ``leads`` from a data folder into a new typed table; returns the written rows."""
    return load_leads(spark, table_path(folder, "leads"), f"{job_folder(spark, 'ingest_leads')}/leads")


def ingest_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Loads both spend feeds from a data folder into one new spend table; returns the written rows."""
    sources = {name: table_path(folder, name) for name in AD_FEEDS}
    return load_ad_spend(spark, sources, f"{job_folder(spark, 'ingest_ad_spend')}/ad_spend")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGEST_SESSIONS_SQL = "SELECT * FROM sessions"

INGEST_LEADS_SQL = "SELECT * FROM leads"

INGEST_AD_SPEND_SQL = "SELECT 'vk_ads' AS feed, * FROM vk_ads UNION ALL SELECT 'ya_ads' AS feed, * FROM ya_ads"
