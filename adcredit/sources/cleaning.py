"""One spelling for each UTM value, so that misspelt channels stop losing visitors."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit import schemas
from adcredit.sources.storage import job_folder
from adcredit.sources.tables import read_sessions, table_path

#: Days that the sessions table covers.
FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 5, 31)
CLEANED = ("source", "medium", "campaign")


def one_spelling(value: str | None) -> str | None:
    """Without white space at the ends, in lower case and composed Unicode; None if nothing is left."""
    return None if value is None else unicodedata.normalize("NFC", value.strip().lower()) or None


def rejection(first: dt.date, last: dt.date):
    """Why a session can't be used, or NULL."""
    day = F.col("visit_date").cast("date")
    return (F.when(F.col("visitor_id").isNull(), "no visitor").when(F.col("visit_date").isNull(), "no time")
            .when((day < F.lit(first)) | (day > F.lit(last)), "outside the period"))


def clean_utm(sessions: DataFrame) -> DataFrame:
    """The same sessions with one spelling for each source, medium and campaign; equal rows are one."""
    @F.pandas_udf("string")
    def respelt(values: pd.Series) -> pd.Series:
        return values.map({v: one_spelling(v) for v in values.dropna().unique()}).astype(object).where(values.notna(), None)

    return sessions.withColumns({c: respelt(c) for c in CLEANED}).distinct()


def write_clean_sessions(sessions: DataFrame, table: str, rejects: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Writes the cleaned sessions to ``table`` and the unusable rows, with their ``reason``, to ``rejects``."""
    judged = sessions.withColumn("reason", rejection(first, last))
    judged.where("reason IS NOT NULL").write.parquet(rejects)
    clean_utm(judged.where("reason IS NULL").drop("reason")).write.parquet(table)
    return sessions.sparkSession.read.schema(schemas.SESSIONS).parquet(table)


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned sessions table of a folder, written under the shared folder."""
    root = job_folder(spark, "clean_sessions")
    return write_clean_sessions(read_sessions(spark, table_path(folder, "sessions")), f"{root}/sessions", f"{root}/rejects")
