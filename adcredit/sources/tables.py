"""Readers of the four input tables.

Each reader applies the declared schema, so a digit-only ``lead_id`` stays text and
timestamps stay without zone.  Parquet scans keep predicate and column pushdown: the
reports select only the columns they use and Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit import schemas
from adcredit.config import AD_FEEDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SESSIONS).parquet(path)


def read_leads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LEADS).parquet(path)


def read_ad_spend(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.AD_SPEND).parquet(path)


def union_ad_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of spend feeds: repeated rows and corrections all add to spend."""
    cols = [f.name for f in schemas.AD_SPEND.fields]
    return reduce(DataFrame.unionByName, [f.select(*cols) for f in feeds])


def tag_ad_feeds(**feeds: DataFrame) -> DataFrame:
    """Union of spend feeds with a ``feed`` column naming each row's origin."""
    cols = [f.name for f in schemas.AD_SPEND.fields]
    tagged = [df.select(F.lit(name).alias("feed"), *cols) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, tagged)


@dataclass(frozen=True)
class MarketingTables:
    """The four inputs of every report."""

    sessions: DataFrame
    leads: DataFrame
    vk_ads: DataFrame
    ya_ads: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MarketingTables":
        """Reads ``sessions``, ``leads``, ``vk_ads`` and ``ya_ads`` parquet tables from a folder."""
        return cls(
            sessions=read_sessions(spark, table_path(folder, "sessions")),
            leads=read_leads(spark, table_path(folder, "leads")),
            vk_ads=read_ad_spend(spark, table_path(folder, AD_FEEDS[0])),
            ya_ads=read_ad_spend(spark, table_path(folder, AD_FEEDS[1])),
        )

    @property
    def ads(self) -> DataFrame:
        return union_ad_feeds(self.vk_ads, self.ya_ads)
