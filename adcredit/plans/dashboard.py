"""Publishing the dashboard tables in one run.

One run reads the four inputs once per branch, computes the lead attribution once
(checkpointed to the shared checkpoint folder, which also cuts its lineage so a lost
executor does not recompute it), and derives from it the attribution detail, the
daily campaign funnel and the p90 conversion lag; daily organic visitors come from
sessions alone.  Each table is published whole: a new version folder is written and
only then made live, so a rerun or a restart after a stop leaves every table with
one complete result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.operators import attribution as attr
from adcredit.operators import touches
from adcredit.operators.percentiles import percentiles_or_null
from adcredit.plans.attribution import attribution_detail
from adcredit.plans.funnel import daily_funnel
from adcredit.plans.traffic import organic_visitors
from adcredit.sources.storage import publish, shared_root
from adcredit.sources.tables import MarketingTables

DASHBOARD_TABLES = ("last_paid_click", "campaign_funnel_daily", "conversion_lag_p90", "organic_visitors_daily")


def dashboard_tables(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The four dashboard results, sharing one checkpointed attribution of lead rows."""
    spark = t.sessions.sparkSession
    shared_root(spark)
    paid = touches.paid_sessions(t.sessions, cfg)
    rows = attr.credited_lead_rows(t.leads, paid, cfg).checkpoint(eager=True)
    lags = attr.lead_groups(rows)
    return {
        "last_paid_click": attribution_detail(t, cfg, rows=rows),
        "campaign_funnel_daily": daily_funnel(t, cfg, rows=rows),
        "conversion_lag_p90": percentiles_or_null(lags, "days_to_lead", [0.9])
        .select(F.col("value").alias("dias_percentil_90")),
        "organic_visitors_daily": organic_visitors(t.sessions),
    }


def refresh_dashboard(t: MarketingTables, out_root: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recomputes and publishes the dashboard tables under ``out_root``.

    Returns one row per table with the number of rows written, counted during the
    write itself.
    """
    spark = t.sessions.sparkSession
    counts = []
    for name, df in dashboard_tables(t, cfg).items():
        obs = Observation(f"rows_{name}")
        publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_root}/{name}", label="refresh")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def marketing_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the four dashboard tables of a data folder, replacing those of the run before."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return refresh_dashboard(MarketingTables.load(spark, folder), f"{shared_root(spark)}/adcredit/marketing_dashboard/{name}")
