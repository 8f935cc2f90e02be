"""How soon paid visitors become leads, counting those who may still do so.

Lag reports look only at visitors who became leads, so a young campaign looks quick and a slow
one looks finished.  Here a visitor without a lead is open from the first paid click to the end
of the data, and counts among those who could have converted for just as many days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import MICROS_PER_DAY, epoch_micros_sql
from adcredit.operators import touches
from adcredit.schemas import UTM
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

#: Days after the first click for which a campaign's leads are estimated.
HORIZON_DAYS = 60


def visitor_outcomes(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row for each paid visitor: the channel of the first paid click, ``days`` and ``converted``.

    ``days`` are whole days from that click to the visitor's first lead at or after it, or to the
    latest lead of all if there is none.  Clicks at the same instant go to the smallest channel,
    NULLs last.  Visitors who came after the latest lead are left out.
    """
    end = t.leads.agg(F.max("created_at")).first()[0]
    first = "min(named_struct('at', visit_date, " + ", ".join(f"'{c}_null', {c} IS NULL, '{c}', {c}" for c in UTM) + "))"
    clicks = touches.paid_sessions(t.sessions, cfg).where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    entries = materialize(clicks.groupBy("visitor_id").agg(F.expr(first).alias("entry")).where(F.col("entry.at") <= F.lit(end).cast("timestamp_ntz")))
    # Stored before it is grouped, so that the join can be split at a visitor with very many leads.
    later = materialize(t.leads.join(entries, "visitor_id").where("created_at >= entry.at").select("visitor_id", "created_at"))
    leads = later.groupBy("visitor_id").agg(F.min("created_at").alias("lead_at"))
    stop = entries.join(leads, "visitor_id", "left").select("entry.*", "lead_at", F.coalesce("lead_at", F.lit(end).cast("timestamp_ntz")).alias("stop"))
    return stop.selectExpr(*UTM, f"({epoch_micros_sql('stop')} - {epoch_micros_sql('at')}) DIV {int(MICROS_PER_DAY)} AS days", "lead_at IS NOT NULL AS converted")


def survival_curve(outcomes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share that has converted after each number of days.

    Visitors are counted by day first, so the running sums have at most a row for each day of the data.
    """
    by_day = outcomes.groupBy("days").agg(F.count("*").alias("visitors"), F.count_if("converted").alias("converted"))
    at_risk = F.sum("visitors").over(Window.orderBy(F.desc("days")))
    stays = F.product(1 - F.col("converted") / F.col("at_risk")).over(Window.orderBy("days"))
    return (by_day.withColumn("at_risk", at_risk).where("converted > 0")
            .select("days", "at_risk", "converted", (1 - stays).alias("converted_share")))


def lead_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of paid visitors who became leads within each number of days."""
    return survival_curve(visitor_outcomes(MarketingTables.load(spark, folder)))


def expected_leads(outcomes: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Leads that each channel's visitors will have brought ``horizon`` days after their first click.

    An open visitor counts with the chance that visitors of the same age, of whatever channel, still
    convert by then.
    """
    curve = survival_curve(outcomes).where(F.col("days") <= horizon)
    spine = outcomes.sparkSession.range(horizon + 1).withColumnRenamed("id", "age")
    share = (spine.join(F.broadcast(curve), F.col("days") <= F.col("age"), "left")
             .groupBy("age").agg(F.coalesce(F.max("converted_share"), F.lit(0.0)).alias("so_far")))
    final = F.max("so_far").over(Window.partitionBy())
    chance = share.select("age", ((final - F.col("so_far")) / (1 - F.col("so_far"))).alias("chance"))
    counted = (outcomes.groupBy(*UTM, F.least("days", F.lit(horizon + 1)).alias("age"), "converted").agg(F.count("*").alias("n"))
               .join(F.broadcast(chance), "age", "left"))
    in_time = F.coalesce(F.sum(F.when(F.col("converted") & (F.col("age") <= horizon), F.col("n"))), F.lit(0))
    to_come = F.coalesce(F.sum(F.when(~F.col("converted") & (F.col("age") < horizon), F.col("n") * F.col("chance"))), F.lit(0.0))
    return counted.groupBy(*UTM).agg(F.sum("n").alias("visitors"), in_time.alias("leads"), (in_time + to_come).alias("expected_leads"))


def campaign_lead_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Leads each campaign has brought and can still expect from the visitors it has."""
    return expected_leads(materialize(visitor_outcomes(MarketingTables.load(spark, folder))))
