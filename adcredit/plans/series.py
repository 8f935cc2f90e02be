"""Daily series of each traffic source: when they changed level, and how visitors follow spend.

Spark counts the visitors and sums the spend of each day.  What is left of a source is one row
for each day, and its whole series is worked on together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day, is_paid
from adcredit.sources.tables import MarketingTables

#: Fewest days between two changes of level.
LEAST_RUN = 7
#: Shares of the last day's pressure that may stay, and the fewest days to choose one by.
DECAYS = np.arange(100) / 100
LEAST_DAYS = 5
#: Costs this close count as equal, as they come from rounded sums.
_EQUAL = 1e-9


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors of each source and day; days without a known visitor are left out."""
    return (sessions.where("visit_date IS NOT NULL AND visitor_id IS NOT NULL")
            .groupBy(F.col("source").alias("utm_source"), day("visit_date").alias("day")).agg(F.count_distinct("visitor_id").cast("double").alias("value")))


def daily_spend(ads: DataFrame) -> DataFrame:
    """Spend of each source and day with a known amount."""
    return ads.where("daily_spent IS NOT NULL AND campaign_date IS NOT NULL").groupBy("utm_source", day("campaign_date").alias("day")).agg(F.sum("daily_spent").cast("double").alias("value"))


# ---------------------------------------------------------------- changes of level

def level_runs(values: np.ndarray, least: int = LEAST_RUN) -> list[int]:
    """Where the runs of the best segmentation start, the first at 0.

    It minimizes the squared deviations from each run's mean plus a price for each run, which
    grows with the day-to-day noise.  Equal costs go to fewer runs, then to earlier cuts.
    """
    n = len(values)
    price = (np.diff(values)**2).mean() * np.log(n) if n > 1 else 0.0
    centred = values - np.round(values.mean())  # smaller sums, smaller rounding errors
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    close = _EQUAL * (1 + squares[-1])
    cost, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        each = squares[ends] - squares[start] - (sums[ends] - sums[start])**2 / (ends - start) + price + cost[ends]
        good = ends[each <= each.min() + close]
        cut[start] = min(good, key=lambda end: (runs[end], end))
        cost[start], runs[start] = each.min(), 1 + runs[cut[start]]
    starts, at = [0], int(cut[0])
    while 0 < at < n:
        starts.append(at)
        at = int(cut[at])
    return starts


def change_points(series: DataFrame) -> DataFrame:
    """Days on which a series of (``utm_source``, ``measure``, ``day``, ``value``) moved to a new level."""
    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values = rows["value"].to_numpy()
        starts = level_runs(values) if len(values) >= 2 * LEAST_RUN else [0]
        if len(starts) == 1:
            return pd.DataFrame(columns=columns)
        means = [float(run.mean()) for run in np.split(values, starts[1:])]
        return pd.DataFrame({"utm_source": rows["utm_source"].iloc[0], "measure": rows["measure"].iloc[0], "change_date": rows["day"].iloc[starts[1:]].to_list(),
                             "level_before": means[:-1], "level_after": means[1:]}, columns=columns)

    columns = ["utm_source", "measure", "change_date", "level_before", "level_after"]
    return series.groupBy("utm_source", "measure").applyInPandas(changes, "utm_source string, measure string, change_date date, level_before double, level_after double")


def traffic_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a source's visitors or ad spend moved to a new level."""
    t = MarketingTables.load(spark, folder)
    return change_points(daily_visitors(t.sessions).withColumn("measure", F.lit("visitors"))
                         .unionByName(daily_spend(t.ads).withColumn("measure", F.lit("spend"))))


# ---------------------------------------------------------------- response to spend

def fit_response(spend: np.ndarray, visitors: np.ndarray) -> tuple[float, float] | None:
    """Decay and slope of the line that explains visitors best by the pressure of past spend.

    A day's pressure is its spend and a share, the decay, of the pressure the day before.  None if
    the days are too few, or either series never varies.
    """
    if len(spend) < LEAST_DAYS or np.ptp(spend) == 0 or np.ptp(visitors) == 0:
        return None
    pressure = np.zeros((len(spend), len(DECAYS)))
    for i, spent in enumerate(spend):
        pressure[i] = spent + DECAYS * pressure[i - 1] if i else spent
    x, y = pressure - pressure.mean(axis=0), visitors - visitors.mean()
    spread = (x**2).sum(axis=0)
    slope = np.divide(x.T @ y, spread, out=np.zeros(len(DECAYS)), where=spread > 0)
    error = ((y[:, None] - x * slope)**2).sum(axis=0)
    best = int(np.flatnonzero(error <= error.min() * (1 + _EQUAL))[0])
    return float(DECAYS[best]), float(slope[best])


def response_to_spend(spend: DataFrame, visitors: DataFrame) -> DataFrame:
    """For each source with spend, the visitors that it brings and the days after which half of its effect is gone."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        by_day = rows.groupby(pd.to_datetime(rows["day"]))[["spend", "visitors"]].sum()
        spent = pd.to_datetime(rows["day"][rows["spend"].notna()])
        if spent.empty:
            return pd.DataFrame(columns=columns)
        by_day = by_day.reindex(pd.date_range(spent.min(), spent.max()), fill_value=0.0)
        decay, slope = fit_response(by_day["spend"].to_numpy(), by_day["visitors"].to_numpy()) or (None, None)
        half_life = None if decay is None else float(np.log(0.5) / np.log(decay)) if decay else 0.0
        return pd.DataFrame([(rows["utm_source"].iloc[0], len(by_day), decay, slope, half_life)], columns=columns)

    columns = ["utm_source", "days", "decay", "visitors_per_rouble", "half_life_days"]
    days = spend.withColumnRenamed("value", "spend").unionByName(visitors.withColumnRenamed("value", "visitors"), allowMissingColumns=True)
    return days.groupBy("utm_source").applyInPandas(fit, "utm_source string, days long, decay double, visitors_per_rouble double, half_life_days double")


def spend_response(spark: SparkSession, folder: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many paid visitors each source's spend brings, and for how long."""
    t = MarketingTables.load(spark, folder)
    return response_to_spend(daily_spend(t.ads), daily_visitors(t.sessions.where(is_paid(cfg=cfg))))
