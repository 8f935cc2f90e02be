"""Reports on whole visitor journeys: credit shared between clicks, cohorts, late data, lead scores.

The other reports look at a lead's last paid click alone.  These also use the clicks before
it.  None of them pairs a lead with all its clicks: what a lead or a click needs to know of
the others is a running sum along its visitor's history.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import is_paid_sql, is_purchase, is_purchase_sql, week_start
from adcredit.operators import attribution as attr
from adcredit.operators import touches
from adcredit.operators.asof import attach_last_click
from adcredit.operators.running import add_running_sums, slice_sql
from adcredit.schemas import UTM
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables, read_sessions, table_path


# ---------------------------------------------------------------- late sessions

def changed_winners(leads: DataFrame, paid: DataFrame, late: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leads whose last paid click changes when the clicks of ``late`` join those of ``paid``.

    A new winner can only be a late click, so only leads that late clicks could win are
    looked up in the old clicks.  Rows: ``lead_id``, ``_new`` and ``_old`` (NULL without one).
    """
    def winners(rows: DataFrame, clicks: DataFrame, name: str) -> DataFrame:
        credited = attach_last_click(rows, clicks, cfg=cfg).where("_click IS NOT NULL")
        return credited.groupBy("lead_id").agg(F.min("_click").alias(name))

    keys = leads.select("lead_id", "visitor_id", "created_at").distinct()
    new = materialize(winners(keys, late, "_new"))
    won = new.select(F.col("lead_id").alias("_id"))
    touched = materialize(keys.join(won, keys.lead_id.eqNullSafe(won._id), "left_semi"))
    visitors = materialize(touched.select("visitor_id").distinct())
    old = winners(touched, paid.join(visitors, "visitor_id", "left_semi"), "_old").withColumnRenamed("lead_id", "_id")
    return new.join(old, new.lead_id.eqNullSafe(old._id), "left").where("_old IS NULL OR _new < _old").select("lead_id", "_old", "_new")


def attribution_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose winning click changes when late-logged sessions arrive, and the first day rewritten."""
    t = MarketingTables.load(spark, folder)
    late = read_sessions(spark, table_path(folder, "late_sessions"))
    changes = changed_winners(t.leads, touches.paid_sessions(t.sessions), touches.paid_sessions(late))
    names = {"visit_date": "visit_date", "source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"}
    return changes.select("lead_id", *[F.col(f"_{age}.{field}").alias(f"{age}_{name}") for age in ("old", "new") for name, field in names.items()],
                          F.coalesce("_old.visit_date", "_new.visit_date").cast("date").alias("rewritten_from"))


# ---------------------------------------------------------------- shared credit

def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per UTM channel by first-click, last-click and linear attribution."""
    return shared_credit(MarketingTables.load(spark, folder))


def shared_credit(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credits each attributed purchase to its first click, its last, and all its clicks in equal parts.

    For the linear model a running count gives each purchase the number of its clicks, and a
    running sum from the end gives each click its part of all later purchases.
    """
    paid = touches.paid_sessions(t.sessions, cfg)
    sales = materialize(attr.attributed_leads(attr.credited_lead_rows(t.leads, paid, cfg)).where(is_purchase(cfg=cfg)))
    buyers = materialize(sales.groupBy("visitor_id").agg(F.count("*").alias("first_purchases"), F.sum("amount").alias("first_revenue")))
    clicks = materialize(paid.where("visit_date IS NOT NULL").distinct().join(buyers, "visitor_id", "left_semi"))

    earliest = "min(named_struct('at', visit_date, " + ", ".join(f"'{c}_null', {c} IS NULL, '{c}', {c}" for c in UTM) + "))"
    first = (clicks.groupBy("visitor_id").agg(F.expr(earliest).alias("click")).join(buyers, "visitor_id")
             .select(*[F.col(f"click.{c}") for c in UTM], "first_purchases", "first_revenue"))
    last = sales.select(*UTM, F.lit(1).cast("long").alias("last_purchases"), F.col("amount").cast("long").alias("last_revenue"))

    history = (clicks.selectExpr("visitor_id", slice_sql("visit_date", cfg.bucket_seconds), "visit_date AS at", "0 AS kind", *UTM)
               .unionByName(sales.selectExpr("visitor_id", slice_sql("created_at", cfg.bucket_seconds), "created_at AS at", "1 AS kind", "amount"),
                            allowMissingColumns=True))
    counted = materialize(add_running_sums(history, {"clicks": "1 - kind"}))
    parts = {"linear_purchases": "CASE WHEN kind = 1 THEN 1D / clicks END", "linear_revenue": "CASE WHEN kind = 1 THEN amount / clicks END"}
    linear = (add_running_sums(counted, parts, latest_first=True).where("kind = 0 AND linear_purchases IS NOT NULL")
              .select(*UTM, *parts))

    credit = first.unionByName(last, allowMissingColumns=True).unionByName(linear, allowMissingColumns=True)
    models = ("first", "last", "linear")
    return credit.groupBy(*UTM).agg(*[F.coalesce(F.sum(f"{m}_purchases"), F.lit(0)).alias(f"{m}_purchases") for m in models],
                                    *[F.sum(f"{m}_revenue").alias(f"{m}_revenue") for m in models])


# ---------------------------------------------------------------- paths between sources

def path_steps(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """How often visitors step from one state ``a`` to another ``b``.

    A state is a struct (``kind``, ``source``): start, source, conversion or loss.  A path ends in
    conversion at the visitor's first lead after its start, and else in loss.
    """
    clicks = touches.paid_sessions(t.sessions.distinct(), cfg).where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    starts = materialize(clicks.groupBy("visitor_id").agg(F.min("visit_date").alias("start")))
    # Stored before it is grouped, so that the join can be split at a visitor with very many leads.
    later = materialize(t.leads.join(starts, "visitor_id").where("created_at >= start").select("visitor_id", "created_at"))
    stops = materialize(later.groupBy("visitor_id").agg(F.min("created_at").alias("stop")))
    steps = materialize(clicks.join(stops, "visitor_id", "left").where("stop IS NULL OR visit_date <= stop")
                        .selectExpr("visitor_id", slice_sql("visit_date", cfg.bucket_seconds), "visit_date", "utm_source AS source",
                                    "stop IS NOT NULL AS converted"))

    def state(kind: str, source: str = "CAST(NULL AS STRING)"):
        return F.expr(f"named_struct('kind', '{kind}', 'source', {source})")

    in_slice = Window.partitionBy("visitor_id", "slice").orderBy("visit_date", F.asc_nulls_last("source"))
    inside = steps.select(state("source", "source").alias("a"), F.lead(state("source", "source")).over(in_slice).alias("b")).where("b IS NOT NULL")
    place = F.expr("named_struct('at', visit_date, 'unknown', source IS NULL, 'source', source)")
    slices = Window.partitionBy("visitor_id").orderBy("slice")
    ends = (steps.groupBy("visitor_id", "slice", "converted").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .select("first", "last", "converted", F.lead("first").over(slices).alias("next"), F.row_number().over(slices).alias("nth")))
    onward = ends.select(state("source", "last.source").alias("a"),
                         F.when(F.col("next").isNotNull(), state("source", "next.source"))
                         .when(F.col("converted"), state("conversion")).otherwise(state("loss")).alias("b"))
    begun = ends.where("nth = 1").select(state("start").alias("a"), state("source", "first.source").alias("b"))
    return inside.union(onward).union(begun).groupBy("a", "b").agg(F.count("*").alias("n"))


def removal_effects(steps: list[tuple[tuple, tuple, int]]) -> dict[str | None, float]:
    """Share of conversions lost without each source, from counted steps between states.

    A path is lost without a source if it comes there and would have converted from there.
    """
    sources = sorted({s for a, b, _ in steps for kind, s in (a, b) if kind == "source"}, key=lambda s: (s is None, s or ""))
    number = {("source", s): i for i, s in enumerate(sources)} | {("start", None): len(sources)}
    onward, converts = np.zeros((len(number), len(number))), np.zeros(len(number))
    leaving = np.zeros(len(number))
    for a, b, n in steps:
        leaving[number[a]] += n
        if b in number:
            onward[number[a], number[b]] += n
        elif b[0] == "conversion":
            converts[number[a]] += n
    leaving = np.maximum(leaving, 1)
    visits = np.linalg.inv(np.eye(len(number)) - onward / leaving[:, None])  # expected visits from each state
    chance = visits @ (converts / leaving)
    if not chance[-1] > 0:
        return dict.fromkeys(sources, 0.0)
    reached = visits[-1] / visits.diagonal()
    return {s: float(reached[i] * chance[i] / chance[-1]) for i, s in enumerate(sources)}


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Credits converted visitors to sources by the conversions that would be lost without each.

    Only the counted steps, at most one row for each pair of sources, come to the driver.
    """
    steps = [(tuple(r.a), tuple(r.b), r.n) for r in path_steps(MarketingTables.load(spark, folder)).collect()]
    effects = removal_effects(steps)
    converted = sum(n for _, b, n in steps if b[0] == "conversion")
    whole = sum(effects.values()) or 1.0
    return spark.createDataFrame([(s, e, converted * e / whole) for s, e in effects.items()],
                                 "utm_source string, removal_effect double, credited_visitors double")


# ---------------------------------------------------------------- cohorts

def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks that each weekly cohort of new paid visitors takes to earn back its week's ad spend."""
    t = MarketingTables.load(spark, folder)
    paid = touches.paid_sessions(t.sessions)
    members = materialize(paid.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
                          .groupBy("visitor_id").agg(F.min(week_start("visit_date")).alias("cohort_week")))
    weekly = (attr.attributed_leads(attr.credited_lead_rows(t.leads, paid)).where(is_purchase())
              .groupBy("visitor_id", week_start("created_at").alias("week"))
              .agg(F.count("*").alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))
    sales = (weekly.join(members, "visitor_id")
             .select("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_since"), "purchases", "revenue"))
    sizes = members.groupBy("cohort_week").agg(F.count("*").alias("visitors"))
    first_weeks = sizes.select("cohort_week", F.lit(0).cast("long").alias("weeks_since"), F.lit(0).cast("long").alias("purchases"),
                               F.lit(0).cast("long").alias("revenue"))
    cost = t.ads.groupBy(week_start("campaign_date").alias("cohort_week")).agg(F.sum("daily_spent").alias("total_cost"))
    so_far = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (sales.unionByName(first_weeks).groupBy("cohort_week", "weeks_since")
            .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
            .withColumn("cumulative_revenue", F.sum("revenue").over(so_far))
            .join(sizes, "cohort_week").join(cost, "cohort_week", "left")
            .select("cohort_week", "weeks_since", "visitors", "total_cost", "purchases", "cumulative_revenue",
                    F.try_divide(F.col("cumulative_revenue").cast("double"), F.col("total_cost")).alias("payback")))


# ---------------------------------------------------------------- lead scores

FEATURES = ("visits", "paid_visits", "known", "morning", "evening", "weekend")


def lead_inputs(t: MarketingTables, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each lead's outcome and what was known of it when it was created.

    ``purchased`` is NULL for an open lead.  A lead exported more than once is described by its
    first row by (``created_at``, ``visitor_id``), NULLs last.
    """
    first = "min(named_struct('a', created_at IS NULL, 'at', created_at, 'b', visitor_id IS NULL, 'visitor_id', visitor_id))"
    sold = is_purchase_sql(cfg=cfg)
    leads = materialize(t.leads.where("lead_id IS NOT NULL").groupBy("lead_id")
                        .agg(F.expr(first).alias("f"), F.expr(f"CASE WHEN max({sold}) THEN true WHEN count(closing_reason) > 0 THEN false END").alias("purchased"))
                        .select("lead_id", "f.visitor_id", "f.at", "purchased"))
    timed = "visitor_id IS NOT NULL AND at IS NOT NULL"
    seconds = cfg.bucket_seconds
    history = (t.sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
               .selectExpr("visitor_id", slice_sql("visit_date", seconds), "visit_date AS at", "0 AS kind", f"CAST({is_paid_sql(cfg=cfg)} AS INT) AS paid")
               .unionByName(leads.where(timed).selectExpr("visitor_id", slice_sql("at", seconds), "at", "1 AS kind", "0 AS paid", "lead_id"),
                            allowMissingColumns=True))
    visits = add_running_sums(history, {"visits": "1 - kind", "paid_visits": "paid"}).where("kind = 1").select("lead_id", "visits", "paid_visits")
    hour = "coalesce(hour(at), 12)"
    return leads.join(visits, "lead_id", "left").selectExpr(
        "lead_id", "purchased", "ln(1D + coalesce(visits, 0)) AS visits", "ln(1D + coalesce(paid_visits, 0)) AS paid_visits",
        f"CAST({timed} AS DOUBLE) AS known", f"CAST({hour} < 9 AS DOUBLE) AS morning", f"CAST({hour} >= 18 AS DOUBLE) AS evening",
        "CAST(coalesce(weekday(at) >= 5, false) AS DOUBLE) AS weekend")


def lead_purchase_score(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each lead becomes a purchase, by a logistic regression on closed leads.

    If all closed leads ended alike, every lead gets that outcome's share, and without any
    closed lead one half.
    """
    leads = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(lead_inputs(MarketingTables.load(spark, folder)))
                        .selectExpr("lead_id", "purchased", "features", "CAST(purchased AS DOUBLE) AS label"))
    closed = leads.where("label IS NOT NULL")
    share = closed.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return leads.select("lead_id", "purchased", F.lit(0.5 if share is None else share).alias("score"))
    model = LogisticRegression(regParam=0.001).fit(closed)
    return model.transform(leads).select("lead_id", "purchased", vector_to_array("probability")[1].alias("score"))
