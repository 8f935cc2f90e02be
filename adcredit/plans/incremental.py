"""Keeping lead attribution and the daily campaign funnel current as batches arrive.

A new click can win an old lead, a new lead can be credited to an old click, and a late
spend correction changes an old day.  So that a batch costs what it touches and not the
whole history, the state is kept in parts (:mod:`adcredit.sources.parts`):

* clicks and leads received, by a hash of the visitor.  The as-of join runs again for the
  batch's visitors only;
* credited lead rows and attributed leads, by a hash of the lead ID, because rows of several
  visitors may share one;
* the visitors seen, by day, to count each once;
* the funnel's sums, by day.  A batch adds the difference that it makes: new visitors, new
  spend, and leads as they are now less leads as they were.

The result equals the reports computed over all rows received, whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit import schemas
from adcredit.config import DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import day, is_purchase
from adcredit.operators import attribution as attr
from adcredit.operators import metrics, touches
from adcredit.schemas import FUNNEL_COLUMNS, GRAIN, UTM
from adcredit.sources.parts import PartTables, by_day, by_hash, parts_of
from adcredit.sources.storage import materialize
from adcredit.sources.tables import MarketingTables

CLICKS = "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string"
SEEN = "visit_date date, utm_source string, utm_medium string, utm_campaign string, visitor_id string"
ATTRIBUTED = ("lead_id string, visitor_id string, created_at timestamp_ntz, amount int, closing_reason string, "
              "status_id bigint, visit_date timestamp_ntz, utm_source string, utm_medium string, utm_campaign string")

#: Sums of the stored funnel: ``visits`` tells that a grain was visited, ``paid_sales`` that its revenue is known.
MEASURES = ["visits", "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue", "paid_sales"]
SUMS = ", ".join(["visit_date date", *[f"{c} string" for c in UTM], *[f"{c} bigint" for c in MEASURES]])


def credit_batch(store: PartTables, clicks: DataFrame, leads: DataFrame,
                 cfg: AttributionConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Adds paid clicks and lead rows, and credits the leads of their visitors again.

    Returns the attributed leads of the touched parts as they were and as they are now.
    Rows without a visitor or a time can never be credited and are not kept.
    """
    parts = store.state.setdefault("hash_parts", cfg.hash_parts)
    by_visitor, by_lead = by_hash("visitor_id", parts), by_hash("lead_id", parts)
    clicks = clicks.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select("visitor_id", "visit_date", *UTM)
    leads = leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL").select(*schemas.LEAD_COLUMNS)
    visitors = materialize(clicks.select("visitor_id").union(leads.select("visitor_id")).distinct())
    touched = parts_of(visitors, by_visitor)
    store.append("clicks", clicks, by_visitor)
    store.append("leads", leads, by_visitor)

    # Most visitors never become leads, and their clicks are left alone.
    asked = materialize(store.read("leads", schemas.LEADS, touched).join(visitors, "visitor_id", "left_semi"))
    again = attr.credited_lead_rows(asked, store.read("clicks", CLICKS, touched).join(asked.select("visitor_id").distinct(), "visitor_id", "left_semi"), cfg)
    again = materialize(again.where("_click IS NOT NULL"))
    touched = parts_of(again, by_lead)
    others = store.read("credited", again.schema, touched).join(visitors, "visitor_id", "left_anti")
    before = store.read("attributed", ATTRIBUTED, touched)
    store.replace("credited", others.unionByName(again), by_lead, touched)
    store.replace("attributed", attr.attributed_leads(store.read("credited", again.schema, touched)), by_lead, touched)
    return before, store.read("attributed", ATTRIBUTED, touched)


def _lead_sums(attributed: DataFrame, sign: int, cfg: AttributionConfig) -> DataFrame:
    """Lead measures of each grain, to add (sign 1) or take away (-1)."""
    sale = is_purchase(cfg=cfg)
    return attributed.select(day("visit_date").alias("visit_date"), *UTM,
                             (sign * F.col("lead_id").isNotNull().cast("long")).alias("leads_count"),
                             (sign * sale.cast("long")).alias("purchases_count"),
                             F.when(sale, sign * F.col("amount").cast("long")).alias("revenue"),
                             (sign * (sale & F.col("amount").isNotNull()).cast("long")).alias("paid_sales"))


class FunnelStore:
    """A stored daily campaign funnel under ``root``, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str, cfg: AttributionConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root
        self.cfg = cfg

    def funnel(self) -> DataFrame:
        """The stored funnel (empty before the first batch): one row for each visited grain.

        Cost and leads of a grain with a NULL key are left out, as in the daily report.
        """
        whole = " AND ".join(f"{c} IS NOT NULL" for c in GRAIN)
        sums = PartTables(self.spark, self.root).read("sums", SUMS).where("visits > 0")
        return sums.selectExpr(
            *GRAIN, "coalesce(visitors_count, 0) AS visitors_count", f"if({whole}, total_cost, NULL) AS total_cost",
            f"if({whole}, coalesce(leads_count, 0), 0) AS leads_count",
            f"if({whole}, coalesce(purchases_count, 0), 0) AS purchases_count",
            f"if({whole} AND paid_sales > 0, revenue, NULL) AS revenue").select(*FUNNEL_COLUMNS)

    def apply_batch(self, batch_id: str, batch: MarketingTables) -> DataFrame:
        """Merges one batch of the four inputs; one that was applied before changes nothing."""
        store = PartTables(self.spark, self.root)
        if store.applied(batch_id):
            return self.funnel()
        paid = touches.paid_sessions(batch.sessions, self.cfg)
        before, now = credit_batch(store, paid, batch.leads, self.cfg)
        lead_sums = _lead_sums(before, -1, self.cfg).unionByName(_lead_sums(now, 1, self.cfg))

        visits = paid.select(day("visit_date").alias("visit_date"), *UTM, "visitor_id")
        new = store.append("seen", visits.subtract(store.read("seen", SEEN, parts_of(visits, by_day()))), by_day())
        visit_sums = new.select(*GRAIN, F.lit(1).cast("long").alias("visits"),
                                F.col("visitor_id").isNotNull().cast("long").alias("visitors_count"))

        def summed(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*GRAIN).agg(*[F.sum(c).alias(c) for c in MEASURES])

        added = visit_sums.unionByName(metrics.daily_spend_by_grain(batch.ads), allowMissingColumns=True)
        added = summed(added.unionByName(lead_sums, allowMissingColumns=True))
        # Leads that stayed as they were add up to nothing; their days are left alone.
        added = materialize(added.where(" OR ".join(f"coalesce({c}, 0) <> 0" for c in MEASURES) + " OR total_cost = 0"))
        days = parts_of(added, by_day())
        store.replace("sums", summed(store.read("sums", SUMS, days).unionByName(added)), by_day(), days)
        store.commit(batch_id)
        return self.funnel()


def apply_batches(spark: SparkSession, root: str, batches: dict[str, MarketingTables],
                  cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Applies batches in order of their ids and returns the stored funnel."""
    store = FunnelStore(spark, root, cfg)
    for batch_id in sorted(batches):
        store.apply_batch(batch_id, batches[batch_id])
    return store.funnel()
