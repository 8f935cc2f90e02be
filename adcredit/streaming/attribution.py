"""Streaming last-paid-click attribution and streaming daily funnel.

Sessions and leads arrive as file streams.  A click may arrive after the lead it
should win (its visit happened earlier but was logged late), so attribution cannot
be finalised when a lead arrives.  Each micro-batch therefore goes to ``foreachBatch``,
which updates the stored attribution of :mod:`adcredit.plans.incremental`: only the
visitors that the batch touches are credited again, so a late click revises earlier
leads and other visitors' leads stay as they are.  A micro-batch that is replayed after a
failure has the same id and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adcredit import schemas
from adcredit.config import AD_FEEDS, DEFAULT_CONFIG, AttributionConfig
from adcredit.functions.columns import is_paid
from adcredit.operators import touches
from adcredit.plans.incremental import ATTRIBUTED, FunnelStore, credit_batch
from adcredit.sources.parts import PartTables
from adcredit.sources.tables import MarketingTables
from adcredit.streaming.jobs import read_stream, run_until_caught_up


def tagged_events(sessions: DataFrame, leads: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One stream of paid clicks (kind 'click') and lead rows (kind 'lead')."""
    clicks = touches.paid_sessions(sessions, cfg).withColumn("kind", F.lit("click"))
    lead_rows = leads.select(*schemas.LEAD_COLUMNS).withColumn("kind", F.lit("lead"))
    return clicks.unionByName(lead_rows, allowMissingColumns=True)


def streaming_attributed_leads(spark: SparkSession, sessions_landing: str, leads_landing: str,
                               state: str, checkpoint: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps the attributed leads current as session and lead files arrive."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        store = PartTables(spark, state)
        if store.applied(str(batch_id)):
            return
        batch.persist()  # clicks and leads are both cut from it
        try:
            credit_batch(store, batch.where("kind = 'click'"), batch.where("kind = 'lead'"), cfg)
            store.commit(str(batch_id))
        finally:
            batch.unpersist()

    events = tagged_events(read_stream(spark, sessions_landing, schemas.SESSIONS),
                           read_stream(spark, leads_landing, schemas.LEADS), cfg)
    run_until_caught_up(events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return PartTables(spark, state).read("attributed", ATTRIBUTED)


# ---------------------------------------------------------------- daily funnel

#: What the funnel needs of a session; a micro-batch is kept while it is merged, and landing pages are most of its size.
VISITS = StructType([f for f in schemas.SESSIONS.fields if f.name not in ("landing_page", "content")])


def _funnel_batches(store: FunnelStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        def part(kind: str, schema) -> DataFrame:
            return batch.where(F.col("_table") == kind).select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        tables = MarketingTables(part("sessions", VISITS), part("leads", schemas.LEADS),
                                 part(AD_FEEDS[0], schemas.AD_SPEND), part(AD_FEEDS[1], schemas.AD_SPEND))
        # Each of the four tables is cut from the one micro-batch; keep it while they are written.
        batch.persist()
        try:
            store.apply_batch(f"{batch_id:012d}", tables)
        finally:
            batch.unpersist()
    return apply


def streaming_campaign_funnel_daily(spark: SparkSession, landings: dict[str, str], state: str,
                                    checkpoint: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps the daily campaign funnel current while all four inputs arrive as files.

    ``landings`` maps ``sessions``, ``leads``, ``vk_ads`` and ``ya_ads`` to folders.
    Each micro-batch is merged into a :class:`FunnelStore`, keyed by the batch id.
    """
    readers = {"sessions": VISITS, "leads": schemas.LEADS,
               AD_FEEDS[0]: schemas.AD_SPEND, AD_FEEDS[1]: schemas.AD_SPEND}
    streams = [read_stream(spark, landings[name], schema).withColumn("_table", F.lit(name))
               for name, schema in readers.items()]
    streams[0] = streams[0].where(is_paid(cfg=cfg))
    events = streams[0]
    for s in streams[1:]:
        events = events.unionByName(s, allowMissingColumns=True)
    store = FunnelStore(spark, state, cfg)
    run_until_caught_up(events.writeStream.foreachBatch(_funnel_batches(store))
                        .option("checkpointLocation", checkpoint))
    return store.funnel()
