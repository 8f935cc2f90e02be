"""Declared schemas of the input tables and of the report outputs.

Every field is nullable: the exports carry NULLs in every column.
"""

from pyspark.sql import types as T

SESSIONS = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("content", T.StringType()),
])

LEADS = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

AD_SPEND = T.StructType([
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("campaign_date", T.TimestampNTZType()),
    T.StructField("daily_spent", T.IntegerType()),
])

DETAIL = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

FUNNEL = T.StructType([
    T.StructField("visit_date", T.DateType()),
    T.StructField("visitors_count", T.LongType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("total_cost", T.LongType()),
    T.StructField("leads_count", T.LongType()),
    T.StructField("purchases_count", T.LongType()),
    T.StructField("revenue", T.LongType()),
])

DETAIL_COLUMNS = [f.name for f in DETAIL.fields]
FUNNEL_COLUMNS = [f.name for f in FUNNEL.fields]
LEAD_COLUMNS = [f.name for f in LEADS.fields]
UTM = ["utm_source", "utm_medium", "utm_campaign"]
GRAIN = ["visit_date", *UTM]
