"""adcredit: last-paid-click marketing attribution on Spark.

Sessions (web visits with UTM tags), CRM leads and daily ad spend go in; attribution
detail, daily campaign funnels, conversion-lag statistics and organic traffic reports
come out.  Every report is a lazy DataFrame built from the DataFrame API, so Catalyst
and AQE plan it for whatever cluster runs it.
"""

from adcredit.config import AttributionConfig, DEFAULT_CONFIG

__all__ = ["AttributionConfig", "DEFAULT_CONFIG"]
