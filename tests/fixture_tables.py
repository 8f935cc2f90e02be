"""A small hand-made marketing data set with known results.

All rows are made up for the tests.  Times are in June 2023.  Each row is there for
a reason, noted beside it; the expected reports are in test_reports.py.
"""

from __future__ import annotations

import datetime as dt

from adcredit import schemas

SALE = "Успешная продажа"


def t(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2023, 6, day, hour, minute)


SESSIONS = [
    # visitor_id, visit_date, landing_page, source, medium, campaign, content
    ("v1", t(1, 10), "/", "yandex", "cpc", "a", None),    # wins L1
    ("v1", t(3, 10), "/", "vk", "cpc", "b", None),        # wins L2, and hides L1 from the last-touch funnel
    ("v1", t(4, 9), "/", "search", "organic", None, None),  # organic never displaces a paid click
    ("v2", t(1, 12), "/", "yandex", "cpc", "a", None),    # same instant as L3
    ("v3", t(1, 8), "/", "yandex", "cpc", "a", None),     # repeat visitor with no lead
    ("v3", t(1, 9), "/", "yandex", "cpc", "a", None),     # the later visit is the last touch
    ("v4", t(5, 0), "/", "telegram", "tg", None, None),   # after L4; NULL campaign
    ("v5", t(2, 0), "/", "vk", "cpc", "b", None),         # same-instant tie: wins (vk < yandex)
    ("v5", t(2, 0), "/", "yandex", "cpc", "a", None),     # same-instant tie: loses
    ("v6", t(1, 7), "/", None, None, None, None),         # NULL medium is organic
    ("v7", t(1, 7, 30), "/", "yandex", "CPC", "a", None),  # upper case is organic
]

LEADS = [
    # lead_id, visitor_id, created_at, amount, closing_reason, status_id
    ("L1", "v1", t(2, 10), 1000, SALE, 143),       # sale by reason only
    ("L2", "v1", t(5, 22), 500, None, 142),        # sale by status only
    ("L3", "v2", t(1, 12), 40, "lost", 143),       # an amount that is not revenue
    ("L4", "v4", t(4, 0), 900, SALE, 142),         # before any paid click
    ("L5", "v5", t(12, 0), None, SALE, 142),       # sale with no amount
    ("L6", "v6", t(2, 0), 700, SALE, 142),         # organic-only visitor
]

VK_ADS = [
    # utm_source, utm_medium, utm_campaign, campaign_date, daily_spent
    ("vk", "cpc", "b", t(3, 0), 30),               # two rows on one day add up
    ("vk", "cpc", "b", t(3, 12), 20),
    ("vk", "cpc", "b", t(9, 0), 99),               # no visit that day: not in the funnel
    ("telegram", "tg", None, t(5, 0), 7),          # a NULL key never joins
]

YA_ADS = [
    ("yandex", "cpc", "a", t(1, 0), 100),          # exact repeats both count
    ("yandex", "cpc", "a", t(1, 0), 100),
]


def write_tables(spark, folder: str, sessions=SESSIONS, leads=LEADS, vk_ads=VK_ADS, ya_ads=YA_ADS) -> str:
    """Writes the four tables as Parquet into ``folder`` and returns it."""
    spark.createDataFrame(sessions, schemas.SESSIONS).write.parquet(f"{folder}/sessions.parquet")
    spark.createDataFrame(leads, schemas.LEADS).write.parquet(f"{folder}/leads.parquet")
    spark.createDataFrame(vk_ads, schemas.AD_SPEND).write.parquet(f"{folder}/vk_ads.parquet")
    spark.createDataFrame(ya_ads, schemas.AD_SPEND).write.parquet(f"{folder}/ya_ads.parquet")
    return folder
