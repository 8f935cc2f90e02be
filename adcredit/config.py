"""Business constants of the attribution model, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# utm_medium values that mark a paid click; compared exactly (case and spaces matter).
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# CRM outcome that marks a sale: this closing_reason text, or this status code.
SALE_REASON = "Успешная продажа"
SALE_STATUS = 142

# The two ad platforms' spend exports.
AD_FEEDS = ("vk_ads", "ya_ads")


@dataclass(frozen=True)
class AttributionConfig:
    """Parameters shared by every report.

    bucket_seconds sets the time slice used by the as-of join: the largest single
    sort the join performs is one visitor's clicks and leads within one slice, so a
    shared proxy ID holding a large share of all traffic is still spread over many
    tasks.

    hash_parts is how many parts a new incremental store deals visitors and leads into; it
    keeps that number.  More parts let a small batch touch less, but each costs files, so
    choose some hundred megabytes of clicks for each.
    """

    paid_mediums: tuple[str, ...] = PAID_MEDIUMS
    sale_reason: str = SALE_REASON
    sale_status: int = SALE_STATUS
    bucket_seconds: int = 86_400
    hash_parts: int = 16


DEFAULT_CONFIG = AttributionConfig()
