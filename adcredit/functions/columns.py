"""Column expressions shared by the reports.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
codegen.  They are written as SQL expression text over column names: one parsed
expression is much cheaper to build from Python than a tree of function calls (each
call is a round trip to the JVM), and reads the same in a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcredit.config import DEFAULT_CONFIG, AttributionConfig

MICROS_PER_DAY = 86_400_000_000.0


def q(name: str) -> str:
    """A column reference for SQL text: dotted paths pass through, plain names are quoted."""
    if "." in name:
        return name
    return "`" + name.replace("`", "``") + "`"


def sql_str(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values) -> str:
    return ", ".join(sql_str(v) for v in values)


def mediums_sql(cfg: AttributionConfig = DEFAULT_CONFIG) -> str:
    """The paid mediums as a SQL list."""
    return _in_list(cfg.paid_mediums)


def is_paid_sql(medium: str = "medium", cfg: AttributionConfig = DEFAULT_CONFIG) -> str:
    return f"coalesce({q(medium)} IN ({_in_list(cfg.paid_mediums)}), false)"


def is_paid(medium: str = "medium", cfg: AttributionConfig = DEFAULT_CONFIG) -> Column:
    """True for an exact paid medium; NULL, '' and look-alikes such as 'CPC' are unpaid."""
    return F.expr(is_paid_sql(medium, cfg))


def looks_paid_sql(medium: str = "medium", cfg: AttributionConfig = DEFAULT_CONFIG) -> str:
    return f"coalesce(lower(trim({q(medium)})) IN ({_in_list(cfg.paid_mediums)}), false)"


def looks_paid(medium: str = "medium", cfg: AttributionConfig = DEFAULT_CONFIG) -> Column:
    """True when the medium is paid after trimming spaces and lower-casing."""
    return F.expr(looks_paid_sql(medium, cfg))


def is_purchase_sql(reason: str = "closing_reason", status: str = "status_id",
                    cfg: AttributionConfig = DEFAULT_CONFIG) -> str:
    return (f"(coalesce({q(reason)} = {sql_str(cfg.sale_reason)}, false)"
            f" OR coalesce({q(status)} = {int(cfg.sale_status)}, false))")


def is_purchase(reason: str = "closing_reason", status: str = "status_id",
                cfg: AttributionConfig = DEFAULT_CONFIG) -> Column:
    """A sale by reason text or by status code; an unknown outcome is not a sale."""
    return F.expr(is_purchase_sql(reason, status, cfg))


def day(ts: str) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.expr(f"CAST({q(ts)} AS DATE)")


def week_start(ts: str) -> Column:
    """Monday of the calendar week holding a timestamp."""
    d = f"CAST({q(ts)} AS DATE)"
    return F.expr(f"date_sub({d}, (dayofweek({d}) + 5) % 7)")


def month_start(ts: str) -> Column:
    """First day of the calendar month holding a timestamp."""
    return F.expr(f"trunc(CAST({q(ts)} AS DATE), 'MM')")


def epoch_micros_sql(ts: str) -> str:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone.

    The difference of two ``timestamp_ntz`` values is a day-time interval that
    involves no time zone; ``timestamp_diff`` or a cast to ``timestamp`` would go
    through the session zone and shift at daylight-saving changes.
    """
    return (f"CAST(CAST(CAST({q(ts)} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND)"
            f" AS DECIMAL(20, 6)) * 1000000 AS BIGINT)")


def epoch_micros(ts: str) -> Column:
    return F.expr(epoch_micros_sql(ts))


def micros_between(start: str, end: str) -> Column:
    """Exact microseconds from start to end, both without zone."""
    return F.expr(f"({epoch_micros_sql(end)} - {epoch_micros_sql(start)})")


def days_between_sql(start: str, end: str) -> str:
    return f"CAST({epoch_micros_sql(end)} - {epoch_micros_sql(start)} AS DOUBLE) / {MICROS_PER_DAY!r}"


def days_between(start: str, end: str) -> Column:
    """Fractional days from start to end, from the exact microsecond difference."""
    return F.expr(days_between_sql(start, end))


def click_rank_sql(ts: str = "visit_date", source: str = "utm_source", medium: str = "utm_medium",
                   campaign: str = "utm_campaign", null_time_first: bool = False) -> str:
    fields = []
    if null_time_first:
        fields.append(f"'_known', {q(ts)} IS NOT NULL")
    fields += [
        f"'_neg_us', -{epoch_micros_sql(ts)}",
        f"'_sn', {q(source)} IS NULL", f"'utm_source', {q(source)}",
        f"'_mn', {q(medium)} IS NULL", f"'utm_medium', {q(medium)}",
        f"'_cn', {q(campaign)} IS NULL", f"'utm_campaign', {q(campaign)}",
        f"'visit_date', {q(ts)}",
    ]
    return "named_struct(" + ", ".join(fields) + ")"


def click_rank(ts: str = "visit_date", source: str = "utm_source", medium: str = "utm_medium",
               campaign: str = "utm_campaign", null_time_first: bool = False) -> Column:
    """A struct whose ascending order is the preference order of clicks.

    The latest click comes first; clicks at the same instant go to the smallest
    (source, medium, campaign), NULLs last.  The smallest struct (``min`` or
    ``least``) is therefore the winning click.  With ``null_time_first`` a click
    with an unknown time counts as the latest of all.  The click's own values are
    fields of the struct, read back as ``.visit_date`` and ``.utm_*``; each channel
    value sorts right after its NULL flag, so none is carried twice.
    """
    return F.expr(click_rank_sql(ts, source, medium, campaign, null_time_first))


def sort_keys(specs: list[tuple[str, bool]]) -> list[Column]:
    """Sort keys from (column, descending) pairs, NULLs last in both directions."""
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in specs]
