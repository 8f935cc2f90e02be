"""Parallel reads of the input tables from a relational database.

``spark.read.jdbc`` runs one query per predicate, one task each.  The predicates
split a numeric or time column into ranges whose union is the whole table:

* the first range also takes every row whose split column is NULL,
* the first and last ranges are open-ended, so rows outside the bounds (or bounds
  that are stale by the time the read runs) still land in exactly one range,
* inner ranges are half-open ``[lo, hi)``, so a value on a boundary is read once.

Timestamps are read with ``preferTimestampNTZ``, so a database ``timestamp``
(without zone) arrives as ``timestamp_ntz`` with the stored wall-clock value, with
no shift through the Spark session or database zone.  Text columns arrive as the
driver decodes them, byte for byte.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adcredit import schemas

Bound = int | float | dt.date | dt.datetime


def sql_literal(value: Bound) -> str:
    """An ANSI SQL literal for a split bound: a number, ``DATE '…'`` or ``TIMESTAMP '…'``."""
    if isinstance(value, dt.datetime):
        return "TIMESTAMP '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
    if isinstance(value, dt.date):
        return "DATE '" + value.isoformat() + "'"
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise TypeError(f"split bounds must be numbers, dates or timestamps, not {type(value).__name__}")
    return repr(value)


def _cut_points(lower: Bound, upper: Bound, parts: int) -> list[Bound]:
    """``parts - 1`` increasing inner boundaries between ``lower`` and ``upper``."""
    if parts < 2 or not lower < upper:
        return []
    if isinstance(lower, dt.datetime) or isinstance(lower, dt.date):
        step = (upper - lower) / parts
        cuts = [lower + step * i for i in range(1, parts)]
    elif isinstance(lower, int) and isinstance(upper, int):
        cuts = [lower + (upper - lower) * i // parts for i in range(1, parts)]
    else:
        cuts = [lower + (upper - lower) * i / parts for i in range(1, parts)]
    out: list[Bound] = []
    for c in cuts:
        if lower < c and (not out or out[-1] < c):
            out.append(c)
    return out


def range_predicates(column: str, lower: Bound, upper: Bound, parts: int,
                     literal: Callable[[Bound], str] = sql_literal) -> list[str]:
    """WHERE clauses, one per task, that together select every row exactly once.

    ``column`` is used as written, so quote it for the database if it needs quoting.
    ``literal`` renders a bound in the database's dialect.
    """
    cuts = _cut_points(lower, upper, parts)
    if not cuts:
        return ["1 = 1"]
    lits = [literal(c) for c in cuts]
    preds = [f"{column} < {lits[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(lits, lits[1:])]
    preds.append(f"{column} >= {lits[-1]}")
    return preds


def split_bounds(spark: SparkSession, url: str, table: str, column: str,
                 properties: dict[str, str] | None = None) -> tuple[Bound | None, Bound | None]:
    """Smallest and largest value of the split column, from one pushed-down query.

    Only the one-row answer travels to the Spark driver.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
                          properties=props).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_jdbc(spark: SparkSession, url: str, table: str, *, split_column: str, parts: int,
              lower: Bound | None = None, upper: Bound | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000,
              literal: Callable[[Bound], str] = sql_literal) -> DataFrame:
    """Reads a database table in ``parts`` parallel range queries on ``split_column``.

    Without bounds, they are read from the table first.  Bounds only balance the
    tasks: every row is read once whatever they are.
    """
    props = {"preferTimestampNTZ": "true", "fetchsize": str(fetch_size), **(properties or {})}
    if lower is None or upper is None:
        lo, hi = split_bounds(spark, url, table, split_column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    preds = ["1 = 1"] if lower is None or upper is None else range_predicates(
        split_column, lower, upper, parts, literal)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def read_sessions_jdbc(spark: SparkSession, url: str, table: str = "sessions", *,
                       split_column: str = "visit_date", parts: int = 64,
                       lower: Bound | None = None, upper: Bound | None = None,
                       properties: dict[str, str] | None = None,
                       literal: Callable[[Bound], str] = sql_literal) -> DataFrame:
    """The sessions table from a database, split by visit time, in the declared schema.

    ``visit_date`` must be a ``timestamp`` without zone in the database; it is read as
    ``timestamp_ntz`` with its stored value.
    """
    raw = read_jdbc(spark, url, table, split_column=split_column, parts=parts, lower=lower,
                    upper=upper, properties=properties, literal=literal)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schemas.SESSIONS.fields])
