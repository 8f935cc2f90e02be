"""Running sums along each visitor's history, without sorting a whole visitor in one task.

Time is cut into slices.  Rows are summed in order within their (visitor, slice), and the
totals of the other slices come from a table with one row per visitor and slice, so a bot
with a third of all traffic is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import epoch_micros_sql


def slice_sql(time: str, seconds: int) -> str:
    """Number of the time slice that holds a timestamp, as the column ``slice``."""
    return f"CAST(floor({epoch_micros_sql(time)} / {int(seconds) * 1_000_000}) AS BIGINT) AS slice"


def add_running_sums(rows: DataFrame, sums: dict[str, str], latest_first: bool = False) -> DataFrame:
    """Adds the sum of each SQL expression over the visitor's rows up to and including this one.

    ``rows`` has ``visitor_id``, ``slice``, ``at`` (a time in that slice) and ``kind``, which
    orders rows of the same time; none of them is NULL.  With ``latest_first`` the sums run
    from the last row back.  Rows of one time and kind must not depend on each other's values.
    A sum of NULLs only is NULL.
    """
    way = F.desc if latest_first else F.asc
    here = Window.partitionBy("visitor_id", "slice").orderBy(way("at"), way("kind")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("visitor_id").orderBy(way("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy("visitor_id", "slice").agg(*[F.sum(F.expr(e)).alias(n) for n, e in sums.items()])
              .select("visitor_id", "slice", *[F.sum(n).over(earlier).alias(f"_{n}") for n in sums]))
    return (rows.select("*", *[F.sum(F.expr(e)).over(here).alias(n) for n, e in sums.items()])
            .join(slices, ["visitor_id", "slice"])
            .select(*rows.columns, *[F.coalesce(F.col(n) + F.col(f"_{n}"), n, f"_{n}").alias(n) for n in sums]))
