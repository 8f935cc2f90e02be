"""Runs one report over a folder of input tables and writes the result.

    spark-submit --py-files adcredit.zip adcredit/__main__.py campaign_funnel_daily s3://in s3://out/funnel
    python -m adcredit last_paid_click /data/marketing /data/out/detail --format csv

The input folder holds ``sessions.parquet``, ``leads.parquet``, ``vk_ads.parquet`` and
``ya_ads.parquet``.  Every report function of the attribution, funnel, lag and
traffic modules that takes ``(spark, folder)`` can be named.  Parquet output is
written as is; CSV output goes through the package's CSV sink (UTF-8, header,
zone-free timestamps).  The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adcredit.plans import attribution, funnel, lag, traffic
from adcredit.sources.csv_sink import write_csv

REPORT_MODULES = (attribution, funnel, lag, traffic)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public report functions of the report modules whose parameters are (spark, folder)."""
    out = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = reports()
    parser = argparse.ArgumentParser(prog="python -m adcredit", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(available), metavar="REPORT",
                        help="one of: " + ", ".join(sorted(available)))
    parser.add_argument("input", help="folder holding the four input tables")
    parser.add_argument("output", help="path to write the result to; must not exist")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adcredit-{args.report}").getOrCreate()
    df = available[args.report](spark, args.input)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
