"""The command-line runner writes exactly what the report function returns."""

from __future__ import annotations

from collections import Counter

import pytest

from adcredit.__main__ import main, reports
from adcredit.plans import attribution, funnel
from adcredit.sources.csv_sink import read_csv_as_text


def test_every_report_is_offered():
    names = reports()
    for name in ("last_paid_click", "campaign_funnel_daily", "conversion_lag_p90", "organic_visitors_daily",
                 "campaign_funnel_monthly", "top_active_visitors"):
        assert name in names
    assert "attribution_detail" not in names


def test_parquet_output_equals_the_report(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "funnel")
    assert main(["campaign_funnel_daily", folder, out]) == 0
    written = spark.read.parquet(out)
    expected = funnel.campaign_funnel_daily(spark, folder)
    # Parquet files read back as nullable, so names and types are compared.
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect()))


def test_csv_output_and_existing_target(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "detail")
    assert main(["last_paid_click", folder, out, "--format", "csv"]) == 0
    expected = attribution.last_paid_click(spark, folder)
    assert read_csv_as_text(spark, out, expected.columns).count() == expected.count()
    with pytest.raises(Exception):
        main(["last_paid_click", folder, out, "--format", "csv"])
