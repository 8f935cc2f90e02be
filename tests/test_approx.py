"""Sketch-based reports against their exact counterparts on the shared tables."""

from __future__ import annotations

import pytest

from adcredit.operators.percentiles import approx_percentile
from adcredit.plans import funnel, lag, traffic
from plain_model import percentile


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def keyed(rows, n_keys):
    return {tuple(r[:n_keys]): r[-1] for r in rows}


def within_sketch_error(approx, exact, rsd=0.01):
    # HyperLogLog++ keeps small sets exactly; beyond that, four standard errors.
    return abs(approx - exact) <= max(1.0, 4 * rsd * exact)


def test_approx_paid_visitors_match_the_exact_counts(spark, folder):
    exact = keyed(funnel.paid_visitors_by_grain(spark, folder).collect(), 4)
    approx = keyed(funnel.approx_paid_visitors_by_grain(spark, folder).collect(), 4)
    assert set(approx) == set(exact)
    assert all(within_sketch_error(approx[k], exact[k]) for k in exact)


def test_approx_organic_visitors_match_the_exact_counts(spark, folder):
    exact = keyed(traffic.organic_visitors_daily(spark, folder).collect(), 1)
    approx = keyed(traffic.approx_organic_visitors_daily(spark, folder).collect(), 1)
    assert set(approx) == set(exact)
    assert all(within_sketch_error(approx[k], exact[k]) for k in exact)


def test_approx_p90_lies_between_close_percentiles(spark, data_dir):
    for table in ("sf0.001", "sf0.01", "odd"):
        lags = [r.days_to_lead for r in lag.days_to_lead(spark, f"{data_dir}/{table}").collect()]
        [row] = lag.approx_conversion_lag_p90(spark, f"{data_dir}/{table}").collect()
        assert percentile(lags, 0.89) <= row.days_p90 <= percentile(lags, 0.91)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [float(i * i) for i in range(10)], []])
def test_approx_percentile_of_few_values(spark, values):
    [row] = approx_percentile(spark.createDataFrame([(v,) for v in values], "x double"), "x", 0.9).collect()
    if not values:
        assert row.value is None
    else:
        assert percentile(values, 0.89) <= row.value <= percentile(values, 0.91)
