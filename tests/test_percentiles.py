"""Exact percentiles against a plain sort-and-interpolate computation."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from adcredit.operators.percentiles import exact_percentiles, percentiles_or_null, value_key

QUANTILES = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]


def percentile_cont(values, q):
    xs = sorted(values)
    r = q * (len(xs) - 1)
    lo, hi = xs[math.floor(r)], xs[math.ceil(r)]
    return lo + (r - math.floor(r)) * (hi - lo)


def made_up_rows():
    # Hand-made values: a dense cluster of distinct tiny lags that all share the
    # coarsest key, wide lags, negatives, repeats, NULL values and a NULL group.
    rnd = random.Random(7)
    rows = [("dense", i * 1e-7) for i in range(3000)]
    rows += [("dense", 5.0 + rnd.random())]
    rows += [("wide", rnd.uniform(-50, 5000)) for _ in range(400)]
    rows += [("repeats", float(v)) for v in [1, 1, 1, 2, 2, 3, 3, 3, 3, 10]]
    rows += [("single", 42.5)]
    rows += [(None, rnd.uniform(0, 3)) for _ in range(50)]
    rows += [("wide", None), (None, None), ("only_null", None)]
    return rows


def test_grouped_percentiles_are_exact(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["quantile"]): r["value"] for r in exact_percentiles(df, "x", QUANTILES, by=["g"]).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    expected = {(g, q): percentile_cont(xs, q) for g, xs in groups.items() for q in QUANTILES}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k] == pytest.approx(e, rel=1e-12, abs=1e-15), k


def test_global_percentiles_and_empty_input(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "g string, x double")
    xs = [x for _, x in rows if x is not None]
    got = {r["quantile"]: r["value"] for r in percentiles_or_null(df, "x", QUANTILES).collect()}
    for q in QUANTILES:
        assert got[q] == pytest.approx(percentile_cont(xs, q), rel=1e-12, abs=1e-15)
    empty = df.where("x IS NULL")
    assert {r["quantile"]: r["value"] for r in percentiles_or_null(empty, "x", [0.5, 0.9]).collect()} == {
        0.5: None, 0.9: None}


def test_fine_keys_split_a_dense_coarse_bucket(spark):
    # Made-up lags: 3000 distinct values within a third of a second of a day.
    df = spark.createDataFrame([(i * 1e-7,) for i in range(3000)], "x double")
    keyed = df.select(value_key(F.col("x"), 2 ** 8).alias("k1"), value_key(F.col("x"), 2 ** 24).alias("k2"))
    assert keyed.select("k1").distinct().count() == 1
    assert keyed.groupBy("k1", "k2").count().agg(F.max("count")).first()[0] <= 2


def test_keys_keep_the_order_of_values(spark):
    xs = [-1e6, -3.5, -1e-9, -0.0, 0.0, 1e-12, 1e-7, 0.5, 1.0, 2.0, 1e9]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", value_key(F.col("x"), 2 ** 8).alias("k1"),
                     value_key(F.col("x"), 2 ** 24).alias("k2")).collect()
    ordered = sorted(rows, key=lambda r: r.x)
    for a, b in zip(ordered, ordered[1:]):
        assert a.k1 <= b.k1 and a.k2 <= b.k2


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))),
                min_size=1, max_size=60))
def test_random_inputs_match_the_plain_computation(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["quantile"]): r["value"] for r in exact_percentiles(df, "x", QUANTILES, by=["g"]).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    expected = {(g, q): percentile_cont(xs, q) for g, xs in groups.items() for q in QUANTILES}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k] == pytest.approx(e, rel=1e-9, abs=1e-9), k
