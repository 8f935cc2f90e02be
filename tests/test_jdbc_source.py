"""The range split of the database source selects every row exactly once.

No database is started here: each WHERE clause is run as a Spark SQL filter over
the same rows a database table would hold, and the union of the filters is compared
with the whole table, row for row and with multiplicity.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from adcredit.sources.jdbc import range_predicates, sql_literal
from adcredit.sources.tables import read_sessions, table_path


def spark_literal(value):
    """Bounds in Spark SQL's dialect, where a zone-free timestamp is TIMESTAMP_NTZ."""
    if isinstance(value, dt.datetime):
        return "TIMESTAMP_NTZ '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
    return sql_literal(value)


def split_union(spark, df, column, lower, upper, parts):
    df.createOrReplaceTempView("split_source")
    preds = range_predicates(column, lower, upper, parts, literal=spark_literal)
    pieces = [spark.sql(f"SELECT * FROM split_source WHERE {p}") for p in preds]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionAll(p)
    return preds, out


def assert_same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_literals():
    assert sql_literal(5) == "5"
    assert sql_literal(2.5) == "2.5"
    assert sql_literal(dt.date(2024, 5, 1)) == "DATE '2024-05-01'"
    assert sql_literal(dt.datetime(2024, 5, 1, 3, 4, 5, 6)) == "TIMESTAMP '2024-05-01 03:04:05.000006'"
    with pytest.raises(TypeError):
        sql_literal("2024-05-01")
    with pytest.raises(TypeError):
        sql_literal(True)


def test_predicate_shape():
    preds = range_predicates("id", 0, 100, 4)
    assert preds == ["id < 25 OR id IS NULL", "id >= 25 AND id < 50", "id >= 50 AND id < 75", "id >= 75"]
    assert range_predicates("id", 5, 5, 8) == ["1 = 1"]
    assert range_predicates("id", 0, 3, 8) == ["id < 1 OR id IS NULL", "id >= 1 AND id < 2", "id >= 2"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_split_reads_every_session_once(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    sessions = read_sessions(spark, table_path(folder, "sessions"))
    bounds = sessions.agg({"visit_date": "min"}).first()[0], sessions.agg({"visit_date": "max"}).first()[0]
    preds, union = split_union(spark, sessions, "visit_date", bounds[0], bounds[1], 16)
    assert len(preds) > 1
    if scale == "odd":
        assert sessions.where("visit_date IS NULL").count() > 0
    assert_same_rows(union, sessions)


def test_nulls_boundaries_and_stale_bounds(spark):
    # Hand-made rows: NULL split values, values on the cut points and values
    # outside the bounds given to the split.
    rows = [(None, "a"), (None, "a"), (-10, "b"), (0, "c"), (25, "d"), (25, "d"), (49, "e"),
            (50, "f"), (99, "g"), (100, "h"), (1000, None)]
    df = spark.createDataFrame(rows, "n int, s string")
    _, union = split_union(spark, df, "n", 0, 100, 4)
    assert_same_rows(union, df)


def test_time_bounds_inside_the_data(spark):
    # Hand-made rows with bounds narrower than the data, and a NULL time.
    t0 = dt.datetime(2024, 5, 1)
    rows = [(t0 + dt.timedelta(hours=h), str(h)) for h in range(0, 200, 7)] + [(None, "none")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, s string")
    _, union = split_union(spark, df, "t", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=5), 6)
    assert_same_rows(union, df)
