"""Approximate column profiles against exact ones."""

from __future__ import annotations

import os

import pytest

from workforce.operators.profile import profile_columns


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_profile_is_within_five_percent(spark, data_root, scale):
    df = spark.read.parquet(os.path.join(data_root, scale, "absences.parquet"))
    exact = {r.column_name: r for r in profile_columns(df, exact=True).collect()}
    approx = {r.column_name: r for r in profile_columns(df, exact=False).collect()}
    assert set(exact) == set(approx) == set(df.columns)
    for name, e in exact.items():
        a = approx[name]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        for stat in ("min_value", "max_value", "mean", "stddev"):
            assert getattr(a, stat) == pytest.approx(getattr(e, stat), rel=1e-9, nan_ok=True) \
                if getattr(e, stat) is not None else getattr(a, stat) is None


def test_signed_zero_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (1.5,)], "x double")
    r = profile_columns(df).first()
    assert (r.row_count, r.null_count, r.distinct_count) == (5, 2, 2)
    assert r.min_value == 0.0 and r.max_value == 1.5


def test_columns_of_an_empty_table_are_listed(spark):
    from workforce.operators.exploration import correlations_with_leaving

    empty = spark.createDataFrame([], "a int, b string, Attrition string")
    for exact in (True, False):
        assert {(x.column_name, x.row_count, x.mean) for x in profile_columns(empty, exact).collect()} == {
            (x, 0, None) for x in empty.columns}
    assert [tuple(x) for x in correlations_with_leaving(empty, ["a"]).collect()] == [("a", None, 0)]
