"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from gridtide.definitions import load_sql_definition
from gridtide.plans.readings import approx_reading_coverage
from gridtide.plans.series import DURATION_PERCENTILES, approx_duration_curves
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact_rows = (
        connect_duckdb(data_dir).sql(load_sql_definition("sorted_measures")).fetchall()
    )
    values_by_key = {tuple(key): values for *key, values in exact_rows}
    curves = {}
    for *key, percent, n_values, estimate in (
        approx_duration_curves(spark, data_dir).orderBy("percent").collect()
    ):
        values = values_by_key[tuple(key)]
        assert n_values == len(values)
        assert values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (percent + 1) / 100 * n_values + 1
        assert bisect_right(values, estimate) >= (percent - 1) / 100 * n_values - 1
        curves.setdefault(tuple(key), []).append(estimate)
    assert curves.keys() == values_by_key.keys()
    assert all(
        len(curve) == len(DURATION_PERCENTILES) and curve == sorted(curve)
        for curve in curves.values()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        connect_duckdb(data_dir).sql(load_sql_definition("exact_coverage")).fetchall()
    )
    approx_rows = sorted(map(tuple, approx_reading_coverage(spark, data_dir).collect()))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)
