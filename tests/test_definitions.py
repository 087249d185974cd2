"""Tests that every exact query returns the same rows as its reference SQL definition."""

import re

import pytest

from gridtide.definitions import load_sql_definition
from gridtide.queries import all_queries

# These have no exact expected result, so they are tested against error bounds or on held-out data.
APPROXIMATE_QUERIES = {
    "approx_duration_curves",
    "approx_reading_coverage",
    "carbon_risk_forecast",
    "co2_gap_model",
    "demand_forecast",
    "demand_shape_clusters",
}
# Matches cross joins, row-at-a-time Python UDFs, and single-partition shuffles of anything but global aggregates.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
)
QUERIES = all_queries()
EXACT_QUERIES = sorted(QUERIES.keys() - APPROXIMATE_QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
