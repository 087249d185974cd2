"""Tests for physical plan properties that results on small tables cannot verify."""

import re
from datetime import timedelta

import pytest

from gridtide.feeds import RATIO_FEEDS
from gridtide.operators.derive import build_hourly_rows
from gridtide.operators.responses import current_readings, decode_responses
from gridtide.plans import copies, dashboard, feeds, month, series
from gridtide.plans.loads import EMISSIONS_LOAD, RATIOS_LOAD
from gridtide.sources.inputs import read_responses, read_table, table_path
from tests.compare import get_physical_plan
from tests.samples import DAY, frame, make_day_responses


@pytest.mark.parametrize(
    "derive",
    [
        EMISSIONS_LOAD.rows,
        RATIOS_LOAD.rows,
        lambda decoded_df: build_hourly_rows(current_readings(decoded_df, RATIO_FEEDS)),
    ],
    ids=["emissions", "ratios", "hourly"],
)
def test_load_has_one_shuffle_and_no_redundant_json_parsing(spark, sample_dir, derive):
    plan = get_physical_plan(
        derive(decode_responses(read_table(spark, sample_dir, "feed_responses")))
    )
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan
    # One typed parse, plus three fallback parses (object, array and elements) for the bodies it rejects.
    assert plan.count("from_json") == 1 + 3


def test_scoring_avoids_hash_shuffle_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(dashboard.sustainability_scores(spark, sample_dir))
    assert "Exchange hashpartitioning" not in plan
    assert "wind" not in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.scored_day,
        dashboard.dashboard_series,
        dashboard.dashboard_documents,
        dashboard.score_series_json,
    ],
)
def test_day_filter_is_pushed_down_except_to_normalisation_scans(
    spark, sample_dir, plans, query
):
    result_df = query(spark, sample_dir, day="2025-04-03")
    pushed_filters = re.findall(
        r"FileScan parquet.*PushedFilters: \[(.*?)\]",
        "".join([*plans, get_physical_plan(result_df)]),
    )
    has_day_filter = [
        "GreaterThanOrEqual(time" in filters and "LessThan(time" in filters
        for filters in pushed_filters
    ]
    assert has_day_filter == [False, False, True]


def test_day_label_filter_is_pushed_down(spark, sample_dir, plans):
    assert "EqualTo(day_label,09-Apr-2025)" in get_physical_plan(
        month.month_report_day(spark, sample_dir, "09-Apr-2025")
    )
    copies.month_csv_snapshot(spark, sample_dir)
    assert "PushedFilters: [In(day_label" in plans[0]


def test_aligned_feeds_uses_one_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(feeds.aligned_feeds(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_decode_responses_populates_records_only_for_requested_feeds(spark):
    decoded_df = decode_responses(
        frame(spark, "feed_responses", make_day_responses()), RATIOS_LOAD.feeds
    )
    assert [
        (row.feed, row.outcome)
        for row in decoded_df.filter("records IS NULL").collect()
    ] == [("co2", "ok")]


def test_read_responses_prunes_date_partitions(spark, tmp_path):
    responses_df = frame(
        spark,
        "feed_responses",
        make_day_responses() + make_day_responses(day=DAY - timedelta(days=1)),
    )
    responses_df.write.parquet(
        table_path(str(tmp_path), "feed_responses"), partitionBy="date"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-04-09",
        get_physical_plan(read_responses(spark, str(tmp_path), [DAY])),
    )


@pytest.mark.parametrize("query", [series.latest_readings, dashboard.earliest_readings])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
