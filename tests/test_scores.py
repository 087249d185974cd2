"""Tests for scores, gauges and dashboards, using hand-computed expected values."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import day, minute

from gridtide.definitions import load_sql_definition
from gridtide.functions.scores import ScoreConfig
from gridtide.operators.cleaning import coerce_numeric
from gridtide.operators.gauges import compute_daily_gauges
from gridtide.operators.payloads import build_daily_series
from gridtide.operators.scoring import (
    SCORE_COLUMNS,
    get_latest_scores,
    rank_regions,
    score_day,
    with_scores,
)
from gridtide.plans.dashboard import (
    dashboard_series,
    earliest_readings,
    gauge_restatement,
    score_series_json,
)
from tests.compare import assert_rows_equal
from tests.samples import DAY, at, frame, stored, write_tables


def make_history_df(
    spark, *metric_values: tuple, step: timedelta = timedelta(minutes=15)
):
    """Build a single-region history from (renewable percentage, flow, demand, CO2) tuples, spaced ``step`` apart."""
    rows = [
        stored(at("00:00") + index * step, *row)
        for index, row in enumerate(metric_values)
    ]
    return coerce_numeric(frame(spark, "emissions_history", rows))


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("time").collect()]


def test_scores_are_min_max_scaled(spark):
    history_df = make_history_df(
        spark,
        (50, 20, 100, 200),
        (40, 10, 100, 100),
        (50, 10, 100, 100),
        (50, 10, 0, 100),
    )
    assert_rows_equal(
        with_scores(history_df).select(minute("time"), *SCORE_COLUMNS),
        [
            (0, 20, 1, 6, 0),
            (15, 10, 0.5, 12, 50),
            (30, 10, 0.5, 18, 100),
            (45, None, 0.5, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("numbers", "name", "expected"),
    [
        ([(50, 20, 100, 200)], "sustainability", [50]),
        ([(40, 10, 100, 100)], "import_pct", [10]),
        ([(50, 10, 100, 100)], "co2_norm", [1]),
        ([(50, 10, 0, 100)], "sustainability", [None]),
        (
            [(50, 20, 100, 200), (50, 20, 100, 200), (50, 20, 0, 200)],
            "sustainability",
            [50, 50, 50],
        ),
        ([(1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 1, None)], "co2_norm", [0, 0, 0]),
        ([], "sustainability", []),
    ],
)
def test_scores_with_zero_or_undefined_range(spark, numbers, name, expected):
    assert column(with_scores(make_history_df(spark, *numbers)), name) == expected


def test_weights_and_flat_score_are_configurable(spark):
    config = ScoreConfig(
        renewable_weight=1, import_weight=0.5, co2_weight=0, flat_score=0
    )
    scored_df = with_scores(make_history_df(spark, (50, 20, 100, 200)), rule=config)
    assert_rows_equal(
        scored_df.select("sustainability_raw", "sustainability"), [(40.0, 0.0)]
    )


def test_score_day_normalizes_against_full_history(spark):
    history_df = make_history_df(
        spark, (0, 0, 1, 0), (10, 0, 1, 0), (20, 0, 1, 0), step=timedelta(hours=12)
    )
    assert_rows_equal(
        score_day(history_df, str(DAY)).select("position", "sustainability"),
        [(1, 0), (2, 50)],
    )
    assert_rows_equal(
        score_day(history_df, "").select("position", "sustainability"),
        [(1, 0), (2, 50), (3, 100)],
    )
    assert_rows_equal(score_day(history_df, "09/04/2025"), [])


def test_nulls_are_skipped_in_latest_score_and_zero_filled_in_series(spark):
    scored_df = with_scores(
        make_history_df(
            spark, (0, 0, 1, 0), (100, 0, 1, 0), (50, 0, 1, 0), (None, 0, 1, 0)
        )
    )
    series = build_daily_series(scored_df).first()
    assert series.time == ["00:00", "00:15", "00:30", "00:45"]
    assert (series.sustainability, series.wind, series.latest_sustainability) == (
        [0, 100, 50, 0],
        [0] * 4,
        50,
    )
    assert_rows_equal(get_latest_scores(scored_df), [("NORTH", 50.0)])
    assert_rows_equal(get_latest_scores(scored_df.limit(0), keys=()), [(0.0,)])


def test_empty_day_does_not_get_flat_score(spark):
    gauges_df = compute_daily_gauges(
        make_history_df(spark, (5, 0, 1, 1), (5, 0, 1, 1), step=timedelta(days=2))
    )
    expected = [(9, "yellow", "50.0%"), (10, "red", "0.0%"), (11, "yellow", "50.0%")]
    assert_rows_equal(gauges_df.select(day("date"), "colour", "label"), expected)


def test_regions_tied_to_six_decimals_share_rank(spark):
    scores = {"A": 80.0, "B": 80.0000001, "C": 79.999999, "D": 0.0, "E": None}
    rows = [(region, at("00:00"), score) for region, score in scores.items()]
    ranked_df = rank_regions(
        frame(spark, "region string, time timestamp_ntz, sustainability double", rows)
    )
    assert_rows_equal(
        ranked_df.select("region", "day_rank", "n_regions"),
        [("A", 1, 4), ("B", 1, 4), ("C", 3, 4), ("D", 4, 4)],
    )


def test_republishing_overwrites_historical_scores(spark, tmp_path, warehouse):
    initial_rows = [stored(at("00:00"), 0, 0, 1, 0), stored(at("00:15"), 10, 0, 1, 0)]
    published_df = score_series_json(
        spark, write_tables(tmp_path, emissions_history=initial_rows), warehouse.root
    )
    assert_rows_equal(
        published_df.select("position", "sustainability"), [(1, 0), (2, 100)]
    )
    data_dir = write_tables(
        tmp_path, emissions_history=[stored(at("00:30"), 40, 0, 1, 0)]
    )
    published_df = score_series_json(spark, data_dir, warehouse.root)
    assert_rows_equal(
        published_df.select("position", "sustainability"), [(1, 0), (2, 25), (3, 100)]
    )


def test_dashboard_series_matches_stored_readings(spark, sample_dir):
    wind_by_region = {}
    for series in dashboard_series(spark, sample_dir).orderBy("date").collect():
        assert series.time
        assert all(0 <= score <= 100 for score in series.sustainability)
        wind_by_region.setdefault(series.region, []).extend(series.wind)
    expected = [
        (region, position, wind)
        for region in wind_by_region
        for position, wind in enumerate(wind_by_region[region][:10], 1)
    ]
    assert_rows_equal(
        earliest_readings(spark, sample_dir).select(
            "region", "position", "served_wind"
        ),
        expected,
    )
