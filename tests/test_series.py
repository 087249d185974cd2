"""Tests for time series pivoting, cleaning, resampling and gap filling, using hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, minute

from gridtide.operators import calendar, cleaning
from gridtide.operators.derive import to_emissions_rows, build_hourly_rows
from gridtide.operators.gaps import find_gaps, interpolate_gaps
from gridtide.operators.pivots import outer_join_feeds, pivot_first, pivot_mean
from gridtide.operators.readings import ARRIVAL_ORDER
from gridtide.operators.resampling import (
    densify_hours,
    downsample,
    resample_hourly_last,
)
from tests.compare import assert_rows_equal
from tests.samples import DAY, at, frame, make_reading

NEXT_DAY = DAY + timedelta(days=1)


def make_series_df(spark, **metrics: dict):
    """Build a wide, single-region DataFrame from a ``{time: value}`` mapping per metric."""
    times = sorted({time for values in metrics.values() for time in values})
    rows = [
        ("NORTH", time, *(values.get(time) for values in metrics.values()))
        for time in times
    ]
    metric_schema = ", ".join(f"{metric} double" for metric in metrics)
    return frame(spark, f"region string, time timestamp_ntz, {metric_schema}", rows)


def test_pivots_aggregate_duplicates_by_mean_or_first_value(spark):
    rows = [
        make_reading("WIND_ACTUAL", value, at("00:00"), "generation")
        for value in (None, 10, 30)
    ]
    rows += [
        make_reading("WIND_ACTUAL", None, at("00:15"), "generation"),
        make_reading("NEW", 1, at("00:30"), "co2"),
    ]
    readings_df = frame(spark, "feed_readings", rows[::-1])
    assert_rows_equal(
        pivot_mean(readings_df).select("time", "wind"),
        [(at("00:00"), 20.0), (at("00:30"), None)],
    )
    assert_rows_equal(
        pivot_first(readings_df, ARRIVAL_ORDER).select("time", "wind"),
        [(at("00:00"), 10.0), (at("00:30"), None)],
    )


def test_pivot_accepts_custom_keys_and_fields(spark):
    readings_df = frame(
        spark,
        "feed_readings",
        [make_reading("TIDE", 4, at("00:00"), "sea", region=region) for region in "AB"],
    )
    wide_df = pivot_mean(
        readings_df, keys=["time"], field_metrics={"sea": {"TIDE": "tidal"}}
    )
    assert [row.asDict() for row in wide_df.collect()] == [
        {"time": at("00:00"), "tidal": 4.0, "n_readings": 2}
    ]


def test_outer_join_keeps_timestamps_from_all_feeds(spark):
    demand_df = make_series_df(spark, SYSTEM_DEMAND={at("00:00"): 1, at("00:15"): 2})
    wind_df = make_series_df(
        spark, WIND_ACTUAL={at("00:15"): 3, at("00:30"): 4}, INTER_EWIC={}
    )
    wide_df = cleaning.drop_link_flows(
        cleaning.rename_metrics(
            outer_join_feeds([demand_df, wind_df], ["region", "time"])
        )
    )
    assert wide_df.columns == ["region", "time", "actual_demand", "wind"]
    assert_rows_equal(
        wide_df.drop("region"),
        [(at("00:00"), 1.0, None), (at("00:15"), 2.0, 3.0), (at("00:30"), None, 4.0)],
    )


def test_unions_batches_by_column_name(spark):
    wind_df = make_series_df(spark, wind={at("00:00"): 1})
    solar_df = make_series_df(spark, solar={at("00:15"): 2})
    union_df = cleaning.select_numeric(
        cleaning.union_batches(wind_df, solar_df), keys=["time"]
    )
    assert_rows_equal(union_df, [(at("00:00"), 1.0, None), (at("00:15"), None, 2.0)])


def test_coerces_string_and_numeric_columns_consistently(spark):
    df = frame(
        spark, "a string, b double, c int", [("12", math.inf, 3), ("n/a", 1.5, None)]
    )
    assert_rows_equal(
        cleaning.coerce_numeric(df, ["a", "b", "c"]),
        [(12.0, None, 3.0), (None, 1.5, None)],
    )


def test_zero_fills_all_null_days_before_deriving_measures_and_gaps_after(spark):
    times = [at("00:00"), at("00:15"), at("00:00", NEXT_DAY)]
    wide_df = cleaning.with_date(
        make_series_df(
            spark,
            wind=dict.fromkeys(times, 100),
            solar={times[0]: 20},
            actual_demand=dict.fromkeys(times, 200),
            interconnection={times[0]: -5},
        )
    )
    columns = [
        "time",
        "solar",
        "co2emission",
        "renewable_percentage",
        "interconnection",
        "interconnection_status",
    ]
    assert_rows_equal(
        to_emissions_rows(wide_df).select(columns),
        [
            (times[0], 20.0, 0.0, 60.0, -5.0, "Export"),
            (times[1], 0.0, 0.0, 0.0, 0.0, "Unknown"),
            (times[2], 0.0, 0.0, 50.0, 0.0, "Neutral"),
        ],
    )
    unfilled_df = to_emissions_rows(wide_df, fill=None).filter(minute("time") == 15)
    assert_rows_equal(
        unfilled_df.select(columns), [(times[1], None, 0.0, None, None, "Unknown")]
    )


def test_hourly_resample_takes_last_non_null_value_per_metric(spark):
    wide_df = make_series_df(
        spark,
        wind={at("01:10"): 4, at("01:30"): 5},
        actual_demand={at("01:45"): 9, at("03:20"): 7},
    )
    hourly_df = densify_hours(resample_hourly_last(cleaning.with_date(wide_df))).drop(
        "region", "date"
    )
    assert_rows_equal(
        hourly_df,
        [
            (at("01:00"), 3, 5.0, 9.0),
            (at("02:00"), 0, None, None),
            (at("03:00"), 1, None, 7.0),
        ],
    )


def test_empty_hour_is_not_filled_with_defaults(spark):
    rows = [
        make_reading("SYSTEM_DEMAND", 100, at(time_str), "demand")
        for time_str in ("00:45", "02:00")
    ]
    hourly_df = build_hourly_rows(frame(spark, "feed_readings", rows))
    assert_rows_equal(
        hourly_df.select(
            "hour",
            "wind",
            "energy_status",
            "interconnection_status",
            "sustainability_status",
        ),
        [
            (0, 0.0, "Low Renewable", "Neutral", "Balanced"),
            (1, None, "Unknown", "Unknown", "Balanced"),
            (2, 0.0, "Low Renewable", "Neutral", "Balanced"),
        ],
    )


def test_finds_gaps_within_and_across_days(spark):
    long_gap_end = at("00:07", DAY + timedelta(days=2))
    wind = {
        at("22:00"): 0,
        at("22:15"): None,
        at("22:30"): 1,
        at("22:45"): 1,
        at("12:00", NEXT_DAY): None,
    }
    gaps_df = find_gaps(
        make_series_df(spark, wind=wind | {long_gap_end: 2}, solar={}),
        ["wind", "solar"],
    ).drop("region")
    assert_rows_equal(
        gaps_df,
        [
            ("wind", at("22:00"), at("22:30"), 1),
            ("wind", at("22:45"), long_gap_end, 101),
        ],
    )


def test_interpolates_only_short_gaps_including_across_midnight(spark):
    times = [
        at("23:00"),
        at("23:30"),
        *(
            at(time_str, NEXT_DAY)
            for time_str in ("00:30", "01:00", "02:00", "03:00:01")
        ),
    ]
    wide_df = make_series_df(
        spark, wind=dict(zip(times, [0, None, None, 40, None, 0], strict=True))
    )
    expected = zip(
        times, [0.0, 10.0, 30.0, 40.0, None, 0.0], [0, 1, 1, 0, 0, 0], strict=True
    )
    assert_rows_equal(interpolate_gaps(wide_df, ["wind"]).drop("region"), expected)


def test_downsample_keeps_bucket_endpoints_and_earliest_min_and_max(spark):
    wind = {
        at(f"0{hour}:00"): value for hour, value in enumerate([5, 9, 1, 9, 1, 4, 7])
    }
    downsampled_df = downsample(make_series_df(spark, wind=wind), ["wind"]).select(
        F.hour("time"), F.hour("bucket_start")
    )
    assert_rows_equal(downsampled_df, [(0, 0), (1, 0), (2, 0), (5, 0), (6, 6)])


def test_calendar_operators_use_parsed_dates_instead_of_labels(spark):
    labels = ["30-Mar-2025", "31-Mar-2025", "02-Apr-2025", "03-APR-2025"]
    rows = [
        {"region": "NORTH", "day_label": label, "time": at("00:00")} for label in labels
    ]
    days_df = calendar.with_date_from_label(frame(spark, "hourly_history", rows))
    assert_rows_equal(
        calendar.find_missing_dates(days_df), [("NORTH", date(2025, 4, 1))]
    )
    assert_rows_equal(
        calendar.get_date_bounds(days_df),
        [("NORTH", date(2025, 3, 30), date(2025, 4, 2))],
    )
    assert_rows_equal(
        calendar.select_day_or_latest(days_df).select("day_label"), [("02-Apr-2025",)]
    )
    assert_rows_equal(calendar.select_day_or_latest(days_df, lit(date(2025, 4, 1))), [])
    assert_rows_equal(
        calendar.filter_trailing_days(days_df, date(2025, 4, 2), 2).select("day_label"),
        [("31-Mar-2025",)],
    )


def test_date_spine_is_inclusive_and_skips_invalid_ranges(spark):
    ranges_df = frame(
        spark, "start date, end date", [(DAY, NEXT_DAY), (NEXT_DAY, DAY), (None, DAY)]
    )
    assert_rows_equal(
        calendar.date_spine(ranges_df, col("start"), col("end")).select("date"),
        [(DAY,), (NEXT_DAY,)],
    )


def test_filter_day_handles_valid_empty_and_malformed_dates(spark):
    times = [
        datetime(2025, 4, 8, 23, 59, 59),
        at("00:00"),
        at("23:59:59.999999"),
        at("00:00", NEXT_DAY),
    ]
    wide_df = make_series_df(spark, wind=dict.fromkeys(times, 1))
    counts = {
        day: calendar.filter_day(wide_df, day).count()
        for day in ("2025-04-09", None, "", "2025-4-9", "soon")
    }
    assert counts == {"2025-04-09": 2, None: 4, "": 4, "2025-4-9": 0, "soon": 0}
