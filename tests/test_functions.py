"""Edge-case and boundary-value tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from gridtide.functions import measures, times
from gridtide.functions.fields import metric_name
from gridtide.functions.numbers import clip_upper, finite, parse_number, safe_divide
from gridtide.functions.scores import ScoreConfig, gauge_colour, gauge_label
from tests.samples import frame

WIDE_SCHEMA = "wind double, solar double, actual_demand double, interconnection double"
DST_GAP_TIME = datetime(2025, 3, 30, 1, 20, 30)


@pytest.fixture
def check(spark):
    """Provide a helper asserting that ``func`` maps each key of ``cases``, typed as ``data_type``, to its value."""

    def assert_cases(func, data_type: str, cases: dict) -> None:
        result_df = frame(
            spark, f"given {data_type}", [(value,) for value in cases]
        ).select(func(col("given")))
        assert (
            dict(zip(cases, (row[0] for row in result_df.collect()), strict=True))
            == cases
        )

    return assert_cases


def test_finite_returns_null_for_nan_and_infinity(check):
    check(
        finite,
        "double",
        {
            1e308: 1e308,
            -5e-324: -5e-324,
            math.nan: None,
            math.inf: None,
            -math.inf: None,
        },
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(check, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    check(
        parse_number,
        "string",
        {"-4": -4.0, ".5": 0.5, "7.": 7.0, " +1.2E3  ": 1200.0, "1e-999": 0.0},
    )
    # Synthetic malformed values.
    malformed = [
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "12d",
        "0x1F",
        "1,204",
        "１２",
        "1\n",
        "\t1",
        "1 2",
        None,
    ]
    check(parse_number, "string", dict.fromkeys([*malformed, "1" * 200_000 + "x"]))


def test_safe_divide_returns_null_on_zero_divisor_or_overflow(check):
    check(
        lambda value: safe_divide(lit(1e300), value),
        "double",
        {2.0: 5e299, 0.0: None, 1e-300: None},
    )


def test_clip_upper_preserves_null_and_has_no_lower_bound(check):
    check(
        lambda value: clip_upper(value, 100.0),
        "double",
        {150.0: 100.0, -3.0: -3.0, None: None},
    )


def test_parse_feed_time(check):
    valid_times = [
        "30-Mar-2025 01:20:30",
        "30-mAR-2025 01:20:30",
        "2025-03-30 01:20:30",
        "2025-03-30T01:20:30",
    ]
    check(times.parse_feed_time, "string", dict.fromkeys(valid_times, DST_GAP_TIME))
    invalid_times = [
        "31-Apr-2025 00:00:00",
        "30-Mrz-2025 00:00:00",
        "30-Mar-2025T00:00:00",
        "3-Mar-2025 00:00:00",
        "2025-03-30 24:00:00",
        "2025-03-30 23:59:60",
        "2025-03-30 01:20:30Z",
        "2025-03-30 01:20:30.5",
        "2025-03-30 01:20:30\n",
        "2025-03-30t01:20:30",
        "0000-01-01 00:00:00",
        "2025-03-30",
    ]
    check(times.parse_feed_time, "string", dict.fromkeys(invalid_times))


def test_date_parsing_requires_exact_format(check):
    day = date(2025, 4, 9)
    check(
        times.parse_day_label,
        "string",
        {"09-Apr-2025": day, "09-APR-2025": None, "9-Apr-2025": None},
    )
    check(
        times.parse_iso_day,
        "string",
        {"2025-04-09": day, "2025-4-9": None, "2025": None, "2025-02-30": None},
    )
    check(
        times.day_label, "date", {day: "09-Apr-2025", date(2024, 9, 30): "30-Sep-2024"}
    )


@pytest.mark.parametrize("zone", ["Europe/Lisbon", "Asia/Kathmandu", "UTC"])
def test_time_functions_ignore_session_time_zone(check, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected_hours = {
        DST_GAP_TIME: datetime(2025, 3, 30, 1),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    check(
        lambda time: times.floor_time(time, times.MINUTES_PER_HOUR),
        "timestamp_ntz",
        expected_hours,
    )
    check(
        times.clock_label, "timestamp_ntz", {DST_GAP_TIME: "01:20", pre_epoch: "23:59"}
    )
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 30))
    check(
        lambda time: times.seconds_between(midnight, time),
        "timestamp_ntz",
        {datetime(2025, 3, 30, 3): 10_800},
    )


def test_quarter_hour_boundaries(check):
    boundary = datetime(2025, 3, 30, 1, 15)
    just_after = datetime(2025, 3, 30, 1, 15, 0, 1)
    check(times.on_quarter_hour, "timestamp_ntz", {boundary: True, just_after: False})
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 30))
    check(
        lambda time: times.quarter_hours_between(midnight, time),
        "timestamp_ntz",
        {boundary: 4, just_after: 5},
    )


def test_measures_match_exact_float_values(spark):
    df = frame(
        spark,
        WIDE_SCHEMA,
        [(212, 2, 3800, 1050), (728, 644, 4116, 831), (300, 0, 200, -50), (1, 1, 0, 1)],
    )
    result_df = df.select(
        measures.renewable_percentage(),
        measures.renewable_ratio(),
        measures.import_pct(),
    )
    assert list(map(tuple, result_df.collect())) == [
        (5.631578947368421, 214 / 3800, 1050 / 3800 * 100),
        (33.33333333333333, 1372 / 4116, 831 / 4116 * 100),
        (100.0, 1.5, -25.0),
        (None, None, None),
    ]


def test_renewable_percentage_overflow_is_capped_or_null(spark):
    df = frame(spark, WIDE_SCHEMA, [(1e308, 0, 1, 0), (-1e308, 0, 1, 0)])
    assert [row[0] for row in df.select(measures.renewable_percentage()).collect()] == [
        100.0,
        None,
    ]


def test_thresholds_are_exclusive(check):
    bands = {
        0.3: "Low Renewable",
        0.31: "Medium Renewable",
        0.6: "Medium Renewable",
        0.61: "High Renewable",
    }
    check(measures.energy_status, "double", bands | {None: "Unknown"})
    check(
        measures.interconnection_status,
        "double",
        {0.1: "Import", -0.1: "Export", -0.0: "Neutral", None: "Unknown"},
    )
    check(
        gauge_colour,
        "double",
        {40.0: "red", 40.01: "yellow", 70.0: "yellow", 70.01: "green"},
    )


def test_sustainability_status_requires_both_conditions(check):
    def make_status_func(flow):
        return lambda ratio: measures.sustainability_status(
            ratio, lit(flow).cast("double")
        )

    check(
        make_status_func(5),
        "double",
        {0.3: "High Carbon Risk", 0.31: "Balanced", 0.9: "Balanced", None: "Balanced"},
    )
    check(
        make_status_func(-5),
        "double",
        {0.1: "Balanced", 0.6: "Balanced", 0.61: "Green Export"},
    )
    check(make_status_func(0), "double", {0.1: "Balanced", 0.9: "Balanced"})
    check(make_status_func(None), "double", {0.1: "Balanced", 0.9: "Balanced"})


def test_gauge_label_rounds_half_up(check):
    check(
        gauge_label,
        "double",
        {7.0: "7.0%", 0.15: "0.2%", 12.25: "12.3%", 99.95: "100.0%", -0.0: "0.0%"},
    )


def test_metric_name_requires_matching_feed_and_field(spark):
    pairs = [
        ("generation", "WIND_ACTUAL"),
        ("demand", "WIND_ACTUAL"),
        ("generation", "wind_actual"),
        ("co2", None),
    ]
    actual = (
        frame(spark, "feed string, field string", pairs).select(metric_name()).collect()
    )
    assert [row[0] for row in actual] == ["wind", None, None, None]


def test_score_config_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        ScoreConfig(co2_weight=-0.2)
