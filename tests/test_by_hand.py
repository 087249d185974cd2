"""Test the report queries against hand-computed results on small inputs, covering thresholds and ties."""

import math
from datetime import date, datetime, timedelta

import pytest

from gridtide.queries import all_queries
from tests.compare import assert_rows_equal
from tests.samples import (
    CATALOG,
    DAY,
    at,
    body,
    make_reading,
    make_response,
    stored,
    write_tables,
)

EVE = DAY - timedelta(days=1)
NEXT = DAY + timedelta(days=1)
LATER_TIME = datetime(2025, 4, 11)
QUERIES = all_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, feed_catalog=CATALOG, **tables)
    )


def make_wide_row(
    time: datetime,
    wind=None,
    solar=None,
    demand=None,
    flow=None,
    region: str = "A",
    **extra_columns,
) -> dict:
    metrics = {
        "wind": wind,
        "solar": solar,
        "actual_demand": demand,
        "interconnection": flow,
    }
    return {"region": region, "time": time, **metrics, **extra_columns}


def test_field_drift_report(run):
    noon = at("12:00")
    rows = [
        make_reading("WIND_ACTUAL", None, noon, "generation"),
        make_reading("WIND_ACTUAL", 1, noon, "generation", fetched_at=LATER_TIME),
        make_reading("SOLAR_ACTUAL", math.nan, noon, "generation"),
        make_reading("SOLAR_ACTUAL", 1, None, "generation", date=EVE),
        make_reading("wind_actual", None, None, "generation", date=EVE),
        make_reading(None, 1, noon, "co2"),
        make_reading("ANY", 1, noon, "prices"),
    ]
    assert_rows_equal(
        run("field_drift_report", feed_readings=rows * 2).drop("region"),
        [
            ("generation", "SOLAR_ACTUAL", "absent", 2, EVE, DAY),
            ("generation", "WIND_ACTUAL", "absent", 1, EVE, EVE),
            ("generation", "wind_actual", "unexpected", 1, EVE, EVE),
            ("co2", "CO2_EMISSIONS", "absent", 1, DAY, DAY),
        ],
    )


def test_feed_alignment_gaps(run):
    times_by_feed = {
        "demand": ["00:00", "00:15"],
        "generation": ["00:00", "00:15"],
        "co2": ["00:00", "00:15:01"],
    }
    rows = [
        make_reading("ANY", 1, at(time_of_day), feed)
        for feed in times_by_feed
        for time_of_day in times_by_feed[feed]
    ]
    rows += [
        make_reading("ANY", None, at("00:30"), "interconnection"),
        make_reading("ANY", 1, at("00:45"), "prices"),
    ]
    assert_rows_equal(
        run("feed_alignment_gaps", feed_readings=rows).drop("region", "date"),
        [
            (at("00:15"), "demand,generation", "co2"),
            (at("00:15:01"), "co2", "demand,generation"),
        ],
    )


def test_reading_revisions(run):
    noon = at("12:00")
    last_fetched_at = datetime(2025, 4, 12)
    # In arrival order, the values of A are 5, 7, 5 and 5, even though the last has the smallest ID.
    rows = [
        make_reading("A", 5, noon, "any", fetched_at=last_fetched_at),
        make_reading("A", 5, noon, "any"),
        make_reading("A", 7, noon, "other"),
    ]
    rows += [
        make_reading("A", value, noon, "any", fetched_at=LATER_TIME)
        for value in (None, 5)
    ]
    rows += [make_reading("B", value, noon, "any") for value in (0.0, -0.0)]
    assert_rows_equal(
        run("reading_revisions", feed_readings=rows * 2),
        [("NORTH", noon, "A", 5, 5, 4, 2, LATER_TIME)],
    )


def test_feed_row_counts(run):
    one_row_body = body((at("00:00"), "A", 1))
    three_row_body = body(*[(at("00:00"), None, None)] * 3)
    rows = [
        make_response("co2", one_row_body),
        make_response("co2", three_row_body),
        make_response("co2", ""),
        make_response("demand", "{}"),
    ]
    rows.append(make_response("prices", one_row_body, day=DAY - timedelta(days=2)))
    counts_df = run("feed_row_counts", feed_responses=rows)
    assert (
        counts_df.filter("n_attempts = 0 AND n_failed = 0 AND n_rows = 0").count()
        == 3 * 4 - 2
    )
    assert_rows_equal(
        counts_df.filter("n_attempts > 0").drop("region"),
        [(DAY, "co2", 3, 1, 3), (DAY, "demand", 1, 1, 0)],
    )


def test_export_reconciliation(run):
    def make_export(
        export_id: int, file_name: str, wind_by_time: dict[str, str]
    ) -> tuple:
        lines = [
            "time,wind",
            *(
                f"{at(time_of_day)},{wind}"
                for time_of_day, wind in wind_by_time.items()
            ),
        ]
        return export_id, "NORTH", file_name, "\n".join(lines), LATER_TIME

    exports = [
        make_export(1, "emissions_a.csv", {"00:00": "99"}),
        make_export(
            2,
            "emissions_a.csv",
            {"00:00": "12.0", "00:15": "0.004", "00:30": "0.005", "00:45": "n/a"},
        ),
        make_export(3, "emissions_b.csv", {"01:00": "", "02:00": "1"}),
        make_export(4, "ratios_a.csv", {"03:00": "1"}),
    ]
    wind_readings = [
        ("00:00", "7"),
        ("00:00", "12"),
        ("00:15", "0"),
        ("00:30", "0"),
        ("00:45", None),
        ("01:00", "0"),
    ]
    history = [
        stored(at(time_of_day), 0, None, None, None, wind=wind)
        for time_of_day, wind in [*wind_readings, ("03:00", "1")]
    ]
    result_df = run(
        "export_reconciliation", daily_exports=exports, emissions_history=history
    )
    assert_rows_equal(result_df, [("NORTH", DAY, 3, 2, 1, 1)])


def test_history_number_audit(run):
    raw_values = [
        None,
        " -4 ",
        ".5",
        "+1.2E3",
        "0",
        "-0.0",
        "",
        "NaN",
        "inf",
        "1e999",
        "12d",
        "0x1F",
        "1,204",
        "٣",
    ]
    audit_df = run(
        "history_number_audit",
        emissions_history=[stored(at("00:00"), 0, 1, 1, value) for value in raw_values],
    )
    assert_rows_equal(
        audit_df.filter("metric IN ('co2emission', 'wind')").drop("region"),
        [("co2emission", 1, 5, 8, 2, -4.0, 1200.0), ("wind", 14, 0, 0, 0, None, None)],
    )


def test_zero_fill_impact(run):
    rows = [
        make_wide_row(at("00:00"), 300, 0, 100, co2emission=90),
        make_wide_row(at("00:15"), 10, 10, 100),
        make_wide_row(at("00:30"), 1, 1, 0),
    ]
    rows.append(make_wide_row(at("00:00", NEXT), 40, None, 100))
    assert_rows_equal(
        run("zero_fill_impact", grid_series=rows).drop("region"),
        [
            (DAY, 3, 1, 60.0, 40.0, 2, 90.0, 30.0),
            (NEXT, 1, 1, None, 40.0, 1, None, 0.0),
        ],
    )


def test_link_flow_check(run):
    flows = {
        at("00:00"): 31,
        at("00:15"): 28,
        at("00:30"): 32,
        at("00:45"): None,
        at("00:00", NEXT): 29,
    }
    rows = [
        make_wide_row(time, flow=flow, inter_ewic=10, inter_grnlk=20)
        for time, flow in flows.items()
    ]
    rows.append(make_wide_row(at("00:00", EVE), flow=10, inter_ewic=10))
    assert_rows_equal(
        run("link_flow_check", grid_series=rows).drop("region"),
        [
            (EVE, 0, 1, 0, None, None),
            (DAY, 3, 1, 2, 2.0, at("00:15")),
            (NEXT, 1, 0, 0, 1.0, None),
        ],
    )


def test_rolling_renewable_trend(run):
    ratios = [
        ("01-Mar-2025", 0.1),
        ("01-Mar-2025", 0.3),
        ("07-Mar-2025", 0.6),
        ("31-Mar-2025", None),
    ]
    ratios.append(("2-Mar-2025", 9))
    rows = [
        {
            "region": "A",
            "day_label": label,
            "time": at(f"0{hour}:00"),
            "renewable_ratio": ratio,
        }
        for hour, (label, ratio) in enumerate(ratios)
    ]
    trend_df = run("rolling_renewable_trend", hourly_history=rows).drop("region")
    assert trend_df.count() == 31
    assert_rows_equal(
        trend_df.filter("day(date) IN (7, 8, 30, 31)"),
        [
            (date(2025, 3, 7), 0.6, 0.4, 2, 0.4, 2),
            (date(2025, 3, 8), None, 0.6, 1, 0.4, 2),
            (date(2025, 3, 30), None, None, 0, 0.4, 2),
            (date(2025, 3, 31), None, None, 0, 0.6, 1),
        ],
    )


def test_daily_energy_balance(run):
    rows = [
        make_wide_row(at("00:00"), 100, -4, 400, 80),
        make_wide_row(at("00:15"), 900, 4, 400, -20),
    ]
    rows += [
        make_wide_row(at("00:20"), 1, 1, 999, 1),
        make_wide_row(at("00:30"), 1, 1, 0, 1),
        make_wide_row(at("00:45"), 1, None, 999, 1),
    ]
    result_df = run("daily_energy_balance", grid_series=rows)
    assert_rows_equal(
        result_df, [("A", DAY, 2, 200, 250, 0, 20, 5, 1.25, 400, at("00:00"))]
    )


def test_hour_of_day_profile(run):
    # Solar is null for the whole day, so it is treated as 0.
    points = [
        ("00", 30, 10),
        ("10", 31, 10),
        ("20", 60, -10),
        ("30", 79, -20),
        ("40", None, 35),
    ]
    rows = [
        make_wide_row(at(f"07:{minute}"), wind, None, 100, flow)
        for minute, wind, flow in points
    ]
    assert_rows_equal(
        run("hour_of_day_profile", grid_series=rows),
        [("A", 7, 5, 0.5, 0.455, 0.05, 1, 1, 1, 3)],
    )


def test_status_episodes(run):
    points = [
        (at("23:45", EVE), 30, 40),
        (at("00:00"), 10, 20),
        (at("00:15:01"), 10, 4),
        (at("00:30"), 70, -8),
    ]
    points += [(at("00:35"), 60, -8), (at("00:40"), 80, -4)]
    assert_rows_equal(
        run(
            "status_episodes",
            grid_series=[
                make_wide_row(time, wind, 0, 100, flow) for time, wind, flow in points
            ],
        ),
        [
            ("A", at("23:45", EVE), at("00:00"), "High Carbon Risk", 2, 0.2, 15.0),
            ("A", at("00:15:01"), at("00:15:01"), "High Carbon Risk", 1, 0.1, 1.0),
            ("A", at("00:30"), at("00:30"), "Green Export", 1, 0.7, -2.0),
            ("A", at("00:40"), at("00:40"), "Green Export", 1, 0.8, -1.0),
        ],
    )


def test_all_region_totals(run):
    rows = [
        make_wide_row(at("00:00"), 100, 10, 100, 25),
        make_wide_row(at("00:00"), 10, 0, 100, -25, "B"),
    ]
    rows += [
        make_wide_row(at("00:15"), 30, 0, 100, 5),
        make_wide_row(at("00:15"), 9, None, 9, 9, "B"),
        make_wide_row(at("00:16"), 9, 9, 9, 9),
    ]
    assert_rows_equal(
        run("all_region_totals", grid_series=rows),
        [
            (
                at("00:00"),
                2,
                110.0,
                10.0,
                200.0,
                0.0,
                0.6,
                0.0,
                "Medium Renewable",
                "Neutral",
                "Balanced",
            ),
            (
                at("00:15"),
                1,
                30.0,
                0.0,
                100.0,
                5.0,
                0.3,
                0.05,
                "Low Renewable",
                "Import",
                "High Carbon Risk",
            ),
        ],
    )


def test_renewable_co2_relation(run):
    points_by_region = {
        "line": [(0, 300), (50, 200), (140, 100), (70, 0)],
        "scatter": [(10, 1), (20, 3), (30, 2)],
        "one share": [(10, 1), (10, 2)],
        "one co2": [(10, 5), (20, 5)],
    }
    rows = [
        make_wide_row(at(f"0{hour}:00"), wind, 0, 100, region=region, co2emission=co2)
        for region in points_by_region
        for hour, (wind, co2) in enumerate(points_by_region[region])
    ]
    assert_rows_equal(
        run("renewable_co2_relation", grid_series=rows),
        [
            ("line", 3, -2.0, 300.0, -1.0),
            ("scatter", 3, 0.05, 1.0, 0.5),
            ("one share", 2, None, None, None),
            ("one co2", 2, 0.0, 5.0, None),
        ],
    )


def test_gauge_restatement(run):
    # The first day's raw scores are 10, 40 and 34. The second day's CO2 values restate them as 20, 50 and 44,
    # and that day's own rows score -20 and 60.
    renewable_pcts = [("01:00", 50), ("02:00", 100), ("02:00", 90)]
    rows = [
        stored(at(time_of_day, EVE), renewable_pct, 0, 100, 100)
        for time_of_day, renewable_pct in renewable_pcts
    ]
    rows += [
        stored(at("01:00"), 100, 0, 100, 0),
        stored(at("02:00"), 0, 0, 100, 200),
        stored(at("03:00"), 50, 0, 0, 1),
    ]
    # A large power export on the third day scores 140.
    rows += [stored(at("01:00", NEXT), 100, -400, 100, 0)]
    assert_rows_equal(
        run("gauge_restatement", emissions_history=rows).drop("region"),
        [
            (EVE, 80.0, 40.0, "green", "red"),
            (DAY, 0.0, 0.0, "red", "red"),
            (NEXT, 100.0, 100.0, "green", "green"),
        ],
    )


def test_stream_reading_intake(run):
    lateness_cutoff = at("00:00") + timedelta(hours=48)
    rows = [
        make_reading(
            "A",
            1,
            at("00:00"),
            "co2",
            fetched_at=lateness_cutoff + timedelta(seconds=delay),
        )
        for delay in (0, 1)
    ]
    rows += [
        make_reading(None, None, None, "co2"),
        make_reading(None, None, at("00:00"), "co2"),
    ]
    rows += [
        make_reading("A", value, at("00:00", EVE), "co2") for value in (None, math.inf)
    ]
    assert_rows_equal(
        run("stream_reading_intake", feed_readings=rows * 2),
        [("NORTH", DAY, "co2", 2, 1, 1, 1, 2)],
    )


def test_stream_hourly_last(run):
    rows = [
        make_reading(
            "WIND_ACTUAL", 30, at("07:59:59"), "generation", fetched_at=LATER_TIME
        ),
        make_reading("WIND_ACTUAL", 1, at("07:59:59"), "generation"),
        make_reading(
            "WIND_ACTUAL",
            2,
            at("07:30"),
            "generation",
            fetched_at=datetime(2025, 4, 20),
        ),
        make_reading("WIND_ACTUAL", 3, at("08:00"), "generation"),
        make_reading("WIND_ACTUAL", 4, at("09:00"), "demand"),
        *(
            make_reading("SOLAR_ACTUAL", value, at("07:00"), "generation")
            for value in (5, 10, None)
        ),
        make_reading("SYSTEM_DEMAND", 200, at("07:15"), "demand", date=EVE),
    ]
    assert_rows_equal(
        run("stream_hourly_last", feed_readings=rows).drop("region"),
        [
            (at("07:00"), 30.0, 10.0, 200.0, None, 0.2),
            (at("08:00"), 3.0, None, None, None, None),
        ],
    )


def test_stream_latest_values(run):
    rows = [
        make_reading("A", 1, at("07:00"), "any", fetched_at=LATER_TIME),
        make_reading("A", 2, at("07:00"), "other", fetched_at=LATER_TIME),
        make_reading("A", 3, at("07:00"), "any"),
        make_reading("A", 4, at("06:00"), "any", fetched_at=datetime(2025, 4, 20)),
        make_reading("A", None, at("09:00"), "any"),
        make_reading("a", 5, at("07:15:00.9"), "any", fetched_at=LATER_TIME),
    ]
    assert_rows_equal(
        run("stream_latest_values", feed_readings=rows).drop("region"),
        [
            ("A", at("07:00"), 2.0, LATER_TIME, 900),
            ("a", at("07:15:00.9"), 5.0, LATER_TIME, 0),
        ],
    )
