"""Test backfill resumption, failure recovery and rejection of empty results."""

from datetime import date

import pytest

from gridtide import schemas
from gridtide.plans.backfill import Backfill, Outcome, get_hourly_table
from gridtide.sources.exports import read_csv_snapshot
from tests.compare import assert_rows_equal
from tests.samples import make_day_responses, write_tables
from tests.stops import stopped_at


def april_date(day: int) -> date:
    return date(2025, 4, day)


def write_daily_responses(directory, wind: float) -> str:
    rows = [
        row
        for day in range(1, 6)
        for row in make_day_responses(day=april_date(day), wind=wind)
    ]
    return write_tables(directory, feed_responses=rows)


def collect_wind_by_day(warehouse) -> list[tuple]:
    return sorted(
        (row.date.day, row.wind) for row in get_hourly_table(warehouse).read().collect()
    )


@pytest.fixture
def data_dir(tmp_path, warehouse) -> str:
    """Seed the hourly table with wind=1 for 1 to 3 April, then write newer responses with wind=2."""
    assert (
        Backfill(
            write_daily_responses(tmp_path, wind=1), warehouse, april_date(4), days=3
        ).run()
        is Outcome.REPLACED
    )
    return write_daily_responses(tmp_path, wind=2)


def test_restart_reuses_completed_dates_and_replaces_table_only_when_done(
    spark, data_dir, warehouse
):
    backfill = Backfill(data_dir, warehouse, april_date(6), days=3)
    assert backfill.run(days_per_step=2, max_steps=1) is Outcome.PAUSED
    assert collect_wind_by_day(warehouse) == [(1, 1), (2, 1), (3, 1)]

    write_daily_responses(data_dir, wind=3)
    assert backfill.run() is Outcome.REPLACED
    assert collect_wind_by_day(warehouse) == [(3, 2), (4, 2), (5, 3)]
    snapshot_df = read_csv_snapshot(
        spark, warehouse.path("hourly_csv"), schemas.RATIOS_SCHEMA
    )
    assert_rows_equal(snapshot_df, get_hourly_table(warehouse).read())

    assert backfill.run() is Outcome.REPLACED
    assert collect_wind_by_day(warehouse) == [(3, 3), (4, 3), (5, 3)]


def test_recovers_from_staged_dates_after_failed_overwrite(data_dir, warehouse):
    backfill = Backfill(data_dir, warehouse, april_date(6), days=3)
    with stopped_at("hourly", losing_partitions=True):
        backfill.run()
    write_daily_responses(data_dir, wind=3)
    assert backfill.run() is Outcome.REPLACED
    assert collect_wind_by_day(warehouse) == [(3, 2), (4, 2), (5, 2)]


def test_ignores_progress_from_different_run_date(data_dir, warehouse):
    Backfill(data_dir, warehouse, april_date(4), days=3).run(
        days_per_step=1, max_steps=2
    )
    Backfill(data_dir, warehouse, april_date(6), days=2).run()
    assert collect_wind_by_day(warehouse) == [(4, 2), (5, 2)]


def test_rejects_empty_result_and_reports_missing_feeds(data_dir, warehouse):
    write_tables(
        data_dir, feed_responses=make_day_responses(day=april_date(20), demand="{}")
    )
    backfill = Backfill(data_dir, warehouse, april_date(21), days=2)
    assert backfill.run() is Outcome.REFUSED
    assert collect_wind_by_day(warehouse) == [(1, 1), (2, 1), (3, 1)]
    assert_rows_equal(
        backfill.report().select("date", "missing_feeds", "n_rows"),
        [
            (april_date(19), "demand,generation,interconnection", 0),
            (april_date(20), "demand", 0),
        ],
    )
