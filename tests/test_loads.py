"""Tests for batch load output, idempotency and failure recovery."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from gridtide.plans.loads import (
    EMISSIONS_LOAD,
    RATIOS_LOAD,
    emissions_load,
    nightly_run,
    ratio_load,
    get_rejects_table,
)
from gridtide.plans.readings import (
    get_current_readings_table,
    day_completeness,
    readings_upsert,
    upsert_readings,
)
from gridtide.plans.upkeep import (
    emissions_catch_up_append,
    emissions_day_upsert,
    export_archive_restore,
)
from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    DAY,
    at,
    body,
    frame,
    make_reading,
    make_response,
    stored,
    make_day_responses,
    write_tables,
)
from tests.stops import stopped_at

PREVIOUS_DAY = DAY - timedelta(days=1)
RUN_DATE = DAY + timedelta(days=1)


def read_csv_lines(table_dir: str, day: date) -> list[str]:
    (csv_file,) = Path(table_dir, f"date={day}").glob("*.csv")
    return csv_file.read_text().splitlines()


def count_rows_by_wind(df) -> list:
    return rows_of(df.groupBy("region", "date", "wind").count())


def test_emissions_csv_has_header_and_is_sorted_by_time(spark, tmp_path, warehouse):
    emissions_load(
        spark,
        write_tables(
            tmp_path, feed_responses=make_day_responses("B") + make_day_responses("A")
        ),
        warehouse.root,
    )
    header, *lines = read_csv_lines(warehouse.path("emissions_csv"), DAY)
    assert (
        header.split(",") == EMISSIONS_LOAD.table(warehouse).read().drop("date").columns
    )
    assert lines == [
        f"{region},2025-04-09 {time_of_day}:00,400.0,40.0,20.0,100.0,250.0,120.0,30.0,Import"
        for time_of_day in ("00:00", "00:15")
        for region in "AB"
    ]


def test_ratio_load_ignores_co2_and_writes_nulls_as_empty_csv_fields(
    spark, tmp_path, warehouse
):
    flow_body = body((at("00:00"), "INTER_NET_ROI", 40))
    co2_body = body((at("05:00"), "CO2_EMISSIONS", 1))
    ratio_load(
        spark,
        write_tables(
            tmp_path,
            feed_responses=make_day_responses(interconnection=flow_body, co2=co2_body),
        ),
        warehouse.root,
    )
    assert read_csv_lines(warehouse.path("ratios_csv"), DAY)[1:] == [
        "NORTH,2025-04-09 00:00:00,20.0,100.0,400.0,,,40.0,0,0.3,Low Renewable,Import,0.1,High Carbon Risk",
        "NORTH,2025-04-09 00:15:00,20.0,100.0,400.0,,,,0,0.3,Low Renewable,Unknown,,Balanced",
    ]


def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, tmp_path, warehouse
):
    responses = [
        *make_day_responses(),
        *make_day_responses(day=PREVIOUS_DAY, wind=7),
        *make_day_responses("SOUTH", co2="{}"),
    ]
    data_dir = write_tables(tmp_path, feed_responses=responses)
    assert count_rows_by_wind(
        emissions_load(spark, data_dir, warehouse.root, [PREVIOUS_DAY])
    ) == [("NORTH", PREVIOUS_DAY, 7, 2)]
    for dates in ([DAY], [DAY]):
        incremental_df = emissions_load(spark, data_dir, warehouse.root, dates)
    assert_rows_equal(incremental_df, emissions_load(spark, data_dir))
    assert_rows_equal(EMISSIONS_LOAD.csv_copy(warehouse).read(), incremental_df)
    assert_rows_equal(
        get_rejects_table(warehouse).read().select("region", "outcome"),
        [("SOUTH", "no_rows")],
    )


def test_rerun_overwrites_only_reloaded_region_dates(spark, tmp_path, warehouse):
    first_batch = [
        *make_day_responses("A"),
        *make_day_responses("B"),
        *make_day_responses("C"),
        *make_day_responses("A", PREVIOUS_DAY),
    ]
    ratio_load(
        spark,
        write_tables(tmp_path / "first", feed_responses=first_batch),
        warehouse.root,
    )
    null_bodies = dict.fromkeys(
        RATIOS_LOAD.feeds, body((at("00:00", PREVIOUS_DAY), "ANY", None))
    )
    second_batch = [
        *make_day_responses("A", wind=5),
        *make_day_responses("B", wind=5, demand=None),
        *make_day_responses("A", PREVIOUS_DAY, **null_bodies),
    ]
    result_df = ratio_load(
        spark,
        write_tables(tmp_path / "second", feed_responses=second_batch),
        warehouse.root,
    )
    assert count_rows_by_wind(result_df) == [
        ("A", DAY, 5, 2),
        ("B", DAY, 100, 2),
        ("C", DAY, 100, 2),
    ]
    assert_rows_equal(RATIOS_LOAD.csv_copy(warehouse).read(), result_df)


def test_nightly_run_reports_every_region_and_recovers_from_failure(
    spark, tmp_path, warehouse
):
    nightly_run(
        spark,
        write_tables(
            tmp_path / "before", feed_responses=make_day_responses("B", wind=1)
        ),
        warehouse.root,
    )
    responses = [
        *make_day_responses("A"),
        *make_day_responses("B", co2="<html>"),
        make_response("demand", "", "C", PREVIOUS_DAY),
    ]
    data_dir = write_tables(tmp_path, feed_responses=responses)
    with stopped_at("emissions_csv"):
        nightly_run(spark, data_dir, warehouse.root, RUN_DATE)
    assert_rows_equal(
        nightly_run(spark, data_dir, warehouse.root, RUN_DATE).drop("date"),
        [
            ("emissions", "A", "loaded", "", 2),
            ("emissions", "B", "skipped", "co2", 0),
            ("emissions", "C", "skipped", "co2,demand,generation,interconnection", 0),
            ("ratios", "A", "loaded", "", 2),
            ("ratios", "B", "loaded", "", 2),
            ("ratios", "C", "skipped", "demand,generation,interconnection", 0),
        ],
    )
    assert count_rows_by_wind(EMISSIONS_LOAD.table(warehouse).read()) == [
        ("A", DAY, 100, 2),
        ("B", DAY, 1, 2),
    ]
    for load in (EMISSIONS_LOAD, RATIOS_LOAD):
        assert_rows_equal(load.csv_copy(warehouse).read(), load.table(warehouse).read())
    assert_rows_equal(
        get_rejects_table(warehouse).read().select("region", "feed"), [("B", "co2")]
    )


@pytest.fixture
def history_and_responses(tmp_path) -> str:
    history = [
        stored(at("06:00"), 1, 1, 1, 1, region, wind="7") for region in ("A", "B", "B")
    ]
    responses = [
        *make_day_responses("A"),
        *make_day_responses("B", co2=None),
        *make_day_responses("C"),
        *make_day_responses("A", PREVIOUS_DAY),
    ]
    return write_tables(tmp_path, emissions_history=history, feed_responses=responses)


def test_interrupted_day_upsert_recovers_without_data_loss_or_duplicates(
    spark, history_and_responses, warehouse
):
    with stopped_at("emissions_merged", losing_partitions=True):
        emissions_day_upsert(spark, history_and_responses, warehouse.root)
    merged_df = emissions_day_upsert(spark, history_and_responses, warehouse.root)
    assert count_rows_by_wind(merged_df) == [
        ("A", PREVIOUS_DAY, 100, 2),
        ("A", DAY, 100, 2),
        ("B", DAY, 7, 2),
        ("C", DAY, 100, 2),
    ]


def test_catch_up_append_is_idempotent(spark, history_and_responses, warehouse):
    appended_df = emissions_catch_up_append(
        spark, history_and_responses, warehouse.root
    )
    assert count_rows_by_wind(appended_df) == [
        ("A", PREVIOUS_DAY, 100, 2),
        ("C", DAY, 100, 2),
    ]
    assert (
        emissions_catch_up_append(
            spark, history_and_responses, warehouse.root
        ).collect()
        == []
    )
    assert spark.read.parquet(warehouse.path("emissions_appended")).count() == 3 + 4


def test_readings_upsert_is_idempotent_when_either_batch_is_replayed(
    spark, tmp_path, warehouse
):
    def make_batch(day: int, **values: float | None) -> list[dict]:
        fetched_at = datetime(2025, 4, day)
        return [
            make_reading(field, value, at("00:00"), "any", fetched_at=fetched_at)
            for field, value in values.items()
        ]

    first_batch = make_batch(7, A=1, B=2, C=3)
    second_batch = make_batch(8, A=9, B=2, C=None, D=4)
    merged_df = readings_upsert(
        spark,
        write_tables(tmp_path, feed_readings=first_batch + second_batch),
        warehouse.root,
    )
    expected = [
        ("A", 9, "updated"),
        ("B", 2, "unchanged"),
        ("C", 3, "unchanged"),
        ("D", 4, "inserted"),
    ]
    assert_rows_equal(merged_df.select("field", "value", "change"), expected)
    table = get_current_readings_table(warehouse)
    for batch in (second_batch, first_batch):
        upsert_readings(table, frame(spark, "feed_readings", batch))
        assert_rows_equal(table.read().select("field", "value", "change"), expected)


def test_skipped_days_are_written_with_missing_feeds(spark, tmp_path, warehouse):
    rows = [make_reading(None, None, None, feed) for feed in EMISSIONS_LOAD.feeds] * 2
    rows.append(make_reading("SYSTEM_DEMAND", 1, at("00:00"), "demand", region="SOUTH"))
    day_completeness(spark, write_tables(tmp_path, feed_readings=rows), warehouse.root)
    assert_rows_equal(
        spark.read.parquet(warehouse.path("skipped_days")),
        [("SOUTH", DAY, "co2,generation,interconnection")],
    )
    assert_rows_equal(
        spark.read.parquet(warehouse.path("complete_readings")).select("region"),
        [("NORTH",)] * 4,
    )


def test_rejected_archive_lines_are_written_with_line_numbers(
    spark, tmp_path, warehouse
):
    # Synthetic malformed CSV file.
    lines = [
        "interconnection,time,INTER_NET_ROI",
        "0,2025-04-09 00:00:00,52",
        "",
        "0,soon,1",
        "0,2025-04-09 00:15",
    ]
    export = (1, "NORTH", "ratios_09-Apr-2025.csv", "\r\n".join(lines), at("23:00"))
    restored_df = export_archive_restore(
        spark, write_tables(tmp_path, daily_exports=[export]), warehouse.root
    )
    assert_rows_equal(
        restored_df.select("line_no", "interconnection", "wind"), [(2, 52.0, None)]
    )
    rejected_df = spark.read.parquet(warehouse.path("rejected_lines")).select(
        "export_id", "line_no", "reason", "line"
    )
    assert_rows_equal(
        rejected_df,
        [(1, 4, "bad_time", lines[3]), (1, 5, "wrong_cell_count", lines[4])],
    )
