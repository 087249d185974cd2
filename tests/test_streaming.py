"""Tests that streaming jobs produce the same tables regardless of arrival order, batching and crashes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest

from gridtide.definitions import load_sql_definition
from gridtide.plans.loads import get_rejects_table
from gridtide.streaming.gauges import GaugeStream
from gridtide.streaming.readings import (
    AlertStream,
    BoardStream,
    HourlyStream,
    IntakeStream,
)
from gridtide.streaming.responses import EmissionsStream, RatioStream, ReadinessStream
from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    body,
    make_reading,
    make_response,
    stored,
    make_day_responses,
    write_tables,
)
from tests.stops import stopped_at

QUERY_NAME_BY_STREAM = {
    EmissionsStream: "stream_emissions_load",
    RatioStream: "stream_ratio_load",
    ReadinessStream: "stream_day_readiness",
    IntakeStream: "stream_reading_intake",
    HourlyStream: "stream_hourly_last",
    BoardStream: "stream_latest_values",
    AlertStream: "stream_carbon_risk_alerts",
    GaugeStream: "stream_gauge_refresh",
}


def write_batch_and_run(job, data_dir, rows: list[dict]) -> None:
    job.run(write_tables(data_dir, **{job.source: rows}))


def test_loads_day_once_all_feeds_arrive_and_applies_corrections(tmp_path, warehouse):
    job = EmissionsStream(warehouse)
    write_batch_and_run(
        job, tmp_path, [*make_day_responses(co2="{}"), *make_day_responses("SOUTH")]
    )
    assert_rows_equal(job.result().select("region"), [("SOUTH",)] * 2)

    write_batch_and_run(
        job, tmp_path, [make_response("co2", body((at("03:00"), "CO2_EMISSIONS", 1)))]
    )
    assert job.result().filter("region = 'NORTH'").count() == 3

    stale_response = make_response(
        "demand",
        body((at("04:00"), "SYSTEM_DEMAND", 1)),
        fetched_at=datetime(2025, 4, 9),
    )
    write_batch_and_run(
        job,
        tmp_path,
        [
            stale_response,
            make_response("co2", body((at("00:00"), "CO2_EMISSIONS", 2))),
            make_response("co2", ""),
        ],
    )
    result_df = job.result().selectExpr(
        "region", "hour(time)", "minute(time)", "co2emission"
    )
    assert_rows_equal(
        result_df,
        [
            ("NORTH", 0, 0, 2),
            ("NORTH", 0, 15, 0),
            ("SOUTH", 0, 0, 250),
            ("SOUTH", 0, 15, 250),
        ],
    )
    assert_rows_equal(job.load.csv_copy(warehouse).read(), job.result())
    assert_rows_equal(
        get_rejects_table(warehouse).read().select("outcome"),
        [("no_rows",), ("bad_json",)],
    )


def test_correction_retracts_only_alert_of_day_after_crash(tmp_path, warehouse):
    job, noon = AlertStream(warehouse), at("12:00")
    generation_rows = [
        make_reading(field, 15, noon, "generation")
        for field in ("WIND_ACTUAL", "SOLAR_ACTUAL")
    ]
    write_batch_and_run(
        job,
        tmp_path,
        [*generation_rows, make_reading("SYSTEM_DEMAND", 100, noon, "demand")],
    )
    assert_rows_equal(job.result(), [])
    write_batch_and_run(
        job, tmp_path, [make_reading("INTER_NET_ROI", 10, noon, "interconnection")]
    )
    assert_rows_equal(
        job.result().select("time", "renewable_ratio", "import_dependency"),
        [(noon, 0.3, 0.1)],
    )
    with stopped_at(job.name):
        write_batch_and_run(
            job, tmp_path, [make_reading("INTER_NET_ROI", -10, noon, "interconnection")]
        )
    job.run(str(tmp_path))
    assert_rows_equal(job.result(), [])


def test_null_score_batch_rescales_gauge_only_on_new_max_co2(tmp_path, warehouse):
    def read_gauge():
        return job.result().select(
            "n_rows", "min_raw", "max_raw", "score_time", "latest_sustainability"
        )

    job = GaugeStream(warehouse)
    write_batch_and_run(
        job,
        tmp_path,
        [stored(at("00:00"), 50, 0, 100, 100), stored(at("00:15"), 40, 0, 100, 50)],
    )
    write_batch_and_run(job, tmp_path, [stored(at("00:30"), 90, 0, 100, None)])
    assert_rows_equal(read_gauge(), [(3, 10, 14, at("00:15"), 100)])
    write_batch_and_run(job, tmp_path, [stored(at("00:45"), None, 0, 100, 1000)])
    assert_rows_equal(read_gauge(), [(4, 23, 28, at("00:15"), 0)])


def test_recovers_counts_after_crash_during_commit(tmp_path, warehouse):
    job = ReadinessStream(warehouse)
    write_batch_and_run(job, tmp_path, make_day_responses(co2=None))
    with stopped_at(job.name, losing_partitions=True):
        write_batch_and_run(job, tmp_path, [make_response("co2", "")])
    job.run(str(tmp_path))
    assert_rows_equal(job.result().select("n_attempts", "waiting_for"), [(4, "co2")])


def test_run_processes_only_new_files_in_size_limited_batches(tmp_path, warehouse):
    batch_sizes = []

    class BatchSizeRecorder(BoardStream):
        def apply(self, batch, batch_id):
            batch_sizes.append(batch.count())

    for _ in range(2):
        write_tables(tmp_path, feed_readings=[make_reading("A", 1, at("00:00"), "any")])
    BatchSizeRecorder(warehouse).run(str(tmp_path), batch_bytes=1)
    BatchSizeRecorder(warehouse).run(str(tmp_path))
    write_batch_and_run(
        BatchSizeRecorder(warehouse),
        tmp_path,
        [make_reading("A", 1, at("00:00"), "any")] * 3,
    )
    assert batch_sizes == [1, 1, 3]


def test_processes_files_regardless_of_age(tmp_path, warehouse):
    job = ReadinessStream(warehouse)
    write_batch_and_run(job, tmp_path, [make_response("co2", "")])
    (old_file,) = Path(
        write_tables(tmp_path / "archive", feed_responses=[make_response("co2", "")])
    ).glob("*/*.parquet")
    os.utime(old_file, (1e9, 1e9))
    old_file.rename(tmp_path / "feed_responses.parquet" / old_file.name)
    job.run(str(tmp_path))
    assert_rows_equal(job.result().select("n_attempts"), [(2,)])


def test_run_raises_if_source_is_not_a_directory(tmp_path, warehouse):
    with pytest.raises(ValueError, match="has to be a folder"):
        ReadinessStream(warehouse).run(str(tmp_path))


def test_interrupted_replay_resumes_without_double_counting(tmp_path, warehouse):
    rows = [
        make_response("co2", "", fetched_at=datetime(2025, 4, day)) for day in (10, 20)
    ]
    data_dir = write_tables(tmp_path, feed_responses=rows)
    job = ReadinessStream(warehouse)
    with stopped_at(job.name, after_writing=True):
        job.replay(data_dir)
    assert_rows_equal(job.replay(data_dir).select("n_attempts"), [(2,)])
