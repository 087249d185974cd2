"""Tests that reruns pick up new input and rewrite only the affected data."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from gridtide.definitions import load_sql_definition
from gridtide.plans.loads import EMISSIONS_LOAD, emissions_load
from gridtide.plans.upkeep import emissions_catch_up_append, emissions_day_upsert
from gridtide.queries import all_queries
from gridtide.sources import tables
from gridtide.sources.tables import REGION_BUCKETS_CONF_KEY
from gridtide.streaming.gauges import GaugeStream
from gridtide.streaming.readings import AlertStream, BoardStream
from gridtide.streaming.responses import RatioStream
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import (
    DAY,
    at,
    frame,
    make_reading,
    stored,
    make_day_responses,
    write_tables,
)

QUERIES = all_queries()
REGIONS = [f"R{number}" for number in range(20)]
PREVIOUS_DAY = DAY - timedelta(days=1)


def run_on_growing_tables(spark, query, input_dir: Path, output_dir: str):
    """Run ``query`` on a random half of the rows, then append the other half and rerun it."""
    rows_by_table = generate_edge_case_tables(seed=3)
    for rows in rows_by_table.values():
        random.Random(0).shuffle(rows)
    query(
        spark,
        write_tables(
            input_dir, **{name: rows[::2] for name, rows in rows_by_table.items()}
        ),
        output_dir,
    )
    return query(
        spark,
        write_tables(
            input_dir, **{name: rows[1::2] for name, rows in rows_by_table.items()}
        ),
        output_dir,
    )


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_day_upsert_picks_up_new_history_rows(spark, tmp_path, warehouse):
    merged_df = run_on_growing_tables(
        spark, emissions_day_upsert, tmp_path, warehouse.root
    ).drop("origin")
    expected_sql = (
        f"SELECT * EXCLUDE origin FROM ({load_sql_definition('emissions_day_upsert')})"
    )
    assert_matches_sql(merged_df, expected_sql, str(tmp_path))


def test_catch_up_picks_up_new_history_rows(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        emissions_history=[],
        feed_responses=make_day_responses("A") + make_day_responses("B"),
    )
    emissions_catch_up_append(spark, data_dir, warehouse.root)
    history = [stored(at("06:00"), 1, 1, 1, 1, region, wind="7") for region in "BC"]
    data_dir = write_tables(
        tmp_path,
        emissions_history=history,
        feed_responses=make_day_responses("C") + make_day_responses("D"),
    )
    assert_rows_equal(
        emissions_catch_up_append(spark, data_dir, warehouse.root).select("region"),
        [("D",)] * 2,
    )
    result_df = spark.read.parquet(warehouse.path("emissions_appended")).select(
        "region", "wind"
    )
    assert_rows_equal(
        result_df, [("A", 100), ("A", 100), ("B", 7), ("C", 7), ("D", 100), ("D", 100)]
    )


def test_catch_up_leaves_no_incomplete_days_after_partial_commit(
    spark, tmp_path, warehouse, monkeypatch
):
    def commit_one_file_then_fail(writer, path: str) -> None:
        writer.save(str(tmp_path / "uncommitted"))
        staged_file = min(list_parquet_files(str(tmp_path / "uncommitted")))
        target_file = Path(path, staged_file.relative_to(tmp_path / "uncommitted"))
        target_file.parent.mkdir(parents=True)
        target_file.write_bytes(staged_file.read_bytes())
        raise RuntimeError("stopped on purpose")

    region_days = [(region, day) for region in "AB" for day in (PREVIOUS_DAY, DAY)]
    responses = [
        response
        for region, day in region_days
        for response in make_day_responses(region, day)
    ]
    data_dir = write_tables(tmp_path, emissions_history=[], feed_responses=responses)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(tables, "append_files", commit_one_file_then_fail)
        emissions_catch_up_append(spark, data_dir, warehouse.root)
    assert 0 < emissions_catch_up_append(spark, data_dir, warehouse.root).count() < 8
    result_df = spark.read.parquet(warehouse.path("emissions_appended"))
    assert_rows_equal(
        result_df.groupBy("region", "date").count(),
        [(*region_day, 2) for region_day in region_days],
    )


def test_correction_rewrites_only_affected_bucket(spark, tmp_path, warehouse, settings):
    settings({REGION_BUCKETS_CONF_KEY: "4"})
    responses = [
        response
        for region in REGIONS
        for day in (PREVIOUS_DAY, DAY)
        for response in make_day_responses(region, day)
    ]
    emissions_load(
        spark, write_tables(tmp_path, feed_responses=responses), warehouse.root
    )
    files_before = list_parquet_files(warehouse.path("emissions"))
    assert len(files_before) == 2 * 4

    # An existing table keeps the bucket count it was created with, even if the config changes.
    settings({REGION_BUCKETS_CONF_KEY: "7"})
    result_df = emissions_load(
        spark,
        write_tables(tmp_path, feed_responses=make_day_responses("R3", wind=5)),
        warehouse.root,
    )
    assert len(files_before ^ list_parquet_files(warehouse.path("emissions"))) == 2
    assert_rows_equal(result_df.groupBy("wind").count(), [(5.0, 2), (100.0, 78)])
    assert_rows_equal(EMISSIONS_LOAD.csv_copy(warehouse).read(), result_df)


@pytest.mark.parametrize(
    ("job_class", "table", "rows_of"),
    [
        (
            RatioStream,
            "ratios",
            lambda region, value: make_day_responses(region, wind=value),
        ),
        (
            BoardStream,
            "latest_values",
            lambda region, value: [
                make_reading("A", value, at("00:00"), "a", region=region)
            ],
        ),
        (
            GaugeStream,
            "gauges",
            lambda region, value: [stored(at("00:00"), value, 0, 1, 1, region)],
        ),
        (
            AlertStream,
            "current_power",
            lambda region, value: [
                make_reading(
                    "SYSTEM_DEMAND", value, at("00:00"), "demand", region=region
                )
            ],
        ),
    ],
    ids=["ratios", "board", "gauges", "alerts"],
)
def test_single_region_batch_rewrites_one_bucket(
    tmp_path, warehouse, settings, job_class, table, rows_of
):
    settings({REGION_BUCKETS_CONF_KEY: "4"})
    job = job_class(warehouse)
    job.run(
        write_tables(
            tmp_path,
            **{job.source: [row for region in REGIONS for row in rows_of(region, 1)]},
        )
    )
    files_before = list_parquet_files(warehouse.path(table))
    job.run(write_tables(tmp_path, **{job.source: rows_of("R3", 2)}))
    assert (
        len(files_before),
        len(files_before & list_parquet_files(warehouse.path(table))),
    ) == (4, 3)


def test_load_stream_keeps_latest_response_per_request_for_required_feeds_only(
    spark, warehouse
):
    job = RatioStream(warehouse)
    first_batch = make_day_responses()
    second_batch = make_day_responses(wind=5)
    for batch in (first_batch, second_batch, second_batch, first_batch):
        job.apply(frame(spark, "feed_responses", batch), 0)
    latest_ids = [
        (response["response_id"],)
        for response in second_batch
        if response["feed"] != "co2"
    ]
    assert_rows_equal(job.accepted.read().select("response_id"), latest_ids)


def test_replay_splits_rows_with_same_arrival_time_into_micro_batches(
    tmp_path, warehouse
):
    batch_sizes = []

    class BatchSizeRecorder(BoardStream):
        def apply(self, batch, batch_id):
            batch_sizes.append(batch.count())

    data_dir = write_tables(
        tmp_path,
        feed_readings=[make_reading("A", 1, at("00:00"), "any") for _ in range(6)],
    )
    for _ in range(2):
        BatchSizeRecorder(warehouse).replay(data_dir)
    assert batch_sizes == [2, 2, 2]
