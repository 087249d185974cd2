"""Tests that per-task memory use and workload do not depend on the number of rows in an input split."""

import itertools
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import inline, spark_partition_id

from gridtide.definitions import load_sql_definition
from gridtide.operators.distribution import GROUP_ROWS_KEY, aggregate_in_partitions
from gridtide.plans.readings import (
    day_completeness,
    readings_pivot_first,
    readings_upsert,
)
from gridtide.sources.inputs import read_table
from gridtide.sources.tables import StoredTable
from gridtide.streaming import responses as response_streams
from gridtide.streaming.readings import (
    AlertStream,
    BoardStream,
    HourlyStream,
    IntakeStream,
)
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.samples import DAY, at, frame, make_reading, make_day_responses, write_tables


def assert_no_buffering_before_shuffle(
    plans: list[str], table: str = "feed_readings.parquet"
) -> None:
    """Assert that no sort or aggregation by ``reading_id`` runs between a scan of ``table`` and its first shuffle."""
    plan_nodes = []
    for lines in map(str.splitlines, plans):
        for index, line in enumerate(lines):
            if "FileScan" in line and table in line:
                plan_nodes += itertools.takewhile(
                    lambda node: "Exchange" not in node, lines[index::-1]
                )
    assert plan_nodes
    assert [
        node
        for node in plan_nodes
        if re.search(r"Sort |Aggregate\(keys=\[[^]]*reading_id", node)
    ] == []


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_partitions_stay_bounded_when_split_has_hot_key_and_many_other_keys(
    request, spark, settings, joins
):
    request.getfixturevalue(joins)
    settings({GROUP_ROWS_KEY: "100"})
    key_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id > 20 THEN id % 501 END AS key"
    skewed_df = spark.range(0, 4000, 1, 1).selectExpr(key_expr, "id % 3 AS kind")
    partition_sizes = []

    def count_groups(partitioned_df):
        partition_sizes.extend(
            row["count"]
            for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        return partitioned_df.groupBy(*partitioned_df.columns).count()

    assert_rows_equal(
        aggregate_in_partitions(skewed_df, ["key"], count_groups),
        skewed_df.groupBy("key", "kind").count(),
    )
    assert max(partition_sizes) <= 400


def test_replay_uses_concurrent_file_writers_instead_of_sorting(
    spark, tmp_path, warehouse, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    class NoOpStream(AlertStream):
        def apply(self, batch, batch_id):
            pass

    def spy_write(writer, *args):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    readings = [make_reading("A", 1, at("00:00"), "any") for _ in range(4)]
    NoOpStream(warehouse).replay(
        write_tables(tmp_path, feed_readings=readings), deliveries=2
    )
    assert min(writer_limits) > 2
    assert spark.conf.get(conf_key, None) is None


def test_alert_stream_does_not_sort_before_shuffle(
    spark, awkward_dir, warehouse, plans
):
    AlertStream(warehouse).apply(read_table(spark, awkward_dir, "feed_readings"), 0)
    assert_no_buffering_before_shuffle(plans)


def test_hourly_stream_does_not_sort_before_shuffle(
    spark, awkward_dir, warehouse, plans
):
    HourlyStream(warehouse).apply(read_table(spark, awkward_dir, "feed_readings"), 0)
    assert_no_buffering_before_shuffle(plans)


def test_freshness_board_does_not_sort_before_shuffle(
    spark, awkward_dir, warehouse, plans
):
    BoardStream(warehouse).apply(read_table(spark, awkward_dir, "feed_readings"), 0)
    assert_no_buffering_before_shuffle(plans)


def test_freshness_board_keeps_latest_reading_for_null_region(spark, warehouse):
    values = [(1, "00:15"), (2, "00:15"), (3, "00:00")]
    rows = [
        make_reading("A", value, at(time_str), "any", region=region)
        for region in ("N", None)
        for value, time_str in values
    ]
    job = BoardStream(warehouse)
    job.apply(frame(spark, "feed_readings", rows), 0)
    assert_rows_equal(job.result().select("region", "value"), [("N", 2.0), (None, 2.0)])


def test_ingestion_stream_does_not_aggregate_by_id_before_shuffle(
    spark, awkward_dir, warehouse, plans
):
    IntakeStream(warehouse).apply(read_table(spark, awkward_dir, "feed_readings"), 0)
    assert_no_buffering_before_shuffle(plans)


@pytest.mark.parametrize("group_rows", ["100", "250000"])
def test_pivot_first_does_not_sort_before_shuffle(
    spark, awkward_dir, settings, plans, group_rows
):
    settings({GROUP_ROWS_KEY: group_rows})
    wide_df = readings_pivot_first(spark, awkward_dir)
    assert_no_buffering_before_shuffle([*plans, get_physical_plan(wide_df)])
    assert (
        assert_matches_sql(
            wide_df, load_sql_definition("readings_pivot_first"), awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("group_rows", ["100", "250000"])
def test_day_completeness_does_not_aggregate_by_id_before_shuffle(
    spark, awkward_dir, warehouse, settings, plans, group_rows
):
    settings({GROUP_ROWS_KEY: group_rows})
    completeness_df = day_completeness(spark, awkward_dir, warehouse.root)
    assert_no_buffering_before_shuffle([*plans, get_physical_plan(completeness_df)])
    assert (
        assert_matches_sql(
            completeness_df, load_sql_definition("day_completeness"), awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("group_rows", ["100", "250000"])
def test_upsert_does_not_sort_readings_before_shuffle(
    spark, awkward_dir, settings, plans, group_rows
):
    settings({GROUP_ROWS_KEY: group_rows})
    merged_df = readings_upsert(spark, awkward_dir)
    assert_no_buffering_before_shuffle(plans)
    assert (
        assert_matches_sql(
            merged_df, load_sql_definition("readings_upsert"), awkward_dir
        )
        > 0
    )


def test_upsert_aggregates_initial_table_once_and_does_not_sort_it_before_shuffle(
    spark, tmp_path, plans
):
    rows = [
        make_reading("A", day, at("00:00"), "any", fetched_at=datetime(2025, 4, day))
        for day in (7, 8)
    ]
    readings_upsert(spark, write_tables(tmp_path, feed_readings=rows))
    assert plans[0].count("partial_max_by") == 1
    assert_no_buffering_before_shuffle(plans, "current_readings/date=")


@pytest.mark.parametrize("group_rows", ["2", "250000"])
def test_upsert_handles_nulls_duplicates_and_different_request_dates(
    spark, tmp_path, settings, group_rows
):
    settings({GROUP_ROWS_KEY: group_rows})
    noon = at("12:00")
    initial_fetched_at = datetime(2025, 4, 1)
    rows = [
        make_reading("A", 1, noon, "any", region=region, fetched_at=initial_fetched_at)
        for region in ("N", "S", None)
    ]
    rows += [
        make_reading("A", 2, noon, "other", region=region, date=DAY + timedelta(days=1))
        for region in ("N", None)
    ]
    rows += [
        make_reading(*null_case, "any", region="S")
        for null_case in [(None, 3, noon), ("A", None, noon), ("A", 3, None)]
    ]
    rows += [
        make_reading("A", 4, noon, "any", region="S", fetched_at=None),
        make_reading("B", 5, noon, "any", region="S"),
    ]
    merged_df = readings_upsert(spark, write_tables(tmp_path, feed_readings=rows * 3))
    expected = [
        ("N", 2.0, "updated"),
        (None, 2.0, "updated"),
        ("S", 1.0, "unchanged"),
        ("S", 5.0, "inserted"),
    ]
    assert_rows_equal(merged_df.select("region", "value", "change"), expected)


def test_load_stream_rebalances_skewed_partitions_before_decoding(
    spark, warehouse, monkeypatch
):
    original_decode = response_streams.decode_responses
    partition_sizes = []

    def spy_decode(responses, feeds):
        partition_sizes.extend(
            row["count"]
            for row in responses.groupBy(spark_partition_id()).count().collect()
        )
        return original_decode(responses, feeds)

    monkeypatch.setattr(response_streams, "decode_responses", spy_decode)
    large_df = frame(
        spark,
        "feed_responses",
        [
            response
            for index in range(49)
            for response in make_day_responses(f"R{index}")
        ],
    )
    small_df = frame(spark, "feed_responses", make_day_responses())
    job = response_streams.RatioStream(warehouse)
    job.apply(large_df.coalesce(1).union(small_df.repartition(4)), 0)
    assert (
        max(partition_sizes)
        <= sum(partition_sizes) / spark.sparkContext.defaultParallelism + 10
    )
    assert job.result().count() == 100


def test_load_stream_detects_correction_without_comparing_records_column(
    spark, warehouse, monkeypatch
):
    original_diff = StoredTable._differing
    compared_columns = set()

    def spy_diff(table, old_df, new_df):
        compared_columns.update(old_df.columns)
        return original_diff(table, old_df, new_df)

    monkeypatch.setattr(StoredTable, "_differing", spy_diff)
    job = response_streams.EmissionsStream(warehouse)
    for batch_id, wind in enumerate((100, 5)):
        job.apply(
            frame(spark, "feed_responses", make_day_responses(wind=wind)), batch_id
        )
    assert "response_id" in compared_columns
    assert "records" not in compared_columns
    wind_records_df = (
        job.accepted.read().select(inline("records")).filter("field = 'WIND_ACTUAL'")
    )
    assert_rows_equal(wind_records_df.select("value"), [(5.0,)] * 2)
    assert_rows_equal(job.result().select("wind"), [(5.0,)] * 2)
