"""Tests for table writes and the shared checkpoint directory."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridtide.sources import files
from gridtide.sources.inputs import MAX_CATALOG_FEEDS, read_catalog
from gridtide.workspace import (
    materialized,
    new_scratch_path,
    run_concurrently,
    get_checkpoint_dir,
)
from tests.compare import assert_rows_equal
from tests.samples import frame, write_tables
from tests.stops import stopped_at

SCHEMA = "region string, date date, value int"
MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)
ROWS = [("A", MONDAY, 1), ("B", MONDAY, 2), ("A", TUESDAY, 3)]


@pytest.fixture
def table(spark, warehouse):
    stored_table = warehouse.table("numbers", SCHEMA, order=["region"])
    stored_table.create(frame(spark, SCHEMA, ROWS))
    return stored_table


def replace(table, group_keys: list, rows: list) -> None:
    table.replace_groups(
        frame(table.spark, "region string, date date", group_keys),
        frame(table.spark, SCHEMA, rows),
    )


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.table("absent", SCHEMA).read()
    assert (df.dtypes, df.collect()) == (
        [("region", "string"), ("date", "date"), ("value", "int")],
        [],
    )


def test_create_is_noop_if_table_exists(spark, table):
    table.create(frame(spark, SCHEMA, []))
    assert_rows_equal(table.read(), ROWS)


def test_append_allows_duplicates_and_append_absent_skips_them(spark, table):
    table.append_absent(
        frame(spark, SCHEMA, [ROWS[0], ("A", MONDAY, 4)]), "value", source=["region"]
    )
    table.append(frame(spark, SCHEMA, ROWS[1:2]))
    assert_rows_equal(table.read(), [*ROWS, ("A", MONDAY, 4), ROWS[1]])


@pytest.mark.parametrize("whole_groups", [True, False])
def test_append_does_not_commit_orphaned_files_from_killed_job(
    spark, table, whole_groups
):
    # A completed task's output stays in this directory until its job commits.
    task_output_dir = Path(
        table.path, "_temporary/0/task_202504100100000000_0007_m_000000"
    )
    shutil.copytree(
        Path(table.path, f"date={MONDAY}"), task_output_dir / "date=2025-04-01"
    )
    new_df = frame(spark, SCHEMA, [("C", MONDAY, 4)])
    if whole_groups:
        table.append_groups(new_df, ["region"])
    else:
        table.append(new_df)
    assert_rows_equal(table.read(), [*ROWS, ("C", MONDAY, 4)])


def test_append_groups_writes_each_group_to_single_file(spark, warehouse, settings):
    settings(
        {
            "spark.sql.files.maxRecordsPerFile": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    table = warehouse.table("numbers", SCHEMA, order=["region"])
    rows = [(region, MONDAY, value) for value in range(20) for region in "ABCDE"]
    table.append_groups(frame(spark, SCHEMA, rows).repartition(6), ["region"])
    assert (
        table.read().selectExpr("region", "input_file_name()").distinct().count() == 5
    )


def test_replace_groups_preserves_other_groups_and_does_not_rewrite_other_partitions(
    spark, table
):
    files_before = sorted(Path(table.path, f"date={TUESDAY}").iterdir())
    replace(table, [("A", MONDAY)], [("A", MONDAY, 9)])
    assert_rows_equal(
        spark.read.parquet(table.path).select("region", "date", "value"),
        [("A", MONDAY, 9), *ROWS[1:]],
    )
    assert sorted(Path(table.path, f"date={TUESDAY}").iterdir()) == files_before
    assert files.list_directory(spark, f"{table.path}/_staged") == []


def test_replace_groups_can_empty_a_partition(spark, table):
    replace(table, [("A", TUESDAY)], [])
    assert_rows_equal(table.read(), ROWS[:2])
    assert spark.read.parquet(table.path).count() == 2


def test_overwrite_clears_partitions_missing_from_new_data(spark, table):
    table.overwrite(frame(spark, SCHEMA, [("C", TUESDAY, 5)]))
    assert_rows_equal(table.read(), [("C", TUESDAY, 5)])

    # Later runs must not rewrite an expired partition.
    expired_partition = Path(table.path, f"date={MONDAY}")
    mtime_before = expired_partition.stat().st_mtime_ns
    table.overwrite(frame(spark, SCHEMA, [("C", TUESDAY, 6)]))
    assert expired_partition.stat().st_mtime_ns == mtime_before


def test_crash_during_commit_does_not_lose_unchanged_rows(table):
    with stopped_at("numbers", losing_partitions=True):
        replace(table, [("A", MONDAY)], [("A", MONDAY, 9)])
    replace(table, [("A", TUESDAY)], [("A", TUESDAY, 4)])
    assert_rows_equal(
        table.read(), [("A", MONDAY, 9), ("B", MONDAY, 2), ("A", TUESDAY, 4)]
    )

    # Once recovered, the interrupted update must never be reapplied over a later one.
    replace(table, [("A", MONDAY)], [("A", MONDAY, 10)])
    replace(table, [("A", TUESDAY)], [])
    assert_rows_equal(table.read(), [("A", MONDAY, 10), ("B", MONDAY, 2)])


def test_truncated_json_metadata_is_treated_as_missing(spark, tmp_path):
    Path(tmp_path, "note").write_text('{"steps": [')
    assert files.read_json_metadata(spark, f"{tmp_path}/note") is None


def test_read_catalog_rejects_oversized_catalog(spark, tmp_path):
    feeds = [
        (f"feed{index}", "chart", "area", []) for index in range(MAX_CATALOG_FEEDS + 1)
    ]
    with pytest.raises(ValueError, match="catalog"):
        read_catalog(spark, write_tables(tmp_path, feed_catalog=feeds))


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "output").startswith(checkpoint_dir)
    with materialized(spark.range(3)) as df:
        scratch_dir = df.inputFiles()[0].rpartition("/")[0]
        assert checkpoint_dir in scratch_dir
        assert df.count() == 3
    assert not files.is_directory(spark, scratch_dir)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
