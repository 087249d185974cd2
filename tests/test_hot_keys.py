"""Tests that skew-handling operators, which split hot keys, match the naive per-key computation."""

import itertools
import random
import statistics
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, rank, spark_partition_id

from gridtide.definitions import load_sql_definition
from gridtide.functions.times import floor_time
from gridtide.operators.clipping import clip_outliers
from gridtide.operators.distribution import (
    BROADCAST_BYTES_KEY,
    GROUP_ROWS_KEY,
    join_summary,
    with_range_blocks,
)
from gridtide.operators.extremes import compute_convex_hull
from gridtide.operators.ordering import (
    get_earliest_rows,
    keep_first,
    keep_last,
    get_latest_rows,
    with_rank,
)
from gridtide.operators.quantiles import median_by_bracket, summarise_with_median
from gridtide.operators.runs import Total, summarise_runs
from gridtide.plans.readings import reading_revisions
from gridtide.plans.responses import feed_outages
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.samples import at, body, frame, make_reading, make_response, write_tables


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(7)
    return {
        "hot": [rng.lognormvariate(0, 0.4) for _ in range(3001)],
        "even": [rng.uniform(-1, 1) for _ in range(500)],
        "ties": [float(rng.randint(0, 3)) for _ in range(800)],
        "halves": [0.0] * 200 + [9.0] * 200,
        "constant": [0.1] * 70,
        "on_the_limit": [1000.1] * 9 + [1000.7],
        "barely_apart": [5000.1] * 9 + [5000.1001],
        "after_a_spike": [5000.1] * 18 + [5000.1001] * 2 + [1e12],
        "single": [5.0],
    }


@pytest.fixture
def values(spark, groups):
    rows = [(key, value) for key, group in groups.items() for value in group]
    return frame(
        spark, "key string, value double", [*rows, ("hot", None), ("blank", None)]
    ).repartition(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_join_summary_broadcasts_only_within_size_limit(
    spark, settings, values, how, limit, strategy
):
    settings({BROADCAST_BYTES_KEY: limit, GROUP_ROWS_KEY: "450"})
    summary_df = frame(
        spark, "key string, weight int", [("hot", 1), ("single", 2), ("absent", 3)]
    )
    joined_df = join_summary(values, summary_df, ["key"], how, salt="value")
    assert strategy in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, values.join(summary_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, settings, values):
    settings(
        {
            BROADCAST_BYTES_KEY: "0",
            GROUP_ROWS_KEY: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    joined_df = join_summary(
        values, frame(spark, "key string", [("hot",)]), ["key"], salt="value"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("accuracy", [4, 50, 10_000])
def test_median_is_exact_at_any_sketch_accuracy(values, groups, accuracy):
    expected = [(key, statistics.median(group)) for key, group in groups.items()]
    assert_rows_equal(median_by_bracket(values, ["key"], "value", accuracy), expected)


@pytest.mark.parametrize("group_rows", ["1", "600", "10000"])
def test_median_is_independent_of_group_size_threshold(
    settings, values, groups, group_rows
):
    settings({GROUP_ROWS_KEY: group_rows})
    expected = [
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    ]
    result_df = summarise_with_median(values, ["key"], "value", n=count("value"))
    assert_rows_equal(result_df, [*expected, ("blank", 0, None)])


def exact_sigma_clip(samples: list[float]) -> tuple:
    remaining, n_passes = list(map(Fraction, samples)), 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(samples),
                n_passes,
                len(samples) - len(remaining),
                *map(float, (mean, variance**0.5, min(remaining), max(remaining))),
            )
        remaining, n_passes = inliers, n_passes + 1


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_clip_outliers_matches_exact_arithmetic_for_any_join_strategy(
    request, values, groups, joins
):
    request.getfixturevalue(joins)
    expected = [(key, *exact_sigma_clip(group)) for key, group in groups.items()]
    assert max(row[2] for row in expected) > 2
    assert_rows_equal(clip_outliers(values, ["key"]), expected)


@pytest.mark.parametrize("sort_inside_blocks", [True, False])
def test_blockwise_rank_matches_window_rank(values, sort_inside_blocks):
    df, value_col = values.dropna(), col("value")
    block_cols = [floor(value_col), floor(value_col * 10)]
    if sort_inside_blocks:
        ranked_df = with_rank(df, "rank", ["key"], block_cols, order=["value"])
    else:
        ranked_df = with_rank(df, "rank", ["key"], [*block_cols, value_col])
    assert_rows_equal(
        ranked_df,
        df.withColumn("rank", rank().over(Window.partitionBy("key").orderBy("value"))),
    )


@pytest.mark.parametrize("block_minutes", [1, 10, 1440])
@pytest.mark.parametrize("max_step", [None, timedelta(minutes=3)])
def test_summarise_runs_is_independent_of_block_size(spark, block_minutes, max_step):
    rng = random.Random(3)
    times = [
        at("00:00") + timedelta(minutes=minute)
        for minute in sorted(rng.sample(range(600), 300))
    ]
    labels = list(
        itertools.accumulate(
            times[1:], lambda prev, _: rng.choice([prev] * 6 + ["a", "b"]), initial="a"
        )
    )
    run_starts = [
        index
        for index, time in enumerate(times)
        if not index
        or labels[index] != labels[index - 1]
        or (max_step and time - times[index - 1] > max_step)
    ]
    expected = [
        (labels[start], times[start], times[end - 1], [*times, None][end], end - start)
        for start, end in itertools.pairwise([*run_starts, len(times)])
    ]
    rows = [
        (key, time, label)
        for key in "xy"
        for time, label in zip(times, labels, strict=True)
    ]
    runs_df = summarise_runs(
        frame(spark, "key string, time timestamp_ntz, label string", rows),
        ["key"],
        order=["time"],
        label="label",
        block=floor_time(col("time"), block_minutes),
        totals={"n": Total(count("*"))},
        max_step=max_step,
    )
    assert_rows_equal(
        runs_df.select("label", "first.time", "last.time", "following.time", "n"),
        expected * 2,
    )


def test_range_blocks_are_balanced_for_single_hot_key(spark, no_broadcasts):
    df = spark.range(8000).withColumn("key", lit("hot"))
    bounds_df = (
        with_range_blocks(df, ["key", "id"])
        .groupBy("block")
        .agg(F.min("id"), F.max("id"))
        .orderBy("block")
    )
    ranges = [range(min_id, max_id + 1) for _, min_id, max_id in bounds_df.collect()]
    assert list(itertools.chain(*ranges)) == list(range(8000))
    assert max(map(len, ranges)) < 2000


@pytest.mark.parametrize("query", [feed_outages, reading_revisions])
def test_hot_key_with_tied_fetch_times_matches_sql(
    spark, tmp_path, no_broadcasts, query
):
    valid_body = body((at("00:00"), "SYSTEM_DEMAND", 1))
    responses = [
        make_response("demand", "" if i % 150 else valid_body) for i in range(400)
    ]
    readings = [
        make_reading("SYSTEM_DEMAND", i * i // 900 % 3, at("00:00"), "demand")
        for i in range(400)
    ]
    data_dir = write_tables(
        tmp_path, feed_responses=responses, feed_readings=readings * 2
    )
    assert (
        assert_matches_sql(
            query(spark, data_dir), load_sql_definition(query.__name__), data_dir
        )
        > 0
    )


def test_convex_hull_is_small_and_preserves_extremes_at_any_scale(spark):
    rng = random.Random(5)
    points = [
        (float(rng.randint(0, 300)), float(rng.randint(1, 300))) for _ in range(3000)
    ]
    for sign in (1, -1):
        signed_points = [(base, sign * co2) for base, co2 in points]
        df = frame(
            spark,
            "key int, base double, co2 double",
            [(0, *point) for point in signed_points],
        )
        hull = compute_convex_hull(df, ["key"]).drop("key").collect()
        assert len(hull) < 60
        for max_co2 in (0.5 * sign, 20 * sign, 300 * sign, 1e6 * sign):
            hull_scores, all_scores = (
                [base - 20 * co2 / max_co2 for base, co2 in point_set]
                for point_set in (hull, signed_points)
            )
            assert (min(hull_scores), max(hull_scores)) == (
                min(all_scores),
                max(all_scores),
            )


@pytest.mark.parametrize("noise", [0, 1e-3])
def test_convex_hull_stays_small_when_co2_and_renewables_are_correlated(spark, noise):
    correlated_df = spark.range(20_000).selectExpr(
        "0 AS key", f"id / 7 + {noise} * rand(1) AS base", "id * 1D AS co2"
    )
    assert compute_convex_hull(correlated_df, ["key"]).count() < 60


def test_first_and_last_selection_returns_whole_rows(spark):
    df = frame(
        spark,
        "key string, step int, value double",
        [("a", 2, 5), ("a", 1, None), ("a", 3, 7), ("b", 1, 1)],
    )
    assert_rows_equal(
        keep_first(df, ["key"], ["step"], n=count("*")),
        [("a", 1, None, 3), ("b", 1, 1.0, 1)],
    )
    assert_rows_equal(keep_last(df, ["key"], ["step"]), [("a", 3, 7.0), ("b", 1, 1.0)])
    assert_rows_equal(
        get_earliest_rows(df, 2, ["key"], ["step"]).drop("value"),
        [("a", 1, 1), ("a", 2, 2), ("b", 1, 1)],
    )
    assert_rows_equal(
        get_latest_rows(df, 2, ["key"], ["step"]).drop("value"),
        [("a", 2, 1), ("a", 3, 2), ("b", 1, 1)],
    )
