"""Test the distributed suffix sort against a direct sort of the suffixes' prefixes."""

import random
import re

import numpy as np
import pytest

from gridtide.llm import sample_sort
from gridtide.llm.difference_cover import Level, PrefixOrder
from gridtide.llm.scratch import scratch_space
from gridtide.llm.suffix_dedup import sort_suffixes


def make_blocks_df(spark, texts: list[bytes], depth: int):
    rows = [
        (block_id, text, b"\1" * (len(text) - depth + 1) + bytes(depth - 1))
        for block_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "block long, text binary, wanted binary")


@pytest.mark.parametrize("depth", [10, 27, 83])
def test_ranks_order_suffixes_by_prefix_across_blocks(spark, depth):
    rng = random.Random(depth)
    # Long runs of one byte produce suffixes that differ only in their last symbols.
    texts = [
        bytes(rng.choices([0, 97, 255], [depth, 1, 1], k=size))
        for size in (depth, depth + 1, 998, 999, 1000)
    ]
    with scratch_space(spark) as scratch:
        blocks_df, order = sort_suffixes(
            make_blocks_df(spark, texts, depth), Level(depth), 50, scratch
        )
        ranked_df, rank_width = sample_sort.with_ranks(
            blocks_df, order, "sorted", 50, drop=[]
        )
        rows = ranked_df.collect()
    prefix_rank_pairs = {
        (
            row.text[start : start + depth],
            row.sorted[start * rank_width : (start + 1) * rank_width],
        )
        for row in rows
        for start in range(len(row.text) - depth + 1)
    }
    prefixes, ranks = zip(*sorted(prefix_rank_pairs), strict=True)
    assert len(set(prefixes)) == len(prefixes)
    assert list(ranks) == sorted(set(ranks))


def test_hot_key_is_salted_to_avoid_skew(spark):
    rng = random.Random(1)
    blocks_df = make_blocks_df(
        spark, [bytes(300) + rng.randbytes(300) for _ in range(100)], 4
    )
    order = PrefixOrder(Level(4))
    buckets = sample_sort._Buckets(
        order, sample_sort._splitters(blocks_df, order, 100), 3200, ties_only=True
    )
    packed_rows = [
        row
        for batch in buckets.deal(blocks_df.toArrow().to_batches())
        for row in batch.to_pylist()
    ]
    _, group_ids = np.unique(
        [(row["bucket"], row["salt"]) for row in packed_rows],
        axis=0,
        return_inverse=True,
    )
    group_sizes = np.bincount(
        group_ids, [len(row["data"]) // order.width for row in packed_rows]
    )
    assert (group_sizes.sum(), group_sizes.max() < 1500) == (100 * 597, True)


def test_sort_plans_prune_slots_and_symbol_columns_of_other_levels(spark, plans):
    with scratch_space(spark) as scratch:
        sort_suffixes(
            make_blocks_df(spark, [random.Random(1).randbytes(300)], 200),
            Level(200),
            1000,
            scratch,
        )
    assert [plan for plan in plans if "slots#" in plan] == []
    cogroup_outputs = [
        re.search(r"FlatMapCoGroupsInArrow .*\[(.*)\]", plan)[1] for plan in plans
    ]
    symbol_columns = [
        re.findall(r"(text|names\d+)#", columns) for columns in cogroup_outputs
    ]
    assert symbol_columns == [["names21"], ["names6"], ["names21"], ["text"], ["text"]]


@pytest.mark.parametrize("n_buckets", [1, 255, 256, 257])
def test_ranks_map_to_correct_positions_with_sparse_mask_and_many_buckets(
    spark, monkeypatch, n_buckets
):
    splitters = (
        (np.arange(1, n_buckets) * 200).astype(">u2").view(np.uint8).reshape(-1, 2)
    )
    monkeypatch.setattr(sample_sort, "_splitters", lambda *_: splitters)
    rng = random.Random(n_buckets)
    rows = [
        (block_id, rng.randbytes(900), bytes(rng.choices([0, 1], k=899)) + b"\0")
        for block_id in range(3)
    ]
    blocks_df = spark.createDataFrame(rows, "block long, text binary, wanted binary")
    ranked_df, rank_width = sample_sort.with_ranks(
        blocks_df, PrefixOrder(Level(2)), "sorted", 1000, drop=[]
    )
    prefix_rank_pairs = {
        (
            row.text[start : start + 2],
            row.sorted[start * rank_width : (start + 1) * rank_width],
        )
        for row in ranked_df.collect()
        for start in np.flatnonzero(list(row.wanted))
    }
    prefixes, ranks = zip(*sorted(prefix_rank_pairs), strict=True)
    assert len(set(prefixes)) == len(prefixes)
    assert list(ranks) == sorted(set(ranks))
