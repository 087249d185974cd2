"""Tests that check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from gridtide.llm import jaccard_join
from gridtide.llm.components import find_connected_components
from gridtide.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from gridtide.llm.scratch import scratch_space
from gridtide.llm.segments import SizeBands
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    generate_repetitive_texts,
    with_colliding_columns,
)


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_jaccard_clusters(
    texts: list[str | None], length: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + length])
                for start in range(max(len(words) - length, 0) + 1)
                if words
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    labels = label_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingles), labels[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    ("length", "percent", "block_bytes"),
    [(5, 80, 1 << 19), (5, 80, 6000), (1, 50, 6000), (2, 100, 900)],
)
def test_near_duplicates_match_brute_force(spark, length, percent, block_bytes):
    rng = random.Random(block_bytes + percent)
    texts = generate_repetitive_texts(seed=percent)
    cluster_base = prose(rng, 120)
    prefix_base = prose(rng, 200)
    texts += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randint(0, 6))).title()
        for _ in range(120)
    ]
    # Add prefixes of increasing size, each just above or just below the similarity threshold with several others.
    texts += [" ".join(prefix_base[:size]) for size in range(1, 200, 3)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), length, percent, block_bytes=block_bytes
    )
    assert_rows_equal(result_df, brute_force_jaccard_clusters(texts, length, percent))


def test_pairs_match_at_threshold_but_not_one_shingle_below(spark):
    texts = []
    for size in range(5, 400, 5):
        for overlap in (size * 4 // 5, size * 4 // 5 - 1):
            words = [f"{size}-{overlap}-{position}" for position in range(size + 4)]
            texts += [" ".join(words), " ".join(words[: overlap + 4])]
    rows = sorted(find_near_duplicates(documents(spark, enumerate(texts))).collect())
    assert [row.n_links for row in rows] == [1, 1, 0, 0] * (len(texts) // 4)


def test_finds_all_pairs_when_segments_need_deletion_signatures(spark):
    # With small sets from a small vocabulary every segment is shared, so the cheapest inverted lists include deletions.
    rng = random.Random(3)
    common_words = [f"c{i}" for i in range(14)]
    texts = [
        " ".join(
            common_words
            + [f"w{word_id}" for word_id in rng.sample(range(12), rng.randint(0, 9))]
        )
        for _ in range(250)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), 1, block_bytes=20_000
    )
    assert_rows_equal(result_df, brute_force_jaccard_clusters(texts, 1, 80))


@pytest.fixture
def n_visits(monkeypatch) -> list[int]:
    """Record the number of set-to-block probes made by each join in the test."""
    counts = []
    original_verify = jaccard_join._verify_blocks

    def verify_and_count(indexed_df, probes_df, *args):
        counts.append(probes_df.count())
        return original_verify(indexed_df, probes_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify_blocks", verify_and_count)
    return counts


def generate_near_duplicates(n_words: int, n_changes: list[int]) -> list[str]:
    """Generate one text per entry in ``n_changes``, replacing that many words with a word unique to the text."""
    rng, texts = random.Random(n_words), []
    for doc_id, count in enumerate(n_changes):
        changed_positions = rng.sample(range(n_words), count)
        texts.append(
            " ".join(
                f"c{doc_id}" if position in changed_positions else f"w{position}"
                for position in range(n_words)
            )
        )
    return texts


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, n_visits):
    texts = generate_near_duplicates(120, [0] + [1] * 2999)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=50_000
    )
    assert_rows_equal(result_df, [(doc_id, 116, 0, 2999) for doc_id in range(3000)])
    assert n_visits == [0]


def test_star_cluster_is_deduplicated_without_pairwise_comparison(spark, n_visits):
    texts = generate_near_duplicates(120, [2] * 2999 + [0])
    assert_rows_equal(
        drop_near_duplicates(
            documents(spark, enumerate(texts)), block_bytes=50_000
        ).select("doc_id"),
        [(0,)],
    )
    assert n_visits == [0]


def test_cluster_with_exact_duplicates_and_borderline_members_keeps_all_edges(spark):
    texts = generate_near_duplicates(150, [0] + [1, 1, 2, 3, 4, 5] * 60)
    texts += texts[::7]
    docs_df = documents(spark, enumerate(texts))
    expected = brute_force_jaccard_clusters(texts, 5, 80)
    assert_rows_equal(find_near_duplicates(docs_df, block_bytes=20_000), expected)
    deduped_df = drop_near_duplicates(docs_df, block_bytes=20_000).select("doc_id")
    assert_rows_equal(
        deduped_df,
        [(doc_id,) for doc_id, _, component, _ in expected if doc_id == component],
    )


def test_shared_boilerplate_does_not_probe_unrelated_blocks(spark, n_visits):
    rng = random.Random(5)
    boilerplate = prose(rng, 60)
    originals = [boilerplate + prose(rng, 140) for _ in range(150)]
    texts = [
        " ".join(words + suffix) for words in originals for suffix in ([], ["more"])
    ]
    rows = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=5000
    ).collect()
    assert {row.n_links for row in rows} == {1}
    assert n_visits[0] <= len(texts)


@pytest.mark.parametrize("percent", [1, 30, 80, 99, 100])
def test_similar_sets_are_at_most_one_size_band_apart(percent):
    bands = SizeBands(percent)
    sizes = np.arange(1, 20_000)
    assert (bands.home(sizes * 100 // percent) - bands.home(sizes)).max() <= 1
    assert bands.stays(sizes)[2].min() >= 1


def test_handles_duplicate_rows_null_ids_and_colliding_columns(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (4, "c"),
        (None, "A\nB"),
        (None, "d"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    expected = [
        (4, 1, 4, 2),
        (4, 1, 4, 2),
        (None, 1, 4, 2),
        (4, 1, 4, 0),
        (None, 1, None, 0),
    ]
    assert_rows_equal(
        find_near_duplicates(docs_df),
        [*expected, (7, 0, 7, 0), (7, 0, 7, 0), (8, 0, 8, 0)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(4, "a b"), (4, "c"), (None, "d"), (7, None), (8, "")],
    )
    assert_colliding_columns_preserved(deduped_df.collect())


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(200_000)]
    texts = [
        words,
        words[:170_000],
        words[:150_000] + [word.upper() + "x" for word in words[150_000:]],
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert_rows_equal(
        result_df, [(0, 199_996, 0, 1), (1, 169_996, 0, 1), (2, 199_996, 2, 0)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_collapse_long_chains_to_stars(spark):
    shuffled_nodes = random.Random(1).sample(range(60, 120), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((140, leaf) for leaf in range(120, 140)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(141, edges))
        if node != root
    ]
    with scratch_space(spark) as scratch:
        assert_rows_equal(find_connected_components(edges_df, scratch), expected)
