"""Tests for hierarchical token budget allocation and document sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from gridtide.llm import mixing
from gridtide.llm.mixing import Level, allocate_token_budgets, mix_sources
from gridtide.llm.rows import row_key
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns

SCHEMA = "doc_id long, text string, lang string, source string"
LEVELS = (Level("lang", {"en": 3, "fr": 1, "xx": 0}), Level("source", {"a": 2}))
AVAILABLE_BY_GROUP = {
    ("en", "a"): 100,
    ("en", "b"): 500,
    ("en", "c"): 220,
    ("fr", "a"): 900,
    ("fr", None): 900,
    ("xx", "a"): 50,
}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        # Every leaf has enough tokens to fill its budget.
        (240, 1, [90, 45, 45, 40, 20]),
        # The en/a shortfall is redistributed within en: evenly at first, then to en/b once en/c is also exhausted.
        (600, 1, [100, 175, 175, 100, 50]),
        (960, 1, [100, 400, 220, 160, 80]),
        # fr exceeds its 25% share only when all of en is exhausted.
        (1420, 1, [100, 500, 220, 400, 200]),
        (1440, 2, [200, 440, 440, 240, 120]),
        (9999, 1, [100, 500, 220, 900, 900]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    rows = [(list(path), n_tokens) for path, n_tokens in AVAILABLE_BY_GROUP.items()]
    leaves_df = spark.createDataFrame(rows, "path array<string>, tokens long")
    budgets = {
        tuple(row.path): row.budget
        for row in allocate_token_budgets(leaves_df, LEVELS, total, epochs).collect()
    }
    assert budgets == dict(zip(AVAILABLE_BY_GROUP, expected, strict=False))


@pytest.mark.parametrize(("seed", "joins"), [(1, "spark"), (2, "no_broadcasts")])
def test_each_leaf_samples_full_epochs_plus_minimal_partial_epoch(
    spark, request, monkeypatch, seed, joins
):
    request.getfixturevalue(joins)
    # Use coarse hash buckets so that each selection step has many candidate documents.
    monkeypatch.setattr(mixing, "_SHIFTS", (62, 60, 0))
    rng = random.Random(seed)
    sources = ["hot"] * 1000 + ["rare"] * 30 + [None] * 200
    rows = [
        (doc_id, "w " * rng.randint(0, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    mixed_df = mix_sources(
        docs_df.repartition(3 + seed),
        [Level("source")],
        total_tokens=3000,
        max_epochs=9,
        seed=seed,
    )

    expected = []
    for source in set(sources):
        token_counts = {
            doc_id: len(text.split())
            for doc_id, text, _, doc_source in rows
            if doc_source == source
        }
        full_epochs, remaining_tokens = divmod(1000, sum(token_counts.values()))
        expected += [
            (doc_id, epoch) for doc_id in token_counts for epoch in range(full_epochs)
        ]
        sort_key = xxhash64(
            lit(seed).cast("long"),
            lit(full_epochs).cast("long"),
            xxhash64(row_key("doc_id", "text")),
        )
        for row in (
            docs_df.filter(col("source").eqNullSafe(source)).orderBy(sort_key).collect()
        ):
            expected += [(row.doc_id, full_epochs)] if remaining_tokens > 0 else []
            remaining_tokens -= token_counts[row.doc_id]
    assert sorted(map(tuple, mixed_df.select("doc_id", "epoch").collect())) == sorted(
        expected
    )


def test_handles_nulls_duplicate_rows_long_texts_and_colliding_columns(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c " * 500_000, "en", "a"),
        (2, None, "en", "a"),
    ]
    docs_df = with_colliding_columns(
        spark.createDataFrame([*rows, (3, "", "fr", "a"), (4, "d", "xx", "a")], SCHEMA)
    )
    mixed_rows = mix_sources(
        docs_df.withColumn("epoch", lit("replaced")), LEVELS, share=5, max_epochs=2
    ).collect()
    expected_counts = Counter(
        (doc_id, epoch) for doc_id, *_ in rows for epoch in (0, 1)
    )
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == expected_counts
    assert_colliding_columns_preserved(mixed_rows)


def test_accepts_custom_token_count_column(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, None, "en", "a") for doc_id in range(50)], SCHEMA
    )
    assert mix_sources(docs_df, LEVELS, total_tokens=71, tokens=lit(10)).count() == 8


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), LEVELS).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(spark.createDataFrame([], SCHEMA), [Level("lang", {"en": -1})])
