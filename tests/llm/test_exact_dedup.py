"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from gridtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from gridtide.llm.rows import smallest_key
from gridtide.workspace import materialize
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_repetitive_texts,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_groups_documents_by_normalized_text(spark, keep, choose, fan_in):
    long_text = "Long text. " * 200_000
    texts = [
        *generate_repetitive_texts(seed=1),
        *["Hot", "HOT"] * 40,
        "ÉA",
        "Éa",
        "éa",
        "İ",
        "i",
        "\u212a",
        "k",
    ]
    texts += [long_text, long_text.upper(), long_text + "."]
    normalized_texts = [(text or "").encode().lower() for text in texts]
    expected = []
    for doc_id, normalized in enumerate(normalized_texts):
        group = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == normalized
        ]
        expected.append(
            (
                doc_id,
                choose(group),
                len(group),
                doc_id == choose(group),
                hashlib.sha256(normalized).hexdigest(),
            )
        )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, enumerate(texts)), keep, fan_in=fan_in),
        expected,
    )


def test_digest_collisions_are_not_merged_at_any_level(spark):
    key = struct("id", lit(0).alias("version")).alias("key")
    digests_df = spark.range(64).select(
        key, lit(5).alias("digest"), lit(1).alias("length"), expr("id DIV 8 AS run")
    )
    merged_df = merge_runs(
        materialize(digests_df.withColumn("sha256", col("key.id") % 3)),
        smallest_key,
        fan_in=2,
    )
    # Expect one shuffle to build the eight runs, plus one for each of the three merge rounds.
    assert get_physical_plan(merged_df).count("Exchange") == 1 + 3
    assert_rows_equal(
        merged_df.select("sha256", "winner.id", "group_size"),
        [(0, 0, 22), (1, 1, 21), (2, 2, 21)],
    )


def test_collision_on_all_hashes_raises_instead_of_dropping_text(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]))


def test_handles_duplicate_rows_null_ids_and_colliding_columns(spark):
    rows = [
        (4, "a"),
        (4, "a"),
        (None, "A"),
        (9, "A"),
        (4, "b"),
        (None, "c"),
        (5, None),
        (6, ""),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    expected = [
        (4, 4, 4, True),
        (4, 4, 4, True),
        (None, 4, 4, False),
        (9, 4, 4, False),
        (4, 4, 1, True),
    ]
    expected += [(None, None, 1, True), (5, 5, 2, True), (6, 5, 2, False)]
    assert_rows_equal(find_exact_duplicates(docs_df).drop("text_sha256"), expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(4, "a"), (4, "b"), (None, "c"), (5, None)],
    )
    assert_colliding_columns_preserved(deduped_df.collect())


def test_empty_input_returns_no_groups(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )
