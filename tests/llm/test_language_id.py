"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridtide.llm.language_id import fit_language_model, hash_ngrams, identify_languages
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    prose,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# The first two languages have identical character frequencies, so only character order distinguishes them.
SYLLABLES = {
    "aa": "ka lo mi ne su ra",
    "bb": "ak ol im en us ar",
    "cc": "жи ва но те 語 λα",
}


def generate_samples(seed: int, counts: dict[str, int]) -> list[tuple]:
    rng = random.Random(seed)
    labels = [language for language, count in counts.items() for _ in range(count)]
    return [
        (doc_id, " ".join(prose(rng, rng.randint(6, 60), SYLLABLES[lang])), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_samples(1, {"aa": 600, "bb": 100, "cc": 5}) + [
        (None, None, "dd"),
        (None, "123", "dd"),
        (None, "ka", None),
    ]
    return fit_language_model(
        with_colliding_columns(spark.createDataFrame(rows * 2, SCHEMA)),
        texts_per_language=80,
        n_landmarks=30,
    )


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rows = identify_languages(
        spark.createDataFrame(
            generate_samples(2, dict.fromkeys(SYLLABLES, 100)), SCHEMA
        ),
        model,
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in rows] == [row.lang for row in rows]
    assert all(0.5 < row.score <= 1 for row in rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = generate_samples(3, {"aa": 12, "bb": 12})
    test_texts = [text for _, text, _ in generate_samples(4, {"aa": 5, "bb": 5})]
    fitted_model = fit_language_model(
        spark.createDataFrame(train_rows, SCHEMA), ridge=0.5
    )

    def compute_kernel(texts: list[str]) -> np.ndarray:
        query_sets, train_sets = (
            [set(hash_ngrams(text, 4)) for text in corpus]
            for corpus in (texts, [row[1] for row in train_rows])
        )
        return np.array(
            [
                [
                    len(left & right) / (len(left) * len(right)) ** 0.5
                    for right in train_sets
                ]
                for left in query_sets
            ]
        )

    targets = np.array(
        [[lang == "aa", lang == "bb"] for _, _, lang in train_rows], float
    )
    expected = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel([row[1] for row in train_rows]) + 0.5 * np.eye(len(train_rows)),
        targets,
    )
    assert np.allclose(
        fitted_model.spectrum.times(test_texts, fitted_model.weights),
        expected,
        atol=1e-3,
    )


def test_hash_ngrams_returns_distinct_ngrams_of_all_lengths():
    assert len(hash_ngrams("ABab", 3)) == len(
        {" ", "a", "b", " a", "ab", "ba", "b ", " ab", "aba", "bab", "ab "}
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    suffix = " ".join(prose(random.Random(5), 300, SYLLABLES["bb"]))
    expected = {
        None: "und",
        "": "und",
        " \n": "und",
        "12 ½ 😀!": "und",
        "ж": "cc",
        "1234 " * 400_000 + suffix: "bb",
    }
    docs_df = with_colliding_columns(
        spark.createDataFrame([(None, text, "aa") for text in expected] * 2, SCHEMA)
    )
    rows = identify_languages(
        docs_df.withColumn("score", lit("replaced")), model
    ).collect()
    assert [row.lang_pred for row in rows] == list(expected.values()) * 2
    assert all(row.score == 0 for row in rows if row.lang_pred == "und")
    assert_colliding_columns_preserved(rows)


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        spark.createDataFrame([(1, "kalo", None)], SCHEMA), fit_language_model(empty_df)
    )
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0)
    ]


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            spark.createDataFrame(
                generate_samples(1, dict.fromkeys(SYLLABLES, 1)), SCHEMA
            ),
            n_landmarks=2,
        )
