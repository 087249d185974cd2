"""Tests for each stage of the corpus pipeline."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from gridtide.llm import recipe
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    stored,
    with_colliding_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, data_dir: str, output_dir) -> list[list[dict]]:
    final_df = corpus_pipeline.run(spark, data_dir, str(output_dir / "stages"))
    outputs = [
        pq.read_table(output_dir / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    assert final_df.count() == len(outputs[-1])
    return outputs


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    tables = [stored(small_dir), *collect_stage_outputs(spark, small_dir, tmp_path)]
    raw, lang_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        sorted(docs, key=lambda doc: doc["doc_id"]) for docs in tables
    )
    for before, after in pairwise(
        [raw, lang_filtered, exact_deduped, near_deduped, mixed]
    ):
        assert all(doc in before for doc in after)

    assert len(lang_filtered) >= 0.98 * len(raw)
    max_id_by_text = {
        doc["text"].encode().lower(): doc["doc_id"] for doc in lang_filtered
    }
    assert [doc["doc_id"] for doc in exact_deduped] == sorted(max_id_by_text.values())
    components = brute_force_jaccard_clusters(
        [doc["text"] for doc in exact_deduped], 5, 80
    )
    assert near_deduped == [
        exact_deduped[index]
        for index, _, component, _ in components
        if index == component
    ]
    assert len(lang_filtered) > len(exact_deduped) > len(near_deduped) > len(mixed)

    n_words = [
        sum(len(doc["text"].split()) for doc in docs) for docs in (near_deduped, mixed)
    ]
    assert n_words[1] >= corpus_pipeline.MIXTURE_SHARE * n_words[0]
    reference_tokenizer = tokenizers.Tokenizer.from_file(recipe.get_tokenizer_path())
    assert [reference_tokenizer.decode(doc["token_ids"]) for doc in tokenized] == [
        doc["text"] for doc in mixed
    ]
    assert all(
        doc["round_trips"] and doc["n_tokens"] == len(doc["token_ids"])
        for doc in tokenized
    )


@pytest.mark.parametrize("label", ["en", None])
def test_all_stages_handle_edge_case_rows_and_colliding_columns(spark, tmp_path, label):
    rng = random.Random(1)
    texts = [" ".join(prose(rng, size)) for size in (50, 50, 50, 50, 200_000)]
    rows = [
        (1, texts[0], label, "a", None),
        (1, texts[0], label, "a", None),
        (1, texts[1], label, "b", 0),
    ]
    rows += [
        (None, texts[2], None, None, 0),
        (2, texts[3], label, "c", 0),
        (3, texts[4], label, "d", 0),
    ]
    rows += [(9, text, None, None, None) for text in EDGE_CASE_TEXTS[:4]]
    with_colliding_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    lang_filtered, *_, mixed, tokenized = collect_stage_outputs(
        spark, str(tmp_path), tmp_path
    )
    assert len(lang_filtered) == (6 if label else len(rows))
    assert sorted(
        doc["text"] for doc in mixed if (doc["text"] or "").strip()
    ) == sorted(texts)
    assert all(
        doc["lang"] == label and doc[name] == name
        for doc in tokenized
        for name in COLLIDING_COLUMNS
    )


def test_empty_corpus_produces_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_stage_outputs(spark, str(tmp_path), tmp_path) == [[]] * 5
