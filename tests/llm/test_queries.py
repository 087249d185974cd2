"""Test the queries on the sample tables against their SQL definitions or a reference implementation."""

import hashlib
import re
import struct
import zlib
from collections import Counter

import pytest
import tokenizers

from gridtide.llm import queries, recipe
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import run_sql, stored
from tests.llm.test_secret_scan import find_spans_with_regex
from tests.test_definitions import UNSCALABLE_PLAN_PATTERN


@pytest.fixture(autouse=True)
def scalable_plans(plans):
    yield
    assert not UNSCALABLE_PLAN_PATTERN.findall("".join(plans))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (queries.repeated_bytes, "small_dir"),
        (queries.repeated_words, "sample_dir"),
        (queries.exact_copies, "sample_dir"),
        (queries.near_duplicates, "sample_dir"),
    ],
)
def test_query_matches_sql_definition(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_sql(
        queries.load_sql_definition(query.__name__), data_dir
    )
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.url_verdicts, queries.source_mixture]
)
def test_query_plan_has_no_python_udfs(spark, small_dir, plans, query):
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert not re.findall("Python|Pandas|Arrow", "".join(plans))


def test_secret_spans_match_regex_reference(spark, sample_dir):
    def format_spans(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    base_kinds = ("assign", "access", "hex")
    for doc in stored(sample_dir):
        spans = find_spans_with_regex(doc["text"] or "")
        counts = Counter(kind for kind, _, _ in spans)
        base_spans = format_spans(span for span in spans if span[0] in base_kinds)
        expected.append(
            (
                doc["doc_id"],
                *(counts[kind] for kind in base_kinds),
                sha256(base_spans.encode()),
                format_spans(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_spans(spark, sample_dir), expected)


def test_token_round_trip_matches_tokenizers_library(spark, sample_dir):
    tokenizer = tokenizers.Tokenizer.from_file(recipe.get_tokenizer_path())
    expected = []
    for doc in stored(sample_dir):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded.encode()),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir)}
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_source_mixture_matches_target_weights(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    n_words = sum(
        len((doc["text"] or "").encode().split()) for doc in stored(sample_dir)
    )
    assert total_tokens == pytest.approx(n_words, rel=0.15)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.epoch for row in rows} == {0, 1, 2, 3}
    for level in recipe.MIXTURE_LEVELS:
        for value, weight in level.weights.items():
            token_share = (
                sum(row.n_tokens for row in rows if row[level.column] == value)
                / total_tokens
            )
            assert token_share == pytest.approx(weight, abs=0.04)


def test_url_verdicts_cover_every_page(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in stored(sample_dir, "pages")
    )
    assert {(row.rule, row.verdict) for row in rows if row.rule} == {
        (rule.host + rule.path, rule.verdict) for rule in recipe.URL_RULES
    }


def test_url_verdicts_block_hosts_with_low_quality_pages(spark, tmp_path):
    # The pages are synthetic test data.
    html_by_host = {
        "prose.net": "<p>Plain words &amp; more.</p>" * 40,
        "garbled.net": "<p>ab### cd%%%</p>" * 40,
    }
    html_by_host |= {
        "thin.net": f"<script>{'let words; ' * 99}</script>Hello",
        "unfetched.org": None,
    }
    pages = [
        (page_id, f"http://{host}/{page_id}", html)
        for host, html in html_by_host.items()
        for page_id in range(30)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = {
        (row.host, row.verdict)
        for row in queries.url_verdicts(spark, str(tmp_path)).collect()
    }
    assert verdicts == set(
        zip(html_by_host, ["allow", "block", "block", "allow"], strict=True)
    )
