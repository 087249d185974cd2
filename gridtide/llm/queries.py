"""Queries that run each operator on its full table with production settings. Large values are reported as digests."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
)

from gridtide.llm import bpe, recipe
from gridtide.llm.exact_dedup import find_exact_duplicates
from gridtide.llm.jaccard_join import find_near_duplicates
from gridtide.llm.language_id import fit_language_model, identify_languages
from gridtide.llm.mixing import mix_sources, word_count
from gridtide.llm.secret_scan import find_secrets
from gridtide.llm.substring_dedup import remove_repeated_words
from gridtide.llm.suffix_dedup import remove_repeated_bytes
from gridtide.llm.url_filter import classify_urls
from gridtide.sources.inputs import table_path

_BASE_SECRET_KINDS = ("assign", "access", "hex")

# A page is labelled bad if its visible character count, or the share of those that are letters, is below these limits.
_MIN_VISIBLE, _MIN_LETTER_SHARE = 200, 0.85
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*>"


def load_sql_definition(name: str) -> str:
    """Load the DuckDB reference SQL that the tests compare a query's results against."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all 200-byte substrings that occur more than once."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all but the first occurrence of each 20-word sequence."""
    deduped = remove_repeated_words(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's rate of thin or garbled pages."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    classified = classify_urls(
        pages.select("page_id", "url"), _label_pages(pages), recipe.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which member is kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), recipe.DEDUP_KEEP_STRATEGY
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of assignments, access keys and hex strings, plus all secret spans."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in _BASE_SECRET_KINDS
    ]
    digest = sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
        "base_sha256"
    )
    return docs.select(
        "doc_id", *counts, digest, format_spans(col("found")).alias("spans")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = bpe.round_trip(
        "text", recipe.get_tokenizer_path(tokenizer_dir), packed=True
    )
    encoded = read_documents(spark, data_dir).select("doc_id", round_trip.alias("trip"))
    return encoded.select(
        "doc_id",
        expr("length(trip.ids) DIV 4").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture at the target weights, using each document at most four times."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumns(
        {"domain": recipe.source_to_domain("source"), "n_tokens": word_count("text")}
    )
    mixed = mix_sources(
        docs,
        recipe.MIXTURE_LEVELS,
        max_epochs=4,
        seed=recipe.MIXTURE_SEED,
        tokens=col("n_tokens"),
    )
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking documents that share 80% of 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir))


def _label_pages(pages: DataFrame) -> DataFrame:
    """Label each fetched page based on its visible text. Pages without HTML get a null label."""
    page_text = regexp_replace(
        regexp_replace("html", _MARKUP_PATTERN, ""), r"&#?\w+;", "&"
    )
    visible_df = pages.select(
        "url", regexp_replace(page_text, r"\s+", "").alias("visible")
    )
    n_chars = length("visible")
    n_letters = length(regexp_replace("visible", r"[^\p{L}\p{M}]+", ""))
    return visible_df.select(
        "url",
        ((n_chars < _MIN_VISIBLE) | (n_letters < _MIN_LETTER_SHARE * n_chars)).alias(
            "is_bad"
        ),
    )
