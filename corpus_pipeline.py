"""Turn raw documents into token ids: language filtering, exact and near deduplication, mixing and encoding.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The first and last stages send every text
to Python workers when their output is written, so they leave the session configured for small Arrow batches.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct

from gridtide.llm import bpe, recipe
from gridtide.llm.exact_dedup import drop_exact_duplicates
from gridtide.llm.jaccard_join import drop_near_duplicates
from gridtide.llm.language_id import fit_language_model, identify_languages
from gridtide.llm.mixing import mix_sources
from gridtide.llm.queries import read_documents
from gridtide.llm.scratch import SMALL_ARROW_BATCH_CONF, set_session_conf
from gridtide.session import get_session
from gridtide.workspace import new_scratch_path

# Fraction of the deduplicated corpus to sample. The remainder is headroom for reaching the target weights.
MIXTURE_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that clearly match no known language.

    Missing labels are filled with the prediction. If no document is labelled, the input is returned unchanged.
    """
    set_session_conf(spark, SMALL_ARROW_BATCH_CONF)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    scored_df = identify_languages(docs.select(struct("*").alias("doc"), "text"), model)
    labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return (
        scored_df.filter(col("score") >= recipe.MIN_LANGUAGE_SCORE)
        .select(labelled_doc.alias("doc"))
        .select("doc.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case. Null text is treated as empty."""
    return drop_exact_duplicates(docs, recipe.DEDUP_KEEP_STRATEGY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component.

    Documents are linked at 80% Jaccard similarity of their 5-word shingles. Texts without words are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weights, without replacement.

    A null language or source forms its own group. Groups whose documents have no words are excluded.
    """
    domain = recipe.source_to_domain("source").alias("domain")
    with_domain_df = docs.select(
        struct("*").alias("doc"), "doc_id", "text", "lang", "source", domain
    )
    return mix_sources(
        with_domain_df,
        recipe.MIXTURE_LEVELS,
        share=MIXTURE_SHARE,
        seed=recipe.MIXTURE_SEED,
    ).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag. Null text is treated as empty."""
    set_session_conf(spark, SMALL_ARROW_BATCH_CONF)
    round_trip = col("token_ids")
    encoded_df = docs.withColumn(
        "token_ids", bpe.round_trip("text", recipe.get_tokenizer_path())
    )
    is_lossless = round_trip["decoded"] == coalesce("text", lit(""))
    token_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": size(round_trip["ids"]).cast("long"),
        "round_trips": is_lossless,
    }
    return encoded_df.withColumns(token_columns).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the output of the last stage.

    Each stage is written to a Parquet table named after it and read back by the next stage. Those tables must
    not already exist in ``output_dir``, which defaults to a new folder in the shared scratch directory. An empty
    corpus produces empty tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for one table per stage")
    arguments = parser.parse_args()
    tokens = run(get_session(), arguments.data_dir, arguments.output_dir)
    tokens.groupBy("lang").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
