"""Production settings shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from gridtide.llm.mixing import Level
from gridtide.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Keep the newest document in each group of exact duplicates.
DEDUP_KEEP_STRATEGY = "largest"

# Minimum share of the model's outputs that a language needs for a document to count as identified.
MIN_LANGUAGE_SCORE = 0.4

# Sources by domain. Unlisted sources belong to the "web" domain.
CURATED_SOURCES = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "news": ("src15", "src16", "src17", "src18", "src19"),
}

MIXTURE_LEVELS = (
    Level("domain", {"web": 0.6, "books": 0.25, "news": 0.15}),
    Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05),
    Level("source"),
)
MIXTURE_SEED = 1


def source_to_domain(source_column: str) -> Column:
    """Map each source to its domain, defaulting to ``web``."""
    cases = [
        when(col(source_column).isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return coalesce(*cases, lit("web"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")
