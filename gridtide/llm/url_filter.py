"""URL filtering with allow/block rules and empirical Bayes host reputation, implemented in pure Spark SQL."""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from gridtide.llm.exact_dedup import ascii_lower
from gridtide.llm.rows import get_unique_column_name
from gridtide.llm.texts import text_or_empty
from gridtide.operators.distribution import join_summary
from gridtide.workspace import materialize

# Common two-label public suffixes. For full coverage, pass the two-label entries of the Public Suffix List.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Capped because rules are inlined into the query plan.
MAX_RULES = 10_000

# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0
# Upper bound on the effective page count that a node contributes to its parent.
_MAX_EFFECTIVE_COUNT = 20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    *,
    url_column: str = "url",
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule takes precedence. Ties go to the longer host, then to a block rule.
    If no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given
    ``confidence``, as estimated by :func:`compute_host_reputation` from ``outcomes_df`` (url, is_bad).

    A host with no outcomes falls back to its domain or suffix. Null and malformed URLs map to the empty host.
    With no outcomes at all, only rules can block. Duplicate pages are preserved, and empty input returns an
    empty DataFrame.
    """
    unlabelled_df = pages_df.select(
        col(url_column).alias("url"), lit(None).cast("boolean").alias("is_bad")
    )
    hosts_df = compute_host_reputation(
        outcomes_df.select("url", "is_bad").union(unlabelled_df), confidence, suffixes
    )
    parsed_df = pages_df.select(
        struct("*").alias("page"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
    )
    scored_df = join_summary(
        parsed_df,
        hosts_df.select("host", "bad_rate", "bad_rate_bound"),
        ["host"],
        salt="path",
    )

    rule = _match_longest_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], reputation_verdict).alias("verdict")
    output_struct = struct(
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "bad_rate",
        "bad_rate_bound",
    )
    tmp_col = get_unique_column_name(pages_df, "added")
    df = scored_df.select("page.*", output_struct.alias(tmp_col))
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def compute_host_reputation(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one row per host in ``outcomes_df`` (url, is_bad) with the beta posterior of its bad-page rate.

    Priors are hierarchical: crawl -> suffix -> registered domain -> host. Each prior is centred on the
    parent's posterior, excluding the child's own pages. Prior strength is fitted per level, so higher
    variance between siblings gives a weaker prior. Each host's contribution is capped so that a large host
    cannot dominate its siblings. Null outcomes are ignored.

    Columns: host, domain, suffix, n_pages, n_bad, the posterior's ``alpha``, ``beta`` and mean ``bad_rate``,
    and ``bad_rate_bound``, the lower bound at the given ``confidence`` (normal approximation in log-odds).
    """
    is_bad = col("is_bad").cast("boolean")
    hosts_df = outcomes_df.groupBy(url_host("url").alias("host"))
    hosts_df = hosts_df.agg(
        count(is_bad).alias("n_pages"), count_if(is_bad).alias("n_bad")
    )
    hosts_df = materialize(_with_domain_hierarchy(hosts_df, suffixes))
    count_aggs = [
        F.sum(_effective_count(name)).alias(name) for name in ("n_pages", "n_bad")
    ]
    domains_df = hosts_df.groupBy("crawl", "suffix", "domain").agg(*count_aggs)
    suffixes_df = domains_df.groupBy("crawl", "suffix").agg(*count_aggs)

    # The root (crawl) level uses the Jeffreys prior.
    nodes_df = suffixes_df.groupBy("crawl").agg(*count_aggs)
    nodes_df = nodes_df.withColumns(
        {"alpha": col("n_bad") + 0.5, "beta": col("n_pages") - col("n_bad") + 0.5}
    )
    for children_df, parent_key in (
        (suffixes_df, "crawl"),
        (domains_df, "suffix"),
        (hosts_df, "domain"),
    ):
        nodes_df = _with_posteriors(children_df, nodes_df, parent_key)

    alpha, beta = col("alpha"), col("beta")
    log_odds = log(alpha / beta) - NormalDist().inv_cdf(confidence) * sqrt(
        1 / alpha + 1 / beta
    )
    rate_cols = [
        (alpha / (alpha + beta)).alias("bad_rate"),
        (1 / (1 + exp(-log_odds))).alias("bad_rate_bound"),
    ]
    return nodes_df.select(
        "host", "domain", "suffix", "n_pages", "n_bad", "alpha", "beta", *rate_cols
    )


def _with_domain_hierarchy(hosts_df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``crawl``. An IP address is its own domain and has an empty suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^\[|(^|\.)\d+$")
    last_two = substring_index(hostname, ".", -2)
    has_long_suffix = last_two.isin(list(suffixes))
    domain = (
        when(is_ip, hostname)
        .when(has_long_suffix, substring_index(hostname, ".", -3))
        .otherwise(last_two)
    )
    suffix = (
        when(is_ip, "")
        .when(has_long_suffix, last_two)
        .otherwise(substring_index(hostname, ".", -1))
    )
    return hosts_df.withColumns({"domain": domain, "suffix": suffix, "crawl": lit("")})


def _effective_count(count_col: str) -> Column:
    """Return the count a node contributes to its parent, discounted because its pages are correlated."""
    return col(count_col) / (1 + col("n_pages") / _MAX_EFFECTIVE_COUNT)


def _with_posteriors(
    children_df: DataFrame, parents_df: DataFrame, parent_key: str
) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``beta`` to the nodes of one hierarchy level."""
    n_pages = col("n_pages").cast("double")
    n_bad = col("n_bad")
    prior = col("prior")
    df = join_summary(
        children_df,
        parents_df.select(parent_key, "alpha", "beta"),
        [parent_key],
        salt=None,
    )
    mean = (col("alpha") - _effective_count("n_bad")) / (
        col("alpha") + col("beta") - _effective_count("n_pages")
    )
    df = df.withColumn("prior", least(greatest(mean, lit(1e-9)), lit(1 - 1e-9)))

    # Method of moments: the beta-binomial variance is 1 + (n - 1) / (strength + 1) times the binomial variance.
    dispersion = try_divide(
        (n_bad - n_pages * prior) ** 2, n_pages * prior * (1 - prior)
    )
    correlation = least(try_divide(dispersion - 1, n_pages - 1), lit(1.0))
    weight = _effective_count("n_pages")
    mean_corr = (
        df.filter(n_pages >= 2)
        .agg(F.sum(weight * correlation) / F.sum(weight))
        .first()[0]
    )
    strength = (
        _UNKNOWN_STRENGTH
        if mean_corr is None
        else max(1 / max(mean_corr, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)
    )
    return df.withColumns(
        {
            "alpha": strength * prior + n_bad,
            "beta": strength * (1 - prior) + (n_pages - n_bad),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return a struct with the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    if len(rules) > MAX_RULES or any(
        rule.verdict not in ("allow", "block") for rule in rules
    ):
        raise ValueError(f"give at most {MAX_RULES} rules, each to allow or to block")
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule
