"""Test URL rules and host reputation. All URLs and outcomes here are synthetic."""

import pytest
from pyspark.sql.functions import lit

from gridtide.llm.recipe import URL_RULES
from gridtide.llm.url_filter import UrlRule, compute_host_reputation, classify_urls
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import assert_colliding_columns_preserved, with_colliding_columns


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build one labeled row per page from a mapping of host to (bad pages, total pages)."""
    rows = [
        (f"https://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for page in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url string, is_bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 500_000
    expected = [
        ("https://a.org/x", "a.org", "/x", "org/", "allow"),
        ("https://a.org", "a.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "https://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://example.org:8080/es/", "example.org:8080", "/es/", None, "allow"),
        ("https://com/de/", "com", "/de/", "com/de/", "block"),
        ("https://com/de/", "com", "/de/", "com/de/", "block"),
        (
            "ftp://Ä.com/fr/\nx?to=http://b.com/de/",
            "Ä.com",
            "/fr/\nx",
            "com/fr/",
            "allow",
        ),
        ("https://a.com?x=/de/", "a.com", "", None, "allow"),
        (
            f"https://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_colliding_columns(
        make_pages_df(spark, [row[0] for row in expected])
    ).withColumn("verdict", lit(0))
    classified_df = classify_urls(pages_df, make_outcomes_df(spark, {}), URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_colliding_columns_preserved(
        classified_df.withColumn("path", lit("path")).collect()
    )
    assert "Python" not in get_physical_plan(classified_df)


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_domain_prior_dominates_only_for_hosts_with_few_pages(spark, request, joins):
    request.getfixturevalue(joins)
    host_counts = {
        f"h{index}.{name}.com": (index % 3, 30)
        for name in ("fine", "fair", "good")
        for index in range(8)
    }
    host_counts |= {f"h{index}.junk.com": (27 + index % 3, 30) for index in range(8)}
    host_counts |= {
        "once.fine.com": (1, 1),
        "rotten.fine.com": (190, 200),
        "once.junk.com": (0, 1),
        "gem.junk.com": (2, 200),
    }
    expected = {
        "once.fine.com/": "allow",
        "new.fine.com/": "allow",
        "rotten.fine.com/": "block",
        "rotten.fine.com/fr/": "allow",
        "once.junk.com/": "block",
        "new.junk.com/": "block",
        "gem.junk.com/": "allow",
        "unknown.net/": "allow",
    }
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{url}" for url in expected]),
        make_outcomes_df(spark, host_counts),
        URL_RULES,
    )
    assert {
        row.host + row.path: row.verdict for row in classified_df.collect()
    } == expected


def test_prior_strength_decreases_with_variance_across_sibling_hosts(spark):
    def compute_prior_strength(bad_counts) -> float:
        host_counts = {
            f"h{index}.a.com": (n_bad, 20) for index, n_bad in enumerate(bad_counts)
        }
        row = compute_host_reputation(make_outcomes_df(spark, host_counts)).first()
        assert 0 < row.bad_rate_bound < row.bad_rate < 1
        return row.alpha + row.beta - row.n_pages

    assert compute_prior_strength([10] * 12) == pytest.approx(1000)
    assert compute_prior_strength([0, 20] * 6) == pytest.approx(2)
    # Counts uniform over 5 to 15 have twice the binomial variance, which implies a prior strength of 18 pages.
    assert compute_prior_strength([*range(5, 16)] * 10) == pytest.approx(18, rel=0.1)


def test_extracts_domain_and_suffix_from_host(spark):
    expected = [
        ("www.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@a.b.net.:81", "b.net", "net"),
        ("192.0.2.7", "192.0.2.7", ""),
        ("localhost", "localhost", "localhost"),
    ]
    reputation_df = compute_host_reputation(
        make_outcomes_df(spark, {host: (0, 1) for host, _, _ in expected})
    )
    assert_rows_equal(reputation_df.select("host", "domain", "suffix"), expected)


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_outcomes_df(spark, {})).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or to block"):
        classify_urls(
            make_pages_df(spark, []),
            make_outcomes_df(spark, {}),
            [UrlRule("skip", "org", "/")],
        )
