"""Tests for URL rules against a reference implementation, and for host reputation on synthetic crawl data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recfeat.llm import queries
from recfeat.llm.urls import beta_lower_bound, filter_urls, label_junk_pages
from tests.llm.support import make_df, sample_rows
from tests.support import assert_rows, get_sample_data_dir, collect_tuples

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def apply_reference_rules(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        rule and rule.host + rule.path,
        rule.verdict if rule else "allow",
    )


def test_edge_case_urls_match_reference_without_outcomes(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "x://",
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "a://org",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://É.com/de/?q=/fr/",
        "http://a.com?/de/",
        "http://a.com#x/de/",
    ]
    urls += [
        "http://example.org:80/en/1",
        "a?b://example.org/en/12#c://d",
        "http://a.com/fr/\n",
        "http://1.2.3.4/",
    ]
    urls += [f"http://{'a.' * 20_000}com/de/{'x' * 100_000}"]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[5])]
    pages = make_df(spark, rows, PAGES, clashing="host path rule bad")
    result = filter_urls(pages, make_df(spark, [], OUTCOMES), queries.URL_RULES)
    assert_rows(
        result.select("page_id", "host", "path", "rule", "verdict"),
        [apply_reference_rules(*row) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(
        make_df(spark, [], PAGES), make_df(spark, [], OUTCOMES)
    ).isEmpty()


def test_sample_pages_match_reference(spark):
    expected = [
        apply_reference_rules(*row)
        for row in sample_rows("sf0.01", "pages", "page_id", "url")
    ]
    actual = collect_tuples(queries.url_verdicts(spark, get_sample_data_dir("sf0.01")))
    assert_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert_rows(
        [row[:5] for row in actual if row[3]], [row for row in expected if row[3]]
    )
    assert all((row[4] == "block") == (row[-1] > 0.3) for row in actual if not row[3])


def test_host_bad_rate_shrinks_toward_domain_prior(spark, as_if_large):
    counts = {
        f"h{host}.good{domain}.co.uk": (20, host % 2)
        for domain in range(12)
        for host in range(6)
    }
    counts |= {f"h{host}.spam.co.uk": (20, 18 + host % 2) for host in range(6)}
    counts |= {"unlucky.good0.co.uk": (2, 2), "hacked.good1.co.uk": (900, 800)}
    outcomes = [
        (f"http://{host}/", i < n_bad)
        for host, (n_pages, n_bad) in counts.items()
        for i in range(n_pages)
    ]
    hosts = ["new.spam.co.uk", "me@new.spam.co.uk:8080", "hacked.good1.co.uk"]
    hosts += [
        "h0.good1.co.uk",
        "unlucky.good0.co.uk",
        "new.good2.co.uk",
        "unknown.co.uk",
        "unknown.test",
    ]
    pages = make_df(
        spark,
        [(page_id, f"http://{host}/") for page_id, host in enumerate(hosts)],
        PAGES,
    )
    outcomes += [(None, True), ("x", None)]
    result = (
        filter_urls(pages, make_df(spark, outcomes, OUTCOMES))
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in result] == ["block"] * 3 + ["allow"] * 5
    assert [row.domain for row in result[:3]] == [
        "spam.co.uk",
        "spam.co.uk",
        "good1.co.uk",
    ]
    assert result[5].bad_rate < result[4].bad_rate < 0.5 and (
        result[4].n_labelled,
        result[4].n_bad,
    ) == (2, 2)
    assert all(0 <= row.bad_rate_bound <= row.bad_rate < 1 for row in result)


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [(0.01, 5.0), (1.0, 1.0), (2.0, 30.0), (9.0, 1.5), (800.0, 100.0)]
    bounds = make_df(spark, shapes, "a double, b double").select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for alpha, beta, bound in collect_tuples(bounds):
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05),
            abs=0.012,
        )


def test_junk_labels_are_based_on_main_content(spark):
    # Synthetic test pages.
    prose = "<script>a||b</script><nav>A | B</nav><p>Plain words, nothing else &amp; more.</p><!-- ### -->"
    rows = [
        ("prose", prose),
        ("menu", "<p>a | b | c</p>"),
        ("blank", "<p> </p><script>open"),
        ("missing", None),
    ]
    outcomes = label_junk_pages(make_df(spark, rows, "url string, html string"))
    assert_rows(
        outcomes, [("prose", False), ("menu", True), ("blank", True), ("missing", None)]
    )
