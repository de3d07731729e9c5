"""URL filtering by explicit rules, falling back to empirical-Bayes host reputation. Implemented in Spark SQL.

Each host's bad-page rate has a beta prior derived from its registered domain. The domain's prior comes from its
public suffix, and the suffix's from the whole crawl. Prior strength is estimated at each level from the variance
between siblings. A host is blocked only if its posterior lower bound exceeds the threshold, so two bad pages are
not enough to block it, while a new host under a bad domain inherits that domain's poor reputation.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.llm.tables import empty_if_null
from recfeat.operators.joins import join_lookup_tables
from recfeat.workspace import Scratch, materialize

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.au",
        "com.br",
        "com.cn",
    ),
    *(
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
        "blogspot.com",
        "github.io",
    ),
)
LEVELS = ("crawl", "suffix", "domain", "host")
# Cap on the effective sample size a host or domain contributes to its parent, regardless of its page count.
PAGES_PER_VOTE = 50
# Bounds on the estimated intraclass correlation between pages of the same host, domain or suffix.
# For a parent with plenty of data, they give each child a prior strength of 4 to 999 pages.
LEAST_CORRELATION, MOST_CORRELATION = 0.001, 0.2
MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*+>?|&#?\w++;"


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts whose bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``."""

    max_bad_rate: float = 0.3
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES


def filter_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[Rule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Allow or block each page's ``url``, using reputation learned from ``labelled_urls`` (``url``, boolean ``bad``).

    Each output row has ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict`` (based on
    reputation if no rule matches) and the ``host_reputation`` columns. Block rules win ties on length.

    A URL that is null or lacks ``://`` gets an empty host and path; the empty host is scored like any other. URLs are
    never truncated. Null labels are ignored and duplicates all count; with no labels, reputation allows every host.
    Null ids and duplicate pages pass through, extra columns are ignored, and empty input yields empty output.
    """
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    unlabelled_urls = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    hosts = host_reputation(
        unlabelled_urls.union(labelled_urls.select("url", "bad")), config
    )

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > config.max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("ruling.verdict", reputation_verdict).alias("verdict")
    joined = join_lookup_tables(parsed, "host", hosts).withColumn(
        "ruling", F.coalesce(*rule_matches, no_match)
    )
    return joined.select(*parsed.columns, "ruling.rule", verdict, *hosts.columns[1:])


def host_reputation(
    urls: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return ``domain``, ``n_labelled``, ``n_bad``, the posterior ``bad_rate`` and its lower bound per ``host``."""
    with Scratch(urls.sparkSession) as scratch:
        counts = urls.groupBy(_host().alias("host")).agg(
            F.count("bad").alias("n"), F.count_if("bad").alias("bad")
        )
        levels = [
            scratch.table(
                counts.withColumns(_host_hierarchy(config.public_suffixes)), "hosts"
            )
        ]
        for depth in range(len(LEVELS) - 1, 0, -1):
            dampened_sums = [
                F.sum(_dampened_count(name)).alias(name) for name in ("n", "bad")
            ]
            levels.insert(0, levels[0].groupBy(*LEVELS[:depth]).agg(*dampened_sums))

        priors = levels[0].withColumns({"alpha": F.lit(0.5), "beta": F.lit(0.5)})
        for parent_key, children in zip(LEVELS, levels[1:]):
            priors = _with_priors(children, priors, parent_key, scratch)
        alpha = F.col("alpha") + F.col("bad")
        beta = F.col("beta") + F.col("n") - F.col("bad")
        posteriors = priors.select(
            "host",
            "domain",
            F.col("n").alias("n_labelled"),
            F.col("bad").alias("n_bad"),
            (alpha / (alpha + beta)).alias("bad_rate"),
            beta_lower_bound(alpha, beta, config.confidence).alias("bad_rate_bound"),
        )
        return materialize(posteriors, "host-reputation")


def label_junk_pages(pages: DataFrame, max_symbol_ratio: float = 0.05) -> DataFrame:
    """Label pages ``bad`` if the text extracted from ``html`` is blank or symbol-heavy. Null HTML gets a null label."""
    extracted = pages.select(
        "url", F.regexp_replace("html", MARKUP_PATTERN, "").alias("text")
    )
    symbol_count = F.length(
        F.regexp_replace("text", r"[a-z \p{L}\p{M}\s.,;:!?'\"()-]++", "")
    )
    is_junk = ~F.col("text").rlike(r"\S") | (
        symbol_count > max_symbol_ratio * F.length("text")
    )
    return extracted.select("url", is_junk.alias("bad"))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower ``confidence`` bound of a beta distribution, using Paulson's cube-root approximation.

    The error is about 0.01 for shapes of 1. Shapes must be at least 0.5; clamping ``beta`` only lowers the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    a = 1 / (9 * alpha)
    b = 1 / (9 * F.greatest(beta, F.lit(0.5)))
    spread = F.sqrt((1 - a) ** 2 * b + (1 - b) ** 2 * a - z**2 * a * b)
    odds = b / a * (((1 - a) ** 2 - z**2 * a) / ((1 - a) * (1 - b) + z * spread)) ** 3
    return F.when(1 - a > z * F.sqrt(a), odds / (1 + odds)).otherwise(0.0)


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(empty_if_null("url"), "://([^/?#]*)([^?#]*)", group_index)


def _host() -> Column:
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def _host_hierarchy(public_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the parent levels of ``host``, ignoring userinfo, port and trailing dot. An IP is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    suffix_pattern = "|".join([*map(re.escape, public_suffixes), r"[^.]*+"])
    domain = F.regexp_extract(hostname, rf"(?:^|\.)([^.]*+\.(?:{suffix_pattern}))$", 1)
    is_own_domain = hostname.rlike(r"^[\d.]+$|^\[") | (domain == "")
    return {
        "domain": F.when(is_own_domain, hostname).otherwise(domain),
        "suffix": F.when(is_own_domain, "").otherwise(
            F.regexp_replace(domain, r"^[^.]*\.", "")
        ),
        "crawl": F.lit(""),
    }


def _dampened_count(column: str) -> Column:
    return F.col(column) / (1 + F.col("n") / PAGES_PER_VOTE)


def _with_priors(
    children: DataFrame, parents: DataFrame, parent_key: str, scratch: Scratch
) -> DataFrame:
    """Add each child's prior ``alpha`` and ``beta``, derived from its parent's leave-one-out posterior.

    The prior is then widened by the variance between siblings, estimated by the method of moments.
    """
    posteriors = parents.selectExpr(
        parent_key, "alpha + bad AS parent_bad", "alpha + beta + n AS parent_n"
    )
    parent_strength = F.col("parent_n") - _dampened_count("n")
    leave_one_out = join_lookup_tables(children, parent_key, posteriors).select(
        *children.columns,
        ((F.col("parent_bad") - _dampened_count("bad")) / parent_strength).alias(
            "mean"
        ),
        (1 / (parent_strength + 1)).alias("doubt"),
    )
    leave_one_out = scratch.table(leave_one_out, "priors")

    n, bad, mean, uncertainty = (F.col(name) for name in ("n", "bad", "mean", "doubt"))
    squared_deviation = bad / n * (bad - 1) / (n - 1) - 2 * mean * bad / n + mean**2
    excess_variance = F.sum(
        _dampened_count("n") * (squared_deviation - mean * (1 - mean) * uncertainty)
    )
    max_variance = F.sum(_dampened_count("n") * mean * (1 - mean) * (1 - uncertainty))
    (estimate,) = (
        leave_one_out.filter(n >= 2)
        .agg(F.try_divide(excess_variance, max_variance))
        .first()
    )
    correlation = (
        MOST_CORRELATION
        if estimate is None
        else min(max(estimate, LEAST_CORRELATION), MOST_CORRELATION)
    )
    strength = 1 / (correlation + (1 - correlation) * uncertainty) - 1
    return leave_one_out.select(
        *children.columns,
        (strength * mean).alias("alpha"),
        (strength * (1 - mean)).alias("beta"),
    )
