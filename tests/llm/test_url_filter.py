"""Tests for URL filtering. All hosts are synthetic."""

import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from motionsift.llm import queries, url_filter
from motionsift.llm.beta import beta_quantiles
from motionsift.llm.url_filter import UrlRule, compute_host_reputation, classify_urls
from motionsift.session import configured
from tests.support import (
    SHUFFLE_JOIN_CONF,
    create_df,
    max_partition_rows,
    read_table_rows,
)

PAGE = "page_id long, url string"
OUTCOME = "url string, good boolean"


def make_labelled_pages(spark, counts):
    """Build labelled pages from per-host (good, bad) counts, adding one unlabelled page per host."""
    rows = [
        (f"http://{host}/", label)
        for host, (n_good, n_bad) in counts.items()
        for label in [True] * n_good + [False] * n_bad + [None]
    ]
    return create_df(spark, OUTCOME, rows)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://Shop.EXAMPLE.net/en/A?x=/y#z": (
            "shop.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x?y://a.org/fr/http://example.com/de/": (
            "a.org",
            "/fr/http://example.com/de/",
            "org/fr/",
            "allow",
        ),
        "http://É.example.com/de/\nx#": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "file:///en/": ("", "/en/", None, "block"),
        "example.net/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "http://a.org/" + "x" * 500_000: ("a.org", "/" + "x" * 500_000, None, "allow"),
    }
    conflicting_columns = [
        f"1 AS {name}"
        for name in ("host", "path", "rule", "verdict", "good", "site", "upper")
    ]
    pages = create_df(spark, PAGE, list(enumerate(cases))).selectExpr(
        "*", *conflicting_columns
    )
    result = classify_urls(
        pages, make_labelled_pages(spark, {}), queries.URL_RULES
    ).orderBy("page_id")
    assert [row[1:5] for row in result.collect()] == list(cases.values())


def test_handles_rule_ties_duplicate_pages_and_empty_input(spark):
    pages = create_df(spark, PAGE, [(None, "http://a.org/")] * 2)
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    assert [
        row.verdict
        for row in classify_urls(pages, make_labelled_pages(spark, {}), rules).collect()
    ] == ["block"] * 2
    assert classify_urls(pages.limit(0), make_labelled_pages(spark, {})).collect() == []


def test_reputation_with_few_labels_shrinks_towards_domain_and_suffix_priors(spark):
    counts = {f"h{i}.fine{i % 5}.org": (19, 1) for i in range(20)}
    counts |= {f"h{i}.spam{i % 5}.co.uk": (2, 18) for i in range(20)}
    counts |= {f"h{i}.rogue.org": (1, 19) for i in range(4)}
    counts |= {
        "unlucky.fine0.org": (0, 1),
        "hacked.fine1.org": (0, 60),
        "honest.spam0.co.uk": (90, 0),
    }
    expected = {
        "unlucky.fine0.org": "allow",
        "honest.spam0.co.uk": "allow",
        "new.fine2.org": "allow",
        "hacked.fine1.org": "block",
        "me@Hacked.fine1.org.:8080": "block",
        "new.rogue.org": "block",
        "new.spam1.co.uk": "block",
    }
    hosts = [*expected, "unheard.co.uk", "unheard.org"]
    pages = create_df(
        spark, PAGE, [(i, f"https://{host}/") for i, host in enumerate(hosts)]
    )
    rows = (
        classify_urls(pages, make_labelled_pages(spark, counts))
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in rows[:-2]] == list(expected.values())
    assert rows[-2].reputation < 0.5 < rows[-1].reputation
    assert all(0 <= row.lower < row.reputation < row.upper <= 1 for row in rows)
    allowed_by_lower_bound = classify_urls(
        pages, make_labelled_pages(spark, counts), bound="lower"
    ).where("verdict = 'allow'")
    assert [row.host for row in allowed_by_lower_bound.collect()] == [
        "honest.spam0.co.uk"
    ]


def test_fitted_prior_approximates_true_prior(spark):
    rng = random.Random(10)
    good_counts = [rng.binomialvariate(10, rng.betavariate(6, 2)) for _ in range(2000)]
    reputations = compute_host_reputation(
        make_labelled_pages(
            spark,
            {
                f"h{i}.one.org": (n_good, 10 - n_good)
                for i, n_good in enumerate(good_counts)
            },
        )
    )
    assert all(
        row.reputation == pytest.approx((row.n_good + 6) / 18, abs=0.025)
        for row in reputations.collect()
    )


def test_hot_domains_and_suffixes_do_not_skew_partitions(spark, monkeypatch):
    max_partition_sizes = {}

    def measure_and_store(rows, purpose, store=url_filter.store):
        max_partition_sizes[purpose] = max_partition_rows(rows)
        return store(rows, purpose)

    monkeypatch.setattr(url_filter, "store", measure_and_store)
    hosts = [f"own{i}.com" if i % 3 else f"h{i}.blogs.com" for i in range(6000)]
    with configured(spark, SHUFFLE_JOIN_CONF):
        reputations = compute_host_reputation(
            make_labelled_pages(spark, dict.fromkeys(hosts, (1, 1)))
        )
        assert sorted(
            row.site for row in reputations.select("site").collect()
        ) == sorted(hosts)
    assert (
        max(max_partition_sizes["domain-priors"], max_partition_sizes["site-priors"])
        < 1.5 * len(hosts) / 16
    ), max_partition_sizes


def test_beta_quantiles_match_reference_cdfs():
    probabilities = [0.001, 0.05, 0.5, 0.95]

    def make_binomial_tail(a, b):
        return lambda x: sum(
            math.comb(a + b - 1, k) * x**k * (1 - x) ** (a + b - 1 - k)
            for k in range(a, a + b)
        )

    reference_cdfs = {
        (a, b): make_binomial_tail(a, b)
        for a, b in [(1, 1), (2, 1), (1, 60), (20, 2), (300, 500)]
    }
    reference_cdfs |= {
        (0.5, 0.5): lambda x: 2 * math.asin(x**0.5) / math.pi,
        (0.02, 1): lambda x: x**0.02,
        (1, 1e9): lambda x: -math.expm1(-1e9 * x),
        (9e8, 1e8): NormalDist(0.9, (0.09 / 1e9) ** 0.5).cdf,
    }
    actual = beta_quantiles(*np.array(list(reference_cdfs) * 70).T, probabilities)
    for cdf, quantiles in zip(
        reference_cdfs.values(), actual[-len(reference_cdfs) :].tolist()
    ):
        assert list(map(cdf, quantiles)) == pytest.approx(probabilities, abs=5e-4)
    assert beta_quantiles(
        np.array([0, 5]), np.array([5, 0]), probabilities
    ).tolist() == [[0] * 4, [1] * 4]


def test_unlabelled_host_uses_prior_bounds(spark):
    [row] = compute_host_reputation(
        make_labelled_pages(spark, {"a.org": (0, 0)}), confidence=0.9
    ).collect()
    assert [row.lower, row.upper] == pytest.approx(
        [math.sin(p * math.pi / 2) ** 2 for p in (0.1, 0.9)], abs=1e-4
    )


def test_classifies_every_stored_page(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        row["page_id"] for row in read_table_rows(data_dir, "pages")
    )
    assert {row.rule for row in rows} == {
        None,
        *(rule.name for rule in queries.URL_RULES),
    }
    assert all(row.reputation > 0.6 for row in rows)
