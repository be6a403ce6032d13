"""Classify URLs by explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

Each host's good-page rate has a beta prior whose mean comes from its registered domain. The domain's prior mean comes
from its public suffix, and the suffix's from all labelled pages. To avoid double counting, each prior mean excludes
the pages used to update that prior. Prior strength is estimated per level by the method of moments.

The keys are skewed (one suffix may hold most domains, and one domain a third of all hosts), so priors are propagated
with salted joins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_lists
from motionsift.llm.beta import beta_quantiles
from motionsift.llm.frames import salted_left_join, store
from motionsift.operators.joins import salted_join

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)
_HOST_LEVELS = ("suffix", "domain", "site")
_WEAKEST, _STRONGEST = 1.0, 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if there is no match."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``. Empty if there is no match."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_host_hierarchy(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the public suffix and registered domain. Each IP address is its own domain, with an empty suffix."""
    is_ip = site.rlike(r"^([\d.]+|\[.*\])\z")
    has_two_label_suffix = F.substring_index(site, ".", -2).isin(list(suffixes))

    def last_labels(n: int) -> Column:
        return F.when(
            has_two_label_suffix, F.substring_index(site, ".", -n - 1)
        ).otherwise(F.substring_index(site, ".", -n))

    return {
        "suffix": F.when(is_ip, "").otherwise(last_labels(1)),
        "domain": F.when(is_ip, site).otherwise(last_labels(2)),
    }


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta prior strength k from the within-node correlation of labels, which is 1 / (k + 1)."""
    n = F.col("n_labelled").cast("double")
    n_good = F.col("n_good")
    mean = F.col("prior_mean")
    pair_products = (
        (n_good - n * mean) ** 2 - n_good * (1 - mean) ** 2 - (n - n_good) * mean**2
    )
    sums = nodes.where(n > 1).agg(
        F.sum(pair_products / n**2), F.sum(mean * (1 - mean) * (n - 1) / n)
    )
    covariance, variance = sums.first()
    if variance is None:
        return _WEAKEST
    return (
        min(max(variance / covariance - 1, _WEAKEST), _STRONGEST)
        if covariance > 0
        else _STRONGEST
    )


def compute_host_reputation(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior good-page rate for each host in ``labelled_pages`` (``url``, boolean ``good``).

    A row with a null label adds no evidence, but its host is still included, with an estimate from related hosts.
    Returns ``suffix``, ``domain``, ``site``, ``n_labelled``, ``n_good``, the posterior mean ``reputation``, and the
    one-sided credible bounds ``lower`` and ``upper`` (posterior quantiles) at ``confidence``.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("the confidence must be at least 0.5 and below 1")
    sites = labelled_pages.groupBy(
        _normalize_host(extract_host(F.col("url"))).alias("site")
    )
    sites = sites.agg(
        F.count("good").alias("n_labelled"), F.count_if("good").alias("n_good")
    )
    sites = store(
        sites.where("site != ''").withColumns(
            _extract_host_hierarchy(F.col("site"), suffixes)
        ),
        "host-outcomes",
    )
    n, n_good, alpha, weight = map(F.col, ("n_labelled", "n_good", "alpha", "weight"))
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_labelled", "n_good")
    ]

    # Each posterior is Beta(alpha, weight - alpha). The global posterior uses a uniform prior.
    total_labelled, total_good = sites.agg(*sum_exprs).first()
    parents = None
    for depth, level in enumerate(_HOST_LEVELS):
        parent_keys = list(_HOST_LEVELS[:depth])
        nodes = (
            sites
            if level == "site"
            else sites.groupBy(*parent_keys, level).agg(
                *sum_exprs, F.count("*").alias("n_sites")
            )
        )
        if parents is None:
            nodes = nodes.withColumns(
                {
                    "alpha": F.lit(total_good + 1.0),
                    "weight": F.lit(total_labelled + 2.0),
                }
            )
        else:
            priors = parents.select(
                *parent_keys, alpha, weight, F.col("n_sites").alias("n_below")
            )
            nodes = salted_join(nodes, priors, parent_keys, [level], "n_below").drop(
                "n_below"
            )
        nodes = store(
            nodes.withColumn("prior_mean", (alpha - n_good) / (weight - n)),
            f"{level}-priors",
        )
        strength = _estimate_prior_strength(nodes)
        parents = nodes.withColumns(
            {"alpha": n_good + strength * F.col("prior_mean"), "weight": n + strength}
        )

    def compute_bounds(a: pa.Array, b: pa.Array) -> pa.Array:
        return to_lists(
            beta_quantiles(a.to_numpy(), b.to_numpy(), [1 - confidence, confidence])
        )

    bounds = F.arrow_udf(compute_bounds, "array<double>")(alpha, weight - alpha).alias(
        "bounds"
    )
    scored = parents.select(
        *_HOST_LEVELS, n, n_good, (alpha / weight).alias("reputation"), bounds
    )
    return scored.withColumns(
        {"lower": F.col("bounds")[0], "upper": F.col("bounds")[1]}
    ).drop("bounds")


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_rate: float = 0.7,
    bound: str = "upper",
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``) based on ``labelled_pages`` (``url``, ``good``).

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, a page is blocked
    when its host's posterior ``bound`` is below ``min_good_rate``: ``"upper"`` blocks only hosts shown to be bad,
    while ``"lower"`` blocks all hosts not shown to be good.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict``, and the host's ``reputation``, ``lower``
    and ``upper``. A URL that is null or has no host has no reputation and is blocked. Null IDs pass through, neither
    input is deduplicated, and other columns are ignored. With no labelled pages, every host has a reputation of 0.5
    and the widest bounds. If ``pages`` is empty, the result is empty.
    """
    if bound not in ("lower", "upper"):
        raise ValueError(f"bound must be 'lower' or 'upper', not {bound!r}")
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    all_urls = labelled_pages.select(url, F.col("good").cast("boolean")).union(
        pages.select(url, F.lit(None))
    )
    hosts = compute_host_reputation(all_urls, confidence, suffixes).select(
        "site", "reputation", "lower", "upper"
    )

    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    scored = salted_left_join(
        parsed.withColumn("site", _normalize_host(host)),
        hosts,
        ["site"],
        ["page_id", "path"],
    )
    scored = scored.withColumn("ruling", _longest_matching_rule(rules, host, path))
    reputation_verdict = F.when(F.col(bound) >= min_good_rate, "allow").otherwise(
        "block"
    )
    rule = F.col("ruling")[0]
    verdict = F.coalesce(F.col("ruling")[1], reputation_verdict)
    return scored.select(
        "page_id",
        host,
        path,
        rule.alias("rule"),
        verdict.alias("verdict"),
        *hosts.columns[1:],
    )
