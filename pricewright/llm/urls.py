"""URL filtering by explicit rules and by empirical-Bayes host reputation, in Spark SQL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.rows import with_columns_evaluated_once, pack_row, unpack_row
from pricewright.operators.lookup import join_lookup
from pricewright.runtime import SizedCheckpoint, checkpoint, checkpoint_with_size

# Common two-label public suffixes. Pass the complete public suffix list for a web-wide crawl.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "gov.uk",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength (a pseudo-count of pages), since estimates from few labels can be extreme.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors (`bad`, `good`) of the bad-page rate for each labelled suffix, domain and site."""

    overall_rate: float
    prior_strengths: dict[str, float]
    posteriors: dict[str, SizedCheckpoint]
    suffixes: tuple[str, ...]


def fit_reputation(
    labelled_pages: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Reputation:
    """Estimate the reputation of each host, domain and suffix from labelled pages (`url`, boolean `bad`).

    A host's prior is centred on its registered domain's posterior, a domain's on its suffix's posterior, and
    a suffix's on the overall rate. The less rates vary within a level, the stronger its prior. Rows without a
    host or label are ignored, and rows are not deduplicated. If there are no labels, the overall rate is 0.
    """
    hosts_df = _with_host_levels(
        labelled_pages.select(host_of("url").alias("host"), "bad"), suffixes
    ).filter("site != ''")
    counts_df = hosts_df.groupBy(*_LEVELS).agg(
        F.expr("count(bad) AS n"), F.expr("count_if(bad) AS n_bad")
    )
    counts_df = checkpoint(counts_df.filter("n > 0"))
    overall_rate = (
        counts_df.agg(F.expr("try_divide(sum(n_bad), sum(n))")).first()[0] or 0.0
    )

    strengths, posteriors = {}, {}
    for depth, level in enumerate(_LEVELS):
        level_df = counts_df.groupBy(*_LEVELS[: depth + 1]).agg(
            F.expr("sum(n) AS n"), F.expr("sum(n_bad) AS n_bad")
        )
        if depth:
            parent = _LEVELS[depth - 1]
            level_df = join_lookup(level_df, posteriors[parent], [parent]).withColumn(
                "prior", _beta_mean(f"{parent}_posterior")
            )
        else:
            level_df = level_df.withColumn("prior", F.lit(overall_rate))
        strengths[level] = _prior_strength(level_df)
        posterior = _beta_posterior(
            F.col("prior"), strengths[level], F.col("n_bad"), F.expr("n - n_bad")
        )
        posteriors[level] = checkpoint_with_size(
            level_df.select(level, posterior.alias(f"{level}_posterior"))
        )
    return Reputation(overall_rate, strengths, posteriors, tuple(suffixes))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` (or null), and a `verdict` of `allow` or `block`.

    Matching rules take precedence, and block rules win ties in length. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds `max_bad_rate` with the given posterior `confidence`.
    `bad_rate` is the posterior mean and `bad_rate_bound` is a closed-form approximation of the lower bound.
    An unlabelled host falls back to a prior based on its domain, then its suffix, then the overall rate.

    A URL that is null or lacks `://` gets an empty host and path, and is treated as an unknown host.
    Duplicate rows get the same verdict. Hot hosts are pre-aggregated, and broadcast or salted in joins.
    """
    if not 0.5 < confidence < 1:
        raise ValueError("The confidence must lie between 0.5 and 1")
    path = F.coalesce(F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1), F.lit(""))
    df = _with_host_levels(
        with_columns_evaluated_once(
            pack_row(pages, url="url"), host=host_of("url"), path=path
        ),
        reputation.suffixes,
    )
    rate = F.lit(reputation.overall_rate)
    for level in _LEVELS:
        posterior_col = f"{level}_posterior"
        prior = _beta_posterior(
            rate, reputation.prior_strengths[level], F.lit(0), F.lit(0)
        )
        df = join_lookup(df, reputation.posteriors[level], [level]).withColumn(
            posterior_col, F.coalesce(posterior_col, prior)
        )
        rate = _beta_mean(posterior_col)
    lower_bound = beta_lower_bound(
        F.col("site_posterior.bad"), F.col("site_posterior.good"), confidence
    )
    return unpack_row(
        df.withColumns(
            {"fitting": _longest_matching_rule(rules), "bound": lower_bound}
        ),
        "host",
        "path",
        rule="fitting.name",
        verdict=F.coalesce(
            "fitting.verdict",
            F.when(F.col("bound") > max_bad_rate, "block").otherwise("allow"),
        ),
        bad_rate=rate,
        bad_rate_bound="bound",
    )


def beta_lower_bound(bad: Column, good: Column, confidence: float) -> Column:
    """Approximate the value that a Beta(`bad`, `good`) variable exceeds with probability `confidence`.

    Follows Paulson (1942): the odds are a ratio of two gamma variables, whose cube roots are nearly normal.
    Unlike a normal approximation of the rate itself, this captures the skewed posterior of a host with few labels.
    """
    z = NormalDist().inv_cdf(confidence)
    bad_variance, good_variance = (
        1 / (9 * F.greatest(shape, F.lit(1e-9))) for shape in (bad, good)
    )
    bad_mean = F.greatest(1 - bad_variance, F.lit(0.0))
    good_mean = 1 - good_variance
    margin = bad_mean**2 - z**2 * bad_variance
    scale = bad_mean * good_mean + z * F.sqrt(
        bad_variance * good_mean**2 + good_variance * margin
    )
    odds_against = F.try_divide(
        good * F.greatest(scale, F.lit(0.0)) ** 3, bad * margin**3
    )
    return F.when(margin > 0, 1 / (1 + odds_against)).otherwise(0.0)


def host_of(url_col: str) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Return "" if there is none."""
    host = F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _with_host_levels(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `site` (the host without userinfo, port or trailing dot), its registered `domain` and its public `suffix`.

    An IP address is treated as its own domain, with an empty suffix.
    """
    df = with_columns_evaluated_once(
        df, site=F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    )
    suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = F.substring_index("site", ".", -n_labels).isin(
            list(suffixes)
        )
        suffix_labels = F.when(is_public_suffix, n_labels).otherwise(suffix_labels)
    df = with_columns_evaluated_once(
        df,
        suffix_labels=suffix_labels,
        is_address=F.col("site").rlike(r"^([0-9.]+|\[.*\])$"),
    )
    return df.selectExpr(
        "*",
        "if(is_address, site, substring_index(site, '.', -suffix_labels - 1)) AS domain",
        "if(is_address, '', substring_index(site, '.', -suffix_labels)) AS suffix",
    )


def _prior_strength(level_df: DataFrame) -> float:
    """Estimate the strength `m` of a beta-binomial prior by the method of moments.

    A count over `n` trials has variance `n p (1 - p) (1 + (n - 1) / (m + 1))` around its prior mean `n p`.
    """
    excess_var, max_excess_var = level_df.selectExpr(
        "sum(pow(n_bad - n * prior, 2) - n * prior * (1 - prior))",
        "sum(prior * (1 - prior) * n * (n - 1))",
    ).first()
    if not max_excess_var:
        return _WEAKEST_PRIOR
    return (
        min(max(max_excess_var / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess_var > 0
        else _STRONGEST_PRIOR
    )


def _beta_posterior(
    prior_mean: Column, strength: float, n_bad: Column, n_good: Column
) -> Column:
    return F.struct(
        (prior_mean * strength + n_bad).alias("bad"),
        ((1 - prior_mean) * strength + n_good).alias("good"),
    )


def _beta_mean(beta_col: str) -> Column:
    return F.expr(f"{beta_col}.bad / ({beta_col}.bad + {beta_col}.good)")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule
