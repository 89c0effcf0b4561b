"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.urls import beta_lower_bound, fit_reputation, classify_urls
from tests.llm.support import get_physical_plan
from tests.support import frame, load

LABELLED = {
    "a.spam.co.uk": (38, 40),
    "b.spam.co.uk": (29, 30),
    "unlucky.fine0.co.uk": (1, 1),
    "hacked.fine1.co.uk": (60, 60),
    **{
        f"{subdomain}.fine{i}.co.uk": (2, 50)
        for i in range(8)
        for subdomain in ("www", "m", "blog")
    },
}


@pytest.fixture(scope="module")
def reputation(spark):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n) in LABELLED.items()
        for i in range(n)
    ]
    return fit_reputation(
        frame(
            spark,
            "url string, bad boolean",
            [*rows, (None, True), ("http://x.org/", None)],
        )
    )


def evaluate_urls(spark, reputation, urls, rules=()):
    rows = classify_urls(
        frame(spark, "url string", [(url,) for url in urls]), reputation, rules
    ).collect()
    return {row.url: row for row in rows}


def test_longest_matching_rule_takes_precedence(spark, reputation):
    expected = {
        "https://WWW.Example.com/en/1?x=/a#b": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/x://b.com/": ("a.net", "/fr/x://b.com/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.com:80/\n": ("É.com:80", "/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_url = evaluate_urls(spark, reputation, expected, queries.URL_RULES)
    assert {
        url: (row.host, row.path, row.rule, row.verdict)
        for url, row in rows_by_url.items()
    } == expected


def test_reputation_is_pooled_within_registered_domain(spark, reputation):
    expected = {
        "http://user@A.spam.co.uk:8080/": "block",
        "http://new.spam.co.uk/": "block",
        "http://hacked.fine1.co.uk/": "block",
        "http://www.fine1.co.uk/": "allow",
        "http://unlucky.fine0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    assert {
        url: row.verdict
        for url, row in evaluate_urls(spark, reputation, expected).items()
    } == expected


def test_posterior_mean_uses_hierarchical_priors(spark, reputation):
    rate = sum(n_bad for n_bad, _ in LABELLED.values()) / sum(
        n for _, n in LABELLED.values()
    )
    for level, (n_bad, n) in {"domain": (67, 70), "site": (38, 40)}.items():
        rate = (n_bad + rate * reputation.prior_strengths[level]) / (
            n + reputation.prior_strengths[level]
        )
    assert evaluate_urls(spark, reputation, ["http://a.spam.co.uk"])[
        "http://a.spam.co.uk"
    ].bad_rate == pytest.approx(rate)


@pytest.mark.parametrize("confidence", [0.9, 0.95])
def test_beta_lower_bound_handles_skewed_and_degenerate_posteriors(spark, confidence):
    shapes = [0.3, 1.7, 5.0, 40.0, 1e6]
    rng = np.random.default_rng(0)
    pairs = [(alpha, beta) for alpha in shapes for beta in shapes if alpha + beta >= 2]
    expected = {
        pair: np.quantile(rng.beta(*pair, 200_000), 1 - confidence) for pair in pairs
    }
    expected |= {(0.0, 2.0): 0.0, (2.0, 0.0): 1.0}
    posteriors_df = frame(spark, "bad double, good double", list(expected))
    actual = posteriors_df.withColumn(
        "bound", beta_lower_bound(F.col("bad"), F.col("good"), confidence)
    ).collect()
    assert {(row.bad, row.good): row.bound for row in actual} == pytest.approx(
        expected, abs=0.02
    )


def test_page_inherits_labels_from_matching_document(spark):
    docs = frame(
        spark,
        "doc_id int, text string",
        [(1, "Fish & chips.\nGood."), (2, "Rude."), (3, "New."), (4, "")],
    )
    labels_df = frame(
        spark,
        "doc_id int, quality int, toxic int",
        [(1, 1, None), (2, 1, 1), (4, 0, 0)],
    )
    bodies = {
        "good": "<p>Fish &amp; chips.<p>Good.",
        "rude": "<p>Rude.",
        "new": "<p>New.",
        "empty": "",
    }
    rows = [
        (url, f"<nav>Home</nav><article><h1>Title</h1>{body}</article>Footer")
        for url, body in bodies.items()
    ]
    page_labels_df = queries.page_labels(
        frame(spark, "url string, html string", rows), docs, labels_df
    )
    assert dict(page_labels_df.collect()) == {
        "good": False,
        "rude": True,
        "new": None,
        "empty": None,
    }


def test_labels_pages_across_layouts_and_logs_unmatched_count(any_size, caplog):
    texts = [
        (1, "The café is shut.\nGo away."),
        (2, "The caf is shut. Go away."),
        (3, "Not labelled."),
    ]
    docs = frame(any_size, "doc_id int, text string", texts)
    labels_df = frame(
        any_size, "doc_id int, quality int, toxic int", [(1, 1, 1), (2, 1, 0)]
    )
    toxic_pages = {
        "plain": "<article><h1>Title</h1><p>The café is shut.<p>Go away.</article>",
        "reference": "<article><h1>Title</h1><p>The caf&eacute; is shut.<p>Go away.</article>",
        "advert": '<article><h1>Title</h1><p>The café is shut.<div class="ad">Buy</div><p>Go away.</article>',
        "script": "<article><h1>Title</h1><p>The café is shut.<script>run()</script><p>Go away.</article>",
        "boxes": "<nav>Home</nav><div><p>The café is shut.<p>Go away.</div><footer>Site</footer>",
        "headline": "<article><h1>The café is shut.</h1><p>Go away.</article>",
    }
    unlabelled_pages = {
        "unlabelled": "<p>Not labelled.",
        "unknown": "<p>Something else.",
        "null": None,
    }
    rows = [
        (f"http://a.example/{name}", html)
        for name, html in (toxic_pages | unlabelled_pages).items()
    ]
    page_labels_df = queries.page_labels(
        frame(any_size, "url string, html string", rows * 2), docs, labels_df
    )
    assert sorted(page_labels_df.collect()) == sorted(
        (url, html in toxic_pages.values() or None) for url, html in rows * 2
    )
    assert "4 of 18 pages match no document" in caplog.text


def test_url_verdicts_query_classifies_every_page_without_udfs(spark, small_tables):
    verdicts_df = queries.url_verdicts(spark, small_tables)
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and verdicts_df.count() == len(load(small_tables, "pages"))
