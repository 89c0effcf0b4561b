"""Tests for quality metrics against Python and SQL references, and for filter decisions against the labels."""

from __future__ import annotations

import random
from collections import Counter

from pricewright.llm import queries
from pricewright.llm.quality import assess_quality
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    prose,
    words,
)
from tests.support import load


def measures(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "😀",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\t",
    ]
    texts = [
        None,
        "",
        "x x x x",
        prose(0, 200_000),
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
    ]
    metrics_df = assess_quality(documents(spark, texts)).selectExpr(
        "doc_id",
        "struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) AS measures",
    )
    assert list(map(tuple, collect_by_doc_id(metrics_df, "measures"))) == list(
        map(measures, texts)
    )


def test_line_rules_remove_only_failing_lines(spark):
    failing = {
        "navigation": "Home | News | About us | Contact.",
        "boilerplate": "© 2020 Example. All Rights Reserved.",
        "symbols": "Buy### now$$$ and*** win%%%.",
        "capitals": "THE BEST OFFER OF THE YEAR!",
        "punctuation": "version 2.5 at example.com",
    }
    passing = [
        f"  {prose(1, 150)}\r",
        "",
        "She said: “It costs $5.”",
        "These follow:",
        "これは文です。",
    ]
    (row,) = assess_quality(
        documents(spark, ["\n".join([*failing.values(), *passing])])
    ).collect()
    assert [tuple(line) for line in row.removed_lines] == list(enumerate(failing))
    assert row.kept and row.clean_text == "\n".join(passing)


def test_rejects_short_or_heavily_filtered_documents(spark):
    menu = " | ".join(words(prose(2, 80)))
    quality_df = assess_quality(
        documents(spark, [f"{prose(1)}\n{menu}", prose(1, 49), prose(1, 50), None])
    )
    assert collect_by_doc_id(quality_df, "base_failed") == [False, True, False, True]
    assert collect_by_doc_id(quality_df, "kept") == [False, False, True, False]


def test_quality_query_matches_sql_and_labels_without_shuffle_or_udfs(
    spark, medium_tables
):
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert_matches_sql(verdicts_df, "quality_measures", medium_tables)
    labelled = (
        verdicts_df.where("n_words >= 50")
        .toPandas()
        .merge(load(medium_tables, "labels"))
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99
