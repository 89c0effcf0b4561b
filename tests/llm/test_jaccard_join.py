"""Tests for the shingle-based Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm import queries
from pricewright.llm.components import connected_components
from pricewright.llm.jaccard_join import drop_similar, link_similar
from pricewright.llm.prefix_tree import OrderedSets, similar_sets
from tests.llm.support import ascii_lower, documents, prose, random_words, words
from tests.support import frame, load, collect_sorted_rows


def brute_force_jaccard_clusters(texts, size, threshold_pct):
    word_lists = [words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))}
        for w in word_lists
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = list(range(len(texts)))
    while roots != (
        new_roots := [
            min(roots[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        roots = new_roots
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate clusters with a shared header and similarities straddling the threshold, plus edge cases."""
    rng = random.Random(5)
    header = random_words(99, 12)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É",
        "é",
        "x x x x x x x",
        "x x x x x",
    ]
    for cluster in range(8):
        text = random_words(cluster, 20 + 25 * cluster)
        for _ in range(14):
            pos = rng.randrange(len(text))
            edited = (
                text[:pos]
                + random_words(rng.random(), rng.randint(0, 2))
                + text[pos + rng.randint(0, 2) :]
            )
            texts.append(" ".join(header + edited))
            text = edited if rng.random() < 0.4 else text
    prefix = " ".join(random_words(50, 40))
    texts += [
        prefix,
        *(f"{prefix} {n}a {n}b {n}c {n}d {n}e {n}f" for n in (1, 2, 3, 3)),
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(3, 10),
)
def test_prefix_tree_matches_brute_force_weighted_jaccard(sets, threshold_tenths):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1, 2, 1])
    threshold = Fraction(threshold_tenths, 10)

    def sum_weights(tokens):
        return int(weights[list(tokens)].sum())

    ordered = OrderedSets(
        [np.array(sorted(tokens)) for tokens in sets],
        np.array(list(map(sum_weights, sets))),
    )
    actual = {
        (i, j)
        for i, matches in similar_sets(ordered, ordered, weights, threshold)
        for j in matches
    }
    pairs = ((i, j, a, b) for i, a in enumerate(sets) for j, b in enumerate(sets))
    assert actual == {
        (i, j)
        for i, j, a, b in pairs
        if sum_weights(a & b) >= threshold * sum_weights(a | b)
    }


@pytest.mark.parametrize(
    ("session", "size", "percent", "block_sets"),
    [("spark", 4, 85, 256), ("crowded", 5, 80, 3)],
)
def test_components_and_link_counts_match_brute_force(
    request, session, size, percent, block_sets
):
    texts = make_near_duplicate_corpus()
    linked_df = link_similar(
        documents(request.getfixturevalue(session), texts),
        size,
        percent / 100,
        block_sets,
    )
    rows = linked_df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sorted(map(tuple, rows)) == brute_force_jaccard_clusters(
        texts, size, percent
    )


def test_similarity_components_query_matches_brute_force(spark, small_tables):
    texts = load(small_tables, "documents").sort_values("doc_id").text.tolist()
    actual = queries.similarity_components(spark, small_tables).collect()
    assert sorted(map(tuple, actual)) == brute_force_jaccard_clusters(texts, 4, 85)


def test_drop_similar_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    shorter = "a b c d e f g h"
    longer = "a b c d e f g h i"
    other = prose(1)
    rows = [
        (None, shorter),
        (5, longer),
        (5, longer),
        (6, shorter),
        (None, other),
        (None, other),
        (1, None),
        (2, None),
    ]
    deduped_df = drop_similar(frame(spark, "doc_id bigint, text string", rows))
    assert sorted(collect_sorted_rows(deduped_df), key=str) == sorted(
        [(5, longer), (None, other), (1, None), (2, None)], key=str
    )


def test_links_and_counts_large_near_duplicate_cluster(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{prose(3, 60)} Page ', id) AS text"
    )
    assert collect_sorted_rows(
        link_similar(docs).select("component_id", "n_links").distinct()
    ) == [(0, 19_999)]


def test_long_chain_forms_single_connected_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    roots_df = connected_components(
        frame(spark, "a int, b int", [*zip(chain, chain[1:]), (70, 71), (80, 80)])
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 60), 0) | {71: 70}
