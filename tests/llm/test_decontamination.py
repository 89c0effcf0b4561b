"""Tests for benchmark decontamination: n-gram matching against a brute-force reference, and passage removal."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm import queries
from pricewright.llm.decontamination import decontaminate
from pricewright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import assert_matches_sql, collect_by_doc_id, documents, prose
from tests.support import frame

ITEM_SCHEMA = "item_id bigint, text string"


def find_ngram_matches(items, text, window):
    return {
        (start, start + size, item_id)
        for item_id, item in enumerate(items)
        for size in [min(window, len(item))]
        for offset in range(len(item) - size + 1)
        for start in range(len(text))
        if item and text[start : start + size] == item[offset : offset + size]
    }


@given(
    st.lists(st.text("ab", min_size=1, max_size=9), max_size=5),
    st.text("abc", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngram_matches(items, text, window):
    automaton = SuffixAutomaton.of(
        [(item_id, item, min(window, len(item))) for item_id, item in enumerate(items)]
    )
    matches = {
        (start, end, item_id)
        for start, end, _, item_ids in automaton.find(text)
        for item_id in item_ids
    }
    assert matches == find_ngram_matches(items, text, window)


def test_benchmark_sharded_across_automata_matches_reference(spark):
    rng = random.Random(6)
    items = [rng.choices("abc", k=n) for n in (0, 3, 5, 12, 20, 20)]
    texts = [rng.choices("abc", k=n) for n in range(60)]
    benchmark = frame(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    result = decontaminate(
        documents(spark, map(", ".join, texts)), benchmark, window=5, automaton_words=20
    )
    for row in result.collect():
        expected = find_ngram_matches(items, texts[row.doc_id], 5)
        assert row.n_hit == len(
            {position for start, end, _ in expected for position in range(start, end)}
        )
        assert row.item_ids == sorted({str(item_id) for _, _, item_id in expected})


def test_removes_matching_passages_ignoring_case_and_punctuation(spark):
    question = "Which café sells the most crêpes in the whole old town today?"
    items = frame(
        spark,
        ITEM_SCHEMA,
        [(10, question), (9, question), (None, "odd_one out"), (3, None), (4, "?!")],
    )
    quoted = "WHICH café -- sells the most crêpes in the whole old_town"
    texts = [
        f"Über {prose(1)} «Q» {quoted}; so.",
        quoted,
        prose(2),
        "An odd one out here, as it is.",
        None,
    ]
    result = decontaminate(documents(spark, texts), items)
    assert collect_by_doc_id(result, "clean_text") == [
        f"Über {prose(1)} «Q» ; so.",
        "",
        prose(2),
        "An  here, as it is.",
        None,
    ]
    assert collect_by_doc_id(result, "item_ids") == [
        ["10", "9"],
        ["10", "9"],
        [],
        [],
        [],
    ]
    assert collect_by_doc_id(result, "longest_match") == [11, 11, 0, 3, 0]
    assert collect_by_doc_id(result, "kept") == [True, False, True, True, True]


def test_benchmark_overlap_matches_sql(spark, small_tables):
    overlap = queries.benchmark_overlap(spark, small_tables)
    assert overlap.filter("contaminated").count()
    assert_matches_sql(overlap, "benchmark_overlap", small_tables)
