"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm.line_dedup import (
    drop_repeated_lines,
    variant_keys,
    within_edit_distance,
)
from tests.llm.support import collect_by_doc_id, documents, prose, words
from tests.support import frame, collect_sorted_rows


def distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_line_dedup(texts, max_edits, unit, min_units):
    seen, cleaned_texts = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            units = words(line) if unit == "word" else " ".join(words(line))
            candidates = (
                (other, max_edits if min(len(units), len(other)) >= min_units else 0)
                for other in seen
            )
            if not units or not any(
                distance(units, other) <= max_distance
                for other, max_distance in candidates
            ):
                retained_lines.append(line)
            seen.append(units)
        cleaned_texts.append("\n".join(retained_lines))
    return cleaned_texts


short_lists = st.lists(st.integers(1, 3), min_size=2, max_size=6)


@given(short_lists, short_lists, st.integers(0, 2))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, max_edits):
    keys = [
        set(np.concatenate(list(variant_keys(np.array(units, np.uint64), max_edits))))
        for units in (left, right)
    ]
    assert (
        bool(keys[0] & keys[1])
        == within_edit_distance(left, right, max_edits)
        == (distance(left, right) <= max_edits)
    )


@pytest.mark.parametrize(
    ("session", "max_edits", "unit"),
    [("spark", 1, "word"), ("crowded", 2, "character")],
)
def test_keeps_first_occurrence_of_near_duplicate_lines(
    request, session, max_edits, unit
):
    rng = random.Random(3)
    lines = [
        rng.choice(["", " ", "\t"]) + " ".join(rng.choices("abé", k=rng.randint(0, 8)))
        for _ in range(240)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    deduped_df = drop_repeated_lines(
        documents(request.getfixturevalue(session), texts), max_edits, unit, min_units=4
    )
    assert collect_by_doc_id(deduped_df, "clean_text") == brute_force_line_dedup(
        texts, max_edits, unit, 4
    )


def test_keeps_one_line_from_large_near_duplicate_cluster(spark):
    texts = [
        f"Posted by user{i} in the general forum\n{prose(i, 12)}" for i in range(600)
    ]
    assert (
        collect_by_doc_id(drop_repeated_lines(documents(spark, texts)), "removed_lines")
        == [[]] + [[0]] * 599
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [(None, "a\nb"), (7, "a\n\na"), (7, "a\n\na"), (8, None), (9, "")]
    deduped_df = drop_repeated_lines(
        frame(spark, "doc_id bigint, text string", rows), max_edits=0
    )
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "clean_text", "n_lines")
    ) == [
        (None, "b", 2),
        (7, "a\n", 2),
        (7, "a\n", 2),
        (8, None, 0),
        (9, "", 0),
    ]
