"""Remove duplicate and near-duplicate lines across a corpus using a deletion-neighbourhood join.

Two lines are within `k` edits if and only if deleting at most `k` units from each yields the same variant, with
all deletions in the same `k` gaps (Bocek et al., 2007). Each variant is hashed together with its gaps, so lines
with the same key are all within `k` edits of each other and only need to be compared with the earliest one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import aliased, array, fingerprint
from pricewright.llm.rows import (
    with_columns_evaluated_once,
    pack_row,
    unpack_row,
    with_duplicate_key_totals,
)
from pricewright.llm.words import WORD_PATTERN, splitmix64, split_into_words
from pricewright.operators.lookup import join_lookup, shuffle_join_lookup
from pricewright.operators.ranking import row_numbers
from pricewright.runtime import checkpoint, checkpoint_with_size

# Documents are ordered by id, nulls last, with ties broken by text hash.
_DOCUMENT_KEY = {
    "is_last": "doc_id IS NULL",
    "doc_id": "doc_id",
    "text_hash": "xxhash64(text)",
}
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_GAP_HASH = np.uint64(0x9E3779B97F4A7C15)
_BATCH_KEYS = 100_000


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    unit: Literal["word", "character"] = "word",
    min_units: int = 5,
) -> DataFrame:
    """Remove every line within `max_edits` insertions, deletions or substitutions of an earlier line.

    Edit distance is measured in words or characters after collapsing whitespace. Lines shorter than `min_units`
    only match exactly. Lines are ordered by `doc_id` (nulls last), then position; an earlier line counts even if
    it is itself removed. Adds `clean_text` (the remaining lines, unchanged), `n_lines` (non-blank line count)
    and `removed_lines` (zero-based positions). A line of `n` units has about `(2n) ** max_edits` variants.

    Blank lines are preserved. A null text stays null and has no lines. Rows with the same id and text are treated
    as one document and get the same result. Identical lines are aggregated before the shuffle, so very frequent
    lines do not cause skew.
    """
    if not 0 <= max_edits < min_units or unit not in ("word", "character"):
        raise ValueError(
            "Edits count words or characters, and their bound must be from 0 to below `min_units`"
        )
    rows = pack_row(docs, text="text", **_DOCUMENT_KEY)
    line_fingerprint = fingerprint("units")
    distinct_lines = (
        _explode_lines(rows, unit)
        .selectExpr(
            *_LINE_KEY,
            *aliased(line_fingerprint),
            f"{_blocking_keys(max_edits, min_units)} AS pieces",
        )
        .groupBy(*line_fingerprint)
        .agg(F.min(F.struct(*_LINE_KEY, "pieces")).alias("first"))
    )
    first_occurrences = checkpoint(distinct_lines.select("first.*"))
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(rows, first_occurrences, unit), max_edits
    )
    flagged_lines = first_occurrences.selectExpr(*_LINE_KEY, "false AS is_near").union(
        near_duplicates.selectExpr(*_LINE_KEY, "true")
    )
    retained_lines = flagged_lines.groupBy(*_DOCUMENT_KEY).agg(
        F.expr(
            "array_except(collect_list(line_no), collect_list(if(is_near, line_no, NULL))) AS kept"
        )
    )

    rows = shuffle_join_lookup(
        rows.drop("text"), retained_lines, list(_DOCUMENT_KEY), salted=False
    )
    rows = with_columns_evaluated_once(rows, lines=F.split("row.text", "\n"))
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(line.rlike(WORD_PATTERN), i))
    )
    rows = with_columns_evaluated_once(
        rows, worded=F.coalesce(non_blank_indices, F.array())
    )
    rows = with_columns_evaluated_once(
        rows, removed_lines="array_except(worded, coalesce(kept, array()))"
    )
    clean_lines = F.expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), removed_lines), i -> lines[i])"
    )
    return unpack_row(
        rows,
        "removed_lines",
        n_lines="size(worded)",
        clean_text=F.array_join(clean_lines, "\n"),
    )


def _explode_lines(rows: DataFrame, unit: str) -> DataFrame:
    lines = rows.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return _with_units(lines.filter(F.col("line").rlike(WORD_PATTERN)), unit)


def _with_units(lines: DataFrame, unit: str) -> DataFrame:
    words = split_into_words("line")
    return lines.withColumn(
        "units", words if unit == "word" else F.split(F.array_join(words, " "), "")
    ).drop("line")


def _blocking_keys(max_edits: int, min_units: int) -> str:
    """Build the SQL for a line's blocking keys. Lines that share a variant share at least one key.

    If a variant with `k` gaps is split into `k + 1` segments, at least one segment has no gap. That segment occurs
    in both lines, shifted left by at most the number of gaps with no corresponding unit in the line.
    """
    keys = []
    for n_inserted in range(max_edits + 1):
        length = f"(size(units) + {n_inserted})"
        bounds = [
            f"int({segment} * {length} div {max_edits + 1})"
            for segment in range(max_edits + 2)
        ]
        for segment in range(max_edits + 1):
            for shift in range(
                n_inserted if segment == max_edits else 0,
                (n_inserted if segment else 0) + 1,
            ):
                start = f"greatest({bounds[segment]} - {shift}, 0) + 1"
                size = f"{bounds[segment + 1]} - {bounds[segment]}"
                keys.append(
                    f"xxhash64({length}, {segment}, slice(units, {start}, {size}))"
                )
    return f"if(size(units) >= {min_units}, {array(keys)}, array())"


def _find_candidate_lines(
    rows: DataFrame, first_occurrences: DataFrame, unit: str
) -> DataFrame:
    """Return the distinct lines that share a blocking key, with their `units` and `position` among the candidates.

    No other line can have a match, so variants are never generated for them.
    """
    blocking_keys = first_occurrences.select(
        *_LINE_KEY, F.explode("pieces").alias("piece")
    )
    shared_keys = checkpoint_with_size(
        blocking_keys.groupBy("piece").count().filter("count > 1")
    )
    candidates = checkpoint_with_size(
        join_lookup(blocking_keys, shared_keys, ["piece"])
        .filter("count > 1")
        .select(*_LINE_KEY)
        .distinct()
    )
    candidates_by_doc = row_numbers(candidates, [], _LINE_KEY).groupBy(*_DOCUMENT_KEY)
    candidates_by_doc = checkpoint_with_size(
        candidates_by_doc.agg(
            F.collect_list(F.struct("line_no", "position")).alias("wanted")
        )
    )
    candidate_docs = join_lookup(
        rows.drop("row"), candidates_by_doc, list(_DOCUMENT_KEY)
    ).filter("wanted IS NOT NULL")
    lines = with_columns_evaluated_once(
        candidate_docs, lines=F.split("text", "\n")
    ).selectExpr(
        *_DOCUMENT_KEY,
        "inline(transform(wanted, w -> struct(w.line_no, w.position, lines[w.line_no] AS line)))",
    )
    return _with_units(checkpoint(lines.dropDuplicates(["position"])), unit)


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the lines that share a variant with an earlier line and are verified to be within `max_edits` of it."""

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, keys, n_keys = [], [], 0
            for position, hashes in zip(batch["position"].to_numpy(), batch["hashes"]):
                for chunk in variant_keys(
                    hashes.values.to_numpy().view(np.uint64), max_edits
                ):
                    if n_keys > _BATCH_KEYS:
                        yield _key_batch(positions, keys)
                        positions, keys, n_keys = [], [], 0
                    positions.append(position)
                    keys.append(chunk)
                    n_keys += len(chunk)
            if keys:
                yield _key_batch(positions, keys)

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            (
                within_edit_distance(a.split("\n"), b.split("\n"), max_edits)
                for a, b in pairs
            ),
            pa.bool_(),
        )

    estimated_keys = int(
        lines.agg(
            F.expr(f"sum(pow(2 * size(units) + {2 * max_edits}, {max_edits}))")
        ).first()[0]
        or 0
    )
    hashed_lines = lines.selectExpr(
        "position", "transform(units, unit -> xxhash64(unit)) AS hashes"
    )
    variants = hashed_lines.mapInArrow(emit_variants, "position bigint, key bigint")
    shared_variants = with_duplicate_key_totals(
        variants, "key", {"earliest": "min(position)"}, estimated_keys
    )
    pairs = checkpoint(
        shared_variants.filter("earliest < position")
        .select("position", "earliest")
        .distinct()
    )
    line_texts = lines.select(
        *_LINE_KEY, "position", F.array_join("units", "\n").alias("units")
    )
    earlier_lines = line_texts.selectExpr(
        "position AS earliest", "units AS earlier_units"
    )
    return (
        pairs.join(earlier_lines, "earliest")
        .join(line_texts, "position")
        .filter(is_near_duplicate("units", "earlier_units"))
    )


def _key_batch(positions: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    repeated_positions = np.repeat(positions, [len(chunk) for chunk in keys])
    return pa.record_batch(
        {"position": repeated_positions, "key": np.concatenate(keys).view(np.int64)}
    )


def variant_keys(unit_hashes: np.ndarray, n_gaps: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants with `n_gaps` gaps, each replacing a unit or inserted between units.

    A variant's hash is a sum of (unit, position) hashes, so prefix sums give all placements of the last gap at once.
    """
    position_hashes = splitmix64(np.arange(1, len(unit_hashes) + 2, dtype=np.uint64))
    terms = splitmix64(unit_hashes + position_hashes[:-1])
    if n_gaps == 0:
        yield terms.sum(keepdims=True)
    elif n_gaps == 1:
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        shifted_sums = np.cumulative_sum(
            splitmix64(unit_hashes + position_hashes[1:]), include_initial=True
        )
        gap_terms = splitmix64(_GAP_HASH + position_hashes)
        yield np.concatenate(
            [
                prefix_sums[-1] - terms + gap_terms[:-1],
                prefix_sums + gap_terms + (shifted_sums[-1] - shifted_sums),
            ]
        )
    else:
        for i in range(len(unit_hashes) + 1):
            with_gap = np.insert(unit_hashes, i, _GAP_HASH)
            yield from variant_keys(with_gap, n_gaps - 1)
            if i < len(unit_hashes):
                yield from variant_keys(np.delete(with_gap, i + 1), n_gaps - 1)


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, in time linear in the sequence length."""
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if prefix_length is None:
        return abs(len(left) - len(right)) <= max_edits
    edits = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        within_edit_distance(
            left[prefix_length + a :], right[prefix_length + b :], max_edits - 1
        )
        for a, b in edits
    )
