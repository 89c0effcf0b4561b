"""Detect and remove benchmark passages from training documents using a suffix automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.rows import with_columns_evaluated_once, pack_row, unpack_row
from pricewright.llm.suffix_automaton import SuffixAutomaton
from pricewright.llm.words import text_or_empty
from pricewright.operators.ranking import add_running_totals
from pricewright.runtime import checkpoint, checkpoint_with_size

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(_WORD.encode())
_NORMALISATION_TABLE = bytes(
    byte if _WORD_BYTES.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()

_SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_HITS_TYPE = (
    "struct<n_words: bigint, longest_match: bigint, item_ids: array<string>, "
    f"spans: array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>>"
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32()))),
    }
)
_REMOVE_SPANS_SQL = """
    array_join(zip_with(
        array_prepend(hits.spans.end_byte, 0),
        array_append(hits.spans.start_byte, length(bytes)),
        (start, stop) -> string(substring(bytes, start + 1, stop - start))), '')
"""


def decontaminate(
    docs: DataFrame,
    benchmark_items: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    automaton_words: int = 250_000,
) -> DataFrame:
    """Flag and remove every passage that a document shares with `benchmark_items` (`item_id`, `text`).

    A passage matches if it is at least `window` words long or covers `item_coverage` of its item, ignoring
    punctuation and ASCII case. Adds `n_words`, `n_hit` (matched word count), `spans` (half-open match ranges
    in words and UTF-8 bytes), `longest_match` (in words), `item_ids` (sorted, as strings), `clean_text` (the
    text with the spans removed) and `kept` (true if at most `max_hit_ratio` of the words matched).

    Documents are scanned with a broadcast automaton and never shuffled. Each automaton holds about
    `automaton_words` words, plus at most one item; larger benchmarks require one pass per automaton.

    Null and empty texts have no words and are kept unchanged. Items without words match nothing, items with
    a null id match but are not listed, and duplicate items count once. Each row is evaluated independently.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "The window must be positive and the item coverage above 0 and at most 1"
        )
    rows = pack_row(docs, hits=F.lit(None).cast(_HITS_TYPE))
    for pass_index, automaton in enumerate(
        _build_automata(benchmark_items, window, item_coverage, automaton_words)
    ):
        scan_udf = _make_scan_udf(
            docs.sparkSession.sparkContext.broadcast(vars(automaton))
        )
        rows = (checkpoint(rows) if pass_index else rows).withColumn(
            "hits", scan_udf(_to_binary("row.text"), "hits")
        )
    rows = with_columns_evaluated_once(
        rows,
        bytes=_to_binary("row.text"),
        n_hit="aggregate(hits.spans, 0L, (total, span) -> total + span.end_word - span.start_word)",
    )
    return unpack_row(
        rows.select("*", "hits.*"),
        *("n_words", "n_hit", "spans", "longest_match", "item_ids"),
        clean_text=f"if(n_hit = 0, row.text, {_REMOVE_SPANS_SQL})",
        kept=F.col("n_hit") <= max_hit_ratio * F.col("n_words"),
    )


def _to_binary(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary")


def _build_automata(
    items: DataFrame, window: int, coverage: float, automaton_words: int
) -> Iterator[SuffixAutomaton]:
    """Shard the items by cumulative word count and yield one automaton per shard, always at least one."""
    distinct_items = items.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    sized_items = checkpoint_with_size(
        distinct_items.withColumn("words", F.regexp_count("text", F.lit(_WORD))).filter(
            "words > 0"
        )
    )
    items_with_offsets = add_running_totals(
        sized_items, [], ["item_id", "text"], ["words"]
    )
    shards = checkpoint(
        items_with_offsets.withColumn(
            "part", F.expr(f"words_before div {automaton_words}")
        )
    )
    for shard_id in sorted(
        row.part for row in shards.select("part").distinct().collect()
    ) or [0]:
        sequences = []
        for item_id, text in (
            shards.filter(F.col("part") == shard_id)
            .select("item_id", _to_binary("text"))
            .collect()
        ):
            words = bytes(text).translate(_NORMALISATION_TABLE).split()
            sequences.append(
                (item_id, words, min(window, math.ceil(coverage * len(words))))
            )
        yield SuffixAutomaton.of(sequences)


def _make_scan_udf(broadcast_tables: Broadcast) -> Callable[..., Column]:
    """Return a UDF that scans texts with one automaton and merges its matches into the previous hits."""

    @F.arrow_udf(_HITS_TYPE)
    def scan(texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        automaton = SuffixAutomaton(**broadcast_tables.value)
        merged_hits = (
            _find_hits(automaton, text.as_py(), hits)
            for text, hits in zip(texts, previous_hits.to_pylist())
        )
        return pa.array(merged_hits, _HITS_ARROW_TYPE)

    return scan


def _find_hits(
    automaton: SuffixAutomaton, text: bytes, previous_hits: dict | None
) -> dict:
    words = text.translate(_NORMALISATION_TABLE).split()
    hits = previous_hits or {
        "n_words": len(words),
        "longest_match": 0,
        "item_ids": [],
        "spans": [],
    }
    matches = list(automaton.find(words))
    if not matches:
        return hits
    starts, ends, match_lengths, item_id_groups = zip(*matches)
    ranges = _merged(
        [
            *zip(starts, ends),
            *((span["start_word"], span["end_word"]) for span in hits["spans"]),
        ]
    )
    boundary_indices = {index for start, end in ranges for index in (start, end - 1)}
    byte_spans = {
        index: word.span()
        for index, word in enumerate(_WORD_BYTES.finditer(text))
        if index in boundary_indices
    }
    return hits | {
        "longest_match": max(hits["longest_match"], *match_lengths),
        "item_ids": sorted(set(hits["item_ids"]).union(*set(item_id_groups)) - {None}),
        "spans": [
            dict(
                zip(
                    _SPAN_FIELDS,
                    (start, end, byte_spans[start][0], byte_spans[end - 1][1]),
                )
            )
            for start, end in ranges
        ],
    }


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
