"""Score documents with a context-mixing language model and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.context_mixing import (
    COST_UNIT,
    BitCounter,
    broadcast_cost_table,
    count_events,
    compute_event_costs,
)
from pricewright.llm.words import blocks, split_words
from pricewright.runtime import checkpoint

SMOOTHING = 0.1

_MAX_FREQUENT_BYTES = 64
_COST_ENTRY_BYTES = 12
# Sum logarithms in fixed point (multiples of 2^-32) so that the total is independent of summation order.
_LOG_UNIT = 1 << 32
_MEASURES_SCHEMA = (
    "cost bigint, n_bytes bigint, rare_events array<bigint>, "
    "n_words bigint, n_known bigint, log_counts bigint, rare string"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = 24,
    frequent_words: int = 400_000,
) -> DataFrame:
    """Train on all documents except the `held_out` ones, and return the `doc_id` and scores of every row.

    Text is tokenized into ASCII-lowercased words plus one end token. `score` is the log10 probability of their bytes
    under the mixing model, and `bits_per_byte` is the coding cost. `base_score` is their log10 probability under a
    unigram model with add-0.1 smoothing, reported with `n_tokens`, `n_known` (seen in training) and `train_tokens`.

    Text is scanned three times and never shuffled. The last scan uses broadcast tables with the costs of the most
    frequent events (at most `4 * 2 ** table_bits` bytes) and the counts of at most `frequent_words` words. All other
    events and words are looked up with joins, so neither setting affects the scores.

    Null text is treated as empty and has only the end token. A null `held_out` is treated as false. Duplicate rows are
    each counted and get the same score. Without training rows, every byte costs eight bits and no token is known.
    """
    df = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        F.expr("coalesce(text, '') AS text"),
    )
    train_texts = df.filter("NOT held_out").select("text")
    partial_counts = train_texts.mapInArrow(_count_tokens, "word string, n bigint")
    vocabulary = checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    vocab_size, n_tokens, n_end_tokens = vocabulary.selectExpr(
        "count(1)", "coalesce(sum(n), 0)", "coalesce(sum(if(word = '', n, 0)), 0)"
    ).first()

    sc = docs.sparkSession.sparkContext
    event_costs = compute_event_costs(count_events(df))
    broadcast_costs = broadcast_cost_table(
        _most_frequent(event_costs, (4 << table_bits) // _COST_ENTRY_BYTES)
    )
    short_words = vocabulary.filter(f"octet_length(word) <= {_MAX_FREQUENT_BYTES}")
    broadcast_vocab = sc.broadcast(
        _most_frequent(short_words, frequent_words).toArrow().combine_chunks()
    )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or BitCounter(broadcast_costs)
            offset = 0
            for block in blocks(batch["text"]):
                chunk = batch.slice(offset, len(block))
                metrics = _measure_batch(block, counter, broadcast_vocab.value)
                yield metrics.add_column(0, "doc_id", chunk["doc_id"]).add_column(
                    1, "held_out", chunk["held_out"]
                )
                offset += len(block)

    doc_metrics = df.mapInArrow(
        compute_metrics, f"{df.drop('text').schema.toDDL()}, {_MEASURES_SCHEMA}"
    )
    doc_metrics = checkpoint(
        doc_metrics.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_words = doc_metrics.filter("rare != ''").select(
        "row_id", F.explode(F.split("rare", " ")).alias("word")
    )
    rare_word_totals = rare_words.join(vocabulary.hint("merge"), "word").groupBy(
        "row_id"
    )
    rare_word_totals = rare_word_totals.agg(
        F.expr("count(1) AS n_rare"),
        F.expr(f"sum(bigint(rint(log10(n + {SMOOTHING}D) * {_LOG_UNIT}))) AS log_rare"),
    )
    rare_events = doc_metrics.select("row_id", F.explode("rare_events").alias("event"))
    rare_event_costs = (
        rare_events.join(event_costs.hint("merge"), "event")
        .groupBy("row_id")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    bits = F.expr(f"(cost + coalesce(rare_cost, 0)) / {COST_UNIT}")
    doc_length = F.col("n_words") + 1
    n_known = F.expr("n_known + coalesce(n_rare, 0)")
    log_counts = (
        F.expr(f"(log_counts + coalesce(log_rare, 0)) / {_LOG_UNIT}")
        + (F.col("n_words") - n_known) * math.log10(SMOOTHING)
        + math.log10(n_end_tokens + SMOOTHING)
    )
    joined = doc_metrics.join(rare_word_totals, "row_id", "left").join(
        rare_event_costs, "row_id", "left"
    )
    return joined.select(
        "doc_id",
        "held_out",
        doc_length.alias("n_tokens"),
        (n_known + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - doc_length * math.log10(n_tokens + SMOOTHING * (vocab_size + 1))
        ).alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. The empty string represents the end token."""
    for batch in batches:
        yield pa.record_batch(
            {"word": pa.array([""], batch["text"].type), "n": [batch.num_rows]}
        )
        for block in blocks(batch["text"], 8 << 20):
            words = split_words(pc.ascii_lower(block))
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows by keeping the highest log-scale buckets of `n` that fit, avoiding a global sort."""
    bucketed = counts.withColumn("band", F.expr("int(4 * ln(n))"))
    for bucket, n_rows in sorted(
        bucketed.groupBy("band").count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return bucketed.filter(F.col("band") > bucket).drop("band")
    return counts


def _measure_batch(
    texts: pa.Array, counter: BitCounter, frequent_vocab: pa.Table
) -> pa.RecordBatch:
    """Return each text's totals for frequent events and words, plus its rare events and space-separated rare words."""
    cost, n_bytes, rare_events = counter.costs(texts)
    words = split_words(pc.ascii_lower(texts))
    counts = (
        frequent_vocab["n"]
        .take(pc.index_in(words.vocabulary, frequent_vocab["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_frequent = counts > 0
    log_counts = np.rint(np.log10(counts + SMOOTHING) * _LOG_UNIT).astype(np.int64)
    rare_offsets = np.cumulative_sum(
        words.sums(~is_frequent), dtype=np.int32, include_initial=True
    )
    rare_words = pa.ListArray.from_arrays(
        rare_offsets, words.vocabulary.take(words.codes[~is_frequent[words.codes]])
    )
    return pa.record_batch(
        {
            "cost": cost,
            "n_bytes": n_bytes,
            "rare_events": rare_events,
            "n_words": np.diff(words.offsets),
            "n_known": words.sums(is_frequent),
            "log_counts": words.sums(log_counts * is_frequent),
            "rare": pc.binary_join(rare_words, pa.scalar(" ", texts.type)),
        }
    )
