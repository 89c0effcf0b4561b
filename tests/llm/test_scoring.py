"""Tests for baseline scores against SQL, and for the context-mixing model's invariants and held-out scores."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.context_mixing import (
    COST_UNIT,
    _PartitionCounts,
    _shares,
    _short_context_counts,
    count_events,
    compute_event_costs,
)
from pricewright.llm.scoring import score_documents
from tests.llm.support import (
    VOCABULARY,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    prose,
)
from tests.support import frame, load, to_pandas


def generate_markov_words(seed: int, n: int = 150) -> list[str]:
    """Generate words from a Markov chain with two successors per word, so that word order matters."""
    rng, state, sequence = random.Random(seed), 0, []
    for _ in range(n):
        state = (7 * state + rng.choice((1, 20))) % 59
        sequence.append(VOCABULARY[4 * state])
    return sequence


def held_out_ids(data_dir: str) -> pa.Table:
    return pa.table(
        {
            "doc_id": [
                i
                for i in load(data_dir, "documents").doc_id
                if zlib.crc32(b"%d" % i) % 10 == 0
            ]
        }
    )


def test_query_baseline_scores_match_sql(spark, small_tables):
    scores_df = queries.language_model_scores(spark, small_tables)
    assert_matches_sql(
        scores_df,
        "word_frequency_scores",
        small_tables,
        held_out=held_out_ids(small_tables),
    )
    assert 1 < scores_df.where("held_out").agg(F.median("bits_per_byte")).first()[0] < 3


def test_lookup_is_exact_for_words_outside_broadcast_table(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables, "documents")
    scores_df = score_documents(
        docs, F.col("doc_id") < 20, table_bits=16, frequent_words=50
    )
    assert_matches_sql(
        scores_df,
        "word_frequency_scores",
        small_tables,
        held_out=pa.table({"doc_id": range(20)}),
    )


def test_held_out_scores_rank_natural_above_shuffled_above_noise(spark):
    natural = generate_markov_words(1000)
    shuffled = random.Random(0).sample(natural, len(natural))
    noise = "".join(random.Random(0).sample(" ".join(natural), len(" ".join(natural))))
    held_out_texts = [
        " ".join(natural),
        " ".join(shuffled),
        noise,
        "\n\t".join(natural).replace("a", "A"),
        None,
    ]
    docs = documents(
        spark,
        [
            *held_out_texts,
            *(" ".join(generate_markov_words(seed)) for seed in range(60)),
        ],
    )
    scores = to_pandas(
        score_documents(docs, F.col("doc_id") < 5, table_bits=18), "doc_id"
    )
    assert 0 > 2 * scores.score[0] > scores.score[1] > scores.score[2]
    assert (
        scores.score[3] == scores.score[0]
        and scores.base_score[1] == scores.base_score[0]
    )
    assert (scores.n_tokens[4], scores.n_known[4]) == (1, 1)

    train_scores_df = score_documents(
        docs.where("doc_id >= 5").repartition(2), F.lit(False), table_bits=18
    )
    assert collect_by_doc_id(train_scores_df, "score") == scores.score[5:].tolist()


def test_next_byte_probabilities_sum_to_one(spark):
    train_df = count_events(
        documents(spark, [" ".join(generate_markov_words(1))]).withColumn(
            "held_out", F.lit(False)
        )
    )
    test_df = frame(
        spark,
        train_df.schema.toDDL(),
        [(int.from_bytes(b"ster \0") | byte, 0, 0) for byte in range(256)],
    )
    costs = np.array(
        [
            row.cost
            for row in compute_event_costs(train_df.union(test_df))
            .where("n = 0")
            .collect()
        ]
    )
    assert np.exp2(-costs / COST_UNIT).sum() == pytest.approx(1, abs=1e-4)


def test_scores_are_independent_of_broadcast_size(spark):
    docs = documents(spark, [None, *map(prose, range(40))])
    score_dfs = (
        score_documents(docs, F.col("doc_id") < 5, table_bits=table_bits)
        for table_bits in (0, 10, 24)
    )
    all_joined, some_joined, none_joined = (
        collect_by_doc_id(df, "score") for df in score_dfs
    )
    assert all_joined == some_joined == none_joined


def test_partition_counts_match_global_counts(spark):
    def get_bit_keys(event):
        contexts = [
            *(event[5 - order : 5] for order in range(1, 6)),
            re.split(rb"[\0- ]", event[:5])[-1],
        ]
        return [
            (*context, f"{event[5]:08b}"[: i + 1])
            for context in enumerate(contexts)
            for i in range(8)
        ]

    def look_up_counts(partition):
        counts = _PartitionCounts(partition, short_counts).of_bits(
            partition["event"].to_numpy()
        )
        zeros, ones = (list(np.hstack(bit_counts)) for bit_counts in counts)
        return pa.table({"event": partition["event"], "zeros": zeros, "ones": ones})

    texts = [prose(seed, 30).lower() for seed in range(12)]
    streams = [f"\t\t\t\t\t{text}\n".encode() for text in texts[2:]]
    expected = Counter(
        key
        for data in streams
        for i in range(len(data) - 5)
        for key in get_bit_keys(data[i : i + 6])
    )
    events_df = count_events(
        documents(spark, texts).withColumn("held_out", F.col("doc_id") < 2)
    )
    short_counts = _short_context_counts(events_df)
    partitions = _shares(events_df, 1_000_000)
    for event, *actual in partitions.applyInArrow(
        look_up_counts, "event long, zeros array<long>, ones array<long>"
    ).collect():
        keys = get_bit_keys(event.to_bytes(6))
        assert actual == [
            [expected[kind, context, bits[:-1] + bit] for kind, context, bits in keys]
            for bit in "01"
        ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, ["abc"]), F.lit(True), table_bits=10
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, pytest.approx(0))
    assert (row.bits_per_byte, row.score) == pytest.approx((8, -4 * math.log10(256)))
