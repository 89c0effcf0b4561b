"""Tests for source mixing: target sizes, balanced sampling and inclusion probabilities."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricewright.llm import queries
from pricewright.llm.mixing import sample_mix, cube_flight_phase, explode_copies
from tests.support import frame, collect_sorted_rows


def test_flight_phase_preserves_constraints_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.1, 0.9, 12)
    constraints = np.stack([rng.integers(1, 500, 12), np.ones(12)])
    samples = np.array(
        [cube_flight_phase(probabilities, constraints, rng) for _ in range(1500)]
    )
    np.testing.assert_allclose(
        samples @ constraints.T,
        np.tile(constraints @ probabilities, (1500, 1)),
        rtol=1e-7,
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_multilevel_sampling_balances_word_and_document_counts_for_skewed_source(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(1, 60), "hot" if i % 4 else "cold") for i in range(800)
    ]
    docs = frame(spark, "doc_id bigint, text string, source string", rows)
    weights_df = frame(
        spark, "source string, weight double", [("hot", 1.0), ("cold", 1.3)]
    )
    sampled_df = sample_mix(docs, weights_df, block_size=32)
    for _, group in sampled_df.toPandas().groupby("source"):
        rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert set(group.copies) == {int(rate), int(rate) + 1}
        assert abs((group.copies * group["size"]).sum() - group.target.iloc[0]) <= 60
        assert abs(group.copies.sum() - rate * len(group)) <= 2
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        sample_mix(docs.repartition(5), weights_df, block_size=32)
    )
    assert (
        explode_copies(sampled_df).count()
        == sampled_df.groupBy().sum("copies").first()[0]
    )


def test_caps_upsampling_at_three_copies_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 80, "b": 410, "z": 0, None: 500}
    rows = [
        (i, "w " * size if size else None, source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    docs = frame(spark, "doc_id bigint, text string, source string", rows)
    targets = dict(
        sample_mix(docs, queries.cycled_weights(docs))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 240, "b": 730 / 3, "z": 0, None: 1460 / 3}
    )


def test_source_mix_query_meets_targets_within_tolerance(spark, medium_tables):
    mix = queries.source_mix(spark, medium_tables).toPandas()
    source_totals = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert source_totals.target.sum() == pytest.approx(mix["size"].sum())
    assert (abs(source_totals.taken / source_totals.target - 1) < 0.05).all()
    assert (mix.taken <= 3 * mix["size"]).all()
