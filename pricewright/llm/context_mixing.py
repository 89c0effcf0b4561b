"""A byte-level context-mixing model, trained on a corpus with Spark (based on Mahoney, 2005).

Each byte is coded as eight binary decisions. For each, six contexts supply exact bit counts, a logistic mixer
combines their log-odds with weights gated by the counts of the longest contexts, and an adaptive probability
map refines the result. The prediction depends only on an *event*: a byte and the five preceding bytes. The corpus is
therefore reduced to distinct event counts, which train the online mixer; each event's coding cost is computed once.

The counts stay distributed, hash-partitioned on each event's three preceding bytes (the `share` column), so a context
of three or more bytes has all its counts in one partition. Counts for shorter contexts are bounded by the alphabet
size and are broadcast.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pricewright.llm.words import blocks, splitmix64
from pricewright.runtime import checkpoint, choose_partition_count

_ORDER = 5
# One input for each context of order 1 to 5, one for the current word, and a bias.
_N_INPUTS = _ORDER + 2
# A gate encodes the bucketed count (0, 1-2, 3-11, 12+) of each of the three longest contexts.
_EVIDENCE_THRESHOLDS = (0.5, 2.5, 11.5)
_N_GATES = (len(_EVIDENCE_THRESHOLDS) + 1) ** 3
_MAX_LOGIT = 12
_MAP_CELLS = 256 * (2 * _MAX_LOGIT + 1)
_COUNT_PRIOR = np.float32(0.25)
_SHARED_BYTES = 3
_SHARE_EVENTS = 32_768
_STEP_EVENTS = 1024
_PASSES = 2
# Whitespace never occurs within a word, so it is safe to use as start padding and as an end marker.
_PAD, _END = "\t", "\n"
_COUNTED_AT_ONCE = 2 << 20
_PRICED_AT_ONCE = 1 << 18
# Costs are integer multiples of 2^-20 bits, so their sums do not depend on how texts are batched.
COST_UNIT = 1 << 20
_MISSING_COST = -1
_CACHE_BITS = 21


def count_events(texts: DataFrame) -> DataFrame:
    """Count each distinct `event` in the `text` column: `n` in total and `n_training` excluding `held_out` rows."""
    partial_counts = texts.select("text", "held_out").mapInArrow(
        _count_events, "event bigint, n int, n_training int"
    )
    return checkpoint(
        partial_counts.groupBy("event").agg(
            *(F.sum(name).alias(name) for name in ("n", "n_training"))
        )
    )


def compute_event_costs(events: DataFrame) -> DataFrame:
    """Fit the model on the training counts and return each `event` with its count `n` and coding `cost`."""
    n_events, n_training = events.selectExpr(
        "count(1)", "count_if(n_training > 0)"
    ).first()
    train_df = events.filter("n_training > 0").drop("n")
    short_counts = events.sparkSession.sparkContext.broadcast(
        tuple(_short_context_counts(train_df))
    )
    weights, corrections = np.tile(
        [*[1 / (_N_INPUTS - 1)] * (_N_INPUTS - 1), 0], (_N_GATES, 1)
    ), np.zeros(_MAP_CELLS)
    for _ in range(_PASSES if n_training else 0):
        weights, corrections = _fit_mixer(
            _shares(train_df, n_training), short_counts, weights
        )
    weights, corrections = weights.astype(np.float32), corrections.astype(np.float32)

    def compute_costs(partition: pa.Table) -> pa.Table:
        counts = _PartitionCounts(partition, short_counts.value)
        partition_events = partition["event"].to_numpy()
        batches = np.array_split(
            partition_events, len(partition_events) // _STEP_EVENTS + 1
        )
        bits = np.concatenate(
            [_event_bits(counts, weights, corrections, batch) for batch in batches]
        )
        return pa.table(
            {
                "event": partition_events,
                "n": partition["n"],
                "cost": np.rint(bits * COST_UNIT).astype(np.int32),
            }
        )

    return checkpoint(
        _shares(events, n_events).applyInArrow(
            compute_costs, "event bigint, n bigint, cost int"
        )
    )


def broadcast_cost_table(costs_df: DataFrame) -> Broadcast:
    """Broadcast the cost lookup table for `BitCounter`. It uses 12 bytes per event in every process."""
    cost_table = costs_df.select("event", "cost").toArrow().sort_by("event")
    return costs_df.sparkSession.sparkContext.broadcast(
        [_CompressedArray(column.to_numpy()) for column in cost_table.columns]
    )


class BitCounter:
    """Computes the coding cost of texts from a lookup table, with a direct-mapped cache of recent events."""

    def __init__(self, cost_table: Broadcast):
        self._listed_events, self._listed_costs = map(
            np.frombuffer, cost_table.value, (np.uint64, np.int32)
        )
        self._events = np.full(1 << _CACHE_BITS, np.iinfo(np.uint64).max)
        self._costs = np.zeros(1 << _CACHE_BITS, np.int32)

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return, per text, the total cost of events in the lookup table, the bytes coded, and the unmatched events."""
        stream, offsets = _byte_stream(texts)
        (cumulative_costs, unmatched_offsets), unmatched_batches, position = (
            np.zeros((2, len(offsets)), np.int64),
            [],
            _ORDER,
        )
        for events in _events(stream, _PRICED_AT_ONCE):
            costs = self._cached_costs(events)
            batch_offsets = np.clip(offsets - position, 0, len(events))
            unmatched_indices = np.flatnonzero(costs == _MISSING_COST)
            costs[unmatched_indices] = 0
            cumulative_costs += np.cumulative_sum(
                costs, dtype=np.int64, include_initial=True
            )[batch_offsets]
            unmatched_offsets += np.searchsorted(unmatched_indices, batch_offsets)
            unmatched_batches.append(events[unmatched_indices].view(np.int64))
            position += len(events)
        unmatched_events = pa.ListArray.from_arrays(
            pa.array(unmatched_offsets, pa.int32()), np.concatenate(unmatched_batches)
        )
        return np.diff(cumulative_costs), np.diff(offsets) - _ORDER, unmatched_events

    def _cached_costs(self, events: np.ndarray) -> np.ndarray:
        slots = (events * 0x9E3779B97F4A7C15 >> (64 - _CACHE_BITS)).view(np.int64)
        costs = self._costs[slots]
        misses = np.flatnonzero(self._events[slots] != events)
        if len(misses):
            new_events, first_indices, inverse = np.unique(
                events[misses], return_index=True, return_inverse=True
            )
            new_costs = np.concatenate(
                [
                    self._price(batch)
                    for batch in np.array_split(
                        new_events, len(new_events) // _STEP_EVENTS + 1
                    )
                ]
            )
            costs[misses] = new_costs[inverse]
            target_slots, first_per_slot = np.unique(
                slots[misses[first_indices]], return_index=True
            )
            self._events[target_slots], self._costs[target_slots] = (
                new_events[first_per_slot],
                new_costs[first_per_slot],
            )
        return costs

    def _price(self, events: np.ndarray) -> np.ndarray:
        costs = np.where(events & 0xFF == ord(_PAD), 0, _MISSING_COST).astype(np.int32)
        if not len(self._listed_events):
            return costs
        indices = np.searchsorted(self._listed_events[:-1], events)
        return np.where(
            self._listed_events[indices] == events, self._listed_costs[indices], costs
        )


class _Counts(NamedTuple):
    """Sorted (context, next byte) keys and the exclusive prefix sums of their counts."""

    keys: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, frequencies: np.ndarray) -> _Counts:
        order = np.argsort(keys)
        return cls(
            keys[order],
            np.cumulative_sum(frequencies[order], dtype=np.int64, include_initial=True),
        )

    def of_bits(self, keys: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each of a key's eight bits, bisecting the byte range at each bit."""
        keys, inverse = np.unique(keys, return_inverse=True)
        low, high = (
            self.before[np.searchsorted(self.keys, (keys >> 8) + step << 8)]
            for step in (0, 1)
        )
        bit_counts = np.empty((len(keys), 8, 2), np.int64)
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self.before[
                np.searchsorted(self.keys, (keys >> shift | 1) << shift)
            ]
            bit_counts[:, bit_index, 0], bit_counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            low, high = np.where(keys >> shift & 1, (middle, high), (low, middle))
        return bit_counts[inverse]


class _PartitionCounts:
    """Corpus-wide counts for every context of the events in one partition."""

    def __init__(
        self, partition: pa.Table, short_counts: tuple[np.ndarray, np.ndarray]
    ):
        keys, is_short = _context_keys(partition["event"].to_numpy())
        frequencies = np.broadcast_to(partition["n_training"].to_numpy(), keys.shape)
        self._short = _Counts(*short_counts)
        self._long = _Counts.of(keys[~is_short], frequencies[~is_short])

    def of_bits(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero and one counts, indexed by context, event and bit position."""
        keys, is_short = _context_keys(events)
        bit_counts = np.empty((*keys.shape, 8, 2), np.int64)
        bit_counts[is_short], bit_counts[~is_short] = self._short.of_bits(
            keys[is_short]
        ), self._long.of_bits(keys[~is_short])
        return bit_counts[..., 0], bit_counts[..., 1]


class _CompressedArray:
    """An array that is compressed in transit and on disk, and unpickles to its raw bytes."""

    def __init__(self, values: np.ndarray):
        self._arguments = zlib.compress(values, level=1), zlib.MAX_WBITS, values.nbytes

    def __reduce__(self) -> tuple:
        return zlib.decompress, self._arguments


def _byte_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse whitespace and add padding and end markers; return the bytes and text offsets."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    framed = pc.binary_join_element_wise(
        _PAD * _ORDER, pc.binary_join(words, " "), _END, ""
    )
    offsets = np.cumulative_sum(
        pc.binary_length(framed).to_numpy(), dtype=np.int64, include_initial=True
    )
    return np.frombuffer(framed.buffers()[2], np.uint8, offsets[-1]), offsets


def _events(stream: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield event batches, packing each byte after the initial padding and its five preceding bytes into an integer."""
    for start in range(0, len(stream) - _ORDER, batch_size):
        chunk = np.concatenate(
            [
                np.zeros(7 - _ORDER, np.uint8),
                stream[start : start + batch_size + _ORDER],
            ]
        )
        yield np.ndarray(len(chunk) - 7, ">u8", chunk, strides=1) & (
            (1 << 8 * (_ORDER + 1)) - 1
        )


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for held_out in batch["held_out"].unique().to_pylist():
            for block in blocks(
                batch["text"].filter(pc.equal(batch["held_out"], held_out))
            ):
                for events in _events(_byte_stream(block)[0], _COUNTED_AT_ONCE):
                    distinct, counts = np.unique(events, return_counts=True)
                    is_content = distinct & 0xFF != ord(_PAD)
                    content_events = distinct[is_content].view(np.int64)
                    n = counts[is_content].astype(np.int32)
                    yield pa.record_batch(
                        {
                            "event": content_events,
                            "n": n,
                            "n_training": n * (not held_out),
                        }
                    )


def _shares(events: DataFrame, n_events: int) -> GroupedData:
    """Group events into hash partitions keyed on their three preceding bytes."""
    n_partitions = max(1, math.ceil(n_events / _SHARE_EVENTS))
    partition_key = F.expr(
        f"pmod(xxhash64((event >> 8) & {(1 << 8 * _SHARED_BYTES) - 1}), {n_partitions})"
    )
    # Events are small but expensive to process, so Spark would otherwise put too many in one task.
    n_tasks = choose_partition_count(
        events.sparkSession, n_events, _SHARE_EVENTS, 16 * _SHARE_EVENTS
    )
    return (
        events.withColumn("share", partition_key)
        .repartition(n_tasks, "share")
        .groupBy("share")
    )


def _bit_decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree node (preceding bits prefixed with a sentinel 1) and value of each bit in each event's byte."""
    prefixed = (events & 0xFF).astype(np.int32)[:, None] | 0x100
    return prefixed >> np.arange(8, 0, -1), prefixed >> np.arange(7, -1, -1) & 1


def _context_keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (context kind, context bytes, event byte) key and a short-context flag per context and event."""
    history = events >> 8
    word = np.zeros_like(history)
    in_word = np.ones(len(history), bool)
    for lag in range(_ORDER):
        in_word &= history >> 8 * lag & 0xFF > ord(" ")
        word |= (history & 0xFF << 8 * lag) * in_word
    contexts = [
        *(history & (1 << 8 * order) - 1 for order in range(1, _ORDER + 1)),
        word,
    ]
    keys = np.stack(
        [
            kind << 56 | context << 8 | events & 0xFF
            for kind, context in enumerate(contexts)
        ]
    )
    is_short = [
        np.full(len(events), order < _SHARED_BYTES) for order in range(1, _ORDER + 1)
    ]
    return keys, np.stack([*is_short, word >> 8 * (_SHARED_BYTES - 1) == 0])


def _mixer_inputs(
    counts: _PartitionCounts,
    events: np.ndarray,
    nodes: np.ndarray,
    excluded_bits: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log-odds and the gate for each bit. Pass `excluded_bits` for leave-one-out counts."""
    zeros, ones = counts.of_bits(events)
    if excluded_bits is not None:
        zeros = zeros - (excluded_bits == 0)
        ones = ones - (excluded_bits == 1)
    zeros = zeros.astype(np.float32)
    ones = ones.astype(np.float32)
    inputs = np.ones((_N_INPUTS, *nodes.shape), np.float32)
    inputs[:-1] = np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR))
    gates = np.zeros(nodes.shape, np.uint8)
    for totals in (zeros + ones)[_ORDER - 3 : _ORDER]:
        gates = sum(
            (totals > threshold for threshold in _EVIDENCE_THRESHOLDS),
            gates * (len(_EVIDENCE_THRESHOLDS) + 1),
        )
    return inputs, gates.astype(np.intp)


def _mix_logits(
    weights: np.ndarray, inputs: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    return np.clip(
        (weights.T.take(gates, axis=1) * inputs).sum(axis=0), -_MAX_LOGIT, _MAX_LOGIT
    )


def _map_cells(nodes: np.ndarray, logits: np.ndarray) -> np.ndarray:
    return np.rint(logits + _MAX_LOGIT).astype(np.intp) * 256 + nodes


def _event_bits(
    counts: _PartitionCounts,
    weights: np.ndarray,
    corrections: np.ndarray,
    events: np.ndarray,
) -> np.ndarray:
    """Return the coding cost in bits of each event's byte, given the preceding bytes."""
    nodes, bits = _bit_decisions(events)
    logits = _mix_logits(weights, *_mixer_inputs(counts, events, nodes))
    refined = logits + corrections[_map_cells(nodes, logits)]
    return np.log1p(np.exp(np.where(bits, -refined, refined))).sum(axis=1) / math.log(2)


def _short_context_counts(events: DataFrame) -> _Counts:
    """Collect counts for contexts of up to two bytes. Keys span at most three bytes, regardless of corpus size."""

    def emit_context_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, is_short = _context_keys(batch["event"].to_numpy())
            frequencies = np.broadcast_to(batch["n_training"].to_numpy(), keys.shape)
            yield pa.record_batch({"key": keys[is_short], "n": frequencies[is_short]})

    totals = (
        events.mapInArrow(emit_context_counts, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return _Counts.of(totals["key"].to_numpy(), totals["n"].to_numpy())


def _fit_mixer(
    partitions: GroupedData, short_counts: Broadcast, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one epoch: fit an online learner on each shuffled partition and take their precision-weighted average."""

    def fit_partition(partition: pa.Table) -> pa.Table:
        events = partition["event"].to_numpy()
        frequencies = partition["n_training"].to_numpy()
        permutation = np.argsort(splitmix64(events.view(np.uint64)))
        stats = _fit_online(
            _PartitionCounts(partition, short_counts.value),
            initial_weights,
            events[permutation],
            frequencies[permutation],
        )
        return pa.table({"index": np.flatnonzero(stats), "value": stats[stats != 0]})

    partial_stats = partitions.applyInArrow(fit_partition, "index bigint, value double")
    lengths = [_N_GATES * _N_INPUTS**2, _N_GATES * _N_INPUTS, _MAP_CELLS, _MAP_CELLS]
    totals = np.zeros(sum(lengths))
    # Sum as decimals so the result does not depend on aggregation order.
    for index, value in (
        partial_stats.groupBy("index")
        .agg(F.expr("double(sum(CAST(value AS decimal(28, 6))))"))
        .collect()
    ):
        totals[index] = value
    precision, weighted_sum, error_sum, variance = np.split(
        totals, np.cumsum(lengths)[:-1]
    )
    weights = np.linalg.solve(
        precision.reshape(_N_GATES, _N_INPUTS, -1),
        weighted_sum.reshape(_N_GATES, -1, 1),
    )[..., 0]
    return weights, np.clip(error_sum / (variance + 10), -1, 1)


def _fit_online(
    counts: _PartitionCounts,
    initial_weights: np.ndarray,
    events: np.ndarray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Minimize the coding cost with one Newton step per mini-batch and return additive statistics.

    Each bit is predicted with leave-one-out counts to simulate unseen text. The statistics are each gate's precision
    matrix and its product with the final weights, and the error and variance of each probability map cell.
    """
    weights = initial_weights.copy()
    precision = np.tile(np.eye(_N_INPUTS) * 4, (_N_GATES, 1, 1))
    error_sum, variance = np.zeros((2, _MAP_CELLS))
    for start in range(0, len(events), _STEP_EVENTS):
        batch = slice(start, start + _STEP_EVENTS)
        nodes, bits = _bit_decisions(events[batch])
        inputs, gates = _mixer_inputs(counts, events[batch], nodes, bits)
        logits = _mix_logits(weights, inputs, gates)
        predicted = 1 / (1 + np.exp(-logits))
        sample_weights = frequencies[batch, None]
        errors = ((bits - predicted) * sample_weights).ravel()
        bit_variances = (predicted * (1 - predicted) * sample_weights).ravel()
        # Floor the curvature: a confident misprediction has almost none, so a plain Newton step would overshoot.
        curvatures = np.maximum(bit_variances, np.abs(errors) / 8)
        inputs = inputs.reshape(_N_INPUTS, -1)
        for gate in np.unique(gates):
            indices = np.flatnonzero(gates == gate)
            precision[gate] += (
                inputs[:, indices] * curvatures[indices] @ inputs[:, indices].T
            )
            weights[gate] += np.linalg.solve(
                precision[gate], inputs[:, indices] @ errors[indices]
            )
        cells = _map_cells(nodes, logits).ravel()
        error_sum += np.bincount(cells, errors, _MAP_CELLS)
        variance += np.bincount(cells, bit_variances, _MAP_CELLS)
    return np.concatenate(
        [precision, precision @ weights[..., None], error_sum, variance], axis=None
    )
