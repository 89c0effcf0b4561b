"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.rows import pack_row, unpack_row
from pricewright.llm.words import split_into_words
from pricewright.operators.lookup import join_lookup, shuffle_join_lookup
from pricewright.runtime import SizedCheckpoint, checkpoint, checkpoint_with_size

_UNIT_KEY = ["source", "doc_id", "hash"]
# With two constraints, the flight phase leaves at most two undecided sampling units per block.
_LEFT_OVER = 2
_ROUNDING_TOLERANCE = 1e-9


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_size: int = 1024,
) -> DataFrame:
    """Sample the number of `copies` of each document so that every source meets its target word count.

    `weights` has the columns `source` and `weight`. A budget of `budget_share` times the total word count is
    allocated by weight. Each `target` is capped at `max_repeats` times its `source_size`, and the excess is
    redistributed. A document's `size` is its word count. Its expected number of copies is `target / source_size`,
    rounded up or down so that its source stays on target for both word count and document count.

    Rounding runs in blocks of about `block_size` documents from one source. Undecided documents carry over to
    the next level's blocks, so a source of any size is distributed across the cluster, and only its last
    two documents are rounded without balancing. Sampling is seeded from hashes, so results are deterministic.

    A null source is treated as a separate source, and null text has size 0. A source with no positive weight
    or no words gets no copies. Duplicate rows (same source, id and text) are sampled as one unit.
    """
    if block_size <= 2 * _LEFT_OVER:
        raise ValueError(f"A block must hold more than {2 * _LEFT_OVER} documents")
    packed = pack_row(
        docs,
        source="source",
        doc_id="doc_id",
        hash=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    grouped = packed.groupBy(
        *_UNIT_KEY, F.size(split_into_words("row.text")).cast("long").alias("size")
    )
    units = checkpoint(grouped.agg(F.count("*").alias("n_rows")))
    sources = _source_targets(units, weights, budget_share, max_repeats)
    sampling_rate_sql = (
        f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})"
    )
    undecided = join_lookup(units, sources, ["source"]).withColumn(
        "copies", F.expr(sampling_rate_sql)
    )

    decided = []
    for n_blocks in _blocks_per_level(
        sources.frame.agg(F.max("n_units")).first()[0] or 0, block_size
    ):
        assigned = undecided.withColumns(
            {
                "block": F.expr(f"pmod(hash, {n_blocks})"),
                "lands": F.expr(f"{n_blocks} = 1"),
            }
        )
        balanced = checkpoint(
            assigned.groupBy("source", "block").applyInArrow(
                _balance_block, assigned.schema
            )
        )
        decided.append(balanced.filter("copies = floor(copies)"))
        undecided = balanced.filter("copies != floor(copies)")

    copy_counts = reduce(DataFrame.union, decided).selectExpr(
        *_UNIT_KEY, "size", "source_size", "target", "int(copies) AS copies"
    )
    return unpack_row(
        shuffle_join_lookup(packed, copy_counts, _UNIT_KEY, salted=False),
        "size",
        "source_size",
        "target",
        "copies",
    )


def explode_copies(sampled: DataFrame) -> DataFrame:
    """Repeat each row of the `sample_mix` output `copies` times, adding a zero-based `copy` index."""
    packed = pack_row(sampled, copies="copies").filter("copies > 0")
    return unpack_row(
        packed.withColumn("copy", F.expr("explode(sequence(0, copies - 1))")), "copy"
    )


def _source_targets(
    units: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> SizedCheckpoint:
    """Return one row per source with `n_units`, `source_size` and `target`.

    Each iteration redistributes the remaining budget among uncapped sources, until no more sources hit their cap.
    """
    sizes = units.groupBy("source").agg(
        F.expr("count(1) AS n_units"), F.expr("sum(size * n_rows) AS source_size")
    )
    valid_weights = checkpoint_with_size(
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.sum("weight").alias("w"))
    )
    sources = checkpoint(
        join_lookup(sizes, valid_weights, ["source"]).withColumn(
            "w", F.expr("coalesce(double(w), 0)")
        )
    )
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = F.col("w") * words_per_weight > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("w"))))
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return checkpoint_with_size(
                sources.withColumn(
                    "target", F.least(F.col("w") * words_per_weight, cap)
                ).drop("w")
            )
        words_per_weight = next_words_per_weight


def _blocks_per_level(max_units: int, block_size: int) -> list[str]:
    """Return a SQL expression per level for a source's block count. The last level has one block per source."""
    units_per_block = [block_size]
    while units_per_block[-1] < max_units:
        units_per_block.append(units_per_block[-1] * (block_size // _LEFT_OVER))
    return [f"ceil(n_units / {units})" for units in units_per_block]


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("hash", "ascending")])
    probs, whole_copies = np.modf(block["copies"].to_numpy())
    doc_counts = block["n_rows"].to_numpy()
    constraints = np.stack([block["size"].to_numpy() * doc_counts, doc_counts])
    rng = np.random.default_rng(block["hash"].to_numpy().view(np.uint64))
    # The landing phase reruns the flight phase, dropping one constraint at a time, starting with document count.
    for n_constraints in (2, 1, 0) if block["lands"][0].as_py() else (2,):
        probs = cube_flight_phase(probs, constraints[:n_constraints], rng)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(whole_copies + probs)
    )


def cube_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1, except at most one per constraint, preserving `constraints @ probs`.

    Each step perturbs the first undecided unit and adjusts the others by projecting the perturbation onto the
    null space of the constraints. It moves forward or backward to a face of the unit cube, with probabilities that
    preserve each unit's expectation. Ordering the largest units first leaves small ones for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > len(
        constraints
    ):
        p = probs[undecided]
        std = np.sqrt(p * (1 - p))
        basis = np.linalg.qr((constraints[:, undecided] * std).T).Q
        pivot = np.argmax(
            np.square(basis[: len(constraints) + 1]).sum(axis=1)
            < 1 - _ROUNDING_TOLERANCE
        )
        direction = -basis @ basis[pivot]
        direction[pivot] += 1
        direction *= std
        to_one = direction / (1 - p)
        to_zero = -direction / p
        forward_step = 1 / np.maximum(to_one, to_zero).max()
        back_step = -1 / np.minimum(to_one, to_zero).min()
        p += direction * (
            forward_step
            if rng.random() * (forward_step + back_step) < back_step
            else -back_step
        )
        probs[undecided] = np.where(
            (p > _ROUNDING_TOLERANCE) & (p < 1 - _ROUNDING_TOLERANCE), p, p > 0.5
        )
    return probs
