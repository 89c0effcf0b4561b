"""Bootstrap samples for a random forest, aggregated to a total weight and weighted label sum per cell.

Each row is sampled independently for each tree. Totals for large cells are precomputed, so the cost of each
training pass scales with cells rather than rows. Small cells are cheaper to resample on demand.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.models.nodes import gather
from pricewright.runtime import checkpoint

# Inverse CDF lookup table for Poisson(1), which maps 16 random bits to a row's bootstrap weight.
_POISSON = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
# A cell's totals are precomputed only if they fit within this per-row storage budget.
_STORED_BYTES_PER_ROW = 32
_BYTES_PER_TREE = 16


def checkpoint_bootstrap_blocks(
    blocks_df: DataFrame, n_trees: int, seed: int
) -> DataFrame:
    """Convert each shard's `BinnedRows` blocks to the format `compute_bootstrap_totals` reads, and checkpoint them.

    `labels` keeps only each cell's first label. Multi-row cells are listed under `small` or `large`.
    """
    return checkpoint(
        blocks_df.mapInArrow(
            partial(_build_bootstrap_blocks, n_trees, seed % (1 << 64)),
            blocks_df.schema,
        )
    )


def compute_bootstrap_totals(
    block: Mapping[str, Any], tree_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's total bootstrap weight and weighted label sum for one tree."""
    bits = _generate_random_bits(block, tree_index)
    small_cells = block["small"]
    large_cells = block["large"]
    weights = _get_poisson_weights(bits, block["starts"])
    label_sums = weights * block["labels"]
    weights[small_cells["cells"]], label_sums[small_cells["cells"]] = (
        _compute_weighted_totals(small_cells, bits)
    )
    weights[large_cells["cells"]], label_sums[large_cells["cells"]] = large_cells[
        "totals"
    ][tree_index]
    return weights, label_sums


def _build_bootstrap_blocks(
    n_trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        pickle.loads(blob.as_buffer()) for batch in batches for blob in batch["block"]
    ):
        labels, offsets = block["labels"], block["starts"]
        sizes = np.diff(offsets, append=len(labels))
        is_large = (sizes > 1) & (
            sizes * _STORED_BYTES_PER_ROW >= n_trees * _BYTES_PER_TREE
        )
        large_cells, small_cells = _select_cell_rows(
            is_large, sizes, labels
        ), _select_cell_rows((sizes > 1) & ~is_large, sizes, labels)
        block |= {
            "seed": seed,
            "n_rows": len(labels),
            "labels": labels[offsets],
            "small": small_cells,
        }
        totals = np.array(
            [
                _compute_weighted_totals(
                    large_cells, _generate_random_bits(block, tree_index)
                )
                for tree_index in range(n_trees)
            ]
        )
        block["large"] = {"cells": large_cells["cells"], "totals": totals}
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _select_cell_rows(
    cell_mask: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the selected `cells`, their `rows` and `labels`, and each cell's offset into those rows (`starts`)."""
    row_indices = np.flatnonzero(np.repeat(cell_mask, sizes))
    selected_sizes = sizes[cell_mask]
    return {
        "cells": np.flatnonzero(cell_mask),
        "rows": row_indices,
        "labels": labels[row_indices],
        "starts": selected_sizes.cumsum() - selected_sizes,
    }


def _generate_random_bits(block: Mapping[str, Any], tree_index: int) -> np.ndarray:
    return (
        np.random.PCG64([block["seed"], tree_index, *block["salt"]])
        .random_raw(block["n_rows"] // 4 + 1)
        .view("<u2")
    )


def _get_poisson_weights(bits: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    return gather(_POISSON, gather(bits, row_indices)).astype(float)


def _compute_weighted_totals(
    cells: Mapping[str, np.ndarray], bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = _get_poisson_weights(bits, cells["rows"])
    return np.add.reduceat(weights, cells["starts"]), np.add.reduceat(
        weights * cells["labels"], cells["starts"]
    )
