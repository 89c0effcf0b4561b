"""Deterministic train/test splits and cross-validation folds with exact sizes.

Rows are sampled by a seeded hash of their unique key, so results do not depend on partitioning or
task retries. An exact split size only requires the hash at the cutoff: row counts per hash bucket
identify the bucket containing it, and only that bucket is sorted. The full table is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from pricewright.functions.columns import column_type, as_comparable
from pricewright.functions.sql import literal, quote, total
from pricewright.operators.frames import aggregate, with_expressions
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import row_numbers, add_running_totals
from pricewright.runtime import SizedCheckpoint, checkpoint_with_size

# Helper column added by a stratified split and referenced by its test predicate.
CUTOFF = "_cutoff"

_KEY_BUCKET_BITS = 10


def random_split_expr(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> str:
    """Return a SQL predicate that randomly selects exactly ceil(n * test_fraction) rows of `df`."""
    n_rows = df.count()
    cutoffs = _collect_hashes_by_rank(
        df, _seeded_hash_expr(key, seed), n_rows, [_test_size(n_rows, test_fraction)]
    )
    return (
        f"({_seeded_hash_expr(key, seed)} <= {literal(cutoffs[0])})"
        if cutoffs
        else "FALSE"
    )


def add_split(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    stratify: str | None = None,
) -> DataFrame:
    """Add a `split` column: 'test' for exactly ceil(n * test_fraction) rows and 'train' for the rest.

    With `stratify`, each value of that column, including null, is split proportionally to within one row.
    """
    split_df, is_test = build_holdout_split(df, key, test_fraction, seed, stratify)
    return with_expressions(split_df, {"split": split_name_expr(is_test)}).drop(CUTOFF)


def build_holdout_split(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    stratify: str | None = None,
    among: str = "TRUE",
) -> tuple[DataFrame, str]:
    """Return a DataFrame and a predicate that holds out ceil(n * test_fraction) of the n rows matching `among`.

    The DataFrame is `df`, with the `CUTOFF` column added if the split is stratified.
    """
    if stratify is None:
        return df, random_split_expr(df.filter(among), key, test_fraction, seed)
    strata_df = df.selectExpr("*", f"{as_comparable(df, stratify)} AS _stratum")
    cutoffs = _compute_stratum_cutoffs(
        strata_df.filter(among), _seeded_hash_expr(key, seed), test_fraction
    )
    return (
        join_lookup(strata_df, cutoffs, ["_stratum"]).drop("_stratum"),
        f"({_seeded_hash_expr(key, seed)} <= {CUTOFF})",
    )


def split_name_expr(is_test: str) -> str:
    """Return a SQL expression that is 'test' where `is_test` is true and 'train' otherwise."""
    return f"IF({is_test}, 'test', 'train')"


def consecutive_fold_expr(df: DataFrame, key: str, n_folds: int = 5) -> str:
    """Return a SQL expression that assigns rows to contiguous, equal-sized folds in `key` order.

    Fold boundaries are found by counting for integer keys. Other key types require a sort.
    """
    if isinstance(column_type(df, key), IntegralType):
        return _fold_index_expr(
            quote(key),
            _find_fold_boundary_keys(
                df.selectExpr(f"bigint({quote(key)}) AS key"), n_folds
            ),
        )
    keys = checkpoint_with_size(df.selectExpr(f"{quote(key)} AS key"))
    boundaries = literal(_compute_fold_boundaries(keys.n_rows, n_folds))
    boundary_df = row_numbers(keys, [], ["key"]).filter(
        f"array_contains({boundaries}, position)"
    )
    return _fold_index_expr(quote(key), [row.key for row in boundary_df.collect()])


def shuffled_fold_expr(
    df: DataFrame, key: str, n_folds: int = 5, seed: int = 42
) -> str:
    """Return a SQL expression that randomly assigns rows to equal-sized folds."""
    n_rows = df.count()
    # Rehash so the folds are independent of a train/test split that uses the same seed.
    hash_expr = f"xxhash64({_seeded_hash_expr(key, seed)})"
    return _fold_index_expr(
        hash_expr,
        _collect_hashes_by_rank(
            df, hash_expr, n_rows, _compute_fold_boundaries(n_rows, n_folds)
        ),
    )


def uniform_random_expr(key: str, seed: int) -> str:
    """Return a SQL expression for a reproducible uniform random number in [0, 1) per key."""
    return (
        f"(shiftrightunsigned({_seeded_hash_expr(key, seed)}, 11) / {literal(2.0**53)})"
    )


def bootstrap_weight_expr(key: str, seed: int) -> str:
    """Return a SQL expression for a row's count in a bootstrap sample, distributed as Poisson(1)."""
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return _fold_index_expr(uniform_random_expr(key, seed), list(poisson_cdf))


def _seeded_hash_expr(key: str, seed: int) -> str:
    return f"xxhash64({literal(seed)}, {quote(key)})"


def _test_size(n_rows: int, test_fraction: float) -> int:
    if not 0 < test_fraction < 1:
        raise ValueError("test_share must lie strictly between 0 and 1")
    return math.ceil(n_rows * Fraction(str(test_fraction)))


def _compute_fold_boundaries(n_rows: int, n_folds: int) -> list[int]:
    """Return the end position of every fold except the last. Remainder rows go to the first folds."""
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]


def _find_fold_boundary_keys(keys_df: DataFrame, n_folds: int) -> list[int]:
    """Find the maximum key of every fold except the last, narrowing each search range about 1000x per scan."""
    n_rows, min_key, max_key = keys_df.selectExpr(
        "count(key)", "min(key)", "max(key)"
    ).first()
    searches = [
        (min_key, max_key, rank)
        for rank in _compute_fold_boundaries(n_rows, n_folds)
        if rank
    ]
    while ranges := {(low, high) for low, high, _ in searches if low < high}:
        cases = (
            f"WHEN key BETWEEN {literal(low)} AND {literal(high)} THEN array({literal(low)}, "
            f"shiftright(key, {max((high - low).bit_length() - _KEY_BUCKET_BITS, 0)}))"
            for low, high in ranges
        )
        bucketed_df = keys_df.selectExpr(
            "key", f"CASE {' '.join(cases)} END AS bucket"
        ).filter("bucket IS NOT NULL")
        bucket_stats_df = aggregate(
            bucketed_df,
            ["bucket"],
            {"low": "min(key)", "high": "max(key)", "n": "count(1)"},
        )
        buckets = sorted(bucket_stats_df.drop("bucket").collect())
        searches = [_narrow_key_range(*search, buckets) for search in searches]
    return [low for low, _, _ in searches]


def _narrow_key_range(
    low: int, high: int, rank: int, buckets: Sequence[tuple[int, int, int]]
) -> tuple[int, int, int]:
    """Return the bounds of the bucket containing the range's key at `rank`, and its rank within that bucket."""
    for bucket_min, bucket_max, n in buckets:
        if low <= bucket_min <= high:
            if rank <= n:
                return bucket_min, bucket_max, rank
            rank -= n
    return low, high, rank


def _fold_index_expr(value: str, cutoffs: Sequence[Any]) -> str:
    return total([f"int({value} > {literal(cutoff)})" for cutoff in cutoffs])


def _in_buckets(
    df: DataFrame, hash_expr: str, n_rows: int, strata: Sequence[str]
) -> tuple[DataFrame, SizedCheckpoint]:
    """Bucket the hashes by their leading bits and return them with the row counts per stratum and bucket."""
    bits = min(16, max(1, n_rows.bit_length() // 2))
    hashes_df = df.selectExpr(
        *strata,
        f"{hash_expr} AS draw",
        f"shiftright({hash_expr}, {64 - bits}) AS bucket",
    )
    return hashes_df, checkpoint_with_size(
        aggregate(hashes_df, [*strata, "bucket"], {"n": "count(1)"})
    )


def _select_hashes_by_rank(
    hashes_df: DataFrame, buckets_df: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Select each stratum's hashes at the ranks in the `positions` column, using cumulative bucket counts."""
    bucket_keys = [*strata, "bucket"]
    local_ranks_expr = "filter(transform(positions, p -> p - n_before), p -> p >= 1 AND p <= n) AS wanted"
    boundaries = checkpoint_with_size(
        buckets_df.selectExpr(*bucket_keys, local_ranks_expr).filter("size(wanted) > 0")
    )
    return (
        join_lookup(hashes_df, boundaries, bucket_keys)
        .filter("wanted IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY draw) AS place",
        )
        .filter("array_contains(wanted, place)")
    )


def _collect_hashes_by_rank(
    df: DataFrame, hash_expr: str, n_rows: int, ranks: Sequence[int]
) -> list[int]:
    hashes_df, buckets = _in_buckets(df, hash_expr, n_rows, [])
    cumulative_df = add_running_totals(buckets, [], ["bucket"], ["n"]).selectExpr(
        "*", f"{literal(ranks)} AS positions"
    )
    return [
        row.draw
        for row in _select_hashes_by_rank(hashes_df, cumulative_df, []).collect()
    ]


def _compute_stratum_cutoffs(
    df: DataFrame, hash_expr: str, test_fraction: float
) -> SizedCheckpoint:
    """Compute the maximum test-set hash for each stratum.

    Flooring the cumulative allocation, rather than each stratum's, makes the quotas sum to the test size.
    """
    n_rows, strata = df.count(), ["_stratum"]
    hashes_df, buckets = _in_buckets(df, hash_expr, n_rows, strata)
    sizes_df = add_running_totals(
        checkpoint_with_size(aggregate(buckets.frame, strata, {"n": "sum(n)"})),
        [],
        strata,
        ["n"],
    )
    ratio_sql = (
        f"{literal(_test_size(n_rows, test_fraction))} DIV {literal(max(n_rows, 1))}"
    )
    quota_expr = f"CAST(n_before + n AS DECIMAL(18)) * {ratio_sql} - CAST(n_before AS DECIMAL(18)) * {ratio_sql}"
    quotas = checkpoint_with_size(
        sizes_df.selectExpr(*strata, f"array({quota_expr}) AS positions")
    )
    cumulative_df = join_lookup(
        add_running_totals(buckets, strata, ["bucket"], ["n"]), quotas, strata
    )
    return checkpoint_with_size(
        _select_hashes_by_rank(hashes_df, cumulative_df, strata).selectExpr(
            *strata, "draw AS _cutoff"
        )
    )
