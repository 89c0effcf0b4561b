"""Many-to-one joins that handle skewed keys and large lookup tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import all_of, quote, quoted
from pricewright.runtime import SizedCheckpoint, get_broadcast_threshold

# Keys are counted by hash bucket, so hot key detection never aggregates more than this many groups.
_HASH_BUCKETS = 1 << 16
_MAX_HOT_BUCKETS = 512


def join_lookup(
    df: DataFrame, lookup: SizedCheckpoint, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to `lookup`, which must have at most one row per key.

    Join keys must have the same types on both sides. The join is null-safe, and unmatched rows get
    nulls. A lookup within the broadcast threshold is broadcast; a larger one uses a shuffle join.
    """
    if lookup.n_bytes > get_broadcast_threshold(df.sparkSession):
        return shuffle_join_lookup(
            df, lookup.frame, join_keys, salted=not df.isStreaming
        )
    right_df, right_keys, conditions = _alias_join_keys(lookup.frame, join_keys)
    return df.join(F.broadcast(right_df), F.expr(all_of(conditions)), "left").drop(
        *right_keys
    )


def shuffle_join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salted: bool = True
) -> DataFrame:
    """Join like `join_lookup`, using a sort-merge join for a lookup table that grows with the input.

    If `salted` is set, an extra pass counts the keys, and each hot key is salted across a number of tasks
    proportional to its share of the rows.
    """
    right_df, right_keys, conditions = _alias_join_keys(lookup_df, join_keys)
    if salt_factors := salted and _compute_salt_factors(df, join_keys):
        df = df.selectExpr(
            "*",
            f"pmod(spark_partition_id(), {_salt_factor_expr(salt_factors, join_keys)}) AS _salt",
        )
        right_df = right_df.selectExpr(
            "*",
            f"explode(sequence(0, {_salt_factor_expr(salt_factors, right_keys)} - 1)) AS _copy",
        )
        conditions.append("_salt = _copy")
    return df.join(right_df.hint("merge"), F.expr(all_of(conditions)), "left").drop(
        *right_keys, "_salt", "_copy"
    )


def _alias_join_keys(
    lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, list[str], list[str]]:
    """Return the lookup with aliased join keys, the aliases, and the null-safe join conditions."""
    aliases = [f"_key{index}" for index in range(len(join_keys))]
    conditions = [f"{quote(key)} <=> {alias}" for key, alias in zip(join_keys, aliases)]
    return (
        lookup_df.withColumnsRenamed(dict(zip(join_keys, aliases))),
        aliases,
        conditions,
    )


def _hash_bucket_expr(join_keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(quoted(join_keys))}), {_HASH_BUCKETS})"


def _compute_salt_factors(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return the salt factor for each hash bucket that exceeds one task's fair share of the rows."""
    bucket_counts = dict(
        df.groupBy(F.expr(_hash_bucket_expr(join_keys))).count().collect()
    )
    n_rows = sum(bucket_counts.values())
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = n_rows / min(n_partitions, _MAX_HOT_BUCKETS)
    return {
        bucket: math.ceil(2 * n_partitions * n / n_rows)
        for bucket, n in bucket_counts.items()
        if n > skew_threshold
    }


def _salt_factor_expr(salt_factors: dict[int, int], join_keys: Sequence[str]) -> str:
    entries = ", ".join(
        f"{bucket}L, {factor}" for bucket, factor in salt_factors.items()
    )
    return (
        f"coalesce(try_element_at(map({entries}), {_hash_bucket_expr(join_keys)}), 1)"
    )
