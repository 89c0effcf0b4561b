"""Deterministic global shuffle into equal shards, using a Feistel permutation of row numbers in Spark SQL."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.sql import quoted
from pricewright.llm.rows import with_columns_evaluated_once, pack_row, unpack_row
from pricewright.operators.ranking import row_numbers
from pricewright.runtime import checkpoint, checkpoint_with_size, get_max_task_rows

_FEISTEL_ROUNDS = 6
# Rows are numbered within 2^16 hash ranges, which also bounds the size of the offset table.
_RANGE_BITS = 16
# Only duplicates of a single row can skew a range to this multiple of the mean size.
_SKEW_FACTOR = 4
_SORT_COLUMNS = ["hash", "doc_id", "rest"]


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `position` in a seeded shuffle, its resulting `shard`, and its `slot` within that shard.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on the ids,
    texts and seed, not on partitioning or input order. Null ids and texts are treated as regular values.
    Ties on id and text are broken by a hash of the other columns, and duplicate rows get distinct positions.

    One scan counts the rows per hash range and one shuffle numbers them. Hashing both id and text prevents
    skew from a frequent value in either column. A range skewed by duplicate rows is split across multiple
    tasks without changing the result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    non_text_cols = F.struct(
        *quoted(name for name in docs.columns if name.lower() != "text")
    )
    packed_df = pack_row(
        docs,
        doc_id="doc_id",
        hash="xxhash64(doc_id, text)",
        rest=F.xxhash64(non_text_cols.cast("string")),
    )
    numbered_df, n_rows = _with_row_numbers(
        packed_df.withColumn("range", F.shiftright("hash", 64 - _RANGE_BITS))
    )
    permuted_df = with_columns_evaluated_once(
        numbered_df, position=permute_index(F.col("number"), n_rows, seed)
    )
    return unpack_row(
        permuted_df,
        "position",
        shard=f"int(position % {n_shards})",
        slot=f"position div {n_shards}",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned into `shard=N` directories. Reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, n: int, seed: int) -> Column:
    """Map `index` through a seeded pseudo-random permutation of 0 to `n - 1`.

    The Feistel network's domain size is the smallest perfect square that is at least `n`. Out-of-range
    results are re-encrypted until they are in range (cycle walking). No value is visited twice, so the
    number of steps is at most the number of out-of-range values in the domain.
    """
    radix = math.isqrt(max(n, 1) - 1) + 1

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(radix))
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(value: Column, _step: Column) -> Column:
        return F.when(value < n, value).otherwise(encrypt(value))

    permuted = encrypt(index.cast("long"))
    steps = F.sequence(F.lit(0), F.lit(radix * radix - n))
    return F.when(permuted < n, permuted).otherwise(
        F.aggregate(steps, permuted, cycle_walk)
    )


def _with_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based `number` ordered by `hash`, and the total row count."""
    counts_df = checkpoint(df.groupBy("range").count())
    n_rows, max_range_size = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    offsets_df = counts_df.coalesce(1).selectExpr(
        "*", "sum(count) OVER (ORDER BY range) - count AS first"
    )
    df = df.join(F.broadcast(offsets_df), "range")

    skew_threshold = max(
        get_max_task_rows(df.sparkSession), _SKEW_FACTOR * n_rows >> _RANGE_BITS
    )
    position_in_range = F.row_number().over(
        Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
    )
    ranked_df = df.filter(F.col("count") <= skew_threshold).withColumn(
        "position", position_in_range
    )
    if max_range_size > skew_threshold:
        skewed_rows = checkpoint_with_size(
            df.filter(F.col("count") > skew_threshold).withColumn(
                "repeat", F.monotonically_increasing_id()
            )
        )
        ranked_df = ranked_df.union(
            row_numbers(skewed_rows, ["range"], [*_SORT_COLUMNS, "repeat"]).select(
                ranked_df.columns
            )
        )
    return ranked_df.selectExpr("row", "first + position - 1 AS number"), n_rows
