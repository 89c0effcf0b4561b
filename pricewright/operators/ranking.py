"""Row numbers and running totals within groups of any size.

A window function processes each group in a single task. Unless the input is known to fit in one task,
it is range-partitioned by the sort order instead. Partitions are processed independently and combined
using a small table of offsets, so even a heavily skewed group uses the whole cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.sql import quoted
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    checkpoint_with_size,
    get_max_task_rows,
)

# Beyond one partition per core, partitions grow to this multiple of the single-task limit before more are added.
_RANGE_GROWTH = 16


def fits_one_task(table: SizedCheckpoint) -> bool:
    """Return whether the table's measured row count is small enough to sort in a single task."""
    return table.n_rows <= get_max_task_rows(table.frame.sparkSession)


def partition_by_range(
    table: SizedCheckpoint,
    order_by: Sequence[str | Column],
    partition_column: str = "_range",
) -> DataFrame:
    """Sort the rows into similarly sized range partitions and add the partition ID as `partition_column`.

    Spark resamples the range boundaries in every job, so materialize the result before reading it twice.
    """
    spark = table.frame.sparkSession
    n_tasks = math.ceil(table.n_rows / get_max_task_rows(spark))
    n_partitions = max(
        2, spark.sparkContext.defaultParallelism, math.ceil(n_tasks / _RANGE_GROWTH)
    )
    partitioned_df = table.frame.repartitionByRange(
        n_partitions, *order_by
    ).sortWithinPartitions(*order_by)
    return partitioned_df.withColumn(partition_column, F.spark_partition_id())


def row_numbers(
    table: SizedCheckpoint, groups: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `position` (the 1-based row number within each group) and `group_size`. `order_by` must have no ties."""
    if fits_one_task(table):
        totals_df = _add_windowed_totals(
            table.frame.coalesce(1).selectExpr("*", "1L AS _n"),
            groups,
            order_by,
            ["_n"],
        )
    else:
        partitioned_df = partition_by_range(table, [*quoted(groups), *order_by])
        # monotonically_increasing_id() is consecutive within a partition.
        numbered_df = partitioned_df.selectExpr(
            "*", "1L AS _n", "monotonically_increasing_id() AS _n_so_far"
        )
        totals_df = _add_range_offsets(numbered_df, groups, ["_n"])
    return totals_df.selectExpr(
        *quoted(table.frame.columns),
        "_n_before + 1 AS position",
        "_n_total AS group_size",
    )


def add_running_totals(
    table: SizedCheckpoint,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """For each weight column `w`, add `w_before` (sum of the group's preceding rows) and `w_total` (group sum).

    `order_by` must have no ties. Weights must be non-null, non-negative counts.
    """
    if fits_one_task(table):
        return _add_windowed_totals(table.frame.coalesce(1), groups, order_by, weights)

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows are already partitioned and sorted; a window function would shuffle and sort them again.
        running_totals = dict.fromkeys(weights, 0)
        for batch in batches:
            for weight in weights:
                sums = np.cumsum(
                    np.append(running_totals[weight], batch[weight].to_numpy())
                )
                batch, running_totals[weight] = (
                    batch.append_column(f"{weight}_so_far", pa.array(sums[:-1])),
                    sums[-1],
                )
            yield batch

    partitioned_df = partition_by_range(table, [*quoted(groups), *order_by])
    schema = partitioned_df.selectExpr(
        "*", *(f"bigint({weight}) AS {weight}_so_far" for weight in weights)
    ).schema
    return _add_range_offsets(
        partitioned_df.mapInArrow(add_prefix_sums, schema), groups, weights
    )


def get_top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows of each group by the SQL sort order `order_by`, numbered in `position`.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at most
    `n` rows per group.
    """
    window = f"PARTITION BY {', '.join(quoted(groups))} ORDER BY {order_by}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS position").filter(
        f"position <= {n}"
    )


def _add_range_offsets(
    partitioned_df: DataFrame, groups: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Convert each weight's per-partition prefix sum, `w_so_far`, into per-group `w_before` and `w_total`."""
    checkpointed_df = checkpoint(partitioned_df)
    agg_exprs = {f"{w}_run": f"sum({w})" for w in weights} | {
        f"{w}_first": f"min({w}_so_far)" for w in weights
    }
    join_keys = ["_range", *groups]
    offsets_df = _add_windowed_totals(
        aggregate(checkpointed_df, join_keys, agg_exprs),
        groups,
        ["_range"],
        [f"{w}_run" for w in weights],
    )
    temp_columns = {"_range", *(f"{w}_so_far" for w in weights)}
    return join_lookup(
        checkpointed_df, checkpoint_with_size(offsets_df), join_keys
    ).selectExpr(
        *quoted(
            column for column in partitioned_df.columns if column not in temp_columns
        ),
        *(f"{w}_run_before + ({w}_so_far - {w}_first) AS {w}_before" for w in weights),
        *(f"{w}_run_total AS {w}_total" for w in weights),
    )


def _add_windowed_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*quoted(groups)).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {w: F.expr(f"sum({w})") for w in weights}
    zero = F.lit(0)
    prefix_sums = {
        f"{w}_before": F.coalesce(expr.over(preceding_window), zero)
        for w, expr in sum_exprs.items()
    }
    return df.withColumns(
        prefix_sums
        | {f"{w}_total": expr.over(full_window) for w, expr in sum_exprs.items()}
    )
