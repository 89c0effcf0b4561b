"""Sessions, size limits, checkpoints and concurrent job submission."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.functions.sql import quote

TASK_ROWS_SETTING = "spark.pricewright.taskRows"
BROADCAST_BYTES_SETTING = "spark.pricewright.broadcastBytes"
OUTPUT_ROOT_SETTING = "spark.pricewright.outputDir"

# Exceptions raised by malformed requests or failed Spark jobs; batch jobs record these and continue.
JOB_ERRORS = (
    ValueError,
    TypeError,
    LookupError,
    AttributeError,
    PySparkException,
    Py4JJavaError,
)

_MAX_CONCURRENT_JOBS = 8
_ROW_OVERHEAD_BYTES = 32
_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings come from spark-submit and the cluster defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("pricewright").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to rank in one task; larger inputs are range-partitioned."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))


def choose_partition_count(
    spark: SparkSession, n_rows: int, smallest: int, largest: int
) -> int:
    """Return a partition count near the default parallelism, targeting `smallest` to `largest` rows each."""
    target_parallelism = min(spark.sparkContext.defaultParallelism, n_rows // smallest)
    return max(1, target_parallelism, math.ceil(n_rows / largest))


def ensure_parallelism(
    df: DataFrame, n_rows: int, keys: Sequence[str], rows_per_task: int = 5_000
) -> DataFrame:
    """Repartition a scan or checkpoint before expensive work if it would otherwise leave most cores idle.

    Large tables already have more partitions than cores and are returned unchanged.
    """
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // rows_per_task
    )
    if target_partitions > 1 and 2 * df.rdd.getNumPartitions() <= target_partitions:
        return checkpoint(df.repartition(target_partitions, *keys))
    return df


def get_output_root(spark: SparkSession) -> str:
    """Return the default root directory for job tables, models and streaming state."""
    return spark.conf.get(OUTPUT_ROOT_SETTING, None) or _get_warehouse_path(
        spark, "runs"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if unset.

    Prefers `spark.checkpoint.dir`, then the active directory, then the warehouse (must be non-local on a cluster).
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if checkpoint_dir is None:
            checkpoint_dir = _get_warehouse_path(spark, "checkpoints")
            if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_warehouse_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pricewright/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss.

    Shuffle files are cleaned up immediately; Spark would otherwise keep them until the next garbage collection.
    """
    get_checkpoint_dir(df.sparkSession)
    projected_df = df.select("*")
    checkpointed_df = projected_df.checkpoint()
    projected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def collect(df: DataFrame) -> list[Row]:
    """Collect a small result to the driver and, like `checkpoint`, clean up its shuffle files immediately."""
    rows = df.collect()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return rows


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its measured size, which lets operators pick a safe strategy."""

    frame: DataFrame
    n_rows: int
    n_bytes: int


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint `df`, computing its row count and estimated size in bytes in the same pass."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.schema)
    variable_size_exprs = [
        f"coalesce({size_expr}, 0)"
        for size_expr in map(_variable_size_expr, df.schema)
        if size_expr
    ]
    row_size_expr = " + ".join([f"{fixed_bytes}L", *variable_size_exprs])
    observation = Observation()
    metric_exprs = [
        F.expr("count(1) AS n_rows"),
        F.expr(f"sum({row_size_expr}) AS n_bytes"),
    ]
    checkpointed_df = checkpoint(df.observe(observation, *metric_exprs))
    # The observation is empty if Spark optimises it away or drops the event; fall back to aggregating the checkpoint.
    metrics = observation.get or checkpointed_df.agg(*metric_exprs).first()
    return SizedCheckpoint(checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def _variable_size_expr(field: StructField) -> str | None:
    name = quote(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 * array_size({name})"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"octet_length(to_json({name}))"
    return None


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of aggregated results. Missing keys become null; extra keys are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def describe_error(error: Exception) -> str:
    """Return the exception type and the first line of its message, for use in reports."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return f"{type(error).__name__}: {message.strip().partition('\n')[0]}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
