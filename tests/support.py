"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import importlib
import inspect
import json
import math
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright import queries
from pricewright.models.base import TrainingSet
from pricewright.runtime import create_small_dataframe
from pricewright.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name != "inputs"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from tuples, using three partitions to exercise merging of partial results."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(3)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def to_pandas(df: DataFrame, index: str | list[str]) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by the given columns."""
    return df.toArrow().to_pandas().set_index(index).sort_index()


def make_training_set(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> TrainingSet:
    """Build a training set keyed by row number."""
    rows = zip(range(len(labels)), features.tolist(), labels.astype(float).tolist())
    return TrainingSet(
        frame(spark, "key bigint, features array<double>, label double", rows),
        features.shape[1],
    )


def read_json(path: Path) -> Any:
    """Read and parse a JSON file."""
    return json.loads(path.read_text(encoding="utf-8"))


def load(data_dir: str | Path, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing missing and infinite numbers with NaN."""
    return (
        pq.read_table(f"{data_dir}/{table}.parquet")
        .to_pandas()
        .replace([INF, -INF], NAN)
    )


def write_rows(
    output_dir: Path, table: str, rows: list[dict], like: str | Path
) -> None:
    """Write rows to `<table>.parquet`, using the schema of the same table in the `like` directory."""
    schema = pq.read_schema(f"{like}/{table}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / f"{table}.parquet",
        row_group_size=100,
    )


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order; floats may differ by `tolerance`, relatively or in the last rounded digit."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1.5 * tolerance
        )
    return actual == expected
