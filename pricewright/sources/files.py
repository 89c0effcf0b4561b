"""Loading user-supplied CSV or Parquet tables and normalising their column names."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import require_columns
from pricewright.functions.numbers import parse_number
from pricewright.functions.sql import aliased, array, literal, quote, quoted
from pricewright.operators.steps import require_choice
from pricewright.runtime import checkpoint
from pricewright.sources.folders import Folder

FORMATS = ("csv", "parquet")
# Strings treated as null in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Exported index columns are named "Unnamed: 0" or have an empty name.
INDEX_COLUMN_MARKER = "Unnamed"

_PARQUET_MAGIC = b"PAR1"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def load_table(
    spark: SparkSession, source: str | DataFrame, file_format: str | None = None
) -> DataFrame:
    """Load a file, folder or DataFrame and normalise column names. The format defaults to that of the first file."""
    if isinstance(source, DataFrame):
        return clean_column_names(source)
    file_format = file_format or _detect_format(spark, str(source))
    require_choice("format", file_format, FORMATS)
    return (
        read_csv(spark, str(source))
        if file_format == "csv"
        else clean_column_names(spark.read.parquet(str(source)))
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files and union them by the normalised column names in each file's header.

    Multiline files (with quoted line breaks) are detected and read in one task each; all others are splittable.
    Malformed quoting or a field count that differs from the header raises ValueError. Missing columns are filled
    with null. Without a `schema`, each column gets the narrowest type that fits all its values. Spark's schema
    inference supports only one null token, so a single "NA" would turn a numeric column into a string column.
    """
    raw_dfs = [
        _read_raw_csv(spark, files, multi_line)
        for (_, multi_line), files in _group_files_by_layout(spark, path).items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(clean_column_names, raw_dfs),
    )
    combined_df = combined_df.selectExpr(
        *aliased({name: missing_to_null(quote(name)) for name in combined_df.columns})
    )
    try:
        for raw_df in raw_dfs:
            # Spark validates only the columns a query reads, so hash them all to prevent column pruning.
            raw_df.selectExpr("max(hash(*))").collect()
    except (PySparkException, Py4JJavaError) as error:
        raise ValueError(
            f"{path} has a record with broken quoting or not as many fields as its header"
        ) from error
    if schema is None:
        column_types = dict(
            zip(
                combined_df.columns,
                combined_df.selectExpr(
                    array(map(_infer_type_expr, quoted(combined_df.columns)))
                ).first()[0],
            )
        )
    else:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        require_columns(combined_df, column_types)
    return combined_df.selectExpr(
        *aliased(
            {
                name: _cast_expr(quote(name), data_type)
                for name, data_type in column_types.items()
            }
        )
    )


def missing_to_null(expr: str) -> str:
    """Return a SQL expression that replaces any value in `NULL_TOKENS` with null."""
    return f"IF({expr} IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, {expr})"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Drop exported index columns, lowercase the remaining names and replace spaces with underscores."""
    names_by_index = {
        index: name.lower().replace(" ", "_")
        for index, name in enumerate(df.columns)
        if name and INDEX_COLUMN_MARKER not in name
    }
    require_unique_names(list(names_by_index.values()))
    if list(names_by_index.values()) == df.columns:
        return df
    positional_df = df.toDF(*(f"field{index}" for index in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"field{index} AS {quote(name)}" for index, name in names_by_index.items())
    )


def require_unique_names(names: Sequence[str]) -> None:
    """Raise ValueError on duplicate column names, ignoring case because Spark is case-insensitive."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Column names are not unique: {', '.join(duplicates)}")


def with_row_key(df: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    """Return the DataFrame and its unique key column name, adding a surrogate key in file order if `key` is None."""
    if key is not None:
        return df, key
    # The generated IDs depend on the input partitioning, so checkpoint them to keep them stable downstream.
    return (
        checkpoint(df.select(F.monotonically_increasing_id().alias("_row_id"), "*")),
        "_row_id",
    )


def _detect_format(spark: SparkSession, path: str) -> str:
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if not files:
        raise ValueError(f"{path} holds no files")
    folder, _, name = unquote(min(files)).rpartition("/")
    return (
        "parquet"
        if Folder(spark, folder).first_bytes(name, len(_PARQUET_MAGIC))
        == _PARQUET_MAGIC
        else "csv"
    )


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[tuple[int, bool], list[str]]:
    """Group file paths by header hash and by whether the file contains quoted line breaks."""
    lines_df = (
        spark.read.text(path)
        .filter("value != ''")
        .selectExpr(
            "_metadata.file_path AS file",
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
            "xxhash64(value) AS line",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS is_odd""",
        )
    )
    file_stats_df = lines_df.groupBy("file").agg(
        F.expr("min_by(line, place)"), F.expr("sum(is_odd)")
    )
    files_by_layout = defaultdict(list)
    for file_path, header_hash, n_unbalanced_lines in sorted(file_stats_df.collect()):
        if n_unbalanced_lines % 2:
            raise ValueError(
                f"{unquote(file_path)} has broken quoting: a quote is never closed"
            )
        files_by_layout[header_hash, n_unbalanced_lines > 0].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_path))
        )
    if not files_by_layout:
        raise ValueError(f"{path} has no header")
    return files_by_layout


def _read_raw_csv(spark: SparkSession, files: list[str], multi_line: bool) -> DataFrame:
    """Read CSV files that share a header as string columns, preserving the original column names."""
    options = {
        "escape": '"',
        "multiLine": multi_line,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    # Read the header as a data row to preserve blank and duplicate names, which Spark would otherwise rename.
    header = spark.read.csv(files[0], escape='"', multiLine=multi_line).first()
    schema = ", ".join(f"field{index} string" for index in range(len(header)))
    return spark.read.csv(files, schema, header=True, mode="FAILFAST", **options).toDF(
        *(name or "" for name in header)
    )


def _cast_expr(expr: str, data_type: str) -> str:
    return (
        parse_number(expr) if data_type == "double" else f"CAST({expr} AS {data_type})"
    )


def _infer_type_expr(field: str) -> str:
    is_infinite = f"lower(trim({field})) RLIKE '^[+-]?inf(inity)?$'"
    return f"""CASE count({field})
        WHEN count(try_cast({field} AS BIGINT)) THEN 'bigint'
        WHEN count_if({parse_number(field)} IS NOT NULL OR {is_infinite}) THEN 'double'
        WHEN count_if(lower({field}) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END"""
