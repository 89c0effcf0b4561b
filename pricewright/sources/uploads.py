"""Parse uploaded CSV files, each with its own header, into a single typed table.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. This module
parses each file using its own header and quarantines lines that violate RFC 4180, recording the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from pricewright.functions.numbers import parse_number
from pricewright.functions.sql import array, literal, quote
from pricewright.operators.lookup import join_lookup
from pricewright.runtime import ensure_parallelism, checkpoint_with_size
from pricewright.sources.files import INDEX_COLUMN_MARKER, missing_to_null
from pricewright.sources.folders import Folder

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_NEXT_FIELD = literal(rf",({_FIELD})")
_BYTE_ORDER_MARK = literal(r"\A\x{FEFF}")
_DIAGNOSTIC_COLUMNS = ("is_header", "reason", "raw_line")
_MIN_LINES_PER_TASK = 20_000


def parse_uploads(lines: DataFrame, schema: str) -> DataFrame:
    """Parse (file_id, line_no, line) rows into the columns of `schema`, one row per data line.

    The lowest-numbered line of a file is its header. `status` is 'ok', 'bad_line' or 'bad_header'.
    Invalid rows have null data columns, with `raw_line` and `reason` populated instead. An invalid
    header is also emitted as its own row, flagged by `is_header`.
    """
    target_schema = StructType.fromDDL(schema)
    strip_cr_expr = "IF(endswith(line, chr(13)), left(line, length(line) - 1), line)"
    lines = lines.selectExpr("file_id", "line_no", "line", f"{strip_cr_expr} AS text")
    headers = checkpoint_with_size(_parse_headers(lines, target_schema.names))
    validated = (
        join_lookup(
            ensure_parallelism(
                lines, lines.count(), ["file_id", "line_no"], _MIN_LINES_PER_TASK
            ),
            headers,
            ["file_id"],
        )
        .filter("IF(line_no = header_no, header_fault IS NOT NULL, text != '')")
        .selectExpr("*", f"{_split_fields('text')} AS fields")
        .selectExpr(
            "*",
            """coalesce(header_fault, CASE
                WHEN fields IS NULL THEN 'the line breaks quoting'
                WHEN size(fields) > n_fields THEN 'the line has more fields than the header'
            END) AS reason""",
        )
    )
    extracted = validated.selectExpr(
        "file_id",
        "line_no",
        "CASE WHEN reason IS NULL THEN 'ok' WHEN header_fault IS NULL THEN 'bad_line' "
        "ELSE 'bad_header' END AS status",
        "line_no = header_no AS is_header",
        "reason",
        "IF(reason IS NULL, NULL, line) AS raw_line",
        *(
            f"IF(reason IS NULL, get(fields, places[{i}] - 1), NULL) AS cell{i}"
            for i in range(len(target_schema))
        ),
    )
    cast_exprs = [
        f"{_cast_expr(f'cell{i}', field.dataType)} AS {quote(field.name)}"
        for i, field in enumerate(target_schema)
    ]
    return extracted.selectExpr(
        "file_id", "line_no", "status", *cast_exprs, *_DIAGNOSTIC_COLUMNS
    )


def ingest_uploads(lines: DataFrame, schema: str, output: Folder) -> DataFrame:
    """Parse uploads once and write them to the `lines` table, partitioned by `status`.

    Loaded rows go to `status=ok`; the other partitions hold quarantined rows. Returns the result for every data line.
    """
    parsed = parse_uploads(lines, schema)
    results = output.write_table("lines", parsed, partition_by="status").filter(
        "NOT is_header"
    )
    results = results.select(parsed.drop(*_DIAGNOSTIC_COLUMNS).columns)
    n_loaded, n_quarantined = results.selectExpr(
        "count_if(status = 'ok')", "count_if(status != 'ok')"
    ).first()
    output.report(
        rows_loaded=n_loaded,
        columns_loaded=results.drop("status").columns,
        rows_quarantined=n_quarantined,
    )
    return results


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header line number, field count, 1-based column positions (0 if absent) and header error."""
    normalized_names = f"""transform(fields, name ->
        IF(name = '' OR contains(name, {literal(INDEX_COLUMN_MARKER)}), NULL, replace(lower(name), ' ', '_')))"""
    positions = array(
        f"int(array_position(names, {literal(column)}))" for column in columns
    )
    # Aggregating the text would force a sort of every line; the line number allows a hash aggregate.
    header_numbers = checkpoint_with_size(
        lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    )
    return (
        join_lookup(lines, header_numbers, ["file_id"])
        .filter("line_no <=> header_no")
        .selectExpr(
            "file_id",
            "header_no",
            f"regexp_replace(text, {_BYTE_ORDER_MARK}, '') AS header",
        )
        .dropDuplicates(["file_id"])
        .selectExpr("file_id", "header_no", f"{_split_fields('header')} AS fields")
        .selectExpr("file_id", "header_no", f"{normalized_names} AS names")
        .selectExpr(
            "file_id",
            "header_no",
            "array_size(names) AS n_fields",
            f"{positions} AS places",
            """CASE
                WHEN names IS NULL THEN 'the header breaks quoting'
                WHEN array_compact(names) != array_distinct(array_compact(names))
                    THEN 'the header repeats a column name'
            END AS header_fault""",
        )
    )


def _split_fields(text: str) -> str:
    """Build a SQL expression that splits a line into unquoted fields, or yields null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat(',', {text}), {_NEXT_FIELD}, 1)"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), repeat('"', 2), '"'), f)"""
    return f"""CASE
        WHEN NOT contains({text}, '"') THEN split({text}, ',', -1)
        WHEN {text} RLIKE {_VALID_LINE_PATTERN} THEN transform({raw_fields}, f -> {unquoted})
    END"""


def _cast_expr(column: str, data_type: DataType) -> str:
    value = (
        parse_number(column)
        if isinstance(data_type, DoubleType)
        else missing_to_null(column)
    )
    return f"try_cast({value} AS {data_type.simpleString()})"
