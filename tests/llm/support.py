"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.queries import equivalent_sql
from tests.support import assert_same_rows, frame

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in ("a", "e", "io", "ü")
    for c in ("", "n", "ster", "lly", "x")
]


def random_words(
    seed: int, n: int, vocabulary: Sequence[str] = VOCABULARY
) -> list[str]:
    """Sample `n` words with replacement."""
    return random.Random(seed).choices(vocabulary, k=n)


def prose(seed: int, n_words: int = 80) -> str:
    """Generate a single-line sentence of random words, ending in a period."""
    return " ".join(random_words(seed, n_words)).capitalize() + "."


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return frame(spark, "doc_id bigint, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, **tables: pa.Table
) -> None:
    """Assert that `df` matches the equivalent SQL run in DuckDB, comparing only the columns the SQL returns."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    for table, rows in tables.items():
        connection.register(table, rows)
    expected = connection.sql(equivalent_sql(query_name))
    assert_same_rows(df.select(expected.columns).collect(), expected.fetchall())


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blanks, very long text, duplicate rows and ids, and operator column name clashes."""
    texts = [
        (1, prose(1)),
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(3)),
        (None, None),
        (2, None),
        (3, ""),
    ]
    texts += [
        (4, " \n\t"),
        (5, prose(4, 60_000)),
        (6, prose(4, 60_001)),
        (7, prose(5)),
        (8, prose(5)),
    ]
    rows = [
        (
            i,
            text,
            i and f"s{i % 2}",
            i and f"http://h.example/{i}",
            text and f"<p>{text}",
        )
        for i, text in texts
    ]
    conflicting_columns = "row a.b hash count size n_words words lines hits host Kept copies shard slot n_links _high _key0"
    docs = frame(
        spark,
        "doc_id bigint, text string, source string, url string, html string",
        rows,
    )
    return docs.withColumns(dict.fromkeys(conflicting_columns.split(), F.lit("mine")))
