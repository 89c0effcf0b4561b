"""Predefined queries over the laptop price tables.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that also
write tables, reports or models accept an `output_dir`. If it is omitted, they write to a new folder under
`spark.pricewright.outputDir` (inside the warehouse directory by default) and log the path.

Queries expressible in plain SQL have a DuckDB equivalent in `sql/<name>.sql`, and the tests compare the two.
"""

from importlib import resources


def get_equivalent_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query. It expects views named after the tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
