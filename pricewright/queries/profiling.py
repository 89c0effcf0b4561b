"""Data ingestion and profiling queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import profiling
from pricewright.operators.categories import class_balance
from pricewright.queries.inputs import SPECS_AND_PRICE
from pricewright.runtime import map_concurrently, create_small_dataframe
from pricewright.sources.files import read_csv, require_unique_names
from pricewright.sources.folders import Folder
from pricewright.sources.tables import SCHEMAS, UPLOAD_SCHEMA, read_table
from pricewright.sources.uploads import ingest_uploads


def csv_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded laptop files into one typed table using per-file headers; quarantine malformed records."""
    output = Folder.for_run(spark, "csv_upload_ingest", output_dir)
    return ingest_uploads(
        read_table(spark, data_dir, "upload_lines"), UPLOAD_SCHEMA, output
    )


def csv_folder_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the offers to one folder in two CSV layouts, and load them back with the standard reader.

    To simulate another exporter, odd offer IDs are written with reversed columns and headers like `FINAL PRICE`.
    """
    offers = read_table(spark, data_dir, "offers")
    output = Folder.for_run(spark, "csv_folder_round_trip", output_dir)
    reversed_columns = [
        offers[name].alias(name.upper().replace("_", " "))
        for name in reversed(offers.columns)
    ]
    output.write_csv("offers", offers.filter("offer_id % 2 = 0"))
    output.write_csv(
        "offers",
        offers.filter("offer_id % 2 != 0").select(reversed_columns),
        append=True,
    )
    loaded_df = read_csv(spark, (output / "offers").path, SCHEMAS["offers"])
    output.report(rows_loaded=loaded_df.count(), columns_loaded=loaded_df.columns)
    return loaded_df


def data_inspection_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the offers before modelling: missing values, duplicates, summary statistics and outlier counts."""
    offers = read_table(spark, data_dir, "offers")
    require_unique_names(offers.columns)
    Folder.for_run(spark, "data_inspection_report", output_dir).report(
        data_types=dict(offers.dtypes)
    )
    return profiling.inspect_table(
        offers.drop("offer_id"), ["in_stock", *SPECS_AND_PRICE]
    )


def column_type_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each column of the offers and laptops as numeric, categorical, datetime, text, binary or id."""
    tables = {name: read_table(spark, data_dir, name) for name in ("offers", "laptops")}
    infer_exact_roles = partial(profiling.infer_roles, exact_counts=True)
    roles_by_table = dict(
        zip(tables, map_concurrently(spark, infer_exact_roles, tables.values()))
    )
    output = Folder.for_run(spark, "column_type_inference", output_dir)
    output.report(
        columns_per_type={
            name: roles.counts() for name, roles in roles_by_table.items()
        }
    )
    rows = (
        {
            "table_name": name,
            "column_name": column,
            "column_type": role,
            "n_distinct": roles.n_distinct[column],
            "numeric_share": roles.numeric_shares.get(column),
        }
        for name, roles in roles_by_table.items()
        for column, role in roles.roles.items()
    )
    schema = "table_name string, column_name string, column_type string, n_distinct bigint, numeric_share double"
    return create_small_dataframe(spark, rows, schema)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offer columns that have missing values, by descending missing count."""
    return profiling.build_missing_value_report(read_table(spark, data_dir, "offers"))


def target_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distributions of status, segment and brand, and flag suitable classification targets."""
    return class_balance(
        read_table(spark, data_dir, "offers"), ["status", "segment", "brand"]
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the offers in a single pass, with approximate distinct counts, quartiles and outlier bounds."""
    offers = read_table(spark, data_dir, "offers")
    return profiling.compute_approximate_profile(
        offers, ["model_id", "shop", "title"], SPECS_AND_PRICE
    )
