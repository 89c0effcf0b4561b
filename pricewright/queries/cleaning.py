"""Data cleaning queries for outliers, missing values and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_number
from pricewright.functions.sql import aliased
from pricewright.operators.duplicates import (
    deduplicate,
    count_duplicates,
    get_retained_keys_by_mode,
)
from pricewright.operators.missing import Imputer, is_complete, handle_missing_values
from pricewright.operators.outliers import (
    Clipper,
    OutlierFilter,
    iqr_outliers,
    find_zscore_outliers,
)
from pricewright.operators.summaries import summarize
from pricewright.queries.inputs import SPECS, SPECS_AND_PRICE, conform_to_schema
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table


def outlier_report_iqr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report IQR outliers for each numeric column and write the outlier rows."""
    outliers = iqr_outliers(
        read_table(spark, data_dir, "offers"), "offer_id", SPECS_AND_PRICE
    )
    Folder.for_run(spark, "outlier_report_iqr", output_dir).write_table(
        "outliers", outliers.rows
    )
    return outliers.report


def outlier_rows_zscore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every value more than three standard deviations from its column's mean."""
    outliers = find_zscore_outliers(
        read_table(spark, data_dir, "offers"), "offer_id", SPECS_AND_PRICE
    )
    Folder.for_run(spark, "outlier_rows_zscore", output_dir).report(
        columns=outliers.report.collect()
    )
    return outliers.rows


def outlier_clip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip each spec column to within three standard deviations of its mean and count the clipped values."""
    offers = read_table(spark, data_dir, "offers")
    clipper = Clipper.at_deviations(summarize(offers, SPECS))
    Folder.for_run(spark, "outlier_clip", output_dir).report(
        outliers=clipper.changes_per_column(offers)
    )
    clip_exprs = clipper.expressions(offers) | {
        "n_clipped": clipper.changes_per_row(offers)
    }
    return offers.selectExpr("offer_id", *aliased(clip_exprs))


def outlier_remove_sequential(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out outliers one column at a time, computing each column's bounds on the remaining offers."""
    offers = read_table(spark, data_dir, "offers")
    outlier_filter = OutlierFilter.fit(offers, SPECS_AND_PRICE)
    Folder.for_run(spark, "outlier_remove_sequential", output_dir).report(
        rows_removed=outlier_filter.removed
    )
    numeric_exprs = {column: as_number(offers, column) for column in SPECS_AND_PRICE}
    return outlier_filter.transform(offers).selectExpr(
        "offer_id", *aliased(numeric_exprs)
    )


def outlier_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize values at the IQR fences in every spec column that contains an extreme value."""
    offers = read_table(spark, data_dir, "offers")
    return (
        Clipper.at_fences(offers, summarize(offers, SPECS))
        .transform(offers)
        .select("offer_id", *SPECS)
    )


def missing_values_auto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop mostly empty columns and impute the remaining missing values with the mean or mode.

    Dropped columns are omitted from the written table but returned as nulls to keep the schema stable.
    """
    categorical_columns = ["status", "brand", "segment", "storage_type", "gpu"]
    offers = read_table(spark, data_dir, "offers").selectExpr(
        "offer_id", *SPECS, *categorical_columns, "shop"
    )
    output = Folder.for_run(spark, "missing_values_auto", output_dir)
    cleaned_df = output.write_table(
        "cleaned",
        handle_missing_values(offers, numeric=SPECS, categorical=categorical_columns),
    )
    output.report(
        dropped_columns=[
            column for column in offers.columns if column not in cleaned_df.columns
        ]
    )
    return conform_to_schema(
        cleaned_df,
        [
            (column, "double" if column in SPECS else dtype)
            for column, dtype in offers.dtypes
        ],
    )


def missing_values_median_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute storage size with zero, other numeric columns with the median and categories with 'Unknown'."""
    offers = read_table(spark, data_dir, "offers")
    numeric_columns = ["battery_wh", *SPECS]
    categorical_columns = ["brand", "storage_type", "gpu"]
    median_columns = [column for column in numeric_columns if column != "storage_gb"]
    imputer = Imputer.fit(
        offers,
        median_columns,
        categorical_columns,
        numeric_fill="median",
        category_fill="constant",
    )
    imputed_df = Imputer({"storage_gb": 0.0}).transform(imputer.transform(offers))
    return imputed_df.selectExpr("offer_id", *numeric_columns, *categorical_columns)


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop laptops with a missing value in any column."""
    laptops = read_table(spark, data_dir, "laptops")
    n_dropped = laptops.filter(f"NOT {is_complete(laptops)}").count()
    Folder.for_run(spark, "drop_incomplete_rows", output_dir).report(
        rows_dropped=n_dropped
    )
    return handle_missing_values(laptops, "drop_rows")


def dedup_keep_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate offers on all non-key columns, keeping the first; return the retained IDs and group sizes."""
    output = Folder.for_run(spark, "dedup_keep_first", output_dir)
    deduplicated_df = output.write_table(
        "kept", deduplicate(read_table(spark, data_dir, "offers"), "offer_id")
    )
    output.report(**count_duplicates(deduplicated_df))
    return deduplicated_df.select("offer_id", "n_copies")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer retained per model, shop and status for each deduplication mode: first, last or none."""
    return get_retained_keys_by_mode(
        read_table(spark, data_dir, "offers"),
        "offer_id",
        ["model_id", "shop", "status"],
    )
