"""EDA queries: statistics and chart data for offer prices by spec, category and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs.charts import write_chart_tables
from pricewright.jobs.exploration import explore
from pricewright.operators import charts
from pricewright.operators.categories import target_by_category, get_top_categories
from pricewright.operators.correlation import build_correlation_table, correlations
from pricewright.operators.distributions import unpivot_numeric
from pricewright.operators.histograms import density_curve, histogram
from pricewright.operators.times import resample, resample_intraday
from pricewright.queries.inputs import PRICE, SPECS, SPECS_AND_PRICE
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table

CHART_REQUESTS = (
    {"kind": "histogram", "columns": ["final_price"]},
    {"kind": "histogram", "columns": ["brand"]},
    {"kind": "scatter", "columns": ["weight_kg", "final_price"]},
    {"kind": "scatter", "columns": ["brand", "final_price"]},
    {"kind": "BoxPlot", "columns": ["segment", "final_price"]},
    {"kind": "bar", "columns": ["status"]},
    {"kind": "count", "columns": ["status", "segment"]},
    {"kind": "heatmap", "columns": ["ram_gb", "title"]},
    {"kind": "pair", "columns": ["screen", "weight_kg", "brand"]},
    {"kind": "line", "columns": ["ram_gb", "final_price"]},
    {"kind": "pie", "columns": ["brand"]},
    {"kind": "violin", "columns": ["segment", "brand"]},
)
CONFIGURED_REQUESTS = (
    {"kind": "histogram", "columns": ["final_price"], "bins": 2000},
    {"kind": "count", "columns": ["shop"], "top": 25},
    {"kind": "bar", "columns": ["shop", "final_price"], "top": 15},
    {"kind": "correlation", "columns": ["ram_gb", "final_price"], "method": "spearman"},
    {"kind": "series", "columns": ["listed_at", "final_price"], "period": "week"},
    {"kind": "series", "columns": ["listed_at", "final_price"], "period": "10 days"},
)


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each numeric column's distribution, outliers and price correlation, and write the chart tables."""
    output = Folder.for_run(spark, "eda_report", output_dir)
    overview = explore(read_table(spark, data_dir, "offers"), PRICE, SPECS, output)
    return overview.withColumnRenamed("target_corr", "price_corr")


def pearson_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the spec and price columns, ranked by strength."""
    return _compute_correlation_matrix(spark, data_dir, "pearson")


def spearman_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations (robust to outliers) of the spec and price columns."""
    return _compute_correlation_matrix(spark, data_dir, "spearman").drop("position")


def kendall_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise Kendall's tau-b for the spec and price columns, accounting for their many ties."""
    return _compute_correlation_matrix(spark, data_dir, "kendall").drop("position")


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of price and weight, plus log-scale versions where all values are positive."""
    values = unpivot_numeric(
        read_table(spark, data_dir, "offers"), [PRICE, "weight_kg"]
    )
    return histogram(values, ["column_name"], with_log=True)


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a smoothed density estimate of the price at 200 points."""
    prices = unpivot_numeric(read_table(spark, data_dir, "offers"), [PRICE])
    return density_curve(prices, ["column_name"]).drop("column_name")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column, with their share of all offers."""
    return get_top_categories(
        read_table(spark, data_dir, "offers"),
        ["brand", "segment", "storage_type", "gpu", "shop"],
    )


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price per brand, segment, status and shop, most expensive first."""
    return target_by_category(
        read_table(spark, data_dir, "offers"),
        ["brand", "segment", "status", "shop"],
        PRICE,
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the price per brand and status."""
    return charts.compute_box_statistics(
        read_table(spark, data_dir, "offers"), ["brand", "status"], PRICE
    )


def price_violin_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles and a density curve for each segment."""
    return charts.compute_violin_statistics(
        read_table(spark, data_dir, "offers"), ["segment"], PRICE
    )


def category_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by shop and segment for a grouped count chart."""
    return charts.count_by_groups(
        read_table(spark, data_dir, "offers"), ["shop", "segment"]
    )


def price_line_with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and its 95% confidence interval per RAM size and status, for line and bar charts."""
    means = charts.compute_mean_confidence_intervals(
        read_table(spark, data_dir, "offers"), ["ram_gb", "status"], PRICE
    )
    return means.withColumnRenamed("mean", "mean_price")


def scatter_matrix_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 2D bin counts for every pair of numeric columns and write the bin edges."""
    grid = charts.compute_scatter_grid(
        read_table(spark, data_dir, "offers"), SPECS_AND_PRICE
    )
    Folder.for_run(spark, "scatter_matrix_counts", output_dir).write_table(
        "bin_edges", grid.edges
    )
    return grid.counts.drop("centre_a", "centre_b")


def price_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to daily, monthly and quarterly means, including periods with no offers."""
    means = resample(
        read_table(spark, data_dir, "offers"),
        "listed_at",
        PRICE,
        ["day", "month", "quarter"],
    )
    return means.withColumnRenamed("mean", "mean_price")


def hourly_price_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to hourly means, including hours with no offers to show gaps in listing activity."""
    means = resample_intraday(
        read_table(spark, data_dir, "offers"), "listed_at", PRICE, minutes=60
    )
    return means.withColumnRenamed("mean", "mean_price")


def chart_request_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a batch of chart requests against the offers, write each chart's data and record failures."""
    output = Folder.for_run(spark, "chart_request_batch", output_dir)
    results = write_chart_tables(
        read_table(spark, data_dir, "offers"), "offer_id", CHART_REQUESTS, output
    )
    return results.drop("table_name", "reason")


def configured_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process six chart requests with custom options and union their data points into one table."""
    offers = read_table(spark, data_dir, "offers")
    output = Folder.for_run(spark, "configured_chart_data", output_dir)
    # Expressions for (position, label, n_rows, value) by chart type.
    # A series has few rows, so the unpartitioned window is safe.
    exprs_by_chart_type = {
        "histogram": ("bin + 1", "string(NULL)", "n_values", "bin_start"),
        "count": (
            "position",
            "category",
            "n_rows",
            f"try_divide(100D * n_rows, {offers.count()})",
        ),
        "bar": ("position", "category", "n_values", "mean"),
        "correlation": ("position", "string(NULL)", "n_pairs", "corr"),
        "series": (
            "row_number() OVER (ORDER BY date)",
            "string(date)",
            "n_values",
            "mean",
        ),
    }
    chart_dfs = []
    for result in write_chart_tables(
        offers, "offer_id", CONFIGURED_REQUESTS, output
    ).collect():
        if result.reason:
            raise ValueError(f"Request {result.request_no} failed: {result.reason}")
        chart_dfs.append(
            output.read_table(result.table_name).selectExpr(
                str(result.request_no), *exprs_by_chart_type[result.chart]
            )
        )
    return reduce(DataFrame.union, chart_dfs).toDF(
        "request_no", "position", "label", "n_rows", "value"
    )


def _compute_correlation_matrix(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    offers = read_table(spark, data_dir, "offers")
    return build_correlation_table(
        offers, correlations(offers, SPECS_AND_PRICE, method)
    )
