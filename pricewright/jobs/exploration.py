"""Exploratory data analysis for a numeric target."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from pricewright.operators.categories import target_by_category
from pricewright.operators.correlation import (
    Correlation,
    build_correlation_table,
    correlations,
    sort_by_strength,
    get_target_correlations,
)
from pricewright.operators.distributions import ColumnDistribution, unpivot_numeric
from pricewright.operators.histograms import histogram
from pricewright.operators.profiling import ColumnRoles, infer_roles
from pricewright.runtime import run_concurrently, create_small_dataframe
from pricewright.sources.folders import Folder

_SKEWNESS_THRESHOLD = 1.0
_MAX_CATEGORY_CHARTS = 5
_CHART_CARDINALITY_LIMIT = 15

_OVERVIEW_SCHEMA = (
    "column_name string, n_values bigint, mean double, median double, std double, min double, max double, "
    "skewness double, kurtosis double, skewness_corrected double, is_skewed boolean, target_corr double, "
    "corr_rank int, iqr_outliers bigint"
)


def explore(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    output: Folder,
    roles: ColumnRoles | None = None,
) -> DataFrame:
    """Return summary statistics, outlier counts and target correlations for the numeric `features` and the target.

    Also writes the tables `target_histogram` (with a log scale if the target is skewed and positive),
    `correlations`, `columns` (roles and missing counts) and `target_by_category`. Passing precomputed
    `roles` saves a pass over the data.
    """
    columns = [*features, target]

    def profile_distributions() -> dict[str, dict]:
        summaries = (
            ColumnDistribution(df, columns, with_shape=True).box_summary().collect()
        )
        stats = {
            row.column_name: row.asDict()
            | _skewness_stats(row)
            | {"iqr_outliers": row.n_outliers}
            for row in summaries
        }
        histogram_df = histogram(
            unpivot_numeric(df, [target]),
            ["column_name"],
            with_log=bool(stats[target].get("is_skewed")),
        )
        output.write_table("target_histogram", histogram_df)
        return stats

    def profile_correlations() -> list[Correlation]:
        pairs = correlations(df, columns)
        output.write_table("correlations", build_correlation_table(df, pairs))
        return sort_by_strength(
            sorted(
                get_target_correlations(pairs, target), key=lambda pair: pair.column_a
            )
        )

    overview, ranking, _ = run_concurrently(
        df.sparkSession,
        profile_distributions,
        profile_correlations,
        lambda: _write_column_tables(df, target, roles or infer_roles(df), output),
    )
    for rank, pair in enumerate(ranking, 1):
        overview[pair.column_a] |= {"target_corr": pair.corr, "corr_rank": rank}
    overview[target]["target_corr"] = 1.0 if overview[target]["std"] else None
    return create_small_dataframe(
        df.sparkSession, (overview[column] for column in columns), _OVERVIEW_SCHEMA
    )


def _skewness_stats(summary: Row) -> dict:
    n = summary.n_values
    if n < 3 or summary.skewness is None:
        return {}
    corrected = summary.skewness * math.sqrt(n * (n - 1)) / (n - 2)
    return {
        "skewness_corrected": corrected,
        "is_skewed": abs(corrected) > _SKEWNESS_THRESHOLD,
    }


def _write_column_tables(
    df: DataFrame, target: str, roles: ColumnRoles, output: Folder
) -> None:
    rows = (
        {"column_name": c, "column_type": role, "n_missing": roles.n_missing[c]}
        for c, role in roles.roles.items()
    )
    schema = "column_name string, column_type string, n_missing bigint"
    output.write_table("columns", create_small_dataframe(df.sparkSession, rows, schema))
    chart_columns = [
        column
        for column in roles.having("categorical")
        if roles.n_distinct[column] < _CHART_CARDINALITY_LIMIT
    ]
    if chart_columns:
        output.write_table(
            "target_by_category",
            target_by_category(df, chart_columns[:_MAX_CATEGORY_CHARTS], target),
        )
