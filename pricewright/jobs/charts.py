"""Chart job: validate chart requests against a table and write the data for each chart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from pricewright.functions.columns import (
    as_number,
    is_numeric,
    numeric_columns,
    require_columns,
)
from pricewright.functions.sql import all_of, array, quote
from pricewright.operators import charts
from pricewright.operators.categories import target_by_category, get_top_categories
from pricewright.operators.correlation import build_correlation_table, correlations
from pricewright.operators.distributions import unpivot_numeric
from pricewright.operators.profiling import build_missing_value_report
from pricewright.operators.steps import require_choice
from pricewright.operators.times import resample_by_period
from pricewright.runtime import (
    JOB_ERRORS,
    describe_error,
    map_concurrently,
    create_small_dataframe,
)
from pricewright.sources.folders import Folder, sanitize_path_component

# Minimum and maximum number of columns for each chart kind.
COLUMN_COUNTS = {
    "histogram": (1, 1),
    "distribution": (1, 1),
    "density": (1, 1),
    "count": (1, 2),
    "box": (1, 2),
    "violin": (2, 2),
    "bar": (2, 2),
    "line": (2, 2),
    "series": (2, 2),
    "scatter": (2, 2),
    "pair": (1, None),
    "heatmap": (1, None),
    "correlation": (2, None),
    "missing_values": (0, None),
}
_NUMERIC_VALUE_CHARTS = ("density", "box", "violin", "bar", "line", "series")


@dataclass(frozen=True)
class Chart:
    """A chart specification: its kind and columns, x before y. `hue` adds a grouping column.

    A 'heatmap' shows raw values, and a 'distribution' is a histogram on both linear and log scales.
    `bins` sets the bin count for histograms and scatter grids. `top` limits a 'count' to the most frequent values
    and a 'bar' to those with the highest mean. `method` applies to a 'correlation', and `period` to a time 'series'.
    """

    kind: str
    columns: Sequence[str] = ()
    hue: str | None = None
    bins: int | None = None
    top: int | None = None
    method: str = "pearson"
    period: str = "day"

    def resolved(self, df: DataFrame) -> Chart:
        """Validate the chart against `df` and return a copy with defaults resolved. Raise ValueError if invalid."""
        kind, columns = self.kind.lower().removesuffix("plot"), list(self.columns)
        require_choice("chart", kind, COLUMN_COUNTS)
        require_columns(df, [*columns, *self._hues])
        numeric = [column for column in columns if is_numeric(df, column)]
        if kind in ("pair", "heatmap", "correlation"):
            columns = numeric if columns else numeric_columns(df)
        min_columns, max_columns = COLUMN_COUNTS[kind]
        if not min_columns <= len(columns) <= (max_columns or len(columns)):
            raise ValueError(
                f"A {kind} chart cannot be drawn from {len(columns)} usable column(s)"
            )
        value_columns = (
            columns
            if kind == "scatter"
            else columns[-1:] if kind in _NUMERIC_VALUE_CHARTS else []
        )
        if not set(value_columns) <= set(numeric):
            raise ValueError(
                f"A {kind} chart needs numbers in {' and '.join(value_columns)}"
            )
        kind = (
            "count" if kind in ("histogram", "distribution") and not numeric else kind
        )
        if any(
            count is not None and (type(count) is not int or count < 1)
            for count in (self.bins, self.top)
        ):
            raise ValueError("bins and top must be whole numbers from 1")
        if self.top and (
            self._hues or (kind, len(columns)) not in (("count", 1), ("bar", 2))
        ):
            raise ValueError(
                "top needs a count of one column or a bar chart, without a hue"
            )
        bins = self.bins
        if bins is None and kind in ("histogram", "distribution", "scatter", "pair"):
            bins = (
                charts.GRID_BINS
                if kind in ("scatter", "pair")
                else charts.suggest_bin_count(df, columns[0])
            )
        return replace(self, kind=kind, columns=columns, bins=bins)

    def data(self, df: DataFrame, key: str) -> DataFrame:
        """Return the plot data for a resolved chart. `key` labels the rows of a heatmap."""
        columns, hues = list(self.columns), self._hues
        group_columns = columns[:-1] + hues
        match self.kind:
            case "histogram" | "distribution":
                return charts.histograms(
                    df,
                    hues,
                    columns[0],
                    self.bins,
                    with_log=self.kind == "distribution",
                )
            case "density":
                return charts.estimate_densities(df, hues, columns[0])
            case "count" if self.top:
                return get_top_categories(df, columns, self.top)
            case "bar" if self.top:
                return target_by_category(df, group_columns, columns[-1]).filter(
                    f"position <= {self.top}"
                )
            case "series":
                return resample_by_period(df, *columns, self.period)
            case "count":
                return charts.count_by_groups(df, columns + hues)
            case "box":
                return charts.compute_box_statistics(df, group_columns, columns[-1])
            case "violin":
                return charts.compute_violin_statistics(df, group_columns, columns[-1])
            case "bar" | "line":
                return charts.compute_mean_confidence_intervals(
                    df, group_columns, columns[-1]
                )
            case "scatter" | "pair":
                return charts.compute_scatter_grid(df, columns, self.bins, hues).counts
            case "heatmap":
                return unpivot_numeric(df, columns, keep=[key])
            case "correlation":
                return build_correlation_table(
                    df, correlations(df, columns, self.method)
                )
            case _:
                return build_missing_value_report(
                    df.drop(*set(df.columns).difference(columns or df.columns))
                )

    @property
    def _hues(self) -> list[str]:
        return [self.hue] if self.hue and self.hue not in self.columns else []


def write_chart_tables(
    df: DataFrame, key: str, requests: Sequence[Mapping[str, Any]], output: Folder
) -> DataFrame:
    """Write one table per request (a mapping of `Chart` fields) and return a status row for each.

    A failed request is reported as chart 'error' with a `reason`, and does not stop the others. `n_rows`
    counts the rows that are non-null in every column used. `requests.json` also records the resolved settings.
    """

    def process_request(request_no: int) -> dict[str, Any]:
        try:
            chart = Chart(**requests[request_no - 1]).resolved(df)
            table = sanitize_path_component(
                f"{request_no}_{chart.kind}_{'_'.join(chart.columns[:3])}"
            )
            output.write_table(table, chart.data(df, key))
        except JOB_ERRORS as error:
            return {
                "request_no": request_no,
                "chart": "error",
                "reason": describe_error(error),
            }
        metadata = {
            "chart": chart.kind,
            "columns_used": chart.columns,
            "table_name": table,
            "settings": asdict(chart),
        }
        return {"request_no": request_no, **metadata}

    results = map_concurrently(
        df.sparkSession, process_request, range(1, len(requests) + 1)
    )
    if succeeded := [result for result in results if "columns_used" in result]:
        counts_expr = array(
            f"count_if({_all_not_null(df, result['columns_used'])})"
            for result in succeeded
        )
        ((row_counts,),) = df.selectExpr(f"{counts_expr} AS counts").collect()
        for result, n_rows in zip(succeeded, row_counts):
            result["n_rows"] = n_rows
    output.write_document("requests", results)
    schema = "request_no int, chart string, columns_used array<string>, n_rows bigint, table_name string, reason string"
    return create_small_dataframe(df.sparkSession, results, schema)


def _all_not_null(df: DataFrame, columns: Sequence[str]) -> str:
    values = (
        as_number(df, column) if is_numeric(df, column) else quote(column)
        for column in columns
    )
    return all_of([f"{value} IS NOT NULL" for value in values])
