"""Per-group histograms and density curves for long-format data whose `value` column is finite or null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions.aggregates import sample_std
from pricewright.functions.numbers import equal_width_bin, fast_round
from pricewright.functions.sql import literal, quoted, stack_rows
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.runtime import checkpoint_with_size

# Values are binned into cells of 1/64 bandwidth and kernels are truncated at 9 bandwidths. The combined
# error in the density is under 0.3%, regardless of the number of values.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def histogram(
    values: DataFrame,
    groups: Sequence[str],
    n_bins: int = 30,
    with_log: bool = False,
    exact_edges: bool = False,
) -> DataFrame:
    """Compute an equal-width histogram per group, including empty bins.

    Returns the group columns plus scale, bin, bin_start, bin_end and n_values.
    `with_log` adds a second histogram, with scale 'log', for groups whose values are all positive.
    Bin edges are rounded for display unless `exact_edges` is set.
    """
    keys = quoted(groups)
    values = values.filter("value IS NOT NULL")
    ranges = checkpoint_with_size(
        aggregate(values, groups, {"low": "min(value)", "high": "max(value)"})
    )
    scales = [
        ("'linear'", "value", "low", "high"),
        ("'log'", "ln(value)", "ln(low)", "ln(high)"),
    ]

    def explode_scales(df: DataFrame) -> DataFrame:
        stack_expr = stack_rows(
            scales if with_log else scales[:1], ["scale", "value", "low", "high"]
        )
        padding = "IF(low = high, 0.5D, 0D)"
        return (
            df.selectExpr(*keys, stack_expr)
            .filter("low IS NOT NULL")
            .selectExpr(
                *keys,
                "scale",
                "value",
                f"low - {padding} AS low",
                f"high + {padding} AS high",
            )
        )

    axis_columns = [*keys, "scale", "low", "high"]
    binned_df = explode_scales(join_lookup(values, ranges, groups)).selectExpr(
        *axis_columns,
        f"{equal_width_bin('value', 'low', 'high', n_bins)} AS bin",
        "1L AS n",
    )
    empty_bins_df = explode_scales(
        ranges.frame.selectExpr("*", "low AS value")
    ).selectExpr(*axis_columns, f"explode(sequence(0, {n_bins - 1})) AS bin", "0L AS n")
    edges = {
        name: f"first(low) + {edge_index} * (first(high) - first(low)) / {n_bins}"
        for name, edge_index in (("bin_start", "bin"), ("bin_end", "(bin + 1)"))
    }
    agg_exprs = {
        name: edge if exact_edges else fast_round(edge) for name, edge in edges.items()
    } | {"n_values": "sum(n)"}
    return aggregate(
        binned_df.union(empty_bins_df), [*groups, "scale", "bin"], agg_exprs
    )


def density_curve(
    values: DataFrame, groups: Sequence[str], points: int = 200, cut: float = 3.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    Returns the group columns plus point, x, bandwidth and density. The curve extends `cut` bandwidths
    beyond the minimum and maximum. Groups with fewer than two distinct values are omitted.
    """
    keys = quoted(groups)
    values = values.filter("value IS NOT NULL")
    stats_exprs = {
        "n_values": "count(1)",
        "bandwidth": f"{sample_std('value')} * pow(count(1), -0.2D)",
        "low": "min(value)",
        "high": "max(value)",
    }
    grids = checkpoint_with_size(
        aggregate(values, groups, stats_exprs)
        .filter("bandwidth > 0")
        .selectExpr(
            *keys,
            "n_values",
            "bandwidth",
            f"low - {literal(cut)} * bandwidth AS origin",
            f"(high - low + 2 * {literal(cut)} * bandwidth) / {points - 1} AS step",
        )
    )
    binned_df = (
        join_lookup(values, grids, groups)
        .filter("bandwidth IS NOT NULL")
        .selectExpr(
            "*", f"floor((value - origin) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"
        )
    )
    cells_df = aggregate(
        binned_df, [*groups, "cell"], {"n": "count(1)", "centre": "avg(value - origin)"}
    )
    first_point = (
        f"int(greatest(0, floor((centre - {_KERNEL_RADIUS} * bandwidth) / step)))"
    )
    last_point = f"int(least({points - 1}, ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step)))"
    kernel = "exp(-0.5D * pow((point * step - centre) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    axis_columns = [*keys, "bandwidth", "origin", "step"]
    contributions_df = (
        join_lookup(cells_df, grids, groups)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .selectExpr(*axis_columns, "point", f"n / n_values * {kernel} AS share")
    )
    zero_density_df = grids.frame.selectExpr(
        *axis_columns, f"explode(sequence(0, {points - 1})) AS point", "0D AS share"
    )
    agg_exprs = {
        "x": "first(origin + point * step)",
        "bandwidth": "first(bandwidth)",
        "density": "sum(share)",
    }
    return aggregate(
        contributions_df.union(zero_density_df), [*groups, "point"], agg_exprs
    )
