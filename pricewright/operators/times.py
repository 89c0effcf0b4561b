"""Calendar features and gap-free resampling of time columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_number, as_time, is_text, is_temporal
from pricewright.functions.dates import cyclical, time_part
from pricewright.functions.sql import literal, quote, stack_rows
from pricewright.operators.frames import Stage, aggregate, with_expressions
from pricewright.operators.steps import require_choice
from pricewright.runtime import checkpoint

CALENDAR_PARTS = ("year", "month", "day", "dayofweek", "quarter")

# SQL expressions per frequency: (date to sequential period index, period index to period end date).
_PERIODS = {
    "day": ("unix_date(day)", "date_from_unix_date(period)"),
    "week": (
        "int(floor((unix_date(day) + 3) / 7))",
        "date_from_unix_date(7 * period + 3)",
    ),
    "month": (
        "12 * year(day) + month(day) - 1",
        "last_day(add_months(DATE'0000-01-01', period))",
    ),
    "quarter": (
        "4 * year(day) + quarter(day) - 1",
        "last_day(add_months(DATE'0000-03-01', 3 * period))",
    ),
    "year": ("year(day)", "make_date(period, 12, 31)"),
}


def time_features(df: DataFrame, column: str, prefix: str | None = None) -> Stage:
    """Build calendar, time-of-day and cyclical features for a time column, named `<column>_<part>` by default.

    Time-of-day features are included only if at least one row has a nonzero hour.
    """
    time_expr = as_time(df, column)
    has_time = not df.filter(f"hour({time_expr}) > 0").isEmpty()
    parts = [*CALENDAR_PARTS, *(("hour", "minute", "second") if has_time else ())]
    features = {part: time_part(time_expr, part) for part in parts}
    for part in ("month", "dayofweek", "hour"):
        if part in parts:
            features |= {
                f"{part}_{trig_func}": cyclical(time_expr, part, trig_func)
                for trig_func in ("sin", "cos")
            }
    features["is_weekend"] = time_part(time_expr, "is_weekend")
    prefix = f"{column}_" if prefix is None else prefix
    return {prefix + name: expression for name, expression in features.items()}


def expand_dates(
    df: DataFrame, columns: Sequence[str] | None = None, drop_original: bool = True
) -> DataFrame:
    """Expand date columns into `<column>_<part>` components, with hour and minute only if either is ever nonzero.

    Of `columns` (all by default), only temporal columns and string columns whose non-null values
    all parse as dates are expanded.
    """
    candidates = [
        c
        for c in (df.columns if columns is None else columns)
        if is_temporal(df, c) or is_text(df, c)
    ]
    if not candidates:
        return df
    parsed_df = df.selectExpr(
        *(f"{as_time(df, c)} AS time{i}" for i, c in enumerate(candidates)),
        *(f"{quote(c)} AS raw{i}" for i, c in enumerate(candidates)),
    )
    checks = [
        f"struct(count(time{i}) = count(raw{i}) AND count(time{i}) > 0, "
        f"bool_or(hour(time{i}) > 0 OR minute(time{i}) > 0)) AS check{i}"
        for i in range(len(candidates))
    ]
    (results,) = parsed_df.selectExpr(*checks).collect()
    has_time_by_col = {
        c: has_time
        for c, (valid, has_time) in zip(candidates, results)
        if valid or is_temporal(df, c)
    }
    components = {
        f"{column}_{part}": time_part(as_time(df, column), part)
        for column, has_time in has_time_by_col.items()
        for part in [
            *CALENDAR_PARTS,
            "is_weekend",
            *(("hour", "minute") if has_time else ()),
        ]
    }
    expanded_df = with_expressions(df, components)
    return expanded_df.drop(*has_time_by_col) if drop_original else expanded_df


def resample(
    df: DataFrame, time_col: str, value_col: str, frequencies: Sequence[str] = ("day",)
) -> DataFrame:
    """Average `value_col` per calendar period, returning freq, period_end, n_values and mean.

    Periods run from the earliest to the latest time without gaps. The input is aggregated to daily
    totals once, and all frequencies are rolled up from those.
    """
    for frequency in frequencies:
        require_choice("frequency", frequency, _PERIODS)
    periods_expr = stack_rows(
        [(literal(freq), _PERIODS[freq][0]) for freq in frequencies], ["freq", "period"]
    )
    periods_df = _compute_daily_totals(df, time_col, value_col).selectExpr(
        periods_expr, "n", "mass"
    )
    spine_df = aggregate(
        periods_df, ["freq"], {"span": "sequence(min(period), max(period))"}
    ).selectExpr("freq", "explode(span) AS period", "0L AS n", "0D AS mass")
    agg_exprs = {"n_values": "sum(n)", "mean": "try_divide(sum(mass), sum(n))"}
    end_date_cases = " ".join(
        f"WHEN {literal(freq)} THEN {_PERIODS[freq][1]}" for freq in frequencies
    )
    return aggregate(
        periods_df.union(spine_df), ["freq", "period"], agg_exprs
    ).selectExpr("freq", f"CASE freq {end_date_cases} END AS period_end", *agg_exprs)


def resample_by_period(
    df: DataFrame, time_col: str, value_col: str, period: str
) -> DataFrame:
    """Average `value_col` per `period` (e.g. 'week', '10 days', '2 months'), returning date, n_values and mean.

    Periods run without gaps from the calendar unit containing the earliest time. `date` is the period's
    start date for day-based periods and its end date otherwise.
    """
    match = re.fullmatch(
        rf"(?:([1-9]\d*) *)?({'|'.join(_PERIODS)})s?", period.strip().lower()
    )
    if not match:
        raise ValueError(
            f"A period is a count and one of {', '.join(_PERIODS)}, not {period!r}"
        )
    length, (index_expr, end_date_expr) = int(match[1] or 1), _PERIODS[match[2]]
    units_df = _compute_daily_totals(df, time_col, value_col).selectExpr(
        f"{index_expr} AS unit", "n", "mass"
    )
    first, last = units_df.selectExpr(
        "coalesce(min(unit), 0)", "coalesce(max(unit), -1)"
    ).first()
    spine_df = df.sparkSession.range(first, last + 1, length).selectExpr(
        "int(id)", "0L", "0D"
    )
    period_expr = f"unit - pmod(unit - ({first}), {length}) + {0 if match[2] == 'day' else length - 1} AS period"
    agg_exprs = {"n_values": "sum(n)", "mean": "try_divide(sum(mass), sum(n))"}
    periods_df = aggregate(
        units_df.union(spine_df).selectExpr(period_expr, "n", "mass"),
        ["period"],
        agg_exprs,
    )
    return periods_df.selectExpr(f"{end_date_expr} AS date", *agg_exprs)


def resample_intraday(
    df: DataFrame, time_col: str, value_col: str, minutes: int = 60
) -> DataFrame:
    """Average `value_col` per interval of `minutes`, returning period_start, n_values and mean.

    `minutes` must divide a day evenly.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    periods_per_day = 1440 // minutes
    period_expr = f"{periods_per_day}L * unix_date(date(time)) + (60 * hour(time) + minute(time)) DIV {minutes}"
    values_df = (
        df.selectExpr(
            f"{as_time(df, time_col)} AS time", f"{as_number(df, value_col)} AS value"
        )
        .filter("time IS NOT NULL")
        .selectExpr(f"{period_expr} AS period", "value")
    )
    periods_df = checkpoint(
        aggregate(values_df, ["period"], {"n": "count(value)", "mass": "sum(value)"})
    )
    spine_df = (
        periods_df.selectExpr("min(period) AS low", "max(period) AS high")
        .selectExpr(
            "high", f"explode(sequence(low, high, {periods_per_day}L)) AS start"
        )
        .selectExpr(
            f"explode(sequence(start, least(start + {periods_per_day - 1}, high))) AS period",
            "0L",
            "0D",
        )
    )
    agg_exprs = {"n_values": "sum(n)", "mean": "try_divide(sum(mass), sum(n))"}
    start_expr = (
        f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + period * INTERVAL {minutes} MINUTES"
    )
    return aggregate(periods_df.union(spine_df), ["period"], agg_exprs).selectExpr(
        f"{start_expr} AS period_start", *agg_exprs
    )


def _compute_daily_totals(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    values_df = df.selectExpr(
        f"date({as_time(df, time_col)}) AS day", f"{as_number(df, value_col)} AS value"
    )
    return checkpoint(
        aggregate(
            values_df.filter("day IS NOT NULL"),
            ["day"],
            {"n": "count(value)", "mass": "sum(value)"},
        )
    )
