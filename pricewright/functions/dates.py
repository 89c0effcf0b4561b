"""Timestamp parsing and date part extraction, independent of the session time zone."""

from __future__ import annotations

from pricewright.functions.numbers import matches_format, fast_round

_ISO_DATE_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)

_PARTS = {
    "year": "year({})",
    "month": "month({})",
    "day": "day({})",
    "dayofweek": "weekday({})",
    "quarter": "quarter({})",
    "is_weekend": "IF(weekday({}) >= 5, 1, 0)",
    "hour": "hour({})",
    "minute": "minute({})",
    "second": "second({})",
}
_CYCLE_LENGTHS = {"month": 12, "dayofweek": 7, "hour": 24}


def parse_time(text: str) -> str:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` as TIMESTAMP_NTZ; other input becomes null."""
    return f"IF({matches_format(text, _ISO_DATE_TIME)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def time_part(timestamp: str, part: str) -> str:
    """Extract a date or time part as an integer. Days of the week run from Monday (0) to Sunday (6)."""
    return _PARTS[part].format(timestamp)


def cyclical(timestamp: str, part: str, trig_fn: str) -> str:
    """Cyclically encode a date or time part with `sin` or `cos`, so that December is adjacent to January."""
    return fast_round(
        f"{trig_fn}(2 * pi() * {time_part(timestamp, part)} / {_CYCLE_LENGTHS[part]})"
    )
