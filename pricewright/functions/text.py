"""Regex-based extraction of numbers, categories and flags from free text."""

from __future__ import annotations

from collections.abc import Mapping

from pricewright.functions.sql import literal


def extract_number(
    text: str, pattern: str, group: int = 1, default: float | None = 0.0
) -> str:
    """Extract a capture group from the first case-sensitive match as a double, falling back to `default`."""
    match_expr = f"regexp_extract({text}, {literal(pattern)}, {group})"
    return f"coalesce(try_cast(nullif({match_expr}, '') AS DOUBLE), double({literal(default)}))"


def extract_category(
    text: str, patterns: Mapping[str, str], default: str = "Other"
) -> str:
    """Return the first category in `patterns` with a case-insensitive match in the text, or `default`."""
    when_clauses = " ".join(
        f"WHEN {_contains(text, pattern)} THEN {literal(category)}"
        for category, pattern in patterns.items()
    )
    return (
        f"CASE {when_clauses} ELSE {literal(default)} END"
        if when_clauses
        else literal(default)
    )


def extract_flag(text: str, pattern: str) -> str:
    """Return 1 if the text contains a case-insensitive match for the pattern, otherwise 0."""
    return f"IF({_contains(text, pattern)}, 1, 0)"


def _contains(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal('(?i)' + pattern)}"
