"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import json
import math
import numbers
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched, chain, count
from typing import Any

# Quotes and backslashes are escaped differently depending on parser settings, and `${...}` is substituted.
_SPECIAL_LITERAL_CHARS = frozenset("'\\$")
# Longer operator chains are split into parenthesised groups to avoid nesting too deeply for the analyzer.
_MAX_CHAIN_LENGTH = 32


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return `name`, adding a numeric suffix on collision. Names are compared case-insensitively, as in Spark."""
    used_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def literal(value: Any) -> str:
    """Convert a Python scalar or sequence of scalars to an exact SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"({int(value)}L)"
    if isinstance(value, numbers.Real):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SPECIAL_LITERAL_CHARS.isdisjoint(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return array(map(literal, value))


def double_array_literal(values: Iterable[float]) -> str:
    """Encode a large array of finite doubles as one JSON literal, which parses far faster than one per element."""
    return f"from_json('{json.dumps(list(values))}', 'array<double>')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def total(terms: Sequence[str]) -> str:
    """Sum the terms, returning 0 if there are none."""
    return _chain_terms("+", terms) if terms else "0"


def all_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with AND, returning TRUE if there are none."""
    return _chain_terms("AND", conditions) if conditions else "TRUE"


def stack_rows(rows: Sequence[Sequence[str]], output_cols: Sequence[str]) -> str:
    """Build a `stack` expression that expands each input row into `rows` with columns `output_cols`."""
    stack_args = ", ".join(expr for row in rows for expr in row)
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(quoted(output_cols))})"


def fingerprint(*values: str) -> dict[str, str]:
    """Build two named 64-bit hashes to use in place of the values, so a shuffle moves 16 bytes per row.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include null flags to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(f"{value} IS NULL, {value}" for value in values)
    return {"_high": f"xxhash64(1, {hash_args})", "_low": f"xxhash64(2, {hash_args})"}


def _chain_terms(operator: str, terms: Sequence[str]) -> str:
    if len(terms) > _MAX_CHAIN_LENGTH:
        return _chain_terms(
            operator,
            [
                _chain_terms(operator, batch)
                for batch in batched(terms, _MAX_CHAIN_LENGTH)
            ],
        )
    return "(" + f" {operator} ".join(f"({term})" for term in terms) + ")"
