"""Edge-case variants of the test tables. All injected values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from pricewright.sources.tables import SCHEMAS
from tests.support import INF, NAN, write_rows

_NULL_AND_NON_FINITE = [None, NAN, INF, -INF]
_EDGE_CASE_VALUES = {
    "offers": {
        "final_price": [*_NULL_AND_NON_FINITE, 0.0, -0.0, -12.5],
        "weight_kg": _NULL_AND_NON_FINITE,
        "cpu_speed": [*_NULL_AND_NON_FINITE, 0.0],
        "storage_gb": [0, -1, -7],
        "brand": ["", "nan", "o'brien \\ ${env:HOME}", "\U0001f4bb", "Ａ"],
        "segment": ["gaming", "a.b `c`"],
        "title": ["", "nan", "no digits"],
        "battery_wh": [
            "52d",
            "1e999",
            " .5 ",
            "+7.",
            "4e1",
            "\t9",
            "9\n",
            "Infinity",
            "0x10",
        ],
        "listed_at": [
            None,
            datetime(2018, 11, 4, 0, 30),
            datetime(2024, 2, 29, 23, 59, 59, 999999),
        ],
        "release_date": ["2020-02-29 07:05:00"],
    },
    "laptops": {
        "inches": _NULL_AND_NON_FINITE,
        "price": _NULL_AND_NON_FINITE,
        "ram": ["0GB", ""],
        "opsys": ["it's \\ ${x}"],
        "memory": ["1TB hdd + 128GB ssd"],
    },
    "valuations": {
        "actual_price": [*_NULL_AND_NON_FINITE, 0.0],
        "quoted_price": _NULL_AND_NON_FINITE,
        "model_name": ["", "rare"],
    },
    "tier_guesses": {
        "p_mid": _NULL_AND_NON_FINITE,
        "guessed_tier": ["luxury"],
        "model_name": ["rare"],
    },
    "search_trials": {
        "test_scores": [[], [-1.0, None], [-1.0, -INF], [-1.0], [-1.0000000001]],
        "params": [None, {"alpha": NAN}, {}],
    },
}
# Applied to a third of the rows to create data skew.
_SKEWED_VALUES = {
    "offers": {
        "model_id": 7,
        "shop": "Hot Shop",
        "title": "same",
        "ram_gb": 16,
        "final_price": 999.0,
    },
    "valuations": {"model_name": "hot", "split": "test", "quoted_price": 500.0},
    "tier_guesses": {"model_name": "hot", "p_budget": 0.5},
    "search_trials": {"search_id": 1},
}
_CONSTANTS = {
    "offers": {
        "ram_gb": 8,
        "cpu_speed": None,
        "weight_kg": 0.1,
        "status": "New",
        "storage_type": None,
        "listed_at": datetime(2023, 5, 6, 0, 20),
        "release_date": "2021-02-30",
    },
    "laptops": {"inches": None, "opsys": None, "ram": "8GB"},
    "valuations": {"model_name": "flat", "actual_price": 0.7, "quoted_price": 0.7},
    "tier_guesses": {"actual_tier": "mid", "p_premium": None},
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write tables with skewed keys, negative ids, non-finite numbers and strings that need quoting."""
    rng = random.Random(1)
    for table in SCHEMAS:
        rows = _read_rows(source_dir, table)
        for row in rows[::3]:
            row.update(_SKEWED_VALUES.get(table, {}))
        for column, values in _EDGE_CASE_VALUES.get(table, {}).items():
            for value in values * 2:
                rng.choice(rows)[column] = value
        if table in ("offers", "laptops"):
            for row in rows:
                row[next(iter(row))] -= 100
        rng.shuffle(rows)
        write_rows(output_dir, table, rows, like=source_dir)
    return str(output_dir)


def write_constant_tables(source_dir: str, output_dir: Path) -> str:
    """Write 12 rows per table, with constant and all-null columns."""
    for table in SCHEMAS:
        write_rows(
            output_dir,
            table,
            [
                row | _CONSTANTS.get(table, {})
                for row in _read_rows(source_dir, table)[:12]
            ],
            like=source_dir,
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the source schemas."""
    for table in SCHEMAS:
        write_rows(output_dir, table, [], like=source_dir)
    return str(output_dir)


def _read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
