"""Helpers for comparing job output with expected rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callsheet.plans import sql
from callsheet.sources.tables import SCHEMAS


def _normalize_timestamps(value):
    """Recursively convert timezone-aware datetimes to naive UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {name: _normalize_timestamps(item) for name, item in value.items()}
    return (
        [_normalize_timestamps(item) for item in value]
        if isinstance(value, list)
        else value
    )


def rows(result: DataFrame | pa.Table) -> list[dict]:
    return _normalize_timestamps(
        (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    )


def by(key: str, result: DataFrame | list[dict]) -> dict:
    records = rows(result) if isinstance(result, DataFrame) else result
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


def to_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in rows(result.select(*columns or ["*"]))),
        key=_sort_key,
    )


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a query and its SQL dependencies in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return rows(connection.sql(sql.expand_sql(query)).to_arrow_table())


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL file and return its rows."""
    return run_sql(data_dir, f"-- uses: {name}\nSELECT * FROM {name}")


def _sort_key(value):
    if isinstance(value, dict):
        value = [
            value[name]
            for name in sorted(value, key=lambda name: isinstance(value[name], float))
        ]
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(got, expected) -> bool:
    if type(got) is not type(expected):
        return False
    if isinstance(got, dict):
        return list(got) == list(expected) and _values_match(
            list(got.values()), list(expected.values())
        )
    if isinstance(got, list):
        return len(got) == len(expected) and all(map(_values_match, got, expected))
    return (
        math.isclose(got, expected, rel_tol=1e-11, abs_tol=1e-11)
        if isinstance(got, float)
        else got == expected
    )


def assert_same_rows(
    got: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that column names, column order, value types and rows match, ignoring row order."""
    got, expected = (
        sorted(side if isinstance(side, list) else rows(side), key=_sort_key)
        for side in (got, expected)
    )
    for got_row, expected_row in zip(got, expected):
        assert _values_match(
            got_row, expected_row
        ), f"\n     got {got_row}\nexpected {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"
