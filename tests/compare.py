"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

ESTIMATE_TOLERANCE = 0.08


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        value.hex().upper() if isinstance(value, bytes) else value for value in row
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: Iterable,
    approx_columns: Collection[str] = (),
) -> None:
    """Assert that the actual rows match the expected rows, ignoring order.

    Bytes are compared as uppercase hex and floats with a small relative tolerance. Values in
    ``approx_columns`` may differ by 8% or by 1, whichever is larger, if the expected value is positive.
    """
    table = _to_arrow(actual)
    approx_mask = [
        field.name in approx_columns or field.type == pa.float64()
        for field in table.schema
    ]

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value, is_approx in zip(row, approx_mask)
            if not is_approx
        ]

    def values_match(column: str, actual_value, expected_value) -> bool:
        if actual_value is None or expected_value is None:
            return actual_value is expected_value
        if column in approx_columns:
            return abs(actual_value - expected_value) <= max(
                1, ESTIMATE_TOLERANCE * expected_value
            ) * (expected_value > 0)
        return (
            math.isclose(actual_value, expected_value)
            if isinstance(actual_value, float)
            else actual_value == expected_value
        )

    actual_rows = sorted(map(_normalize_row, collect_rows(table)), key=sort_key)
    expected_rows = sorted(map(_normalize_row, expected), key=sort_key)
    columns = table.column_names
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            values_match(*cell)
            for cell in zip(columns, actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"columns {columns}\n  found {actual_row}\n wanted {expected_row}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
