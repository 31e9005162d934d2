"""Compare tables regardless of row order, and run DuckDB queries against a data directory."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(
            _is_close(left[name], right[name], tolerance) for name in left
        ), f"{left} != {right}"


def assert_close(actual: object, expected: object, tolerance: float = 1e-7) -> None:
    """Assert that values match within a relative tolerance, with missing values in the same positions."""
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        tolerance,
        tolerance / 100,
    )


def assert_columns_close(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-7
) -> None:
    """Assert that the index keys match and that every expected numeric column is within tolerance for each key."""
    assert sorted(actual.index) == sorted(expected.index)
    for name in expected:
        assert_close(actual.loc[expected.index, name], expected[name], tolerance)


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        return repr([value for name, value in row.items() if name not in float_cols]), [
            row[name] or 0 for name in float_cols
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right
