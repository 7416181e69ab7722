"""Helpers for comparing tables regardless of row order."""

import json

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.schemas import TABLES
from marketframe.sources.tables import table_path

# JSON string columns, compared by parsed value because their formatting may differ.
JSON_COLUMNS = {"record", "http_response", "data_point"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field
        for field in table.schema
        if not pa.types.is_nested(field.type) and field.name not in JSON_COLUMNS
    ]
    sort_cols = [
        field.name
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    sort_keys = table.select(sort_cols)
    if "conditions" in table.column_names:
        sort_keys = sort_keys.append_column(
            "conditions",
            pa.array(map(str, table["conditions"].to_pylist()), pa.string()),
        )
    return table.take(
        pa.compute.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(),
            expected.value_lengths(),
            err_msg=f"lengths of {name}",
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field_name, left, right in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(field_name, left, right)
    elif actual.type != expected.type:
        raise AssertionError(f"{name} is {actual.type}, not {expected.type}")
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    elif not actual.equals(expected):
        for left, right in zip(actual.to_pylist(), expected.to_pylist()):
            is_equal = left == right or (
                name in JSON_COLUMNS and json.loads(left) == json.loads(right)
            )
            assert is_equal, f"{name}: {left!r} is not {right!r}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-9 for floating-point values."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``by`` (default: the selected columns)."""
    rows = (
        df.repartition(1)
        .sortWithinPartitions(by or list(columns))
        .select(*columns)
        .toArrow()
        .to_pylist()
    )
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def exact_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Solve ridge regression with the normal equations and return the weights followed by the intercept."""
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred / len(x) + penalty * np.eye(x.shape[1]),
        centred.T @ y / len(x),
    )
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)
