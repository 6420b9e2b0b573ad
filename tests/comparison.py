"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reeltag.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sortable_columns = [
        field.name for field in actual.schema if _is_sortable(field.type)
    ]
    sort_keys = [(name, "ascending") for name in sortable_columns]
    actual, expected = (_join_string_lists(table) for table in (actual, expected))
    sort_keys += [
        (name, "ascending") for name in actual.column_names if name.endswith(" joined")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"array of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_sortable(dtype: pa.DataType) -> bool:
    return not (pa.types.is_list(dtype) or pa.types.is_floating(dtype))


def _join_string_lists(table: pa.Table) -> pa.Table:
    for field in table.schema:
        if pa.types.is_list(field.type) and pa.types.is_string(field.type.value_type):
            string_lists = table[field.name].cast(pa.list_(pa.string()))
            table = table.append_column(
                f"{field.name} joined", pc.binary_join(string_lists, "\0")
            )
    return table


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, TOLERANCE, TOLERANCE / 1000, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)
