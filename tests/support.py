"""Helpers for writing input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from linetally.registry import read_sql, with_typed_inputs
from linetally.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_dataset_path(scale_factor: str) -> str:
    """Return the test dataset directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all nine input tables as Parquet. Any missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on the input tables in ``data_dir`` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with the shared SQL definitions in scope and return the sorted rows."""
    return sort_rows(query_duckdb(data_dir, with_typed_inputs(sql))[1])


def run_reference_query_file(data_dir: str, query_name: str) -> list[tuple]:
    """Run one of the library's SQL files and return the sorted rows."""
    return sort_rows(query_duckdb(data_dir, read_sql(query_name))[1])


def get_reference_profiles(data_dir: str) -> dict[int, tuple[float, ...]]:
    """Return each client's usage profile, ordered by client ID."""
    log_mean_exprs = ", ".join(
        f"ln(1 + avg(if({name} > 0, {name}, 0)))"
        for name in ("mb", "sms", "mobile", "landline")
    )
    rows = run_reference_query(
        data_dir,
        f"SELECT id_cliente, {log_mean_exprs} FROM records WHERE id_cliente IS NOT NULL GROUP BY 1",
    )
    return {row[0]: row[1:] for row in rows}


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame into a sorted list of tuples."""
    return sort_rows(result.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last so that floating-point error does not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is not None, value)
            for value in (None if isinstance(v, float) else v for v in row)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected_schema, expected_rows = query_duckdb(data_dir, read_sql(query_name))
    assert result.dtypes == expected_schema, set(result.dtypes) ^ set(expected_schema)
    assert_same_rows(result.collect(), expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
