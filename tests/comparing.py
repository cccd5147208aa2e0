"""Compare query results against their reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a 1e-9 tolerance for floats."""
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            _sorted_rows(actual), _sorted_rows(expected)
        )
        if actual_row != expected_row
        and not all(map(_values_match, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so floating-point noise cannot reorder them."""
    exact_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    float_indices = [
        index for index in range(table.num_columns) if index not in exact_indices
    ]

    def sort_key(row: tuple) -> tuple:
        rounded = [
            "" if row[index] is None else f"{row[index] + 0.0:.6e}"
            for index in float_indices
        ]
        return [repr(row[index]) for index in exact_indices], rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
