"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and tiny float errors."""
    df = df.drop(*ignore_columns)
    with connect_duckdb(folder) as connection:
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    dtypes = [
        (name, _DUCKDB_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    actual = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    assert_same_rows(actual, expected)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
