"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lexiloupe.sources.store import Record


def _sort_key(row: Sequence) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, (float, list)))


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match `sql` run in DuckDB over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        assert df.columns == result.columns, f"{df.columns} != {result.columns}"
        assert_rows_equal(df, result.fetchall())


def list_data_files(record: Record, table: str) -> list[Path]:
    """List the data files of a committed table on the local filesystem."""
    directories = (
        Path(location.removeprefix("file:")) for location in record.locations(table)
    )
    return sorted(
        path for directory in directories for path in directory.glob("part-*")
    )


def snapshot_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
