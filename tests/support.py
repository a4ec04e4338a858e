"""Helpers for comparing results and simulating job failures."""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.schemas import INPUT_TABLES
from wattloom.storage.commit_log import CommitLog


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by value for a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating floating-point differences caused by summation order."""
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else _sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_close, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_rows_equal(actual, expected)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stop_before_commit(number: int = 1) -> Iterator[None]:
    """Fail the enclosed job just before its n-th commit, after that step's data has been written."""
    original_commit = CommitLog.commit
    call_counter = itertools.count(1)

    def commit_or_fail(log: CommitLog, batch: str, state: dict) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_commit(log, batch, state)

    with mock.patch.object(CommitLog, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Set Spark session config values on entry and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def task_sizes(frame: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row["count"] for row in frame.groupBy(F.spark_partition_id()).count().collect()
    ]


def list_data_files(directory: Path) -> set[Path]:
    """Return the Spark part files under a directory. Every write produces new file names."""
    return set(directory.rglob("part-*"))


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return sorted(records, key=lambda row: tuple(map(sort_key, row)))


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
