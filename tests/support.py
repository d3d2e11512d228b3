"""Shared test helpers for querying a data directory with DuckDB and comparing tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_rows(expected))


def get_query_plan(frame: DataFrame) -> str:
    """Return the ``explain`` output without printing it, so multiple threads can call this concurrently."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(frame: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_query_plan(frame)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def to_pandas_by_customer(table: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``customer_unique_id``, which must be unique."""
    return (
        _to_arrow(table)
        .to_pandas()
        .set_index("customer_unique_id", verify_integrity=True)
        .sort_index()
    )


def list_files_with_mtime(directory: Path | str) -> set[tuple[Path, int]]:
    """Recursively list the files in a directory with their modification times."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: object, **__: object) -> None:
    raise Stop
