"""Helpers for comparing Spark results with DuckDB and with expected rows computed in Python."""

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.plans.statements import statement_for, with_views
from tests.building import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_view(data_dir: str, view: str, sql: str) -> list[tuple]:
    """Run a SQL statement against one of the shared views and return its rows."""
    return collect_rows(run_sql(data_dir, with_views(f"-- uses: {view}\n{sql}")))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return non_float_keys, [value is None for value in row], float_keys


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and within float tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_statement(
    result: DataFrame | pa.Table, query: Callable, data_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the query's SQL statement."""
    expected = run_sql(data_dir, statement_for(query))
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, collect_rows(expected))
