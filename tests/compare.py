"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fleetgauge.schemas import TABLE_SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are timezone-aware."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows read from files. The query must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return (
        explain_output.getvalue().rpartition("\n+- == Initial Plan ==")[0]
        or explain_output.getvalue()
    )


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates and ignoring order. Doubles are compared with a small tolerance."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual_rows, expected_rows)
        if not _rows_match(row, expected_row)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)} expected; first differences: {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, collect_rows(expected))
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _rows_match(row: tuple, expected_row: tuple) -> bool:
    return len(row) == len(expected_row) and all(
        left == right
        or isinstance(left, float)
        and right is not None
        and math.isclose(left, right, abs_tol=1e-9)
        for left, right in zip(row, expected_row)
    )
