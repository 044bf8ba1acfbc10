"""Shared test helpers."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from review_aspects.functions.constants import create_local_df
from review_aspects.sources.tables import SCHEMAS

parametrize_warehouses = pytest.mark.parametrize(
    "warehouse", ["ordinary", "awkward", "no_reviews"], indirect=True
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per warehouse table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def count_rows_on_disk(directory: Path) -> int:
    """Count rows in all Parquet files under a directory, including files no table references."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_local_df(spark, [(line,) for line in lines], "value string")


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its physical plan, omitting initial plans replaced by AQE."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values for a repeatable order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"[{data_type.value_type}]"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
