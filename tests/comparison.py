"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.duckdb_sql import render_statement


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run SQL in DuckDB over the directory's Parquet tables, single-threaded for deterministic results."""
    with duckdb.connect(config={"threads": "1"}) as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order varies."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    row_lists = [list(zip(*table.to_pydict().values())) for table in (actual, expected)]
    for actual_row, expected_row in zip(
        *(rows if ordered else sorted(rows, key=_sort_key) for rows in row_lists)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, query_name: str, tables_dir: str, *, ordered: bool = False
) -> None:
    """Assert that a DataFrame matches the result of the named DuckDB reference query."""
    assert_same_rows(
        actual.toArrow(),
        run_sql(render_statement(query_name), tables_dir),
        ordered=ordered,
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
