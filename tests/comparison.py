"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.plans.index import all_jobs
from trailmill.schemas import SCHEMAS


def get_reference_sql(job: Callable) -> str | None:
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


def run_duckdb(query: str, data_dir: Path, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and any named DataFrames."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create(table)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def assert_matches_reference_sql(spark, job: Callable, data_dir: Path) -> None:
    assert_same_rows(
        job(spark, str(data_dir)), run_duckdb(get_reference_sql(job), data_dir)
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _agree(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
