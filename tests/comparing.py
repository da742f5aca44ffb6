"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def data_folder(name: str) -> str:
    """Return the path of a sample dataset, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the query's schema and rows, ignoring row order and float rounding."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = sorted(relation.fetchall(), key=_sort_key)
    columns = [column.to_pylist() for column in df.toArrow().columns]
    actual = sorted(zip(*columns), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
