"""Helpers for comparing Spark results with DuckDB results and rows computed in plain Python."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

MONDAY = datetime(2025, 3, 10, tzinfo=timezone.utc)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def _needs_tolerance(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that two tables are equal, ignoring row order. Floats may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_exact_first = sorted(
        actual.schema, key=lambda field: _needs_tolerance(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_exact_first
        if not pa.types.is_list(field.type)
    ]
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = actual.sort_by(sort_keys), expected.cast(schema).sort_by(
        sort_keys
    )
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_list(field.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), field.name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if _needs_tolerance(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance / 100,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {mismatch[0]} instead of {mismatch[1]}"
            )


def assert_rows(
    actual: pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Like ``assert_same_rows``, but with expected rows as tuples, in which NaN means null."""
    columns = zip(*expected, strict=True)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, actual.schema, strict=True)
    ]
    assert_same_rows(actual, pa.table(arrays, actual.column_names), tolerance)


def rows_by_series(table: pa.Table) -> dict[str, dict]:
    """Index rows by ``series_id``, asserting that it is unique."""
    rows = {row["series_id"]: row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


def make_series_df(
    spark: SparkSession, start: datetime = MONDAY, **columns: Sequence
) -> DataFrame:
    """Create a single time series with the given columns at 15-minute intervals."""
    count = len(next(iter(columns.values())))
    timestamps = [start + timedelta(minutes=15 * index) for index in range(count)]
    return spark.createDataFrame(
        pa.table({"series_id": ["a"] * count, "ts": timestamps, **columns})
    )


def collect_ordered(df: DataFrame, column: str, order_by: str = "ts") -> list:
    """Collect one column of a small DataFrame into a list, sorted by ``order_by``."""
    return df.toArrow().sort_by(order_by)[column].to_pylist()
