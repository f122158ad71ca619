"""Helpers for comparing results with SQL definitions and with expected rows."""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import create_small_df
from tickloom.plans.definitions import load_sql_definitions

TableLike = DataFrame | pa.Table | pd.DataFrame

BAR_SCHEMA = (
    "stock_id string, date date, open double, high double, low double, close double, vol double, shares double,"
    " ret double, exchange double"
)


def sample_data_dir(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def weekdays(start_date: str, count: int) -> list[datetime.date]:
    return np.busday_offset(start_date, np.arange(count), roll="forward").tolist()


def bars_with_returns(
    spark: SparkSession, returns: Sequence[float], start_date: str = "2023-01-02"
) -> DataFrame:
    """Create bars for one stock with the given daily returns and constant raw prices."""
    rows = [
        ("A", date, 10.0, 11.0, 9.0, 10.0, 100.0, 5.0, ret, 1.0)
        for date, ret in zip(weekdays(start_date, len(returns)), returns)
    ]
    return create_small_df(spark, rows, BAR_SCHEMA)


def collect_column(
    df: DataFrame, expr: str, order_by: str | Sequence[str] = "date"
) -> list:
    return [row[0] for row in df.orderBy(order_by).selectExpr(expr).collect()]


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pd.DataFrame
) -> pa.Table:
    """Run SQL in an isolated in-memory DuckDB over the Parquet files in `data_dir` and any extra `tables`."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, _as_arrow(table))
        return pa.table(connection.sql(statement))
    finally:
        connection.close()


def run_sql_definition(
    name: str, data_dir: str | None = None, **tables: pd.DataFrame
) -> pa.Table:
    """Run one of the library's SQL definitions and return the result."""
    return run_sql(load_sql_definitions()[name], data_dir, **tables)


def _as_arrow(table: TableLike) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_same_rows(
    actual: TableLike, expected: TableLike, tolerance: float = 1e-12
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_cols.__contains__)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            is_close = np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                1e-10,
                tolerance,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [True]
                if actual_col.equals(expected_col)
                else [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def area_under_roc(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels, scores = np.array(list(labels)), np.array(list(scores))
    negative_scores = np.sort(scores[labels == 0])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)


def list_data_files(directory: Path | str, containing: str = "") -> set[Path]:
    """List data files recursively. Writes never reuse a file name, so a new path indicates a new write."""
    return {
        path
        for path in Path(directory).rglob("part-*")
        if containing in str(path.relative_to(directory))
    }
