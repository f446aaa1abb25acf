"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starsift.session import create_small_dataframe


def make_df(spark, rows, schema: str, partitions: int = 2) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def make_examples(
    spark, texts_and_labels, first_id: int = 1, label_type: str = "DOUBLE"
) -> DataFrame:
    """Build labelled comments from (text, label) pairs. Text is a space-separated string, a word list or None."""
    rows = [
        (doc_id, text.split(" ") if isinstance(text, str) else text, label)
        for doc_id, (text, label) in enumerate(texts_and_labels, first_id)
    ]
    return make_df(
        spark, rows, f"doc_id BIGINT, words ARRAY<STRING>, label {label_type}"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point noise cannot reorder them."""

    def sort_key(row):
        exact_values = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_numeric = isinstance(a, float) and isinstance(b, (int, float))
            matches = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
                if both_numeric
                else a == b
            )
            assert matches, f"{actual_row} instead of {expected_row}"


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    expected = connect(data_dir).sql(sql)
    sql_types = [
        str(dtype).replace("INTEGER", "INT").replace("VARCHAR", "STRING")
        for dtype in expected.types
    ]
    assert [(name, dtype.upper()) for name, dtype in df.dtypes] == list(
        zip(expected.columns, sql_types)
    )
    assert_same_rows(map(tuple, df.collect()), expected.fetchall())


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily set session config values. Keys must not already be set, as they are unset on exit."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
