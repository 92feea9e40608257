"""Test helpers for comparing results and running the reports' SQL statements in DuckDB."""

import math
from pathlib import Path

import duckdb

from paxlens.plans import sql


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if value is None:
        return 0, 0
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected):
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df, expected):
    """Assert that ``df`` has the expected rows in any order, with a float tolerance of 1e-9."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_statement(name, data_dir):
    """Run a report's SQL statement against ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = conn.execute(sql.read_statement(name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_statement(df, name, data_dir):
    columns, rows = run_statement(name, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df, rows)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
