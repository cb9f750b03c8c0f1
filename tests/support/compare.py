"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb_table(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(sql, data_dir):
    return query_duckdb_table(sql, data_dir).to_pylist()


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_rows(rows, float_columns):
    def sort_key(row):
        exact_values = [
            repr(row[name]) for name in sorted(row) if name not in float_columns
        ]
        return exact_values, [
            (row[name] is None, round(row[name] or 0, 6))
            for name in sorted(float_columns)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_columns), _sort_rows(expected, float_columns)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    expected = query_duckdb_table(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows, *key_columns):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def read_stored_files(data_dir, table_name):
    return {
        row["file_path"]: row["content"]
        for row in read_stored_rows(data_dir, table_name)
    }
