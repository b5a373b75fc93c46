"""Test helpers for writing source tables from Python rows and comparing results."""

import datetime as dt
import math
import os
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from basketbook.plain_sql import get_job_sql
from basketbook.sources.files import Folder
from basketbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<bigint>": pa.list_(pa.int64()),
}


def at(text):
    """Parse `MM-DD HH:MM[:SS]` as a datetime in 2022."""
    return dt.datetime.fromisoformat(f"2022-{text}")


def parse_date(text):
    """Parse `MM-DD` as a date in 2022."""
    return dt.date.fromisoformat(f"2022-{text}")


def write_part(source_dir, table, rows, part=0):
    """Write one Parquet file of a source table. A higher `part` simulates a later arrival."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path = Path(source_dir) / f"{table}.parquet" / f"part-{part:03d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streams skip hidden files, so write to a hidden path and rename it to avoid partial reads.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema),
        temp_path,
    )
    os.utime(temp_path, (1_700_000_000 + part,) * 2)
    temp_path.replace(path)


def write_tables(source_dir, tables):
    """Write all source tables. Any table missing from `tables` is written empty."""
    for table in SCHEMAS:
        write_part(source_dir, table, tables.get(table, []))
    return str(source_dir)


def query(source_dir, sql):
    """Run a DuckDB query on the source tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def get_expected_rows(job, source_dir):
    """Run a job's reference SQL and return the rows as dictionaries."""
    columns, rows = query(source_dir, get_job_sql(job))
    return [dict(zip(columns, row)) for row in rows]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def list_data_files(table_dir):
    """Return the relative paths of a table's visible data files. Each write uses new file names."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("part-*"))
    return {path for path in paths if not path.parts[0].startswith("_")}


def parse_table(text):
    """Parse a pipe-delimited table into rows of dates, decimals, strings and nulls."""

    def parse_cell(value):
        if value == "null":
            return None
        if value[2:3] == "-":
            return parse_date(value)
        return Decimal(value) if value[-1].isdigit() else value

    return [
        tuple(parse_cell(v.strip()) for v in line.split("|"))
        for line in text.strip().splitlines()
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def row_key(row):
        values = (tuple(value) if isinstance(value, list) else value for value in row)
        return tuple((type(v), None if isinstance(v, float) else v) for v in values)

    actual_counts = Counter(map(row_key, actual))
    expected_counts = Counter(map(row_key, expected))
    if actual_counts != expected_counts:
        unexpected = [
            row
            for row in actual
            if actual_counts[row_key(row)] > expected_counts[row_key(row)]
        ]
        missing = [
            row
            for row in expected
            if actual_counts[row_key(row)] < expected_counts[row_key(row)]
        ]
        raise AssertionError(
            f"unexpected rows {unexpected[:3]}, missing rows {missing[:3]}"
        )
    expected_by_key = {row_key(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[row_key(row)]):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-7, abs_tol=1e-9
                ), (row, expected_value)


def assert_matches_sql(result_df, job, source_dir):
    columns, expected = query(source_dir, get_job_sql(job))
    assert result_df.columns == columns
    assert_same_rows(collect_rows(result_df), expected)
    return len(expected)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interruption(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def interrupted_at_commit(number):
    """Fail commit `number` (1-based) and all later commits after their data files are written."""
    original_create_json = Folder.create_json
    commit_counter = count(1)

    def failing_create_json(folder, name, content):
        if next(commit_counter) >= number:
            raise Interruption
        original_create_json(folder, name, content)

    with mock.patch.object(Folder, "create_json", failing_create_json):
        yield
