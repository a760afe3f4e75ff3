"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mealmart.schema import INPUT_TABLES, Field
from mealmart.sources.files import CommitLog

NOON = "2025-06-15 12:00:00"


def _coerce_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        {f.name: _coerce_value(v, f.dataType) for f, v in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single column.

    Decimals, dates and timestamps may be passed as strings.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, tuples), schema)


def _valid_value(field: Field, row_number: int):
    if not field.required:
        return None
    if field.values:
        return field.values[0]
    if isinstance(field.type, StringType):
        return f"text {row_number}"
    return NOON if isinstance(field.type, TimestampNTZType) else 1


def fill_row_defaults(table_name: str, rows: list[dict]) -> list[tuple]:
    """Fill omitted columns with defaults: row IDs count from 1 and required foreign keys are 1."""
    table = INPUT_TABLES[table_name]
    filled_rows = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(table.columns)
        overrides = {table.key[-1]: row_number, **row}
        filled_rows.append(
            tuple(
                overrides.get(f.name, _valid_value(f, row_number)) for f in table.fields
            )
        )
    return filled_rows


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return make_df(
        spark, INPUT_TABLES[table_name].schema, fill_row_defaults(table_name, rows)
    )


def add_file(extract_dir, table_name: str, rows: list[dict]) -> None:
    """Append rows to an extract table as a new Parquet part file."""
    table_path = f"{extract_dir}/{table_name}.parquet"
    os.makedirs(table_path, exist_ok=True)
    table = make_arrow_table(
        INPUT_TABLES[table_name].schema, fill_row_defaults(table_name, rows)
    )
    pq.write_table(table, f"{table_path}/part-{len(os.listdir(table_path))}.parquet")


def write_extract(extract_dir, **tables: list[dict]) -> str:
    """Write an extract and return its path. Dimensions default to one row, other tables to none."""
    dimension_tables = (
        "users",
        "customers",
        "addresses",
        "restaurants",
        "couriers",
        "menu_items",
    )
    for name in INPUT_TABLES:
        add_file(
            extract_dir,
            name,
            tables.get(name, [{}] if name in dimension_tables else []),
        )
    return str(extract_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as tuples or as scalars for a single column."""
    names = columns or df.columns
    rows = [tuple(row[name] for name in names) for row in df.collect()]
    return [row[0] for row in rows] if len(names) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    rows = values(df, key, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping


def decimals(*literals: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, literals))


def run_sql(extract_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            table_path = f"{extract_dir}/{name}.parquet"
            pattern = (
                f"{table_path}/*.parquet" if os.path.isdir(table_path) else table_path
            )
            connection.sql(f"CREATE VIEW {name} AS FROM '{pattern}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row if not isinstance(v, float))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats with a tolerance and all other values exactly."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            matches = (
                math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
                if both_floats
                else a == b
            )
            assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, extract_dir: str, query: str) -> None:
    """Assert that columns and rows match the query, including row order if it has a final ORDER BY."""
    columns, expected = run_sql(extract_dir, query)
    assert df.columns == columns
    ordered = (
        re.search(r"^ORDER BY .*\n(LIMIT .*\n)?\Z", query, re.MULTILINE) is not None
    )
    assert_same_rows([tuple(row) for row in df.collect()], expected, ordered)


@contextmanager
def stop_before_commit(after_commits: int = 0) -> Iterator[None]:
    """Simulate a crash between writing data and committing it, and assert that the block fails."""
    original_commit = CommitLog.commit
    call_counter = count()

    def failing_commit(log: CommitLog, version: int, record: dict) -> None:
        if next(call_counter) >= after_commits:
            raise RuntimeError("simulated stop")
        original_commit(log, version, record)

    with patch.object(CommitLog, "commit", failing_commit):
        with pytest.raises(Exception, match="simulated stop"):
            yield
