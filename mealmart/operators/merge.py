"""Set-based UPDATE, INSERT and upsert helpers for applying a batch of changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, when

from mealmart.operators.frames import conform_to_schema, require_columns
from mealmart.operators.skew import skew_join
from mealmart.schema import NOW, Table
from mealmart.session import is_small

_MATCHED = "_matched"


def update_rows(
    df: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the rows that have a match in ``changes``, leaving unmatched rows unchanged.

    ``changes`` must have at most one row per key, and its non-key column names must not collide
    with those of ``df``. Assignments may reference either side and all see pre-update values.
    """
    joined = df.join(changes.withColumn(_MATCHED, lit(True)), list(on), "left")
    updated = {
        name: when(col(_MATCHED), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updated).select(*df.columns)


def upsert_increments(
    df: DataFrame, increments: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the matching columns of ``df``, inserting rows for new keys."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in on]
    return df.select(*increments.columns).union(increments).groupBy(*on).agg(*sums)


def with_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing columns using the table's default values.

    Only omitted columns are filled: an explicit null stays null. A required column that has no
    default cannot be omitted.
    """
    required = [
        field.name for field in table.fields if field.required and field.default is None
    ]
    require_columns(df, required, f"An insert into {table.name}")
    timestamp = localtimestamp() if now is None else lit(now.isoformat())
    defaults = {
        field.name: timestamp if field.default is NOW else lit(field.default)
        for field in table.fields
        if field.name not in df.columns
    }
    return conform_to_schema(df.withColumns(defaults), table.schema)


def prune_by_batch_keys(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Prune a large table to a superset of the rows that match ``batch`` on ``column``.

    All matches are kept and the table is not shuffled. Filtering on the batch's key range lets
    Parquet skip row groups. If the batch is small enough to broadcast, a semi join also removes
    unmatched rows within that range.
    """
    if is_small(df):
        return df
    keys = batch.select(column)
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    in_range = df.filter(col(column).between(lit(min_key), lit(max_key)))
    return (
        in_range.join(keys.distinct(), column, "semi") if is_small(keys) else in_range
    )


def with_parent_exists_flags(
    batch: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``known_<column>`` flag per foreign key, indicating whether the parent row exists."""
    df = batch
    for column, parent in table.pointers.items():
        flag = f"known_{column}"
        ids = prune_by_batch_keys(
            parents[parent].select(column), batch, column
        ).withColumn(flag, lit(True))
        df = skew_join(df, ids, column, "left", spread_by=table.key, sample_from=batch)
        df = df.withColumn(flag, col(flag).isNotNull())
    return df
