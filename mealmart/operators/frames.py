"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import NumericType, StructType

from mealmart.functions.numbers import coalesce_zero


class MissingInputError(ValueError):
    """Raised when a required table or column is missing."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    present = df.columns
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingInputError(
            f"{description} lacks the required column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fill_numeric_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls with 0 in the given numeric columns (all by default), preserving their types."""
    selected = [
        field for field in df.schema if columns is None or field.name in columns
    ]
    numeric = [field for field in selected if isinstance(field.dataType, NumericType)]
    return df.withColumns(
        {field.name: coalesce_zero(field.name, field.dataType) for field in numeric}
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count value frequencies, including nulls, for several columns in a single pass."""
    string_df = df.select(*[col(column).cast("string") for column in columns])
    values = string_df.unpivot([], list(columns), "column_name", "column_value")
    return values.groupBy("column_name", "column_value").agg(count("*").alias("n"))
