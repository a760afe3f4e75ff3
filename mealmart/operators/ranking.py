"""Global row numbers, ranks and medians without a single-partition sort.

Values are bucketed into ranges at their approximate quantiles. A window sorts each range
independently, and the exact row counts of the preceding ranges give its offset. A row's range
depends only on its value, so results are deterministic across task retries.

Each function scans its input several times; pass a table or a materialized DataFrame.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, greatest, lit, row_number

from mealmart.operators.skew import skew_join
from mealmart.session import is_small, shuffle_partitions

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 50
_VALUE, _RANGE = "_value", "_range"


def _estimate_range_bounds(df: DataFrame, num_ranges: int) -> list[float]:
    """Estimate quantile boundaries from a sample sized by ``num_ranges``, not by table size."""
    if not is_small(df):
        sample_size = SAMPLES_PER_RANGE * num_ranges
        df = df.sample(sample_size / max(sample_size, df.count()), seed=0)
    probabilities = [step / num_ranges for step in range(1, num_ranges)]
    return sorted(
        set(df.approxQuantile(df.columns[0], probabilities, 0.25 / num_ranges))
    ) or [0.0]


def with_range_id(df: DataFrame, column: str, name: str, num_ranges: int) -> DataFrame:
    """Add an id in ``[0, num_ranges)`` that buckets rows about evenly by ascending ``column``.

    Equal values share a range, and nulls go to the first range.
    """
    if num_ranges == 1:
        return df.withColumn(name, lit(0))
    bounds = _estimate_range_bounds(df.select(column), num_ranges)
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol=name
    )
    return bucketizer.transform(df).withColumn(
        name, coalesce(col(name).cast("int"), lit(0))
    )


def _assign_ranges_with_offsets(
    df: DataFrame, column: str
) -> tuple[DataFrame, Column, int]:
    """Return ``df`` with range ids, an expression for each range's offset, and the row count."""
    num_ranges = RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed = with_range_id(df, column, _RANGE, num_ranges)

    sizes = dict(bucketed.groupBy(_RANGE).count().collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(num_ranges - 1)), initial=0)
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return bucketed, offset_array[col(_RANGE)], sum(sizes.values())


def with_row_number(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric ``key``."""
    bucketed, range_offset, _ = _assign_ranges_with_offsets(df, key)
    local_row_number = row_number().over(Window.partitionBy(_RANGE).orderBy(key))
    return bucketed.withColumn(name, range_offset + local_row_number).drop(_RANGE)


def value_positions(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with the number of rows ``below`` and ``above`` it."""
    bucketed, range_offset, total = _assign_ranges_with_offsets(
        df.select(column).dropna(), column
    )
    window = Window.partitionBy(_RANGE).orderBy(column)
    cumulative_count = range_offset + F.sum("count").over(window)
    return (
        bucketed.groupBy(_RANGE, column)
        .count()
        .select(
            column,
            (cumulative_count - col("count")).alias("below"),
            (total - cumulative_count).alias("above"),
        )
    )


def with_rank(
    df: DataFrame, value: Column, name: str, *, key: str, among: DataFrame | None = None
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher ``value``.

    ``value`` must not be null. Ties are aggregated before sorting, so a heavily repeated value
    costs no more than any other. ``key`` identifies a row. If ``df`` is a subset of a larger
    table, pass that table as ``among`` to rank against it.
    """
    values = (df if among is None else among).select(value.alias(_VALUE))
    ranks = value_positions(values, _VALUE).select(
        _VALUE, (col("above") + 1).alias(name)
    )
    with_value = df.withColumn(_VALUE, value)
    return skew_join(
        with_value, ranks, _VALUE, spread_by=[key], sample_from=values
    ).drop(_VALUE)


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of the non-null values, or None if there are none."""
    values = df.select(column).dropna()
    half = values.count() / 2
    middle = value_positions(values, column).filter(greatest("below", "above") <= half)
    return middle.agg(avg(col(column).cast("double"))).first()[0]
