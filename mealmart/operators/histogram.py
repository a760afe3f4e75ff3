"""Equal-width histograms for integer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, least, lit

from mealmart.session import materialize


def histogram(
    df: DataFrame, column: str, bins: int, count_column: str = "n"
) -> DataFrame:
    """Count an integer column's values in ``bins`` equal-width bins between its min and max.

    Empty bins are included, and the last bin includes its upper edge. For a constant column, the
    range extends 0.5 to either side. Bins are assigned by integer division to avoid rounding
    errors at the edges. Nulls are ignored; the result is empty if there are no non-null values.
    """
    frequencies = materialize(df.select(column).dropna().groupBy(column).count())
    min_value, max_value = frequencies.agg(F.min(column), F.max(column)).first()

    if min_value == max_value:
        lower_bound, span = (min_value or 0) - 0.5, 1
        bin_index = lit(bins // 2)
    else:
        lower_bound = min_value
        span = max_value - min_value
        scaled = (col(column).cast("long") - lower_bound) * bins
        bin_index = least(call_function("div", scaled, lit(span)), lit(bins - 1))

    all_bins = df.sparkSession.range(0 if min_value is None else bins, numPartitions=1)
    return (
        frequencies.select(bin_index.cast("int").alias("bin"), "count")
        .union(all_bins.select(col("id").cast("int"), lit(0)))
        .groupBy("bin")
        .agg(F.sum("count").alias(count_column))
        .select(
            "bin",
            (lower_bound + col("bin") * float(span) / bins).alias("bin_start"),
            (lower_bound + (col("bin") + 1) * float(span) / bins).alias("bin_end"),
            count_column,
        )
        .orderBy("bin")
    )
