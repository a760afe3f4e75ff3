"""Parallel splitting of CSV files into raw records, and strict parsing against a schema.

Each record has a ``record_id`` that increases with its position in the file, a ``file_name``, and
its raw text in ``record``, in the format described in ``mealmart.sources.csv_files``. The raw text
is retained so that a rejected record can be corrected and resubmitted in its original format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from mealmart.session import materialize
from mealmart.sources.csv_files import MALFORMED

RECORD_COLUMNS = ["record_id", "file_name", "record"]

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\n]*+),'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    IntegerType: "-?[0-9]+",
    LongType: "-?[0-9]+",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
}


def read_records(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    """Read raw records from a CSV file or a directory of part files, skipping headers.

    Each task reads a block of lines. A line starts a record if an even number of quotes precede it
    in the file, computed from the running count in its block plus the totals of earlier blocks.
    This allows even a single large file with multiline fields to be read in parallel.
    """
    lines = _read_numbered_lines(spark, location)
    # Lines with an odd quote count come in pairs that open and close a multiline record.
    is_multiline = (col("flips") == 1) | (col("flips_before") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    merged = (
        lines.filter(is_multiline)
        .groupBy("file_path", floor(col("flips_before") / 2))
        .agg(F.min("line").alias("line"), array_join(sorted_lines, "\n").alias("value"))
    )
    records = (
        lines.filter(~is_multiline)
        .select("line", "value")
        .union(merged.select("line", "value"))
    )
    return records.select("line", lit(file_name), "value").toDF(*RECORD_COLUMNS)


def _read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read non-header lines with a line number and the count of earlier quote-toggling lines."""
    lines = spark.read.text(location, lineSep="\n").select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        (regexp_count("value", lit('"')) % 2).alias("flips"),
        "value",
    )

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(window) - col(column)

    block_key = ["file_path", "block"]
    block_window = Window.partitionBy(*block_key).orderBy("place")
    block_counters = {
        "number": row_number().over(block_window),
        "own_flips": sum_preceding("flips", block_window),
    }
    numbered = materialize(lines.withColumns(block_counters))

    block_totals = numbered.groupBy(*block_key).agg(
        F.sum("flips").alias("flips"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    block_offsets = block_totals.select(
        *block_key,
        sum_preceding("flips", file_window).alias("earlier_flips"),
        sum_preceding("lines", file_window).alias("earlier_in_file"),
        sum_preceding("lines", Window.orderBy(*block_key)).alias("earlier_lines"),
    )
    return (
        numbered.join(materialize(block_offsets), block_key)
        .filter("earlier_in_file + number > 1")
        .withColumn("line", col("earlier_lines") + col("number"))
        .withColumn("flips_before", col("earlier_flips") + col("own_flips"))
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unescaped).otherwise(field)
    return when(~field.isin("NULL", '"NULL"'), text)


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or would lose precision."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]*(\.[0-9]{{0,{data_type.scale}}}0*)?"
    else:
        pattern = _TYPE_PATTERNS[type(data_type)]
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse fields into ``schema`` columns by position and add ``MALFORMED`` (null if valid).

    A record is malformed if its quoting or field count is wrong, or if a number, date or timestamp
    is invalid or would require rounding. Any field may be quoted.
    """
    fields = regexp_extract_all(concat("record", lit(",")), lit(_FIELD_PATTERN), 1)
    split_df = records.withColumn("_fields", fields)
    unquoted_df = split_df.withColumn("_texts", transform("_fields", _unquote))
    texts = [get("_texts", index) for index in range(len(schema))]
    casts = {
        field.name: _strict_cast(text, field.dataType)
        for field, text in zip(schema, texts)
    }

    is_valid = (size("_fields") == len(schema)) & (
        array_join("_fields", ",") == col("record")
    )
    for name, text in zip(casts, texts):
        is_valid &= col(name).isNotNull() | text.isNull()
    malformed_flag = when(is_valid, None).otherwise(True).alias(MALFORMED)
    return unquoted_df.withColumns(casts).select(
        *casts, *RECORD_COLUMNS, malformed_flag
    )
