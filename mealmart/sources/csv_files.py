"""Read, write and export the marketplace's CSV format.

Files are UTF-8 and comma-delimited, with one header line and LF line endings. Strings may be
double-quoted, embedded quotes are doubled, backslashes are literal, and ``NULL`` represents null.
Spark's parser splits a file across tasks only when ``multiLine`` is off, meaning no field contains
a line break. ``mealmart.sources.records`` splits any file, at the cost of a shuffle.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from mealmart.session import materialize
from mealmart.sources import files

log = logging.getLogger(__name__)

MALFORMED = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MalformedCsvError(ValueError):
    """Raised when CSV records do not match the declared schema."""


def write_csv(df: DataFrame, output_dir: str, null: str = "NULL") -> None:
    """Write one CSV file per partition to a new directory, quoting strings as needed."""
    options = {
        **_CSV_OPTIONS,
        "nullValue": null,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    df.write.options(**options).csv(output_dir)


def _get_read_options(schema: StructType, single_line: bool) -> dict:
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return {**_CSV_OPTIONS, "multiLine": has_string_columns and not single_line}


def parse_csv(
    spark: SparkSession, location: str, schema: StructType, single_line: bool = False
) -> DataFrame:
    """Map fields to ``schema`` by position, keeping malformed records' raw text in ``MALFORMED``.

    Spark validates only the columns a query reads, so materialize all columns before inspecting
    malformed records. ``single_line`` declares that no field contains a line break.
    """
    read_schema = StructType([*schema.fields, StructField(MALFORMED, StringType())])
    options = {
        **_get_read_options(schema, single_line),
        "columnNameOfCorruptRecord": MALFORMED,
    }
    return spark.read.schema(read_schema).options(**options).csv(location)


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    misfits_to: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Return the records that match ``schema``. Malformed records are never silently dropped.

    They raise ``MalformedCsvError``, unless ``misfits_to`` names a new directory to write them to.
    """
    parsed_df = materialize(parse_csv(spark, location, schema, single_line))
    malformed_df = parsed_df.filter(col(MALFORMED).isNotNull()).select(MALFORMED)
    if count := malformed_df.count():
        message = f"{count} record(s) in {location} do not fit {schema.simpleString()}"
        if misfits_to is None:
            raise MalformedCsvError(message)
        malformed_df.write.parquet(misfits_to)
        log.warning("%s; they are kept in %s", message, misfits_to)
    return parsed_df.filter(col(MALFORMED).isNull()).drop(MALFORMED)


def export_csv(df: DataFrame, output_dir: str, single_line: bool = False) -> DataFrame:
    """Export ``df`` to ``output_dir`` with nulls as empty fields, and read the export back.

    New files are fully staged before they replace the previous export, and ``_SUCCESS`` is absent
    during the swap. Nothing is deleted: previous files are archived under ``_earlier`` with names
    that CSV readers ignore, and any other files in the directory are left untouched.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    staging_dir = f"{output_dir}/_drafts/{run_id}"
    write_csv(df, staging_dir, null="")
    for prefix in ("_SUCCESS", "export-part-"):
        for name in files.list_names(spark, output_dir, prefix):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/_earlier/{run_id}/{name}.old",
            )
    for name in files.list_names(spark, staging_dir, "part-"):
        files.move(spark, f"{staging_dir}/{name}", f"{output_dir}/export-{name}")
    files.write_new_file(spark, f"{output_dir}/_SUCCESS", b"")

    options = {
        **_get_read_options(df.schema, single_line),
        "nullValue": "",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(df.schema)
        .options(**options)
        .csv(output_dir, pathGlobFilter="export-*")
    )
