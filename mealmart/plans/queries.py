"""End-to-end jobs that run on the extract or warehouse in ``data_dir``.

Output is written to ``target``, which defaults to a new folder in the shared working directory.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from mealmart.analytics.customers import build_retention_dataset
from mealmart.functions.numbers import coalesce_zero
from mealmart.operators.frames import MissingInputError, fill_numeric_nulls, union_all
from mealmart.plans.load import REJECTED_RECORDS_TABLE, load_records
from mealmart.plans.publish import (
    INPUT_VERSION_MARKER,
    create_views,
    get_output_warehouse,
    publish,
)
from mealmart.policy import REPORTING_DATE
from mealmart.session import new_work_dir
from mealmart.sources import files
from mealmart.sources.csv_files import export_csv
from mealmart.sources.tables import get_extract_path, open_tables
from mealmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The column of each view whose sum serves as a control total.
CONTROL_COLUMNS = {
    "customer_order_summary": "total_spent",
    "restaurant_performance": "revenue",
    "customer_retention_dataset": "total_spent",
    "delivery_performance_dataset": "minutes_to_deliver",
    "restaurant_kpi_dataset": "revenue",
}
REPORT_CONTROL_COLUMNS = {
    "customer_spice_ranking": "times_ordered",
    "courier_performance": "deliveries",
    "city_spend_ranking": "total_spent",
    "restaurant_scorecard": "revenue",
}


def _control_total(column: str) -> Column:
    return coalesce_zero(F.sum(column), "decimal(38,2)").alias("control_total")


def _records_location(spark: SparkSession, data_dir: str) -> str:
    if not files.exists(spark, path := get_extract_path(data_dir, "csv_records")):
        raise MissingInputError(
            f"The input table csv_records is missing: there is no {path}"
        )
    return path


def load_normalized_database(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw records of the twelve upstream files; return the row counts per file."""
    records = spark.read.parquet(_records_location(spark, data_dir))
    return load_records(spark, records, target or new_work_dir(spark, "warehouse"))


def load_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw records; return the rejected ones with their text and reasons for correction."""
    warehouse = Warehouse(spark, target or new_work_dir(spark, "warehouse"))
    load_normalized_database(spark, data_dir, warehouse.root)
    return warehouse.snapshot()[REJECTED_RECORDS_TABLE]


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the raw records and publish the outputs; return their row counts and control totals.

    Writes to ``<target>/warehouse`` and ``<target>/reports``. If the records are unchanged, a
    restart skips a completed load and any outputs already published from it.
    """
    target = target or new_work_dir(spark, "marketplace")
    warehouse = Warehouse(spark, f"{target}/warehouse")
    version = files.fingerprint_files(spark, [_records_location(spark, data_dir)])
    if warehouse.snapshot().marks.get(INPUT_VERSION_MARKER) != version:
        with warehouse.transaction() as tx:
            tx.marks.pop(INPUT_VERSION_MARKER, None)
        for counts in load_normalized_database(
            spark, data_dir, warehouse.root
        ).collect():
            log.info("%s", counts.asDict())
        with warehouse.transaction() as tx:
            tx.marks[INPUT_VERSION_MARKER] = version

    publish(spark, warehouse.root, f"{target}/reports", as_of)
    outputs = get_output_warehouse(spark, f"{target}/reports", as_of).snapshot()
    return union_all(
        outputs[name].agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            _control_total(column),
        )
        for name, column in (CONTROL_COLUMNS | REPORT_CONTROL_COLUMNS).items()
    )


def register_views(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register the five datasets as temporary views; return each view's size and control total."""
    create_views(open_tables(spark, data_dir), as_of)
    return union_all(
        spark.table(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            lit(len(spark.table(name).columns)).alias("column_count"),
            _control_total(column),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def publish_analytics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the five datasets and four reports for a date, resuming any interrupted run."""
    return publish(spark, data_dir, target or new_work_dir(spark, "published"), as_of)


def export_retention_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Export the retention dataset as CSV with numeric nulls set to 0, then read it back."""
    df = fill_numeric_nulls(
        build_retention_dataset(open_tables(spark, data_dir), as_of)
    )
    return export_csv(df, target or new_work_dir(spark, "export"), single_line=True)
