"""Entry points that run the checks and audits on the extract or warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mealmart.quality import audits, checks
from mealmart.quality.gate import run_gate
from mealmart.session import new_work_dir
from mealmart.sources.tables import open_tables
from mealmart.sources.warehouse import Warehouse

_VIOLATION_LOCATION_COLUMNS = ("table_name", "column_name", "row_key")


def _run_check(spark: SparkSession, data_dir: str, check: str) -> DataFrame:
    return checks.find_violations(open_tables(spark, data_dir), [check])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return _run_check(spark, data_dir, checks.NOT_NULL).select(
        *_VIOLATION_LOCATION_COLUMNS
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, including those of exact duplicate rows."""
    violations_df = _run_check(spark, data_dir, checks.PRIMARY_KEYS)
    return violations_df.select(
        "table_name", "row_key", col("detail").cast("long").alias("occurrences")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and licences, and additional payments or deliveries for an order.

    String comparison ignores case and accents. ``kept_key`` is the lowest key with the value.
    """
    violations_df = _run_check(spark, data_dir, checks.UNIQUE)
    return violations_df.select(
        *_VIOLATION_LOCATION_COLUMNS, col("detail").alias("kept_key")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching row in the parent table."""
    violations_df = _run_check(spark, data_dir, checks.FOREIGN_KEYS)
    return violations_df.select(
        *_VIOLATION_LOCATION_COLUMNS, col("detail").cast("long").alias("missing_id")
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative order totals, quantities below 1 and ratings outside 1 to 5."""
    violations_df = _run_check(spark, data_dir, checks.RANGES)
    return violations_df.select(
        *_VIOLATION_LOCATION_COLUMNS,
        col("detail").cast("decimal(12,2)").alias("bad_value"),
    )


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles, tiers, vehicles, methods and statuses outside their enum, ignoring case."""
    violations_df = _run_check(spark, data_dir, checks.ENUMS)
    return violations_df.select(
        *_VIOLATION_LOCATION_COLUMNS, col("detail").alias("bad_value")
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings over their length limit (``too_long``) and invalid JSON (``bad_json``)."""
    return _run_check(spark, data_dir, checks.TYPES).select(
        *_VIOLATION_LOCATION_COLUMNS, col("detail").alias("rule")
    )


def integrity_gate(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run all checks, store the violations in the warehouse ``target``, and return the summary."""
    warehouse = Warehouse(spark, target or new_work_dir(spark, "violations"))
    return run_gate(open_tables(spark, data_dir), warehouse, strict)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of all twelve tables, to verify a load."""
    return audits.count_table_rows(open_tables(spark, data_dir))


def latest_order_totals(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the amounts of the latest orders, as a spot check."""
    return audits.get_latest_totals(open_tables(spark, data_dir)["food_orders"], limit)


def order_totals_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored amounts do not match their line items."""
    return audits.find_totals_drift(open_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned and multiple payments, and payments with the wrong amount."""
    return audits.find_payment_mismatches(open_tables(spark, data_dir))


def restaurant_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants whose stored rating does not match their reviews."""
    return audits.find_rating_drift(open_tables(spark, data_dir))


def ownership_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders sent to another customer's address, and reviews inconsistent with their order."""
    return audits.find_ownership_mismatches(open_tables(spark, data_dir))
