"""Data quality gate for strict loads: run all checks, persist the violations, and pass or fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from mealmart.quality.checks import ALL_CHECKS, find_violations
from mealmart.schema import EXTRACT_TABLES
from mealmart.sources.tables import Tables
from mealmart.sources.warehouse import Warehouse

VIOLATIONS_TABLE = "violations"


class IntegrityError(ValueError):
    """Raised in strict mode when rows violate the declared constraints."""


def summarize_violations(violations_df: DataFrame) -> DataFrame:
    """Count violations and affected rows per table and check, including checks that passed."""
    counts_df = violations_df.groupBy("table_name", "check_name").agg(
        F.count("*").alias("violations"),
        count_distinct("row_key").alias("rows_affected"),
    )
    all_checks_df = (
        violations_df.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(EXTRACT_TABLES))).alias("table_name"))
        .withColumn("check_name", explode(lit(list(ALL_CHECKS))))
    )
    summary_df = all_checks_df.join(
        counts_df, ["table_name", "check_name"], "left"
    ).fillna(0)
    return summary_df.withColumn("passed", col("violations") == 0)


def run_gate(tables: Tables, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write all violations to ``warehouse`` and return their summary.

    In strict mode any violation raises ``IntegrityError``, after the violations have been written.
    """
    key = ["table_name", "check_name", "column_name", "row_key"]
    with warehouse.transaction() as tx:
        violations_df = tx.replace(VIOLATIONS_TABLE, find_violations(tables), key)
    if strict and (count := violations_df.count()):
        raise IntegrityError(
            f"Found {count} violation(s); see the table {VIOLATIONS_TABLE} in {warehouse.root}"
        )
    return summarize_violations(violations_df)
