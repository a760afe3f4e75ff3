"""Validate incoming records before loading, and format rejected records for quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from mealmart.functions.text import to_canonical_case
from mealmart.operators.frames import union_all
from mealmart.operators.skew import skew_join, find_duplicate_keys
from mealmart.quality import checks
from mealmart.schema import Table
from mealmart.session import is_small, materialize
from mealmart.sources.csv_files import MALFORMED
from mealmart.sources.records import RECORD_COLUMNS
from mealmart.sources.tables import Tables

QUARANTINE_TABLE = "quarantine"
QUARANTINE_KEY = ["table_name", "row_key"]
# Rejection reason for a numbered record whose key is null or already used by an earlier record.
PRIMARY_KEY_REASON = "primary_key"


def stage(df: DataFrame, table: Table) -> DataFrame:
    """Materialize records in one scan, without a shuffle, listing failed row rules in ``reason``.

    Raw records already have a ``record_id`` and are duplicates if their text matches. Other
    records are assigned one here and are duplicates if their values match. The ``digest`` hash
    distinguishes records that share a key.
    """
    if MALFORMED not in df.columns:
        df = df.withColumn(MALFORMED, lit(None).cast("string"))
    if "record_id" in df.columns:
        identity_columns = {"digest": xxhash64("record")}
    else:
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        identity_columns = {
            "digest": row_hash,
            "record_id": monotonically_increasing_id(),
        }
    failed_rules = [
        when(expr(r.broken), f"{r.check}:{r.column}")
        for r in checks.build_row_rules(table)
    ]
    reason = when(col(MALFORMED).isNotNull(), MALFORMED).otherwise(
        concat_ws(" ", *failed_rules)
    )
    return materialize(
        df.withColumns({**identity_columns, "reason": reason}), compression="zstd"
    )


def _has_key(table: Table) -> Column:
    is_key_complete = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    )
    return is_key_complete & (col("reason") != MALFORMED)


@dataclass(frozen=True)
class ValidationResult:
    """Staged records, the candidate records for each key, and per-key cross-row check results."""

    table: Table
    staged: DataFrame
    contenders: DataFrame
    findings: DataFrame
    first_wins: bool

    def accepted_keys(self) -> DataFrame:
        """Return the keys of accepted records. The result may contain duplicates."""
        key = self.table.key
        invalid_df = self.findings.filter("size(faults) > 0")
        return (
            self.contenders.filter(is_accepted())
            .select(*key)
            .join(invalid_df, key, "anti")
        )

    def records(self) -> DataFrame:
        """Return deduplicated accepted records and all rejected ones, with the full ``reason``."""
        joined_df = skew_join(
            self.staged, self.findings, self.table.key, "left", spread_by=["record_id"]
        )
        cross_row_reasons = when(_has_key(self.table), sort_array("faults"))
        reason = trim(concat_ws(" ", "reason", cross_row_reasons))
        if self.first_wins:
            violates_primary_key = ~_has_key(self.table) | (
                col("digest") != col("first_digest")
            )
            reason = when(
                violates_primary_key & (reason != MALFORMED), PRIMARY_KEY_REASON
            ).otherwise(reason)
        validated_df = joined_df.withColumn("reason", reason)
        is_duplicate = is_accepted() & (col("record_id") > col("first_id"))
        return validated_df.filter(~is_duplicate.eqNullSafe(True)).select(
            *self.staged.columns
        )


def _filter_duplicate_candidates(
    candidates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to records with duplicate keys. Small tables are returned unchanged.

    Hashes do not compress, so only the key columns are shuffled to find the duplicates.
    """
    if is_small(candidates_df):
        return candidates_df
    duplicate_keys_df = materialize(
        find_duplicate_keys(candidates_df, key).select(*key)
    )
    return skew_join(
        candidates_df, duplicate_keys_df, key, "semi", spread_by=["record_id"]
    )


def validate_records(
    staged_df: DataFrame,
    table: Table,
    parents: Tables,
    stored: DataFrame | None = None,
    first_wins: bool = False,
) -> ValidationResult:
    """Run the cross-row checks, which read only primary keys, foreign keys and unique columns.

    Conflicting records with the same key are all rejected, since the correct one is unknown; with
    ``first_wins``, all but the first are rejected. Rows in ``stored`` take precedence over incoming
    records with the same key or unique value.
    """
    key = table.key
    candidates_df = staged_df.filter(_has_key(table))
    duplicate_keys_df = (
        _filter_duplicate_candidates(candidates_df, key)
        .groupBy(*key)
        .agg(
            F.min("record_id").alias("first_id"),
            min_by("digest", "record_id").alias("first_digest"),
            (F.min("digest") < F.max("digest")).alias("differ"),
            count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    if first_wins:
        duplicate_keys_df = materialize(
            duplicate_keys_df.withColumn("differ", lit(False))
        )
        constraint_columns = [
            f.name for f in table.fields if f.name in key or f.unique or f.parent
        ]
        joined_df = skew_join(
            candidates_df, duplicate_keys_df, key, "left", spread_by=["record_id"]
        )
        first_records_df = joined_df.filter("first_id IS NULL OR record_id = first_id")
        candidates_df = materialize(
            first_records_df.select(*constraint_columns, "reason")
        )

    tables = {
        table.name: candidates_df,
        **{name: parents[name] for name in table.parents},
    }
    violation_dfs = checks.find_table_violations(
        tables, table, [checks.UNIQUE, checks.FOREIGN_KEYS]
    )
    if stored is not None:
        violation_dfs += checks.find_conflicts_with_stored(candidates_df, table, stored)
    key_conflict = when(col("differ"), f"{checks.PRIMARY_KEYS}:{','.join(key)}").alias(
        "fault"
    )
    findings_df = (
        union_all(violation_dfs)
        .select(*key, concat_ws(":", "check_name", "column_name").alias("fault"))
        .unionByName(
            duplicate_keys_df.select(*key, key_conflict, "first_id", "first_digest"),
            True,
        )
        .groupBy(*key)
        .agg(
            collect_set("fault").alias("faults"),
            F.max("first_id").alias("first_id"),
            F.max("first_digest").alias("first_digest"),
        )
    )
    return ValidationResult(
        table, staged_df, candidates_df, materialize(findings_df), first_wins
    )


def deduplicate_records(judged: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the lowest ``record_id`` and the count as ``copies``."""
    return judged.groupBy(*judged.drop("record_id").columns).agg(
        F.min("record_id").alias("record_id"), count("*").alias("copies")
    )


def is_accepted() -> Column:
    return col("reason") == ""


def normalize_enum_values(judged: DataFrame, table: Table) -> DataFrame:
    """Convert the enum values of accepted records to the casing declared in the schema."""
    normalized_columns = {
        f.name: when(is_accepted(), to_canonical_case(f.name, f.values)).otherwise(
            col(f.name)
        )
        for f in table.fields
        if f.values
    }
    return judged.withColumns(normalized_columns)


def get_accepted_records(judged: DataFrame, table: Table) -> DataFrame:
    """Return accepted records with the table's columns and normalized enum values."""
    return normalize_enum_values(judged.filter(is_accepted()), table).select(
        *table.columns
    )


def get_rejected_records(judged: DataFrame, table: Table) -> DataFrame:
    """Return rejected records as JSON, or as their raw text if they could not be parsed."""
    return judged.filter(~is_accepted()).select(
        lit(table.name).alias("table_name"),
        expr(checks.row_key_sql(table)).alias("row_key"),
        "reason",
        "copies",
        coalesce(MALFORMED, to_json(struct(*table.columns))).alias("record"),
    )


def rejected_raw(judged: DataFrame) -> DataFrame:
    """Return rejected raw records unchanged, with their sorted ``reasons`` as ``rule:column``."""
    short_reason = regexp_replace(
        "reason", "(?<=^| )check_|(?<=^malformed)_record$", ""
    )
    reasons = sort_array(split(short_reason, " ")).alias("reasons")
    return judged.filter(~is_accepted()).select(*RECORD_COLUMNS, reasons)
