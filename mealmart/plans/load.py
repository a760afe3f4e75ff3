"""Load CSV files or their raw records into a warehouse of typed, validated, normalized tables.

Records are parsed once and staged without a shuffle. Cross-row checks run on primary and foreign
keys only, and their results are joined back to the full records when the table is written.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from mealmart.analytics.restaurants import aggregate_ratings, stored_avg_rating
from mealmart.functions.numbers import coalesce_zero, compute_order_amounts
from mealmart.operators.frames import MissingInputError, require_columns, union_all
from mealmart.operators.merge import update_rows
from mealmart.quality import screening
from mealmart.quality.gate import IntegrityError
from mealmart.quality.screening import (
    QUARANTINE_KEY,
    QUARANTINE_TABLE,
    ValidationResult,
)
from mealmart.schema import EXTRACT_TABLES, MONEY_SUM, NORMALIZED_TABLES, Table
from mealmart.session import is_small, run_concurrently, short_lived_intermediates
from mealmart.sources import files
from mealmart.sources.csv_files import parse_csv
from mealmart.sources.records import RECORD_COLUMNS, parse_records, read_records
from mealmart.sources.tables import create_tables, derive_menus
from mealmart.sources.warehouse import Snapshot, Transaction, Warehouse

REPORT_TABLE = "load_report"
REJECTED_RECORDS_TABLE = "rejected_records"
# Upstream file names that differ from the table name.
FILE_NAMES = {"food_orders": "orders"}
# When reading a folder, record ids are line numbers offset by a multiple of this for each file.
LINES_PER_FILE = 10**15
# The column of each table that the load recomputes and the report sums as a control total.
DERIVED_COLUMNS = {"food_orders": "total", "restaurants": "rating_avg"}

Frames = dict[str, DataFrame]


def _find_csv(spark: SparkSession, folder: str, name: str) -> str:
    for candidate in (name, FILE_NAMES.get(name, name)):
        if files.exists(spark, path := f"{folder}/{candidate}.csv"):
            return path
    raise MissingInputError(
        f"The input table {name} is missing: there is no {folder}/{name}.csv"
    )


def _validate_in_dependency_order(
    parsed: Frames, layout: dict[str, Table], first_wins: bool
) -> dict[str, ValidationResult]:
    """Validate each table against its parents' accepted keys, so that rejections cascade.

    Tables are submitted in layout order, parents first, and each waits only for its own parents.
    """
    key_futures = {name: Future() for name in layout}

    def validate_table(table: Table) -> ValidationResult:
        try:
            staged = screening.stage(parsed[table.name], table)
            parent_keys = {name: key_futures[name].result() for name in table.parents}
            result = screening.validate_records(
                staged, table, parent_keys, first_wins=first_wins
            )
            key_futures[table.name].set_result(result.accepted_keys())
            return result
        except BaseException as error:
            key_futures[table.name].set_exception(error)
            raise

    return dict(zip(layout, run_concurrently(validate_table, layout.values())))


def _raise_if_rejected(results: dict[str, ValidationResult]) -> None:
    rejected = union_all(
        screening.deduplicate_records(
            result.records().filter(~screening.is_accepted())
        ).select(lit(name).alias("table_name"))
        for name, result in results.items()
    )
    if counts := dict(sorted(rejected.groupBy("table_name").count().collect())):
        raise IntegrityError(
            f"Nothing was loaded. Rejected records per table: {counts}"
        )


def _recompute_derived_columns(
    name: str, records: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Recompute totals and ratings from stored order items and reviews (valid records only)."""
    if name == "food_orders":
        sums = (
            snapshot["order_items"]
            .groupBy("order_id")
            .agg(F.sum("line_total").alias("line_sum"))
        )
        return update_rows(
            records,
            sums,
            ["order_id"],
            compute_order_amounts("line_sum", "delivery_fee"),
        )
    if name == "restaurants":
        ratings = aggregate_ratings(snapshot["reviews"])
        return update_rows(
            records, ratings, ["restaurant_id"], {"rating_avg": stored_avg_rating()}
        )
    return records


def _write_valid_records(
    tx: Transaction, results: dict[str, ValidationResult]
) -> Frames:
    """Recreate the tables from valid records and return deduplicated rejected records by table."""
    is_valid = screening.is_accepted()

    def write_table(name: str) -> DataFrame:
        result = results[name]
        records = screening.normalize_enum_values(result.records(), result.table)
        if name == "menu_items" and "menus" not in results:
            tx.append("menus", derive_menus(records.filter(is_valid)))
        if "record" in records.columns:
            records = records.withColumn("record", when(~is_valid, col("record")))
        records = _recompute_derived_columns(name, records.drop("digest"), tx)
        records = records.withColumn("record_id", when(~is_valid, col("record_id")))
        if not is_small(result.staged):
            # Range-partition by key so later batches only need to read and rewrite a few folders.
            records = records.repartitionByRange(*result.table.key, "record_id")
        return screening.deduplicate_records(tx.append_where(name, records, is_valid))

    create_tables(tx)
    rejected = {}
    for names in (
        [name for name in results if name not in DERIVED_COLUMNS],
        DERIVED_COLUMNS,
    ):
        largest_first = list(reversed(names))
        rejected.update(
            zip(largest_first, run_concurrently(write_table, largest_first))
        )
    return rejected


def _build_load_report(
    results: dict[str, ValidationResult], rejected: Frames, snapshot: Snapshot
) -> DataFrame:
    staged = {name: result.staged for name, result in results.items()}
    metric_sources = {
        "rows_read": staged,
        "rows_rejected": rejected,
        "rows_loaded": snapshot,
    }
    tagged_rows = union_all(
        tables[name].select(
            lit(name).alias("table_name"), lit(metric).alias("counts_as")
        )
        for metric, tables in metric_sources.items()
        for name in results
    )
    table_names = snapshot.spark.range(1, numPartitions=1).select(
        explode(lit(list(results)))
    )
    duplicates_expr = "rows_read - rows_rejected - rows_loaded AS rows_repeated"
    counts = (
        tagged_rows.union(table_names.withColumn("counts_as", lit("nothing")))
        .groupBy("table_name")
        .agg(
            *[
                count_if(col("counts_as") == metric).alias(metric)
                for metric in metric_sources
            ]
        )
        .selectExpr(
            "table_name", "rows_read", duplicates_expr, "rows_rejected", "rows_loaded"
        )
    )
    control_totals = union_all(
        snapshot[name].agg(
            lit(name).alias("table_name"),
            coalesce_zero(F.sum(column), MONEY_SUM).alias("derived_sum"),
        )
        for name, column in DERIVED_COLUMNS.items()
    )
    return counts.join(control_totals, "table_name", "left")


def _load(
    tx: Transaction,
    parsed: Frames,
    layout: dict[str, Table],
    strict: bool,
    first_wins: bool,
) -> tuple[Frames, DataFrame]:
    """Validate and write the parsed tables; return their rejected records and the load report."""
    results = _validate_in_dependency_order(parsed, layout, first_wins)
    if strict:
        _raise_if_rejected(results)
    rejected = _write_valid_records(tx, results)
    return rejected, _build_load_report(results, rejected, tx)


def _write_load_results(
    tx: Transaction, report: DataFrame, name: str, rejected: DataFrame, key: list[str]
) -> DataFrame:
    """Write the report and the rejected records (to table ``name``); return the stored report."""
    tables = [(REPORT_TABLE, report, ["table_name"]), (name, rejected, key)]
    return run_concurrently(lambda table: tx.replace(*table), tables)[0]


@short_lived_intermediates()
def load_csv_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    strict: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Recreate the warehouse ``target`` from ``<folder>/<table>.csv``; return the load report.

    Menus come either in their own file or denormalized onto menu items. Duplicate records are
    dropped. A record that violates a constraint, or whose parent was not loaded, goes to the
    ``quarantine`` table with its rejection reasons; a ``strict`` load fails instead. All tables
    are committed atomically, so an interrupted load publishes nothing and is safe to rerun.

    ``single_line`` lists the tables with no embedded line breaks, whose files are splittable.
    """
    layout = (
        NORMALIZED_TABLES
        if files.exists(spark, f"{folder}/menus.csv")
        else EXTRACT_TABLES
    )
    parsed = {
        name: parse_csv(
            spark, _find_csv(spark, folder, name), table.schema, name in single_line
        )
        for name, table in layout.items()
    }
    with Warehouse(spark, target).transaction() as tx:
        rejected, report = _load(tx, parsed, layout, strict, first_wins=False)
        rejected_dfs = [
            screening.get_rejected_records(rejected[name], table)
            for name, table in layout.items()
        ]
        return _write_load_results(
            tx, report, QUARANTINE_TABLE, union_all(rejected_dfs), QUARANTINE_KEY
        )


@short_lived_intermediates()
def load_records(
    spark: SparkSession, source: DataFrame | str, target: str, strict: bool = False
) -> DataFrame:
    """Recreate the warehouse ``target`` from the twelve upstream files; return the load report.

    ``source`` is a DataFrame of raw records or the folder containing the files. This works like
    ``load_csv_folder`` but follows the upstream database's rules: numbers are never rounded to fit
    their type, and the first record wins for a duplicate key. The ``rejected_records`` quarantine
    table keeps each record's original text, and the report identifies tables by file name.
    """
    layout = NORMALIZED_TABLES

    def parse_table(name: str) -> DataFrame:
        file_name = f"{FILE_NAMES.get(name, name)}.csv"
        if isinstance(source, DataFrame):
            require_columns(source, RECORD_COLUMNS, "The table of records")
            records = source.select(*RECORD_COLUMNS).filter(
                col("file_name") == file_name
            )
        else:
            id_offset = list(layout).index(name) * LINES_PER_FILE
            records = read_records(spark, _find_csv(spark, source, name), file_name)
            records = records.withColumn("record_id", col("record_id") + id_offset)
        return parse_records(records, layout[name].schema)

    with Warehouse(spark, target).transaction() as tx:
        parsed = dict(zip(layout, run_concurrently(parse_table, layout)))
        rejected, report = _load(tx, parsed, layout, strict, first_wins=True)
        quarantine = union_all(map(screening.rejected_raw, rejected.values()))
        file_report = report.replace(FILE_NAMES)
        return _write_load_results(
            tx, file_report, REJECTED_RECORDS_TABLE, quarantine, ["record_id"]
        )
