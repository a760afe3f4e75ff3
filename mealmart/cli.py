"""Run the marketplace's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealmart.catalog import describe_queries, ready_made_queries
from mealmart.maintenance import edits, inserts, placement, ratings, summaries, totals
from mealmart.operators.frames import (
    MissingInputError,
    conform_to_schema,
    require_columns,
)
from mealmart.plans.load import load_csv_folder, load_records
from mealmart.plans.publish import create_table_views, create_views, publish
from mealmart.quality.gate import IntegrityError, run_gate
from mealmart.schema import (
    DELIVERIES,
    INPUT_TABLES,
    NORMALIZED_TABLES,
    ORDER_ITEMS,
    ORDER_REQUESTS,
    ORDERS,
    REVIEWS,
)
from mealmart.session import get_session
from mealmart.sources.database import Database, read_database
from mealmart.sources.tables import create_tables, get_extract_path, open_tables
from mealmart.sources.warehouse import Warehouse
from mealmart.streaming.feeds import start_feed_query, read_feed

MAX_DISPLAY_ROWS = 100

# Jobs that apply a batch to a warehouse: job name -> (function, input schema).
BATCH_JOBS = {
    "place-orders": (placement.place_orders, ORDER_REQUESTS.schema),
    "insert-lines": (totals.insert_lines, ORDER_ITEMS.schema),
    "screen-lines": (totals.screen_lines, ORDER_ITEMS.schema),
    "insert-checked-lines": (totals.insert_checked_lines, ORDER_ITEMS.schema),
    "delete-lines": (totals.delete_lines, ORDER_ITEMS.schema[:2]),
    "change-lines": (totals.apply_line_changes, totals.LINE_CHANGE_SCHEMA),
    "insert-reviews": (ratings.insert_reviews, REVIEWS.schema),
    "delete-orders": (edits.delete_orders, ORDERS.schema[:1]),
    "customer-summary": (summaries.add_to_customer_summary, ORDERS.schema),
    "restaurant-kpis": (summaries.add_to_restaurant_kpis, ORDERS.schema),
    "courier-days": (summaries.add_to_courier_days, DELIVERIES.schema),
}


def _init(spark: SparkSession, args) -> None:
    """Create a warehouse with twelve empty tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.exists():
        raise SystemExit(f"mealmart: {args.warehouse} is a warehouse already")
    with warehouse.transaction() as tx:
        create_tables(tx)


def _load(spark: SparkSession, args) -> DataFrame:
    """Load a folder of CSV files into a warehouse."""
    if args.raw_records:
        return load_records(spark, args.csv_folder, args.warehouse, args.strict)
    return load_csv_folder(
        spark, args.csv_folder, args.warehouse, args.strict, args.single_line
    )


def _pull(spark: SparkSession, args) -> None:
    """Copy a table from the database named by MEALMART_DB_URL into an extract."""
    table = INPUT_TABLES[args.table]
    source = (
        {"query": args.query}
        if args.query
        else {"table": args.source_table or table.name}
    )
    df = read_database(
        spark,
        Database.from_environment(),
        split_by=table.key[0],
        connections=args.connections,
        schema=table.schema,
        **source,
    )
    df.write.parquet(get_extract_path(args.extract, table.name))


def _check(spark: SparkSession, args) -> DataFrame:
    """Run all integrity checks and store the violations."""
    return run_gate(
        open_tables(spark, args.data), Warehouse(spark, args.evidence), args.strict
    )


def _publish(spark: SparkSession, args) -> DataFrame:
    """Write the five datasets and four reports for a date."""
    return publish(spark, args.data, args.target, args.as_of)


def _query(spark: SparkSession, args) -> DataFrame:
    """Run a predefined query."""
    query = ready_made_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name) for name in ("as_of", "target", "keywords", "limit")
    }
    return query(
        spark,
        args.data,
        **{k: v for k, v in options.items() if v and k in query_params},
    )


def _sql(spark: SparkSession, args) -> DataFrame:
    """Run a SQL statement over the tables and the five dataset views."""
    tables = open_tables(spark, args.data)
    create_table_views(tables)
    create_views(tables, args.as_of)
    return spark.sql(args.statement)


def _read_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, schema.names, f"The batch {path}")
    return conform_to_schema(df, schema)


def _apply(spark: SparkSession, args) -> None:
    """Apply a Parquet batch to a warehouse, unless the job has applied that path before."""
    job, schema = BATCH_JOBS[args.job]
    with Warehouse(spark, args.warehouse).transaction() as tx:
        if tx.claim(f"{args.job}:{args.batch}"):
            job(tx, _read_batch(spark, args.batch, schema))


def _insert(spark: SparkSession, args) -> DataFrame | None:
    """Insert a Parquet batch into a table, quarantining rows that violate its constraints."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        if not tx.claim(f"insert:{args.batch}"):
            return None
        insert_results = inserts.insert_rows(
            tx, args.stored_table, spark.read.parquet(args.batch)
        )
    return insert_results.groupBy("reason").count().orderBy("reason")


def _stream(spark: SparkSession, args) -> None:
    """Apply the Parquet files that arrive in a folder to a warehouse."""
    job, schema = BATCH_JOBS[args.job]
    feed = read_feed(spark, args.feed, schema)
    start_feed_query(
        feed, Warehouse(spark, args.warehouse), args.job, job, args.every
    ).awaitTermination()


def _rewrite(spark: SparkSession, args) -> None:
    """Rewrite a table in key order, compacting the folders created by small batches."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        tx.rewrite(args.table_name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mealmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_options = {
        "name": {
            "choices": sorted(ready_made_queries()),
            "metavar": "name",
            "help": "see below",
        },
        "job": {"choices": BATCH_JOBS},
        "table": {"choices": INPUT_TABLES},
        "stored_table": {"choices": NORMALIZED_TABLES},
        "data": {"help": "an extract of Parquet tables, or a warehouse"},
        "--strict": {"action": "store_true", "help": "fail on any violation"},
        "--single-line": {
            "nargs": "+",
            "default": (),
            "help": "tables with no line break in text",
        },
        "--raw-records": {
            "action": "store_true",
            "help": "parse strictly and keep rejected text",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "--target": {"help": "where a query that stores something does so"},
        "--keywords": {"nargs": "+"},
        "--limit": {"type": int},
        "--every": {
            "help": "keep running and look for files at this interval, e.g. '1 minute'"
        },
        "--connections": {"type": int, "default": 8},
    }
    for handler, usage in (
        (_init, "warehouse"),
        (_load, "csv_folder warehouse --strict --single-line --raw-records"),
        (_pull, "table extract --source-table --query --connections"),
        (_check, "data evidence --strict"),
        (_publish, "data target --as-of"),
        (_query, "name data --as-of --target --keywords --limit --output"),
        (_sql, "data statement --as-of --output"),
        (_insert, "stored_table warehouse batch"),
        (_apply, "job warehouse batch"),
        (_stream, "job warehouse feed --every"),
        (_rewrite, "table_name warehouse"),
    ):
        subparser = subparsers.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        if handler is _query:
            subparser.epilog = describe_queries()
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for argument in usage.split():
            subparser.add_argument(argument, **argument_options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("mealmart").setLevel(logging.INFO)
    try:
        result = args.run(get_session(args.master), args)
    except (MissingInputError, IntegrityError) as error:
        raise SystemExit(f"mealmart: {error}") from None
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
