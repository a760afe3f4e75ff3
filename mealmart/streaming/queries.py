"""Streaming queries that each process all available data from one extract table in ``data_dir``.

Results are read from the warehouse at ``target``, which defaults to a new one in the shared working
directory. Rerunning a query with the same target processes only files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mealmart.maintenance import placement, ratings, summaries, totals
from mealmart.sources.tables import (
    get_extract_path,
    read_extract_table,
    warehouse_over_extract,
)
from mealmart.sources.warehouse import Snapshot, Warehouse
from mealmart.streaming.feeds import BatchJob, start_feed_query, read_feed


def _process_available_data(
    warehouse: Warehouse, data_dir: str, table: str, job: BatchJob
) -> Snapshot:
    schema = read_extract_table(warehouse.spark, data_dir, table).schema
    feed = read_feed(warehouse.spark, get_extract_path(data_dir, table), schema)
    start_feed_query(feed, warehouse, job.__name__, job).awaitTermination()
    return warehouse.snapshot()


def stream_order_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update order amounts from incoming order lines and return the amounts for all orders."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders"], empty=["order_items"]
    )
    snapshot = _process_available_data(
        warehouse, data_dir, "order_items", totals.insert_lines
    )
    return totals.build_amounts_report(snapshot["food_orders"], snapshot["order_items"])


def stream_line_changes(
    changes: DataFrame, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply a stream of order line inserts and deletes and return the amounts for all orders."""
    warehouse = warehouse_over_extract(
        changes.sparkSession, data_dir, target, ["food_orders"], empty=["order_items"]
    )
    start_feed_query(
        changes, warehouse, "line_changes", totals.apply_line_changes
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    return totals.build_amounts_report(
        snapshot["food_orders"], snapshot[totals.SEQUENCES_TABLE]
    )


def stream_validated_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid incoming order lines, quarantine the rest, and return each line's outcome."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders", "menu_items"], empty=["order_items"]
    )
    snapshot = _process_available_data(
        warehouse, data_dir, "order_items", totals.screen_lines
    )
    accepted_df = snapshot["order_items"].withColumn("outcome", lit("accepted"))
    return accepted_df.unionByName(snapshot[totals.QUARANTINE_TABLE]).drop("unit_price")


def stream_checked_order_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate incoming lines, update totals from the valid ones, and return each order's state."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders", "menu_items"], empty=["order_items"]
    )
    snapshot = _process_available_data(
        warehouse, data_dir, "order_items", totals.insert_checked_lines
    )
    return totals.build_validation_report(snapshot)


def stream_restaurant_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update ratings from incoming reviews and return the ratings for all restaurants."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["restaurants"], empty=["reviews"]
    )
    snapshot = _process_available_data(
        warehouse, data_dir, "reviews", ratings.insert_reviews
    )
    rating_totals = snapshot[ratings.TALLIES_TABLE]
    return ratings.build_ratings_report(
        snapshot["restaurants"], rating_totals, "review_count"
    )


def stream_place_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process each incoming order request exactly once and return all request outcomes."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, placement.TABLES_READ, empty=["order_items"]
    )
    snapshot = _process_available_data(
        warehouse, data_dir, "order_requests", placement.place_orders
    )
    return snapshot[placement.OUTCOMES_TABLE]


def stream_customer_order_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the customer order summary from incoming orders and return it."""
    warehouse = warehouse_over_extract(spark, data_dir, target, ["customers", "users"])
    snapshot = _process_available_data(
        warehouse, data_dir, "food_orders", summaries.add_to_customer_summary
    )
    return snapshot[summaries.CUSTOMER_SUMMARY_TABLE]


def stream_courier_daily_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return daily volume, failure, tracking and duration metrics per courier."""
    warehouse = warehouse_over_extract(spark, data_dir, target)
    snapshot = _process_available_data(
        warehouse, data_dir, "deliveries", summaries.add_to_courier_days
    )
    return snapshot[summaries.COURIER_DAYS_TABLE].select(
        "courier_id",
        "pickup_date",
        "deliveries",
        "failures",
        "with_tracking",
        "avg_minutes",
    )
