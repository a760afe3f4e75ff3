"""Entry points for the maintenance jobs, each run on the extract in ``data_dir``.

The extract is read-only. Changes are committed to the warehouse at ``target``, which defaults to a
new one in the shared working directory, and results are read back from the stored tables.
Rerunning a job on the same target continues from its existing tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, nullif

from mealmart.functions.documents import count_json_keys, with_parsed_json
from mealmart.functions.text import isin_ignore_case
from mealmart.functions.times import on_or_after
from mealmart.maintenance import (
    baskets,
    edits,
    inserts,
    placement,
    ratings,
    summaries,
    totals,
)
from mealmart.maintenance.retirement import TABLES_READ, delete_dormant_rows
from mealmart.policy import ORDER_ID_BASE, PAYMENT_ID_BASE, RECENT_DAYS, REPORTING_DATE
from mealmart.schema import ORDERS, PAYMENTS
from mealmart.session import materialize
from mealmart.sources.tables import (
    read_deduplicated,
    open_tables,
    warehouse_over_extract,
)

# Default cutoff date for jobs that split an extract into history and an incremental batch.
BATCH_START = REPORTING_DATE - timedelta(days=RECENT_DAYS)
DELIVERY_OUTCOMES_TABLE = "delivery_insert_outcomes"


def _flag_changed_rows(
    df: DataFrame, changed: DataFrame, key: str, flag_column: str
) -> DataFrame:
    flags = changed.select(key, lit(True).alias(flag_column))
    return df.join(flags, key, "left").fillna(False, [flag_column])


def explode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's JSON basket into one typed row per entry."""
    requests = read_deduplicated(
        open_tables(spark, data_dir), "order_requests", "items_json"
    )
    return baskets.basket_entries(requests)


def price_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket entries that match a menu item, at current menu prices."""
    menu_items = open_tables(spark, data_dir)["menu_items"]
    return baskets.price_entries(explode_baskets(spark, data_dir), menu_items)


def place_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create orders, lines and payments from pending requests; return each request's outcome."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, placement.TABLES_READ, empty=["order_items"]
    )
    with warehouse.transaction() as tx:
        placement.place_orders(tx, open_tables(spark, data_dir)["order_requests"])
    return warehouse.snapshot()[placement.OUTCOMES_TABLE]


def pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that ``place_orders`` would create, without writing anything."""
    tables = open_tables(spark, data_dir)
    requests = materialize(tables["order_requests"].distinct())
    lines = baskets.price_entries(
        baskets.basket_entries(requests), tables["menu_items"]
    )
    validated = placement.validate_requests(requests.drop("items_json"), lines, tables)
    placed = placement.assign_order_and_payment_ids(
        materialize(validated.select("request_id", "outcome", "total")),
        placement.get_max_id(tables, ORDERS, ORDER_ID_BASE),
        placement.get_max_id(tables, PAYMENTS, PAYMENT_ID_BASE),
    )
    return placement.build_payments(placed)


def order_totals_after_insert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert all order lines into an empty ``order_items`` table; return every order's amounts."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders"], empty=["order_items"]
    )
    with warehouse.transaction() as tx:
        affected_ids = totals.insert_lines(
            tx, open_tables(spark, data_dir)["order_items"]
        )
    return totals.build_amounts_report(
        warehouse.snapshot()["food_orders"], affected_ids
    )


def order_totals_after_delete(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the order lines for items on inactive menus; return every order's amounts."""
    inactive_items = open_tables(spark, data_dir)["menu_items"].filter(
        col("menu_is_active") == 0
    )
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders", "order_items"]
    )
    with warehouse.transaction() as tx:
        affected_ids = totals.delete_lines(tx, inactive_items.select("item_id"))
    return totals.build_amounts_report(
        warehouse.snapshot()["food_orders"], affected_ids
    )


def restaurant_rating_after_insert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_start: date = BATCH_START,
) -> DataFrame:
    """Load historical reviews, then insert those from ``batch_start`` on; return all ratings."""
    reviews = open_tables(spark, data_dir)["reviews"]
    in_batch = on_or_after("created_at", batch_start)
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["restaurants"], empty=["reviews"]
    )
    with warehouse.transaction() as tx:
        if tx.claim("review_history"):
            tx.append(
                "reviews",
                tx.unseen(
                    ratings.filter_valid_reviews(reviews.filter(~in_batch)), "reviews"
                ),
            )
    with warehouse.transaction() as tx:
        rating_deltas = ratings.insert_reviews(tx, reviews.filter(in_batch))
    return ratings.build_ratings_report(
        warehouse.snapshot()["restaurants"], rating_deltas, "new_reviews"
    )


def refresh_restaurant_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_start: date = BATCH_START,
) -> DataFrame:
    """Build restaurant KPIs from historical orders, then upsert KPIs from ``batch_start`` on."""
    orders = open_tables(spark, data_dir)["food_orders"]
    in_batch = on_or_after("order_time", batch_start)
    warehouse = warehouse_over_extract(spark, data_dir, target)
    snapshots = []
    for batch_id, batch in enumerate(
        [orders.filter(~in_batch), orders.filter(in_batch)]
    ):
        with warehouse.transaction() as tx:
            if tx.claim(summaries.RESTAURANT_KPIS_TABLE, batch_id):
                summaries.add_to_restaurant_kpis(tx, batch)
        snapshots.append(warehouse.snapshot()[summaries.RESTAURANT_KPIS_TABLE])
    return summaries.classify_kpi_changes(*snapshots)


def checked_delivery_insert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_start: date = BATCH_START,
) -> DataFrame:
    """Insert deliveries picked up on or after ``batch_start``, enforcing all table constraints.

    Returns each delivery in the batch with its quarantine reasons, or null if it was inserted.
    """
    deliveries = open_tables(spark, data_dir)["deliveries"]
    in_batch = on_or_after("pickup_time", batch_start).eqNullSafe(True)
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders", "couriers"], empty=["deliveries"]
    )
    with warehouse.transaction() as tx:
        if tx.claim("delivery_history"):
            tx.append("deliveries", deliveries.filter(~in_batch))
        if tx.claim(DELIVERY_OUTCOMES_TABLE):
            validated = inserts.insert_rows(
                tx, "deliveries", deliveries.filter(in_batch)
            )
            reason = nullif("reason", lit("")).alias("reason")
            outcomes = validated.select("delivery_id", "order_id", reason)
            tx.replace(DELIVERY_OUTCOMES_TABLE, outcomes, ["delivery_id"])
    return warehouse.snapshot()[DELIVERY_OUTCOMES_TABLE]


def append_customers_with_defaults(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add a default profile for each customer account that lacks one; return all profiles."""
    warehouse = warehouse_over_extract(spark, data_dir, target, ["customers", "users"])
    with warehouse.transaction() as tx:
        inserted = edits.add_missing_profiles(tx)
    return _flag_changed_rows(
        warehouse.snapshot()["customers"], inserted, "customer_id", "inserted"
    )


def update_order_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Close open orders whose delivery is completed; return every order's old and new status."""
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders", "deliveries"]
    )
    with warehouse.transaction() as tx:
        closed_orders = edits.close_delivered_orders(tx)
    orders = warehouse.snapshot()["food_orders"].join(closed_orders, "order_id", "left")
    return orders.select(
        "order_id",
        coalesce("old_status", "status").alias("old_status"),
        "status",
        col("old_status").isNotNull().alias("changed"),
    )


def delete_orders_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete cancelled orders, cascading to their lines and reviews; return each outcome."""
    table_names = ["food_orders", "order_items", "reviews", "payments", "deliveries"]
    with warehouse_over_extract(
        spark, data_dir, target, table_names
    ).transaction() as tx:
        return edits.delete_orders(
            tx, tx["food_orders"].filter(isin_ignore_case("status", "cancelled"))
        )


def delete_parents_guarded(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Delete inactive and dormant rows that no foreign key references; return each outcome."""
    with warehouse_over_extract(
        spark, data_dir, target, TABLES_READ
    ).transaction() as tx:
        return delete_dormant_rows(tx, as_of)


def set_json_preference(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Set the ``spicy`` preference for customers who ordered a hot item; return all preferences."""
    customer_ids = edits.find_customers_by_spice_level(
        open_tables(spark, data_dir), spice_level="hot"
    )
    warehouse = warehouse_over_extract(spark, data_dir, target, ["customers"])
    with warehouse.transaction() as tx:
        updated = edits.set_preference(tx, customer_ids, "spicy", True)
    profiles = _flag_changed_rows(
        warehouse.snapshot()["customers"], updated, "customer_id", "updated"
    )
    return with_parsed_json(profiles, "preferences_json", "preferences").select(
        "customer_id",
        "updated",
        "preferences_json",
        count_json_keys("preferences").alias("key_count"),
    )


def annotate_labels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    keyword: str = "door",
    note: str = "Leave at door",
) -> DataFrame:
    """Add a courier note to the labels of orders whose instructions contain the keyword."""
    orders = open_tables(spark, data_dir)["food_orders"]
    matching_orders = orders.filter(
        lower("special_instructions").contains(keyword.lower())
    )
    warehouse = warehouse_over_extract(spark, data_dir, target, ["deliveries"])
    with warehouse.transaction() as tx:
        note_counts = edits.add_label_notes(tx, matching_orders, note)
    labels = warehouse.snapshot()["deliveries"].select(
        "delivery_id", "shipping_label_xml"
    )
    return labels.join(note_counts, "delivery_id", "left").fillna(0, ["notes_added"])
