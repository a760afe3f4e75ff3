"""Bulk updates and deletes on stored customers, orders and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from mealmart.analytics.menus import extract_spice_levels
from mealmart.functions.documents import set_json_field
from mealmart.functions.labels import add_note, count_carriers
from mealmart.functions.text import isin_ignore_case
from mealmart.maintenance.ratings import subtract_deleted_reviews
from mealmart.operators.merge import prune_by_batch_keys, with_defaults
from mealmart.schema import (
    CUSTOMERS,
    DELIVERIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
)
from mealmart.session import materialize, run_concurrently
from mealmart.sources.tables import Tables, read_rows_by_ids
from mealmart.sources.warehouse import Transaction

OPEN_STATUSES = ("placed", "preparing", "out_for_delivery")
# Child tables of orders with ON DELETE CASCADE and ON DELETE RESTRICT semantics, respectively.
CASCADE_DELETE_TABLES = {"lines_deleted": ORDER_ITEMS, "reviews_deleted": REVIEWS}
RESTRICT_DELETE_TABLES = (PAYMENTS, DELIVERIES)


def add_missing_profiles(tx: Transaction) -> DataFrame:
    """Insert a default profile for each customer account without one; return the new rows."""
    accounts = tx["users"].filter(isin_ignore_case("role", "customer"))
    customer_ids = accounts.select(col("user_id").alias("customer_id"))
    return tx.append(
        CUSTOMERS.name,
        with_defaults(tx.unseen(customer_ids, CUSTOMERS.name), CUSTOMERS),
    )


def close_delivered_orders(tx: Transaction) -> DataFrame:
    """Mark open orders with a completed delivery as delivered; return their ids and old status."""
    delivered_ids = (
        tx[DELIVERIES.name]
        .filter(isin_ignore_case("status", "delivered"))
        .select("order_id")
    )
    orders_to_close = materialize(
        tx[ORDERS.name]
        .filter(isin_ignore_case("status", *OPEN_STATUSES))
        .join(delivered_ids.distinct(), "order_id")
        .select("order_id", col("status").alias("old_status"))
    )
    tx.update(ORDERS.name, orders_to_close, {"status": lit("delivered")})
    return orders_to_close


def delete_orders(tx: Transaction, orders: DataFrame) -> DataFrame:
    """Delete the given orders with their lines and reviews, unless they have a payment or delivery.

    Returns each order's ``outcome`` (deleted or blocked) and its counts of deleted child rows.
    """
    order_ids = materialize(orders.select("order_id").distinct())

    def read_child_rows(table, *columns: str) -> DataFrame:
        return prune_by_batch_keys(
            tx[table.name].select(*dict.fromkeys(columns)), order_ids, "order_id"
        )

    payments, deliveries = (
        read_child_rows(table, "order_id") for table in RESTRICT_DELETE_TABLES
    )
    blocked_orders = payments.union(deliveries).distinct().withColumn("held", lit(True))
    is_deletable = col("held").isNull()
    candidates = order_ids.join(blocked_orders, "order_id", "left")
    for name, table in CASCADE_DELETE_TABLES.items():
        child_rows = read_child_rows(table, "order_id", *table.key).distinct()
        counts = child_rows.groupBy("order_id").agg(count("*").alias(name))
        candidates = candidates.join(counts, "order_id", "left")
    outcomes = materialize(
        candidates.select(
            "order_id",
            when(is_deletable, "deleted").otherwise("blocked").alias("outcome"),
            *[
                coalesce(when(is_deletable, col(c)), lit(0)).alias(c)
                for c in CASCADE_DELETE_TABLES
            ],
        )
    )

    ids_to_delete = outcomes.filter(col("outcome") == "deleted").select("order_id")
    subtract_deleted_reviews(
        tx, read_rows_by_ids(tx, REVIEWS.name, ids_to_delete, "order_id")
    )
    tables = [ORDERS, *CASCADE_DELETE_TABLES.values()]
    run_concurrently(lambda table: tx.delete(table.name, ids_to_delete), tables)
    return outcomes


def find_customers_by_spice_level(tables: Tables, spice_level: str) -> DataFrame:
    """Return the ids of customers who ordered a menu item with exactly the given spice level."""
    menu_items = extract_spice_levels(tables["menu_items"]).filter(
        col("spice_level") == spice_level
    )
    lines = read_rows_by_ids(tables, ORDER_ITEMS.name, menu_items, "item_id")
    orders = tables["food_orders"].join(lines.select("order_id").distinct(), "order_id")
    return orders.select("customer_id").distinct()


def set_preference(
    tx: Transaction, customers: DataFrame, key: str, value: object
) -> DataFrame:
    """Set a top-level key in the given customers' preferences; return the updated customer ids.

    Preferences that are null, malformed or not a JSON object are left unchanged.
    """
    profiles = tx[CUSTOMERS.name].join(
        customers.select("customer_id").distinct(), "customer_id"
    )
    new_preferences = profiles.select(
        "customer_id", set_json_field("preferences_json", key, value).alias("new")
    )
    updates = materialize(new_preferences).filter(col("new").isNotNull())
    tx.update(CUSTOMERS.name, updates, {"preferences_json": col("new")})
    return updates.select("customer_id")


def add_label_notes(
    tx: Transaction, orders: DataFrame, note: str, run: int = 0
) -> DataFrame:
    """Add a note to the given orders' shipping labels; return ``notes_added`` per delivery.

    A label may contain the same note more than once, so its content does not show whether this job
    has run. For idempotency, the note and ``run`` are recorded with the commit: repeating a run is
    a no-op, while a higher run number adds the note again.
    """
    is_new_run = tx.claim(f"label_note:{note}", run)
    note_counts = materialize(
        read_rows_by_ids(
            tx, DELIVERIES.name, orders.select("order_id").distinct(), "order_id"
        )
        .select(
            "delivery_id", count_carriers("shipping_label_xml").alias("notes_added")
        )
        .filter(lit(is_new_run) & (col("notes_added") > 0))
    )
    if is_new_run:
        updated_label = add_note("shipping_label_xml", note)
        tx.update(DELIVERIES.name, note_counts, {"shipping_label_xml": updated_label})
    return note_counts
