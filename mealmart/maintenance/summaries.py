"""Summary tables updated incrementally from new orders and deliveries, without rereading history.

These jobs add each batch to running aggregates and are not idempotent. Guard each batch with
``Transaction.claim``, as the streaming jobs do, so that it is applied only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from mealmart.analytics import customers, deliveries
from mealmart.functions.numbers import mean, coalesce_zero, share
from mealmart.operators.merge import prune_by_batch_keys
from mealmart.schema import CUSTOMERS, MONEY_SUM, ORDERS, RESTAURANTS
from mealmart.session import materialize
from mealmart.sources.warehouse import Transaction

CUSTOMER_SUMMARY_TABLE = "customer_order_summary"
EARLY_ORDERS_TABLE = "orders_awaiting_customer"
COURIER_DAYS_TABLE = "courier_daily_performance"
RESTAURANT_KPIS_TABLE = "restaurant_kpis"
CUSTOMER_RESTAURANT_TABLE = "restaurant_patronage"

# The date is the leading key column so that today's deliveries do not rewrite past days' files.
COURIER_DAY_KEY = ["pickup_date", "courier_id"]
CUSTOMER_RESTAURANT_KEY = ["customer_id", "restaurant_id"]


def _insert_new_customers(tx: Transaction) -> None:
    """Insert summary rows for new customers, including orders that arrived before the customer."""
    known_customers = customers.get_customers_with_accounts(tx)
    is_first_batch = CUSTOMER_SUMMARY_TABLE not in tx
    new_customers = (
        known_customers
        if is_first_batch
        else known_customers.join(tx[CUSTOMER_SUMMARY_TABLE], "customer_id", "anti")
    )
    summary_rows = customers.select_summary_columns(
        new_customers.join(tx[EARLY_ORDERS_TABLE], "customer_id", "left")
    )
    if is_first_batch:
        tx.create(CUSTOMER_SUMMARY_TABLE, summary_rows.schema, CUSTOMERS.key)
    tx.append(CUSTOMER_SUMMARY_TABLE, summary_rows)


def add_to_customer_summary(tx: Transaction, orders: DataFrame) -> None:
    """Merge a batch of new orders into the customer summary.

    After each batch the summary covers all known customers, with or without orders. Orders of
    late-arriving customers are aggregated in a separate table and included once they arrive.
    """
    delta_aliases = {
        "total_orders": "new_orders",
        "total_spent": "newly_spent",
        "delivered_orders": "newly_delivered",
    }
    deltas = materialize(
        customers.aggregate_order_history(orders).select("customer_id", *delta_aliases)
    )
    if EARLY_ORDERS_TABLE not in tx:
        tx.create(EARLY_ORDERS_TABLE, deltas.schema, CUSTOMERS.key)
    _insert_new_customers(tx)
    unmatched = materialize(
        deltas.join(tx[CUSTOMER_SUMMARY_TABLE], "customer_id", "anti")
    )
    tx.accumulate(EARLY_ORDERS_TABLE, unmatched)

    total_orders = col("total_orders") + col("new_orders")
    total_spent = coalesce_zero("total_spent", MONEY_SUM) + col("newly_spent")
    assignments = {
        "total_orders": total_orders,
        "total_spent": total_spent,
        "avg_order_value": mean(total_spent, total_orders, places=6),
        "delivered_orders": col("delivered_orders") + col("newly_delivered"),
    }
    tx.update(
        CUSTOMER_SUMMARY_TABLE, deltas.withColumnsRenamed(delta_aliases), assignments
    )


def add_to_courier_days(tx: Transaction, batch: DataFrame) -> None:
    """Merge new deliveries into the courier aggregates by pickup date, with no lateness limit."""
    picked_up = deliveries.add_outcome_columns(batch).filter(
        col("pickup_time").isNotNull()
    )
    with_pickup_date = picked_up.withColumn(
        "pickup_date", col("pickup_time").cast("date")
    )
    deltas = materialize(deliveries.tally(with_pickup_date, *COURIER_DAY_KEY))
    derived = {"avg_minutes": mean("minutes", "timed")}
    if COURIER_DAYS_TABLE not in tx:
        tx.create(
            COURIER_DAYS_TABLE, deltas.withColumns(derived).schema, COURIER_DAY_KEY
        )
    tx.accumulate(COURIER_DAYS_TABLE, deltas, derived)


def add_to_restaurant_kpis(tx: Transaction, orders: DataFrame) -> None:
    """Merge a batch of new orders into the restaurant sales and customer loyalty KPIs.

    Distinct and repeat customer counts are not additive across batches, so a state table tracks
    order counts per customer and restaurant. A customer is added to the distinct count on their
    first order and to the repeat count on their second.
    """
    batch_totals = materialize(
        orders.groupBy(*CUSTOMER_RESTAURANT_KEY).agg(
            count("*").alias("orders"), F.sum("total").alias("spent")
        )
    )
    order_counts = batch_totals.drop("spent")
    if CUSTOMER_RESTAURANT_TABLE not in tx:
        tx.create(
            CUSTOMER_RESTAURANT_TABLE, order_counts.schema, CUSTOMER_RESTAURANT_KEY
        )

    stored_counts = prune_by_batch_keys(
        tx[CUSTOMER_RESTAURANT_TABLE], batch_totals, "customer_id"
    ).withColumnRenamed("orders", "earlier")
    count_before = coalesce("earlier", lit(0))
    count_after = count_before + col("orders")
    deltas = materialize(
        batch_totals.join(stored_counts, CUSTOMER_RESTAURANT_KEY, "left")
        .groupBy("restaurant_id")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum("spent").cast(MONEY_SUM).alias("revenue"),
            count_if(count_before == 0).alias("unique_customers"),
            count_if((count_before <= 1) & (count_after > 1)).alias("repeat_customers"),
        )
    )
    derived = {"reorder_rate": share("repeat_customers", "unique_customers")}
    if RESTAURANT_KPIS_TABLE not in tx:
        tx.create(
            RESTAURANT_KPIS_TABLE, deltas.withColumns(derived).schema, RESTAURANTS.key
        )
    tx.accumulate(RESTAURANT_KPIS_TABLE, deltas, derived)
    tx.accumulate(CUSTOMER_RESTAURANT_TABLE, order_counts)


def classify_kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the KPIs ``after`` a batch with an ``action``: inserted, updated or unchanged."""
    previous_counts = before.select(
        "restaurant_id", col("orders_count").alias("earlier")
    )
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") < col("orders_count"), "updated")
        .otherwise("unchanged")
    )
    return (
        after.join(previous_counts, "restaurant_id", "left")
        .withColumn("action", action)
        .drop("earlier")
    )
