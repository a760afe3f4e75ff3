"""Delete parent rows while preserving referential integrity: referenced rows are retained."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from mealmart.functions.times import is_recent
from mealmart.operators.frames import union_all
from mealmart.policy import ACTIVE_DAYS
from mealmart.schema import EXTRACT_TABLES, NORMALIZED_TABLES, PAYMENTS, Table
from mealmart.session import materialize, run_concurrently
from mealmart.sources.tables import read_rows_by_ids, with_menus_joined
from mealmart.sources.warehouse import Transaction

# Payments reference only orders, which this job never deletes.
TABLES_READ = [name for name in EXTRACT_TABLES if name != PAYMENTS.name]


def _get_references(tx: Transaction, table: Table, foreign_key: str) -> DataFrame:
    """Return each row's foreign key value as ``row_id``, deduplicating resent rows."""
    references = tx[table.name].select(*table.key, col(foreign_key).alias("row_id"))
    return (references.distinct() if table.resent else references).select("row_id")


def delete_unreferenced(tx: Transaction, table_name: str, ids: DataFrame) -> DataFrame:
    """Delete the rows listed in the single-column ``ids``, unless another row references them.

    Returns each existing candidate row with its ``outcome`` and ``blocking_rows`` count.
    """
    table_defs = NORMALIZED_TABLES if "menus" in tx else EXTRACT_TABLES
    (key,) = table_defs[table_name].key
    candidates = (
        tx[table_name]
        .select(key)
        .toDF("row_id")
        .intersect(ids.toDF("row_id").distinct())
    )
    references = [
        _get_references(tx, table, foreign_key)
        for table in table_defs.values()
        for foreign_key, parent in table.pointers.items()
        if parent == table_name
    ]
    reference_counts = (
        union_all(references or [candidates.limit(0)]).groupBy("row_id").count()
    )
    outcomes = materialize(
        candidates.join(reference_counts, "row_id", "left").select(
            lit(table_name).alias("table_name"),
            "row_id",
            when(col("count").isNull(), "deleted")
            .otherwise("blocked")
            .alias("outcome"),
            zeroifnull("count").alias("blocking_rows"),
        )
    )
    tx.delete(
        table_name, outcomes.filter("blocking_rows = 0").select("row_id").toDF(key)
    )
    return outcomes


def delete_dormant_rows(tx: Transaction, as_of: date) -> DataFrame:
    """Delete unreferenced dormant rows; return the outcome for every candidate.

    Candidates are items on inactive menus, inactive couriers, customers and restaurants without a
    recent order, those customers' addresses, and all associated user accounts. Child tables are
    processed first, so a row deleted in one stage does not block deleting its parent in the next.
    """
    recent_orders = tx["food_orders"].filter(
        is_recent("order_time", as_of, ACTIVE_DAYS)
    )
    customers, restaurants = (
        materialize(
            tx[name]
            .select(key, *extra_columns)
            .join(recent_orders.select(key).distinct(), key, "anti")
        )
        for name, key, *extra_columns in (
            ("customers", "customer_id"),
            ("restaurants", "restaurant_id", "owner_user_id"),
        )
    )
    menu_items = (with_menus_joined(tx) if "menus" in tx else tx)["menu_items"]
    couriers = tx["couriers"].filter("is_active = 0")
    user_ids = customers.union(couriers.select("user_id")).union(
        restaurants.drop("restaurant_id")
    )
    stages = [
        {
            "menu_items": menu_items.filter("menu_is_active = 0").select("item_id"),
            "couriers": couriers.select("courier_id"),
            "addresses": read_rows_by_ids(
                tx, "addresses", customers, "customer_id"
            ).select("address_id"),
        },
        {"customers": customers, "restaurants": restaurants.select("restaurant_id")},
        {"users": user_ids},
    ]
    outcomes = []
    for stage in stages:
        outcomes += run_concurrently(
            lambda table_and_ids: delete_unreferenced(tx, *table_and_ids), stage.items()
        )
    return union_all(outcomes)
