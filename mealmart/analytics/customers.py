"""Customer analytics: orders, spend, payment methods and preferences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lit,
    rank,
    struct,
    when,
)

from mealmart.analytics.deliveries import aggregate_deliveries_by_order
from mealmart.analytics.menus import extract_spice_levels
from mealmart.functions.documents import (
    get_json_field_flag,
    get_json_field_length,
    get_json_field_text,
    with_parsed_json,
    with_json_field_text,
)
from mealmart.functions.numbers import flag, mean, coalesce_zero, percent, share
from mealmart.functions.text import to_canonical_case, normalize_text, isin_ignore_case
from mealmart.functions.times import days_since, is_recent
from mealmart.operators.frames import fill_numeric_nulls
from mealmart.operators.skew import (
    deduplicate_partitioned_by,
    skew_join,
    estimate_num_partitions,
)
from mealmart.policy import ACTIVE_DAYS, HIGH_ACTIVITY_ORDERS, MEDIUM_ACTIVITY_ORDERS
from mealmart.schema import CUSTOMERS, MONEY_SUM, ORDER_ITEMS
from mealmart.session import materialize
from mealmart.sources.tables import Tables, read_deduplicated, read_rows_by_ids

SUMMARY_COLUMNS = [
    "customer_id",
    "full_name",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "delivered_orders",
]
# Payment methods with a share feature. Other methods still count towards the denominator.
PAYMENT_MIX_METHODS = ("card", "wallet", "cash")
PAYMENT_MIX_COLUMNS = [f"pm_{method}_share" for method in PAYMENT_MIX_METHODS]


def get_customers_with_accounts(tables: Tables) -> DataFrame:
    """Inner join customer profiles to user accounts, adding the name and sign-up time."""
    accounts = tables["users"].select(
        col("user_id").alias("customer_id"), "full_name", "created_at"
    )
    return tables["customers"].join(accounts, "customer_id")


def aggregate_order_history(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order counts, spend and latest order time for each customer with orders."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("total").cast(MONEY_SUM).alias("total_spent"),
        count_if(isin_ignore_case("status", "delivered")).alias("delivered_orders"),
        count_if(isin_ignore_case("status", "cancelled")).alias("cancelled_orders"),
        F.max("order_time").alias("last_order_time"),
        *extra_aggs,
    )


def _get_customers_with_order_history(tables: Tables) -> DataFrame:
    return get_customers_with_accounts(tables).join(
        aggregate_order_history(tables["food_orders"]), "customer_id", "left"
    )


def select_summary_columns(customer_history: DataFrame) -> DataFrame:
    """Select the summary columns from customers left-joined to their order history."""
    avg_order_value = mean("total_spent", "total_orders", places=6)
    summary = customer_history.withColumn("avg_order_value", avg_order_value).select(
        *SUMMARY_COLUMNS
    )
    return fill_numeric_nulls(summary, ["total_orders", "delivered_orders"])


def build_order_summary(tables: Tables) -> DataFrame:
    """Summarize orders and spend per customer. With no orders, counts are 0 and amounts null."""
    return select_summary_columns(_get_customers_with_order_history(tables))


def get_top_customers_by_spend(tables: Tables, limit: int = 10) -> DataFrame:
    return (
        build_order_summary(tables)
        .orderBy(desc("total_spent"), "customer_id")
        .limit(limit)
    )


def _classify_activity(no_orders_label: str) -> Column:
    order_count = col("total_orders")
    return (
        when(order_count.isNull(), no_orders_label)
        .when(order_count >= HIGH_ACTIVITY_ORDERS, "High_Activity")
        .when(order_count >= MEDIUM_ACTIVITY_ORDERS, "Medium_Activity")
        .otherwise("Low_Activity")
        .alias("retention_category")
    )


def _extract_payment_methods(payments: DataFrame) -> DataFrame:
    """Extract the payment method from the transaction JSON and deduplicate the payments."""
    with_method = with_json_field_text(
        payments.drop("method"), "transaction_json", "method", "method"
    )
    return deduplicate_partitioned_by(
        with_method.select("payment_id", "order_id", "method"), "order_id"
    )


def _build_enriched_order_history(tables: Tables) -> DataFrame:
    """Build each customer's order history, enriched with payment and delivery counts.

    Payments and deliveries are pre-aggregated to one row per order, so orders are joined once
    with no fan-out. Spark eliminates either join if the caller uses none of its columns.
    """
    payments_by_order = (
        _extract_payment_methods(tables["payments"])
        .groupBy("order_id")
        .agg(
            count("*").alias("payments_count"),
            *[
                count_if(col("method") == method).alias(method)
                for method in PAYMENT_MIX_METHODS
            ],
        )
    )
    count_columns = [
        "payments_count",
        *PAYMENT_MIX_METHODS,
        "deliveries",
        "with_tracking",
    ]
    orders = (
        tables["food_orders"]
        .join(payments_by_order, "order_id", "left")
        .join(aggregate_deliveries_by_order(tables), "order_id", "left")
    )
    return aggregate_order_history(
        orders, *[F.sum(name).alias(name) for name in count_columns]
    )


def _payment_method_shares() -> list[Column]:
    return [
        share(method, "payments_count").alias(name)
        for method, name in zip(PAYMENT_MIX_METHODS, PAYMENT_MIX_COLUMNS)
    ]


def compute_payment_mix(tables: Tables) -> DataFrame:
    """Compute the card, wallet and cash shares of all payments for each paying customer."""
    paying_customers = _build_enriched_order_history(tables).filter(
        col("payments_count").isNotNull()
    )
    return paying_customers.select(
        "customer_id", "payments_count", *_payment_method_shares()
    )


def compute_tracking_percentage(tables: Tables) -> DataFrame:
    """Compute the percentage of each customer's deliveries with tracking, regardless of status."""
    with_deliveries = _build_enriched_order_history(tables).filter(
        col("deliveries").isNotNull()
    )
    tracking_pct = percent("with_tracking", "deliveries").alias("tracking_share_pct")
    return with_deliveries.select(
        "customer_id", "deliveries", "with_tracking", tracking_pct
    )


def top_payment_method(tables: Tables) -> DataFrame:
    """Return each paying customer's most used method. It may be null, but nulls lose ties."""
    payments = skew_join(
        _extract_payment_methods(tables["payments"]),
        tables["food_orders"].select("order_id", "customer_id"),
        "order_id",
        spread_by=["payment_id"],
        sample_from=tables["payments"],
    )
    sort_key = struct(-col("count"), col("method").isNull(), "method")
    return (
        payments.groupBy("customer_id", "method")
        .count()
        .groupBy("customer_id")
        .agg(
            F.min(sort_key)["method"].alias("top_payment_method"),
            F.max("count").alias("times_used"),
            F.sum("count").alias("payments_count"),
        )
    )


def build_retention_dataset(
    tables: Tables, as_of: date, no_orders_label: str = "High_Activity"
) -> DataFrame:
    """Build per-customer profile, order, feedback, payment mix, tracking and activity features.

    In the published dataset, customers with no orders have null counts and fall through the low
    and medium classes to high. Pass ``no_orders_label="Inactive"`` to classify them separately.
    """
    feedback = (
        read_deduplicated(tables, "reviews", "customer_id", "rating")
        .groupBy("customer_id")
        .agg(mean(F.sum("rating"), count("rating")).alias("avg_feedback_rating"))
    )
    customers = (
        get_customers_with_accounts(tables)
        .join(_build_enriched_order_history(tables), "customer_id", "left")
        .join(feedback, "customer_id", "left")
    )
    dataset = with_parsed_json(customers, "preferences_json", "preferences").select(
        "customer_id",
        days_since("created_at", as_of).alias("days_as_customer"),
        get_json_field_flag("preferences", "spicy").alias("likes_spicy"),
        get_json_field_length("preferences", "favorite_cuisines").alias(
            "favorite_cuisines_count"
        ),
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "avg_feedback_rating",
        "total_spent",
        *_payment_method_shares(),
        share("with_tracking", "deliveries").alias("tracking_share"),
        _classify_activity(no_orders_label),
        flag(is_recent("last_order_time", as_of, ACTIVE_DAYS)).alias(
            "is_active_recent_60d"
        ),
    )
    return fill_numeric_nulls(dataset, [*PAYMENT_MIX_COLUMNS, "tracking_share"])


def get_spend_with_activity_class(
    tables: Tables, no_orders_label: str = "High_Activity"
) -> DataFrame:
    """Return each customer's activity class, order count and spend (both 0 with no orders)."""
    customer_spend = _get_customers_with_order_history(tables).select(
        "customer_id",
        _classify_activity(no_orders_label),
        "total_orders",
        "total_spent",
    )
    return fill_numeric_nulls(customer_spend, ["total_orders", "total_spent"])


def aggregate_retention_by_loyalty_tier(tables: Tables, as_of: date) -> DataFrame:
    """Aggregate total and recently active customers and spend by tier and activity class."""
    tier = to_canonical_case("loyalty_status", CUSTOMERS.field("loyalty_status").values)
    return (
        _get_customers_with_order_history(tables)
        .groupBy(
            coalesce(tier, lit("Unknown")).alias("tier"), _classify_activity("Inactive")
        )
        .agg(
            count("*").alias("customers"),
            count_if(is_recent("last_order_time", as_of, ACTIVE_DAYS)).alias(
                "active_60d"
            ),
            coalesce_zero(F.sum("total_spent"), MONEY_SUM).alias("total_spent"),
        )
    )


def rank_spice_preferences(tables: Tables, limit: int = 20) -> DataFrame:
    """Rank customers' most ordered spice levels by order line count and return the top rows."""
    key = ORDER_ITEMS.key
    num_partitions = estimate_num_partitions(tables["order_items"])
    order_items = tables["order_items"].select(*key)
    spice_levels = extract_spice_levels(tables["menu_items"])
    items_with_spice = skew_join(
        order_items,
        spice_levels,
        "item_id",
        spread_by=key,
        merge_copies=True,
        tasks=num_partitions,
    )
    orders = tables["food_orders"].select("order_id", "customer_id")
    customer_items = skew_join(
        items_with_spice,
        orders,
        "order_id",
        spread_by=key,
        sample_from=order_items,
        tasks=num_partitions,
    )
    # The join on order_id co-locates duplicate lines, so deduplication needs no extra shuffle.
    distinct_items = customer_items.distinct()

    customer_window = Window.partitionBy("customer_id").orderBy(desc("times_ordered"))
    sort_order = [
        desc("times_ordered"),
        "customer_id",
        asc_nulls_last("top_spice_level"),
    ]
    top_spice_levels = (
        distinct_items.groupBy(
            "customer_id", col("spice_level").alias("top_spice_level")
        )
        .agg(count("*").alias("times_ordered"))
        .withColumn("place", rank().over(customer_window))
        .filter(col("place") == 1)
        .join(get_customers_with_accounts(tables), "customer_id")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return with_parsed_json(top_spice_levels, "preferences_json", "preferences").select(
        "customer_id",
        "full_name",
        get_json_field_text("preferences", "spicy").alias("likes_spicy"),
        "top_spice_level",
        "times_ordered",
    )


def get_primary_addresses(addresses: DataFrame) -> DataFrame:
    """Return one address per customer, by highest ``is_default`` and then latest ``address_id``."""
    primary_address = F.max(struct("is_default", "address_id", "city")).alias("best")
    return (
        addresses.groupBy("customer_id")
        .agg(primary_address)
        .select("customer_id", "best.address_id", "best.city")
    )


def _get_customers_with_city(tables: Tables) -> DataFrame:
    """Return customers with a primary city, adding the normalized city name as ``city_key``."""
    primary_addresses = get_primary_addresses(tables["addresses"]).filter(
        col("city").isNotNull()
    )
    return (
        _get_customers_with_order_history(tables)
        .join(primary_addresses, "customer_id")
        .withColumn("city_key", normalize_text("city"))
    )


def _city_spend_rank() -> Column:
    city_window = Window.partitionBy("city_key").orderBy(desc("total_spent"))
    return dense_rank().over(city_window)


def rank_customers_by_city_spend(tables: Tables, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` customers by city and spend rank, with payment and tracking data.

    A rank depends only on preceding rows, so the limit is applied before ranking to avoid sorting
    an entire city. Payments and deliveries are then read only for the selected customers.
    """
    sort_order = ["city_key", desc("total_spent"), "customer_id"]
    customers = _get_customers_with_city(tables).select(
        "customer_id", "full_name", "city", "city_key", "total_spent", "total_orders"
    )
    selected_customers = materialize(
        fill_numeric_nulls(customers).orderBy(*sort_order).limit(limit)
    )

    selected_orders = read_rows_by_ids(
        tables, "food_orders", selected_customers, "customer_id"
    )
    filtered_tables = {
        "food_orders": materialize(selected_orders.drop("special_instructions"))
    }
    for name in ("payments", "deliveries"):
        filtered_tables[name] = read_rows_by_ids(
            tables, name, filtered_tables["food_orders"], "order_id"
        )
    return (
        selected_customers.withColumn(
            "city_spend_rank", _city_spend_rank().cast("long")
        )
        .join(top_payment_method(filtered_tables), "customer_id", "left")
        .join(compute_tracking_percentage(filtered_tables), "customer_id", "left")
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            "customer_id",
            "full_name",
            "city",
            "total_spent",
            col("total_orders").alias("orders_count"),
            "top_payment_method",
            "tracking_share_pct",
            "city_spend_rank",
        )
    )


def get_top_spenders_per_city(tables: Tables, max_rank: int = 10) -> DataFrame:
    """Return customers whose spend is among the ``max_rank`` highest amounts in their city.

    Ranks distinct amounts rather than customers, and each task keeps only its local top ranks
    before the shuffle. This avoids skew from large cities or many tied customers.
    """
    spenders = materialize(
        _get_customers_with_city(tables)
        .filter(col("total_orders").isNotNull())
        .select("customer_id", "city", "loyalty_status", "total_spent", "city_key")
    )
    top_amounts = (
        spenders.select("city_key", "total_spent")
        .distinct()
        .withColumn("city_spend_rank", _city_spend_rank())
        .filter(col("city_spend_rank") <= max_rank)
    )
    ranked = skew_join(
        spenders, top_amounts, ["city_key", "total_spent"], spread_by=["customer_id"]
    )
    return ranked.select(
        "customer_id",
        "city",
        "loyalty_status",
        "total_spent",
        col("city_spend_rank").cast("long"),
    )
