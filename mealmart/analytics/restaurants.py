"""Restaurant sales, customer retention, rating and delivery metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    rank,
    when,
)

from mealmart.analytics import deliveries
from mealmart.functions.numbers import mean, coalesce_zero, percent, share
from mealmart.functions.times import is_recent
from mealmart.operators.frames import fill_numeric_nulls
from mealmart.operators.ranking import with_rank
from mealmart.operators.skew import skew_join, filter_by_ids
from mealmart.policy import RECENT_DAYS
from mealmart.schema import MONEY_SUM
from mealmart.session import materialize
from mealmart.sources.tables import Tables, read_deduplicated

# An HLL sketch with 2^13 registers estimates distinct counts with a standard error of about 1.2%.
SKETCH_BITS = 13


def _aggregate_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy("restaurant_id").agg(
        count("*").alias("orders_count"),
        F.sum("total").cast(MONEY_SUM).alias("revenue"),
    )


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Return the rating sum and review count per restaurant. ``reviews`` must be deduplicated."""
    return reviews.groupBy("restaurant_id").agg(
        F.sum("rating").alias("rating_sum"), count("*").alias("review_count")
    )


def stored_avg_rating() -> Column:
    """Compute the average from rating aggregates, at the precision of the restaurants table."""
    return mean("rating_sum", "review_count", places=2, digits=3)


def _get_restaurants_with_ratings(tables: Tables) -> DataFrame:
    names = tables["restaurants"].select(
        "restaurant_id", col("name").alias("restaurant_name")
    )
    ratings = aggregate_ratings(
        read_deduplicated(tables, "reviews", "restaurant_id", "rating")
    )
    return names.join(ratings, "restaurant_id", "left")


def _get_restaurants_with_ratings_and_sales(tables: Tables) -> DataFrame:
    return _get_restaurants_with_ratings(tables).join(
        _aggregate_sales(tables["food_orders"]), "restaurant_id", "left"
    )


def _aggregate_delivery_metrics(tables: Tables, orders: DataFrame) -> DataFrame:
    order_deliveries = orders.join(
        deliveries.aggregate_deliveries_by_order(tables), "order_id"
    )
    return order_deliveries.groupBy("restaurant_id").agg(
        *deliveries.sum_delivery_metrics()
    )


def compute_performance(tables: Tables, per_review: bool = True) -> DataFrame:
    """Return the order count, revenue and average rating for every restaurant.

    The published view counts each order once per review of its restaurant. This fan-out is
    computed by multiplying by the review count, which avoids joining orders to reviews. Pass
    ``per_review=False`` for the actual order count and revenue.
    """
    weight = coalesce("review_count", lit(1)) if per_review else lit(1)
    return _get_restaurants_with_ratings_and_sales(tables).select(
        "restaurant_id",
        "restaurant_name",
        (coalesce_zero("orders_count", "long") * weight).alias("orders_count"),
        (col("revenue") * weight).cast("decimal(32,2)").alias("revenue"),
        mean("rating_sum", "review_count").alias("avg_rating"),
    )


def get_top_restaurants_by_revenue(tables: Tables, limit: int = 20) -> DataFrame:
    return (
        compute_performance(tables)
        .orderBy(desc("revenue"), "restaurant_id")
        .limit(limit)
    )


def get_revenue_and_rating(tables: Tables) -> DataFrame:
    """Return each restaurant's average rating and actual revenue, filling nulls with 0."""
    metrics = _get_restaurants_with_ratings_and_sales(tables).select(
        "restaurant_id",
        mean("rating_sum", "review_count").alias("avg_rating"),
        "revenue",
    )
    return fill_numeric_nulls(metrics, ["avg_rating", "revenue"])


def aggregate_order_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate total sales, recent sales and retention per restaurant in one scan of the orders.

    Pre-aggregating by restaurant and customer mitigates skew from high-volume restaurants and
    turns the distinct customer count into a row count.
    """
    is_recent_order = is_recent("order_time", as_of, RECENT_DAYS)
    per_customer = orders.groupBy("restaurant_id", "customer_id").agg(
        count("*").alias("orders"),
        F.sum("total").alias("spent"),
        count_if(is_recent_order).alias("recent_orders"),
        F.sum(when(is_recent_order, col("total"))).alias("recently_spent"),
    )
    return (
        per_customer.groupBy("restaurant_id")
        .agg(
            F.sum("orders").alias("orders_count"),
            F.sum("spent").cast(MONEY_SUM).alias("revenue"),
            count("*").alias("unique_customers"),
            count_if(col("orders") > 1).alias("repeat_customers"),
            F.sum("recent_orders").alias("orders_30"),
            F.sum("recently_spent").cast(MONEY_SUM).alias("revenue_30"),
        )
        .withColumn("reorder_rate", share("repeat_customers", "unique_customers"))
    )


def build_kpi_dataset(tables: Tables, as_of: date) -> DataFrame:
    """Build sales, retention, rating, delivery, menu and 30-day KPIs for every restaurant.

    Missing metrics default to 0, except the average order value, which stays null.
    """
    orders = tables["food_orders"]
    menu_sizes = (
        tables["menu_items"]
        .groupBy("restaurant_id")
        .agg(count("*").alias("menu_items_count"))
    )
    restaurants = _get_restaurants_with_ratings(tables)
    for metrics in (
        aggregate_order_metrics(orders, as_of),
        _aggregate_delivery_metrics(tables, orders),
        menu_sizes,
    ):
        restaurants = restaurants.join(metrics, "restaurant_id", "left")
    dataset = restaurants.select(
        "restaurant_id",
        "restaurant_name",
        "orders_count",
        "revenue",
        mean("revenue", "orders_count", places=6).alias("avg_order_value"),
        "unique_customers",
        "repeat_customers",
        "reorder_rate",
        mean("rating_sum", "review_count").alias("avg_rating"),
        "review_count",
        mean("minutes", "timed").alias("avg_delivery_minutes"),
        share("failures", "deliveries").alias("fail_rate"),
        "menu_items_count",
        "orders_30",
        "revenue_30",
    )
    fill_columns = [name for name in dataset.columns[2:] if name != "avg_order_value"]
    return fill_numeric_nulls(dataset, fill_columns)


def _get_restaurants_with_orders(tables: Tables) -> DataFrame:
    avg_rating = mean("rating_sum", "review_count", places=2, digits=12)
    restaurants = _get_restaurants_with_ratings(tables).join(
        _aggregate_sales(tables["food_orders"]), "restaurant_id"
    )
    return materialize(restaurants.withColumn("avg_rating", avg_rating))


def _rating_or_zero() -> Column:
    return coalesce_zero("avg_rating", "decimal(12,2)")


def rank_restaurants(tables: Tables) -> DataFrame:
    """Rank restaurants with orders by actual revenue and by rating rounded to two decimals."""
    restaurants = _get_restaurants_with_orders(tables)
    key = "restaurant_id"
    ranked = with_rank(restaurants, col("revenue"), "revenue_rank", key=key)
    return with_rank(
        ranked, _rating_or_zero(), "rating_rank", key=key, among=restaurants
    ).select(
        "restaurant_id",
        "orders_count",
        "revenue",
        "avg_rating",
        "revenue_rank",
        "rating_rank",
    )


def build_scorecard(tables: Tables, limit: int = 20) -> DataFrame:
    """Return the top restaurants by revenue, with their global ranks and delivery metrics.

    Revenue ranks within the top N equal the global ranks, so only those rows are ranked. Rating
    ranks use cumulative counts per two-decimal rating, which has only a few hundred values.
    """
    sort_order = [desc("revenue"), desc("avg_rating"), "restaurant_id"]
    restaurants = _get_restaurants_with_orders(tables)
    top_restaurants = materialize(restaurants.orderBy(*sort_order).limit(limit))
    orders = tables["food_orders"].select("order_id", "restaurant_id")
    top_restaurant_deliveries = skew_join(
        deliveries.add_outcome_columns(tables["deliveries"]),
        filter_by_ids(orders, top_restaurants, "restaurant_id", spread_by=["order_id"]),
        "order_id",
        spread_by=["delivery_id"],
    )
    higher_rated_count = F.sum("count").over(Window.orderBy(desc("rating"))) - col(
        "count"
    )
    rating_counts = restaurants.groupBy(_rating_or_zero().alias("rating")).count()
    revenue_rank = rank().over(Window.orderBy(desc("revenue"))).cast("long")
    return (
        top_restaurants.withColumns(
            {"revenue_rank": revenue_rank, "rating": _rating_or_zero()}
        )
        .join(rating_counts.withColumn("rating_rank", higher_rated_count + 1), "rating")
        .join(
            deliveries.tally(top_restaurant_deliveries, "restaurant_id"),
            "restaurant_id",
            "left",
        )
        .select(
            "restaurant_id",
            "restaurant_name",
            "orders_count",
            "revenue",
            "avg_rating",
            "review_count",
            deliveries.rounded_avg_minutes().alias("avg_delivery_minutes"),
            percent("failures", "deliveries").alias("fail_rate_pct"),
            "revenue_rank",
            "rating_rank",
        )
        .orderBy(*sort_order)
        .limit(limit)
    )


def estimate_distinct_customers(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate total and recent distinct customers per restaurant with mergeable HLL sketches."""
    recent_customer_id = when(
        is_recent("order_time", as_of, RECENT_DAYS), col("customer_id")
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(customer_id, SKETCH_BITS)).alias(name)
        for name, customer_id in (
            ("unique_customers", col("customer_id")),
            ("unique_customers_30", recent_customer_id),
        )
    ]
    return orders.groupBy("restaurant_id").agg(
        count("*").alias("orders_count"), *estimates
    )
