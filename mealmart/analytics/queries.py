"""Entry points that run each dataset and report on the extract or warehouse in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mealmart.analytics import customers, deliveries, demand, menus, restaurants
from mealmart.operators.frames import fill_numeric_nulls, value_counts
from mealmart.operators.histogram import histogram
from mealmart.policy import REPORTING_DATE
from mealmart.session import new_work_dir
from mealmart.sources.tables import open_tables
from mealmart.sources.warehouse import Warehouse


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, average order value and delivered order count per customer."""
    return customers.build_order_summary(open_tables(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top customers by total spend, highest first."""
    return customers.get_top_customers_by_spend(open_tables(spark, data_dir), limit)


def top_customer_bars(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top customers sorted by ascending spend, for a horizontal bar chart."""
    top_spenders = top_customers(spark, data_dir, limit).select(
        "customer_id", "full_name", "total_spent"
    )
    return top_spenders.filter(col("total_spent").isNotNull()).orderBy(
        "total_spent", "customer_id"
    )


def customer_retention_dataset(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the per-customer feature table for retention analysis."""
    return customers.build_retention_dataset(open_tables(spark, data_dir), as_of)


def spend_by_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend and activity class."""
    return customers.get_spend_with_activity_class(open_tables(spark, data_dir))


def retention_by_loyalty_tier(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return retention by loyalty tier and activity class. Customers with no orders are Inactive."""
    return customers.aggregate_retention_by_loyalty_tier(
        open_tables(spark, data_dir), as_of
    )


def customer_spice_ranking(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the customers who order one spice level most often, with their stated preference."""
    return customers.rank_spice_preferences(open_tables(spark, data_dir), limit)


def primary_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's primary address, which determines their city in reports."""
    return customers.get_primary_addresses(open_tables(spark, data_dir)["addresses"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card, wallet and cash shares of each customer's payments."""
    return customers.compute_payment_mix(open_tables(spark, data_dir))


def top_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most used payment method, based on the transaction JSON."""
    return customers.top_payment_method(open_tables(spark, data_dir))


def customer_tracking_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each customer's deliveries with a tracking number."""
    return customers.compute_tracking_percentage(open_tables(spark, data_dir))


def city_spend_ranking(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` customers, sorted by city name and spend rank within the city."""
    return customers.rank_customers_by_city_spend(open_tables(spark, data_dir), limit)


def top_spenders_per_city(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the highest-spending customers in each city, for a loyalty programme."""
    return customers.get_top_spenders_per_city(open_tables(spark, data_dir), places)


def restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's orders and revenue (counted once per review) and average rating."""
    return restaurants.compute_performance(open_tables(spark, data_dir))


def top_restaurants(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the rows of ``restaurant_performance`` with the highest revenue."""
    return restaurants.get_top_restaurants_by_revenue(
        open_tables(spark, data_dir), limit
    )


def restaurant_kpi_dataset(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the per-restaurant KPI table."""
    return restaurants.build_kpi_dataset(open_tables(spark, data_dir), as_of)


def reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's share of repeat customers."""
    order_metrics = restaurants.aggregate_order_metrics(
        open_tables(spark, data_dir)["food_orders"], REPORTING_DATE
    )
    return order_metrics.select(
        "restaurant_id", "unique_customers", "repeat_customers", "reorder_rate"
    )


def restaurant_scorecard(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return revenue, rating and delivery metrics for the top restaurants by revenue."""
    return restaurants.build_scorecard(open_tables(spark, data_dir), limit)


def restaurant_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rank and rating rank of each restaurant with orders."""
    return restaurants.rank_restaurants(open_tables(spark, data_dir))


def revenue_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's revenue and average rating, to compare quality and earnings."""
    return restaurants.get_revenue_and_rating(open_tables(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate distinct customers per restaurant, overall and in the last 30 days."""
    return restaurants.estimate_distinct_customers(
        open_tables(spark, data_dir)["food_orders"], as_of
    )


def delivery_performance_dataset(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the per-delivery feature table for modelling duration and failure."""
    return deliveries.build_performance_dataset(open_tables(spark, data_dir), as_of)


def delivery_rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant and courier baselines from the days before each delivery's order date."""
    return deliveries.compute_rolling_baselines(open_tables(spark, data_dir))


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from pickup to drop-off for each completed delivery."""
    completed = deliveries.get_completed_deliveries(
        open_tables(spark, data_dir)["deliveries"]
    )
    return completed.select("delivery_id", "minutes_to_deliver")


def delivery_time_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Return a histogram of completed delivery durations."""
    return histogram(
        delivery_times(spark, data_dir), "minutes_to_deliver", bins, "deliveries"
    )


def delivery_target_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Return a histogram of the model's duration target, with missing durations filled with 0."""
    enriched = deliveries.get_enriched_deliveries(open_tables(spark, data_dir))
    target = fill_numeric_nulls(enriched.select("minutes_to_deliver"))
    return histogram(target, "minutes_to_deliver", bins, "deliveries")


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each courier's median and tail durations, to expose delays hidden by averages."""
    return deliveries.compute_duration_percentiles(
        open_tables(spark, data_dir)["deliveries"]
    )


def delivery_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the delivery dataset's raw vehicle labels and failure flags."""
    enriched = deliveries.get_enriched_deliveries(open_tables(spark, data_dir))
    return value_counts(enriched, ["vehicle_type", "failed_flag"])


def failure_rate_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates per raw vehicle label, lowest first, excluding null labels."""
    enriched = deliveries.get_enriched_deliveries(open_tables(spark, data_dir))
    with_vehicle_type = enriched.filter(col("vehicle_type").isNotNull())
    return deliveries.compute_failure_rate_by_vehicle(with_vehicle_type).orderBy(
        "rate", "vehicle_type"
    )


def vehicle_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates per cleaned vehicle type, highest first."""
    enriched = deliveries.get_enriched_deliveries(open_tables(spark, data_dir))
    return deliveries.summarize_vehicle_failures(enriched)


def prep_vs_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by preparation and delivery minutes, for a weighted scatter plot."""
    return deliveries.count_by_prep_and_delivery_time(
        deliveries.get_enriched_deliveries(open_tables(spark, data_dir))
    )


def courier_performance(
    spark: SparkSession, data_dir: str, min_deliveries: int = 5
) -> DataFrame:
    """Return speed, tracking and failure metrics for couriers with enough completed deliveries."""
    return deliveries.courier_performance(open_tables(spark, data_dir), min_deliveries)


def tracking_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's failure rates for tracked and untracked deliveries."""
    return deliveries.compute_failure_rates_by_tracking(
        open_tables(spark, data_dir)["deliveries"]
    )


def tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tracking number from each delivery's shipping label."""
    return deliveries.extract_tracking_numbers(
        open_tables(spark, data_dir)["deliveries"]
    )


def demand_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, delivery time and failure rate by weekday and hour, for shift planning."""
    return deliveries.aggregate_demand_by_time_slot(open_tables(spark, data_dir))


def demand_forecast_dataset(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return daily orders and revenue per restaurant, with calendar and lagged demand features."""
    return demand.build_forecast_dataset(open_tables(spark, data_dir), as_of)


def menu_term_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the menu item inverted index, write it to the ``target`` warehouse and return it."""
    with Warehouse(spark, target or new_work_dir(spark, "index")).transaction() as tx:
        return menus.write_term_index(tx, open_tables(spark, data_dir)["menu_items"])


def menu_text_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("jalapeno", "tofu", "crepe"),
) -> DataFrame:
    """Return menu items matching any keyword, ignoring case and accents."""
    menu_items = open_tables(spark, data_dir)["menu_items"]
    return menus.search(menus.build_term_index(menu_items), menu_items, keywords)
