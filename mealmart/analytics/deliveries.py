"""Delivery durations, failures and tracking, per delivery, courier, vehicle and time slot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from mealmart.functions.labels import is_tracked, extract_tracking_number
from mealmart.functions.numbers import flag, mean, percent, safe_divide, share
from mealmart.functions.text import clean_label, isin_ignore_case
from mealmart.functions.times import is_recent, minutes_between, time_slot_features
from mealmart.operators.frames import fill_numeric_nulls, require_columns
from mealmart.operators.merge import prune_by_batch_keys
from mealmart.operators.skew import skew_join
from mealmart.policy import RECENT_DAYS
from mealmart.schema import MONEY_SUM
from mealmart.session import is_small, materialize
from mealmart.sources.tables import Tables

BASELINE_COLUMNS = [
    "rest_avg_minutes_30d",
    "rest_fail_rate_30d",
    "courier_avg_minutes_30d",
    "courier_fail_rate_30d",
]
_BASELINE_PREFIXES = {"restaurant_id": "rest", "courier_id": "courier"}
TIME_SLOT_COLUMNS = ["order_hour", "order_dow", "is_weekend", "is_peak"]
TARGET_COLUMNS = ["minutes_to_deliver", "failed_flag"]
DATASET_COLUMNS = [
    "delivery_id",
    "order_id",
    "restaurant_id",
    "courier_id",
    *TARGET_COLUMNS,
    *TIME_SLOT_COLUMNS,
    "prep_minutes",
    "vehicle_type",
    "has_tracking",
    *BASELINE_COLUMNS,
]
ADDITIVE_METRIC_COLUMNS = [
    "deliveries",
    "failures",
    "with_tracking",
    "timed",
    "minutes",
]

# Restaurant and courier dimension tables, keyed by their join column.
DimensionTables = dict[str, DataFrame]


def add_outcome_columns(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's duration and its delivered, failed and tracking flags."""
    return deliveries.withColumns(
        {
            "minutes_to_deliver": minutes_between("pickup_time", "dropoff_time"),
            "is_delivered": isin_ignore_case("status", "delivered"),
            "failed_flag": flag(isin_ignore_case("status", "failed")),
            "has_tracking": flag(is_tracked("shipping_label_xml")),
        }
    )


def tally(delivery_outcomes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts and total minutes per key. Unlike means, these metrics are additive."""
    return delivery_outcomes.groupBy(*keys).agg(
        count("*").alias("deliveries"),
        F.sum("failed_flag").alias("failures"),
        F.sum("has_tracking").alias("with_tracking"),
        count("minutes_to_deliver").alias("timed"),
        F.sum("minutes_to_deliver").alias("minutes"),
    )


def sum_delivery_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in ADDITIVE_METRIC_COLUMNS]


def aggregate_deliveries_by_order(tables: Tables) -> DataFrame:
    """Aggregate deliveries to one row per order to avoid fan-out when joining to orders."""
    return tally(add_outcome_columns(tables["deliveries"]), "order_id")


def rounded_avg_minutes() -> Column:
    """Return mean minutes for reports: the datasets' four-decimal mean rounded to one decimal."""
    return F.round(mean("minutes", "timed"), 1).cast("decimal(12,1)")


def _get_dimensions(tables: Tables) -> DimensionTables:
    return {
        "restaurant_id": tables["restaurants"].select("restaurant_id"),
        "courier_id": tables["couriers"].select("courier_id", "vehicle_type"),
    }


def _join_orders_and_dimensions(
    tables: Tables, dimensions: DimensionTables | None = None
) -> DataFrame:
    """Inner join delivery outcomes to orders and any ``dimensions``, and add order features.

    Each dimension is joined to the table with its foreign key, where hot keys can be sampled.
    """
    deliveries = add_outcome_columns(tables["deliveries"])
    orders = tables["food_orders"].select("order_id", "restaurant_id", "order_time")
    if dimensions:
        deliveries = skew_join(
            deliveries,
            dimensions["courier_id"],
            "courier_id",
            spread_by=["delivery_id"],
        )
        orders = skew_join(
            orders, dimensions["restaurant_id"], "restaurant_id", spread_by=["order_id"]
        )
    joined = skew_join(
        deliveries,
        orders,
        "order_id",
        spread_by=["delivery_id"],
        sample_from=tables["deliveries"],
    )
    prep_minutes = minutes_between("order_time", "pickup_time")
    return joined.withColumns(
        {**time_slot_features("order_time"), "prep_minutes": prep_minutes}
    )


def get_enriched_deliveries(tables: Tables) -> DataFrame:
    """Return the performance dataset's rows, skipping the expensive baseline computation."""
    return _join_orders_and_dimensions(tables, _get_dimensions(tables))


def _baseline_metrics(key: str) -> list[Column]:
    prefix = _BASELINE_PREFIXES[key]
    return [
        mean("minutes", "timed").alias(f"{prefix}_avg_minutes_30d"),
        share("failures", "deliveries").alias(f"{prefix}_fail_rate_30d"),
    ]


def _get_dimensions_with_baselines(tables: Tables, as_of: date) -> DimensionTables:
    orders = tables["food_orders"].filter(is_recent("order_time", as_of, RECENT_DAYS))
    recent_tables = {
        "food_orders": orders,
        "deliveries": prune_by_batch_keys(tables["deliveries"], orders, "order_id"),
    }
    # Unpivot to one row per delivery and dimension, to aggregate both dimensions in one pass.
    measures = [*TARGET_COLUMNS, "has_tracking"]
    unpivoted = _join_orders_and_dimensions(recent_tables).unpivot(
        measures, list(_BASELINE_PREFIXES), "kind", "id"
    )
    metrics = materialize(tally(unpivoted, "kind", "id"))

    dimensions = {}
    for key, dimension in _get_dimensions(tables).items():
        dimension_metrics = metrics.filter(col("kind") == key).withColumnRenamed(
            "id", key
        )
        enriched = dimension.join(
            dimension_metrics.select(key, *_baseline_metrics(key)), key, "left"
        )
        # Spark overestimates join output size and would shuffle deliveries before measuring it.
        dimensions[key] = (
            enriched if is_small(tables["deliveries"]) else materialize(enriched)
        )
    return dimensions


def build_performance_dataset(
    tables: Tables, as_of: date, *extra_columns: str
) -> DataFrame:
    """Build targets and features for deliveries with a matching order, restaurant and courier.

    Restaurant and courier baselines cover the 30 days before ``as_of``. A recent delivery is
    included in its own baseline, so use ``compute_rolling_baselines`` for prediction to avoid
    target leakage. ``extra_columns`` may include ``order_time``.
    """
    dimensions = _get_dimensions_with_baselines(tables, as_of)
    dataset = _join_orders_and_dimensions(tables, dimensions).select(
        *DATASET_COLUMNS, *extra_columns
    )
    return fill_numeric_nulls(dataset, BASELINE_COLUMNS)


def _with_rolling_baselines(
    tables: Tables, dimensions: DimensionTables | None = None
) -> DataFrame:
    history = materialize(
        _join_orders_and_dimensions(tables).select(
            "delivery_id",
            *_BASELINE_PREFIXES,
            "order_time",
            col("order_time").cast("date").alias("order_date"),
            *TARGET_COLUMNS,
            "has_tracking",
        )
    )
    enriched = history
    for key in _BASELINE_PREFIXES:
        date_window = Window.partitionBy(key).orderBy(unix_date("order_date"))
        trailing_window = date_window.rangeBetween(-RECENT_DAYS, -1)
        daily_baselines = (
            tally(history, key, "order_date")
            .withColumns(
                {
                    name: F.sum(name).over(trailing_window)
                    for name in ADDITIVE_METRIC_COLUMNS
                }
            )
            .select(key, "order_date", *_baseline_metrics(key))
        )
        if dimensions:
            daily_baselines = daily_baselines.join(dimensions[key], key)
        enriched = skew_join(
            enriched,
            daily_baselines,
            [key, "order_date"],
            spread_by=["delivery_id"],
            sample_from=history,
        )
    return fill_numeric_nulls(enriched, BASELINE_COLUMNS)


def compute_rolling_baselines(tables: Tables) -> DataFrame:
    """Compute each delivery's baselines over the 30 days before its order date.

    The window runs over daily aggregates per restaurant or courier, so even a hot key has at
    most one row per day in its window partition.
    """
    return _with_rolling_baselines(tables).select(
        "delivery_id", "order_date", *BASELINE_COLUMNS
    )


def build_forecast_dataset(tables: Tables) -> DataFrame:
    """Return the performance dataset's deliveries with only the features known at order time."""
    enriched = _with_rolling_baselines(tables, _get_dimensions(tables))
    return enriched.withColumns(time_slot_features("order_time")).select(
        "delivery_id",
        "order_time",
        "minutes_to_deliver",
        *TIME_SLOT_COLUMNS,
        "vehicle_type",
        *BASELINE_COLUMNS,
    )


def get_completed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return completed deliveries with their outcomes. Duration is null without a pickup time."""
    return add_outcome_columns(deliveries).filter(
        col("is_delivered") & col("dropoff_time").isNotNull()
    )


def extract_tracking_numbers(deliveries: DataFrame) -> DataFrame:
    tracking_number = extract_tracking_number("shipping_label_xml").alias(
        "tracking_number"
    )
    return deliveries.select("delivery_id", "order_id", tracking_number)


def courier_performance(tables: Tables, min_deliveries: int = 5) -> DataFrame:
    """Compute metrics for couriers with at least ``min_deliveries`` completed, fastest first.

    Count, duration and tracking cover completed deliveries only. Both failure rates use all the
    courier's deliveries as the denominator; see ``compute_failure_rates_by_tracking`` for the
    conditional rates.
    """
    delivered = col("is_delivered")
    failed = col("failed_flag") == 1
    tracked = col("has_tracking") == 1
    completed_minutes = when(delivered, col("minutes_to_deliver"))
    courier_metrics = (
        add_outcome_columns(tables["deliveries"])
        .groupBy("courier_id")
        .agg(
            count("*").alias("attempts"),
            count_if(delivered).alias("deliveries"),
            count_if(delivered & tracked).alias("with_tracking"),
            count_if(failed).alias("failures"),
            count_if(failed & ~tracked).alias("untracked_failures"),
            count(completed_minutes).alias("timed"),
            F.sum(completed_minutes).alias("minutes"),
        )
    )
    courier_names = skew_join(
        tables["couriers"], tables["users"], "user_id", spread_by=["courier_id"]
    )
    return (
        courier_metrics.filter(col("deliveries") >= min_deliveries)
        .join(courier_names, "courier_id")
        .select(
            "courier_id",
            col("full_name").alias("courier_name"),
            "deliveries",
            rounded_avg_minutes().alias("avg_minutes"),
            "with_tracking",
            percent("failures", "attempts").alias("fail_rate_pct"),
            percent("untracked_failures", "attempts").alias(
                "fail_rate_no_tracking_pct"
            ),
        )
        .orderBy("avg_minutes", "fail_rate_no_tracking_pct", "courier_id")
    )


def compute_failure_rates_by_tracking(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's failure rate separately for tracked and untracked deliveries."""
    failed = col("failed_flag") == 1
    tracked = col("has_tracking") == 1
    conditions = {"tracked": tracked, "untracked": ~tracked}
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    rates = [
        percent(count_if(condition & failed), count_if(condition)).alias(
            f"{name}_fail_pct"
        )
        for name, condition in conditions.items()
    ]
    return add_outcome_columns(deliveries).groupBy("courier_id").agg(*counts, *rates)


def compute_duration_percentiles(
    deliveries: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each courier's p50, p90 and p99 minutes, with rank error up to ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "minutes_to_deliver", list(quantiles.values()), accuracy
    )
    return (
        get_completed_deliveries(deliveries)
        .filter(col("pickup_time").isNotNull())
        .groupBy("courier_id")
        .agg(
            count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def compute_failure_rate_by_vehicle(dataset: DataFrame) -> DataFrame:
    """Compute delivery count, failure count and failure rate per raw vehicle label."""
    require_columns(dataset, ["vehicle_type", "failed_flag"], "The delivery dataset")
    return (
        dataset.groupBy("vehicle_type")
        .agg(count("*").alias("n"), count_if(col("failed_flag") == 1).alias("failures"))
        .withColumn("rate", col("failures") / col("n"))
    )


def summarize_vehicle_failures(dataset: DataFrame) -> DataFrame:
    """Compute failure rates per cleaned vehicle type, highest first.

    Aggregates by raw label first, so each distinct label is cleaned only once.
    """
    rate_pct = bround(safe_divide(col("failures") * 100, "n"), 2)
    return (
        compute_failure_rate_by_vehicle(dataset)
        .groupBy(clean_label("vehicle_type").alias("vehicle_type"))
        .agg(F.sum("n").alias("n"), F.sum("failures").alias("failures"))
        .withColumn("rate", col("failures") / col("n"))
        .withColumn("rate_pct", rate_pct.cast("decimal(5,2)"))
        .orderBy(desc("rate"), "vehicle_type")
    )


def count_by_prep_and_delivery_time(dataset: DataFrame) -> DataFrame:
    """Count deliveries for each distinct pair of preparation and delivery minutes."""
    durations = fill_numeric_nulls(dataset.select("prep_minutes", "minutes_to_deliver"))
    return durations.groupBy(*durations.columns).agg(count("*").alias("deliveries"))


def aggregate_demand_by_time_slot(tables: Tables) -> DataFrame:
    """Aggregate orders, revenue, delivery time and failure rate by order weekday and hour."""
    slot_columns = ["order_dow", "order_hour", "is_weekend", "is_peak"]
    return (
        tables["food_orders"]
        .join(aggregate_deliveries_by_order(tables), "order_id", "left")
        .withColumns(time_slot_features("order_time"))
        .groupBy(*slot_columns)
        .agg(
            count("*").alias("orders_count"),
            F.sum("total").alias("revenue"),
            *sum_delivery_metrics(),
        )
        .select(
            *slot_columns,
            "orders_count",
            col("revenue").cast(MONEY_SUM),
            coalesce("deliveries", lit(0)).alias("deliveries"),
            mean("minutes", "timed").alias("avg_minutes"),
            share("failures", "deliveries").alias("fail_rate"),
        )
    )
