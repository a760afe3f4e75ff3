"""Daily demand time series per restaurant, for forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from mealmart.functions.numbers import coalesce_zero
from mealmart.functions.times import on_or_after, time_slot_features
from mealmart.policy import RECENT_DAYS
from mealmart.schema import MONEY_SUM
from mealmart.sources.tables import Tables

LAG_DAYS = (1, 7)
_TARGET_TYPES = {"orders_count": "long", "revenue": MONEY_SUM}


def _aggregate_daily_sales(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per restaurant and day, from its first order to the day before ``as_of``."""
    daily_sales = (
        tables["food_orders"]
        .filter(~on_or_after("order_time", as_of))
        .groupBy("restaurant_id", col("order_time").cast("date").alias("day"))
        .agg(count("*").alias("orders_count"), F.sum("total").alias("revenue"))
        .join(tables["restaurants"], "restaurant_id", "semi")
    )
    # Fill date gaps by exploding the range up to the next sales day, avoiding a calendar join.
    next_sales_day = lead("day").over(
        Window.partitionBy("restaurant_id").orderBy("day")
    )
    range_end = date_sub(
        coalesce(next_sales_day, lit(as_of.isoformat()).cast("date")), 1
    )
    has_orders = col("order_date") == col("day")
    targets = {
        name: coalesce_zero(when(has_orders, col(name)), dtype)
        for name, dtype in _TARGET_TYPES.items()
    }
    return (
        daily_sales.withColumn("until", range_end)
        .withColumn("order_date", explode(sequence("day", "until")))
        .withColumns(targets)
    )


def build_forecast_dataset(tables: Tables, as_of: date) -> DataFrame:
    """Build gap-filled daily orders and revenue with calendar, lag and rolling features.

    Lag and rolling features use only earlier days. The windows run over daily aggregates rather
    than orders, so high-volume restaurants do not cause skew.
    """
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    trailing_window = date_window.rowsBetween(-RECENT_DAYS, -1)
    calendar_features = time_slot_features("order_date")
    return _aggregate_daily_sales(tables, as_of).select(
        "restaurant_id",
        "order_date",
        *_TARGET_TYPES,
        *[calendar_features[name].alias(name) for name in ("order_dow", "is_weekend")],
        *[
            F.lag("orders_count", lag).over(date_window).alias(f"orders_lag_{lag}")
            for lag in LAG_DAYS
        ],
        coalesce_zero(F.sum("orders_count").over(trailing_window), "long").alias(
            "orders_30"
        ),
        coalesce_zero(F.sum("revenue").over(trailing_window), MONEY_SUM).alias(
            "revenue_30"
        ),
    )
