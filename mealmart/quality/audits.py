"""Post-load spot checks and cross-table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from mealmart.analytics.restaurants import aggregate_ratings, stored_avg_rating
from mealmart.functions.numbers import compute_order_amounts
from mealmart.operators.frames import union_all
from mealmart.operators.skew import skew_join
from mealmart.quality.checks import in_range
from mealmart.schema import MONEY_SUM, ORDERS, REVIEWS
from mealmart.sources.tables import (
    Tables,
    read_deduplicated,
    read_deduplicated_by_order,
    open_all,
)

# Each rule is (child table, foreign key, columns that must match the parent row).
PARENT_CONSISTENCY_RULES = (
    (ORDERS, "address_id", ["customer_id"]),
    (REVIEWS, "order_id", ["customer_id", "restaurant_id"]),
)


def count_table_rows(tables: Tables) -> DataFrame:
    """Count each table's stored rows. Menus are counted by distinct id in ``menu_items``."""
    table_dfs = open_all(tables)
    table_dfs["menus"] = tables["menu_items"].select("menu_id").distinct()
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in table_dfs.items()
    )


def get_latest_totals(orders: DataFrame, limit: int = 5) -> DataFrame:
    amounts = orders.select("order_id", "subtotal", "tax", "delivery_fee", "total")
    return amounts.orderBy(desc("order_id")).limit(limit)


def find_totals_drift(tables: Tables) -> DataFrame:
    """Find orders with line items whose stored subtotal, tax or total differs when recomputed."""
    line_sums = (
        read_deduplicated_by_order(tables, "order_items", "line_total")
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("line_sum"))
    )
    expected = compute_order_amounts("line_sum", "delivery_fee")
    return (
        tables["food_orders"]
        .join(line_sums, "order_id")
        .filter(
            (col("subtotal") != expected["subtotal"])
            | (col("tax") != expected["tax"])
            | (col("total") != expected["total"])
        )
        .select(
            "order_id",
            *[amount.alias(f"expected_{name}") for name, amount in expected.items()],
            col("total").alias("stored_total"),
            (col("total") - expected["total"]).cast(MONEY_SUM).alias("difference"),
        )
    )


def find_rating_drift(tables: Tables) -> DataFrame:
    """Find restaurants with in-range review ratings whose mean differs from the stored rating."""
    reviews = read_deduplicated(tables, "reviews", "restaurant_id", "rating")
    ratings = aggregate_ratings(reviews.filter(in_range(REVIEWS.field("rating"))))
    return (
        tables["restaurants"]
        .join(ratings, "restaurant_id")
        .select(
            "restaurant_id",
            col("rating_avg").alias("stored_rating"),
            stored_avg_rating().alias("expected_rating"),
            "review_count",
        )
        .filter(~col("stored_rating").eqNullSafe(col("expected_rating")))
    )


def find_ownership_mismatches(tables: Tables) -> DataFrame:
    """Find rows whose customer or restaurant id differs from their parent row's.

    Foreign key checks miss these cases because all the referenced ids may exist.
    """
    mismatches = []
    for table, fk_column, shared_columns in PARENT_CONSISTENCY_RULES:
        parents = tables[table.field(fk_column).parent].select(
            fk_column,
            *[col(column).alias(f"expected_{column}") for column in shared_columns],
        )
        children = tables[table.name].select(*table.key, fk_column, *shared_columns)
        comparisons = [
            struct(
                lit(column).alias("column_name"),
                col(column).alias("named_id"),
                col(f"expected_{column}").alias("expected_id"),
            )
            for column in shared_columns
        ]
        joined = skew_join(
            children, parents, fk_column, spread_by=table.key, merge_copies=table.resent
        )
        compared = joined.select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).alias("row_id"),
            inline(array(*comparisons)),
        )
        mismatches.append(compared.filter(col("named_id") != col("expected_id")))
    return union_all(mismatches).distinct()


def find_payment_mismatches(tables: Tables) -> DataFrame:
    """Find order ids that do not have exactly one order and one payment of the same amount."""
    payment_totals = (
        read_deduplicated_by_order(tables, "payments", "order_id", "amount")
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").cast(MONEY_SUM).alias("paid_amount"),
        )
    )
    mismatch_type = (
        when(col("total").isNull(), "no_order")
        .when(col("payments").isNull(), "no_payment")
        .when(col("payments") > 1, "several_payments")
        .when(col("paid_amount") != col("total"), "amount_differs")
    )
    return (
        tables["food_orders"]
        .join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            mismatch_type.alias("finding"),
            col("total").alias("order_total"),
            coalesce("payments", lit(0)).alias("payments_count"),
            "paid_amount",
        )
        .filter(col("finding").isNotNull())
    )
