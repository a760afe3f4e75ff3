"""Test analytics metrics against hand-computed values and approximations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from mealmart.analytics import customers, deliveries, menus, queries, restaurants
from mealmart.equivalent_sql import load_equivalent_sql
from mealmart.operators.frames import MissingInputError
from mealmart.policy import REPORTING_DATE
from mealmart.sources.tables import open_tables
from mealmart.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    collect_by_key,
    decimals,
    make_df,
    run_sql,
    values,
    write_extract,
)

TRACKING_XML = "<trackingNumber>T</trackingNumber>"


def test_performance_view_counts_orders_once_per_review(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        restaurants=[{}, {}],
        food_orders=[{"total": 10}, {"total": 20}],
        reviews=[
            {"rating": 5},
            {"rating": 4},
            {"rating": 4},
            {"review_id": 3, "rating": 4},
        ],
    )
    tables = open_tables(spark, extract_dir)
    metrics = ("orders_count", "revenue", "avg_rating")
    assert collect_by_key(
        restaurants.compute_performance(tables), "restaurant_id", *metrics
    ) == {
        1: (6, 90, Decimal("4.3333")),
        2: (0, None, None),
    }
    kpis_df = restaurants.build_kpi_dataset(tables, REPORTING_DATE)
    for no_fanout_df in (
        restaurants.compute_performance(tables, per_review=False),
        kpis_df,
    ):
        assert collect_by_key(no_fanout_df, "restaurant_id", *metrics)[1] == (
            2,
            30,
            Decimal("4.3333"),
        )


def test_retention_categories_and_60_day_activity_flag(spark, tmp_path):
    history = {
        1: (4, "2025-05-02 00:00"),
        2: (5, "2025-05-01 23:59"),
        3: (14, NOON),
        4: (15, NOON),
    }
    orders = [
        {"customer_id": customer_id, "order_time": order_time}
        for customer_id, (order_count, order_time) in history.items()
        for _ in range(order_count)
    ]
    extract_dir = write_extract(
        tmp_path, users=[{}] * 5, customers=[{}] * 6, food_orders=orders
    )
    retention_df = queries.customer_retention_dataset(spark, extract_dir)
    columns = (
        "total_orders",
        "retention_category",
        "is_active_recent_60d",
        "pm_card_share",
    )
    assert collect_by_key(retention_df, "customer_id", *columns) == {
        1: (4, "Low_Activity", 1, 0),
        2: (5, "Medium_Activity", 0, 0),
        3: (14, "Medium_Activity", 1, 0),
        4: (15, "High_Activity", 1, 0),
        5: (None, "High_Activity", 0, 0),
    }
    with_inactive_df = customers.build_retention_dataset(
        open_tables(spark, extract_dir), REPORTING_DATE, "Inactive"
    )
    assert (
        collect_by_key(with_inactive_df, "customer_id", "retention_category")[5]
        == "Inactive"
    )


def test_payment_mix_and_top_method_include_other_and_null_methods(spark, tmp_path):
    methods_by_customer = {
        1: ["card", "card", "upi", None],
        2: [None, None, "cash"],
        3: [None, "upi", "cash"],
    }
    extract_dir = write_extract(
        tmp_path,
        food_orders=[
            {"customer_id": customer_id} for customer_id in methods_by_customer
        ],
        payments=[
            {
                "order_id": order_id,
                "transaction_json": f'{{"method":"{method}"}}' if method else "{}",
            }
            for order_id, methods in methods_by_customer.items()
            for method in methods
        ],
    )
    payment_mix = collect_by_key(
        queries.payment_mix(spark, extract_dir),
        "customer_id",
        *customers.PAYMENT_MIX_COLUMNS,
    )
    assert payment_mix[1] == decimals("0.5", "0", "0")
    top_methods = collect_by_key(
        queries.top_payment_method(spark, extract_dir),
        "customer_id",
        "top_payment_method",
    )
    assert top_methods == {1: "card", 2: None, 3: "cash"}


def test_joint_and_conditional_failure_rates(spark, tmp_path):
    delivered = {"status": "delivered", "shipping_label_xml": TRACKING_XML}
    failures = [
        {"status": "failed", "shipping_label_xml": label}
        for label in (TRACKING_XML, None)
    ]
    extract_dir = write_extract(tmp_path, deliveries=[delivered] * 8 + failures)
    report_df = queries.courier_performance(spark, extract_dir)
    assert values(report_df.drop("courier_name")) == [(1, 8, None, 8, 20, 10)]
    assert values(queries.tracking_failure_rates(spark, extract_dir)) == [
        (1, 9, 1, Decimal("11.11"), 100)
    ]
    assert (
        values(queries.courier_performance(spark, extract_dir, min_deliveries=9)) == []
    )


def test_rolling_baselines_use_30_day_window_excluding_current_day(spark, tmp_path):
    minutes_by_day = {
        "2025-01-01": 10,
        "2025-01-02": 20,
        "2025-02-01": 40,
        "2025-02-02": 50,
    }
    extract_dir = write_extract(
        tmp_path,
        food_orders=[{"order_time": f"{day} 09:00"} for day in minutes_by_day],
        deliveries=[
            {
                "order_id": n,
                "pickup_time": f"{day} 10:00",
                "dropoff_time": f"{day} 10:{minutes}",
            }
            for n, (day, minutes) in enumerate(minutes_by_day.items(), start=1)
        ],
    )
    baselines_df = queries.delivery_rolling_baselines(spark, extract_dir)
    assert collect_by_key(baselines_df, "delivery_id", "rest_avg_minutes_30d") == {
        1: 0,
        2: 10,
        3: 20,
        4: 40,
    }


def test_city_spend_dense_rank_is_partitioned_by_normalized_city(spark, tmp_path):
    city_spend = [
        ("Évreux", 30),
        ("EVREUX", 30),
        ("evreux", 10),
        ("evreux ", 5),
        ("Zug", 99),
    ]
    extract_dir = write_extract(
        tmp_path,
        users=[{}] * 5,
        customers=[{}] * 5,
        addresses=[
            {"customer_id": n, "city": city}
            for n, (city, _) in enumerate(city_spend, 1)
        ],
        food_orders=[
            {"customer_id": n, "total": total}
            for n, (_, total) in enumerate(city_spend, 1)
        ],
    )
    ranking_df = queries.city_spend_ranking(spark, extract_dir, limit=4)
    assert values(ranking_df, "customer_id", "city_spend_rank") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
    ]
    top_spenders_df = queries.top_spenders_per_city(spark, extract_dir, places=1)
    assert sorted(values(top_spenders_df, "customer_id")) == [1, 2, 4, 5]


def test_scorecard_ranks_all_restaurants_before_applying_limit(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        restaurants=[{}] * 4,
        food_orders=[
            {"restaurant_id": n, "total": total}
            for n, total in enumerate([30, 30, 10], 1)
        ],
        reviews=[
            {"restaurant_id": n, "rating": rating}
            for n, rating in ((2, 3), (3, 4), (4, 5))
        ],
    )
    scorecard_df = queries.restaurant_scorecard(spark, extract_dir, limit=2)
    assert values(scorecard_df, "restaurant_id", "revenue_rank", "rating_rank") == [
        (2, 1, 2),
        (1, 1, 3),
    ]


def test_vehicle_failure_percentages_round_half_to_even(spark):
    rows = [(" bike", 1)] + [("BIKE", 0)] * 799
    deliveries_df = make_df(spark, "vehicle_type string, failed_flag int", rows)
    summary_df = deliveries.summarize_vehicle_failures(deliveries_df)
    assert values(summary_df) == [("Bike", 800, 1, 0.00125, Decimal("0.12"))]
    with pytest.raises(MissingInputError, match="failed_flag"):
        deliveries.summarize_vehicle_failures(deliveries_df.drop("failed_flag"))


def test_menu_search_uses_stored_index(spark, tmp_path):
    menu_items = [
        {"name": "Crêpe", "description": "x " * 5000 + "CREPE"},
        {"name": "Crêpes, tofu"},
    ]
    extract_dir = write_extract(tmp_path / "data", menu_items=menu_items)
    queries.menu_term_index(spark, extract_dir, str(tmp_path / "index"))
    index_df = Warehouse(spark, str(tmp_path / "index")).snapshot()[menus.INDEX_TABLE]
    menu_items_df = open_tables(spark, extract_dir)["menu_items"]
    hits_df = menus.search(index_df, menu_items_df, ["CRÊPE", "tofu"])
    assert collect_by_key(hits_df, "item_id", "score", "score_rank") == {
        1: (2, 1),
        2: (1, 2),
    }
    assert values(menus.search(index_df, menu_items_df, ["?"])) == []


def test_distinct_customer_estimates_are_within_tolerance_across_cardinalities(spark):
    orders_df = spark.range(1, 2**18).selectExpr(
        "floor(log2(id)) AS restaurant_id",
        "id div 2 AS customer_id",
        "if(id < 1024, timestamp_ntz'2025-05-31', timestamp_ntz'2025-06-01') AS order_time",
    )
    estimates_df = restaurants.estimate_distinct_customers(orders_df, REPORTING_DATE)
    for log2_size, order_count, total_customers, recent_customers in values(
        estimates_df
    ):
        assert order_count == 2**log2_size
        assert total_customers == pytest.approx(max(1, order_count // 2), rel=0.05)
        assert recent_customers == (total_customers if log2_size >= 10 else 0)


def test_distinct_customer_estimates_are_close_to_exact_counts(spark, either_extract):
    _, exact_rows = run_sql(
        either_extract,
        """SELECT restaurant_id, count(*), count(DISTINCT customer_id),
                  count(DISTINCT customer_id) FILTER (order_time >= '2025-06-01')
           FROM food_orders GROUP BY 1 ORDER BY 1""",
    )
    estimated_rows = sorted(
        values(queries.approx_unique_customers(spark, either_extract))
    )
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_percentile_estimates_are_within_rank_error(spark, either_extract):
    _, exact_rows = run_sql(
        either_extract,
        f"""SELECT courier_id, list(minutes ORDER BY minutes)
            FROM ({load_equivalent_sql("delivery_outcomes")})
            WHERE done AND minutes IS NOT NULL GROUP BY ALL""",
    )
    result_df = queries.approx_delivery_percentiles(spark, either_extract)
    estimates = collect_by_key(result_df, "courier_id", "n", "p50", "p90", "p99")
    assert len(estimates) == len(exact_rows)
    for courier_id, minutes in exact_rows:
        n, *percentiles = estimates[courier_id]
        assert n == len(minutes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in minutes
            assert bisect_right(minutes, estimate) >= (quantile - 0.005) * n - 1
            assert bisect_left(minutes, estimate) <= (quantile + 0.005) * n + 1
