"""Check reports against hand-calculated results for a small synthetic marketplace dataset."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mealmart.analytics import queries as analytics
from mealmart.analytics.deliveries import BASELINE_COLUMNS
from mealmart.quality import queries as quality
from tests.support import collect_by_key, values, write_extract

TRACKING_NUMBER_XML = "<trackingNumber>T</trackingNumber>"
HALF = Decimal("0.5")


def make_rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


MARKETPLACE_TABLES = {
    "users": make_rows("full_name", ("Ann",), ("Ben",), ("Cat",)),
    "customers": make_rows(
        "loyalty_status preferences_json",
        ("gold", '{"spicy":true}'),
        ("Gold", "{"),
        (None, None),
    ),
    "addresses": make_rows(
        "customer_id is_default city",
        (1, 1, "Ayr"),
        (1, 1, "Bath"),
        (1, 0, "Cork"),
        (2, 0, "Deal"),
    ),
    "restaurants": make_rows(
        "name rating_avg", ("Deli", "4.50"), ("Wok", "1.00"), ("Idle", None)
    ),
    "couriers": make_rows("vehicle_type", ("Bike",), (None,)),
    "menu_items": make_rows(
        "allergens_json", ('{"spice_level":"hot"}',), ('{"spice_level":"mild"}',)
    ),
    # The first order is on a Saturday, one minute before the 30-day window starts. The rest are on Sundays.
    "food_orders": make_rows(
        "customer_id restaurant_id address_id order_time status total",
        (1, 1, 1, "2025-05-31 23:59", "delivered", 10),
        (1, 1, 2, "2025-06-01 00:00", "Delivered", 20),
        (1, 2, 4, "2025-06-08 12:00", "cancelled", 31),
        (2, 1, 4, "2025-06-15 12:30", "placed", 70),
    ),
    "order_items": make_rows(
        "order_id item_id", (1, 1), (1, 1), (1, 2), (2, 1), (3, 2), (4, 2)
    ),
    "payments": make_rows(
        "payment_id order_id amount transaction_json",
        (1, 1, 10, '{"method":"card"}'),
        (1, 1, 10, '{"method":"card"}'),
        (2, 2, 15, '{"method":"cash"}'),
        (3, 2, 5, '{"method":"card"}'),
        (4, 3, 30, None),
        (5, 9, 8, None),
    ),
    "deliveries": make_rows(
        "order_id courier_id pickup_time dropoff_time status shipping_label_xml",
        (
            1,
            1,
            "2025-06-01 00:09",
            "2025-06-01 01:49",
            "delivered",
            TRACKING_NUMBER_XML,
        ),
        (2, 1, "2025-06-01 00:10", "2025-06-01 00:30", "delivered", None),
        (3, 2, None, None, "failed", None),
        (4, 1, "2025-06-15 12:40", "2025-06-15 13:05", "FAILED", TRACKING_NUMBER_XML),
    ),
    "reviews": make_rows(
        "order_id customer_id restaurant_id rating",
        (1, 1, 1, 5),
        (4, 2, 1, 4),
        (2, 1, 2, 3),
    ),
}

EXPECTED_CUSTOMER_SUMMARY = [
    (1, "Ann", 3, 61, Decimal("20.333333"), 2),
    (2, "Ben", 1, 70, 70, 0),
    (3, "Cat", 0, None, None, 0),
]
EXPECTED_ORDERED_RESULTS = {
    analytics.top_customers: [
        EXPECTED_CUSTOMER_SUMMARY[1],
        EXPECTED_CUSTOMER_SUMMARY[0],
        EXPECTED_CUSTOMER_SUMMARY[2],
    ],
    analytics.top_customer_bars: [(1, "Ann", 61), (2, "Ben", 70)],
    analytics.top_restaurants: [
        (1, "Deli", 6, 200, Decimal("4.5")),
        (2, "Wok", 1, 31, 3),
        (3, "Idle", 0, None, None),
    ],
    analytics.customer_spice_ranking: [
        (1, "Ann", "true", "hot", 2),
        (1, "Ann", "true", "mild", 2),
        (2, "Ben", None, "mild", 1),
    ],
    quality.latest_order_totals: [
        (order_id, 1, 1, 1, total)
        for order_id, total in ((4, 70), (3, 31), (2, 20), (1, 10))
    ],
}
EXPECTED_UNORDERED_RESULTS = {
    analytics.customer_order_summary: EXPECTED_CUSTOMER_SUMMARY,
    analytics.primary_address: [(1, 2, "Bath"), (2, 4, "Deal")],
    analytics.spend_by_retention: [
        (1, "Low_Activity", 3, 61),
        (2, "Low_Activity", 1, 70),
        (3, "High_Activity", 0, 0),
    ],
    analytics.retention_by_loyalty_tier: [
        ("Gold", "Low_Activity", 2, 2, 131),
        ("Unknown", "Inactive", 1, 0, 0),
    ],
    analytics.revenue_vs_rating: [(1, Decimal("4.5"), 100), (2, 3, 31), (3, 0, 0)],
    analytics.reorder_rate: [(1, 2, 1, HALF), (2, 1, 0, 0)],
    analytics.customer_tracking_share: [(1, 3, 1, Decimal("33.33")), (2, 1, 1, 100)],
    analytics.prep_vs_delivery: [(10, 100, 1), (10, 20, 1), (0, 0, 1), (10, 25, 1)],
    analytics.delivery_value_counts: [
        ("vehicle_type", "Bike", 3),
        ("vehicle_type", None, 1),
        ("failed_flag", "0", 2),
        ("failed_flag", "1", 2),
    ],
    analytics.demand_by_time_slot: [
        (7, 23, 1, 0, 1, 10, 1, 100, 0),
        (1, 0, 1, 0, 1, 20, 1, 20, 0),
        (1, 12, 1, 1, 2, 101, 2, 25, 1),
    ],
    quality.payment_reconciliation: [
        (2, "several_payments", 20, 2, 20),
        (3, "amount_differs", 31, 1, 30),
        (4, "no_payment", 70, 0, None),
        (9, "no_order", None, 1, 8),
    ],
    quality.restaurant_rating_drift: [(2, 1, 3, 1)],
    quality.ownership_mismatches: [
        ("food_orders", 3, "customer_id", 1, 2),
        ("reviews", 3, "restaurant_id", 2, 1),
    ],
    quality.table_row_counts: [
        ("menus", 1),
        *zip(MARKETPLACE_TABLES, map(len, MARKETPLACE_TABLES.values())),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("example"), **MARKETPLACE_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ORDERED_RESULTS)
def test_ordered_reports(spark, data, query):
    assert values(query(spark, data)) == EXPECTED_ORDERED_RESULTS[query]


@pytest.mark.parametrize("query", EXPECTED_UNORDERED_RESULTS)
def test_unordered_reports(spark, data, query):
    actual = values(query(spark, data))
    expected = EXPECTED_UNORDERED_RESULTS[query]
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_baselines_use_orders_from_last_30_days(spark, data):
    dataset = analytics.delivery_performance_dataset(spark, data)
    shared_baselines = (Decimal("22.5"), HALF) * 2
    expected = {
        1: shared_baselines,
        2: shared_baselines,
        3: (0, 1, 0, 1),
        4: shared_baselines,
    }
    assert collect_by_key(dataset, "delivery_id", *BASELINE_COLUMNS) == expected
