"""Test the tables written by maintenance jobs, including crash recovery and idempotency."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from mealmart.maintenance import (
    edits,
    inserts,
    placement,
    queries,
    ratings,
    summaries,
    totals,
)
from mealmart.quality import audits, checks
from mealmart.quality.screening import QUARANTINE_TABLE
from mealmart.schema import EXTRACT_TABLES
from mealmart.sources.tables import open_tables, warehouse_over_extract
from tests.support import (
    NOON,
    collect_by_key,
    decimals,
    make_df,
    make_table_df,
    stop_before_commit,
    values,
    write_extract,
)

AMOUNT_COLUMNS = ("subtotal", "tax", "total")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def make_warehouse(spark, tmp_path, target):
    def create_warehouse(**tables):
        extract_dir = write_extract(tmp_path / "data", **tables)
        return warehouse_over_extract(spark, extract_dir, target, list(EXTRACT_TABLES))

    return create_warehouse


def make_basket(*items: tuple) -> dict:
    return {
        "items_json": json.dumps(
            [{"item_id": item_id, "qty": qty} for item_id, qty in items]
        )
    }


def test_order_placement_is_atomic_and_idempotent(spark, tmp_path, target):
    requests = [
        {**make_basket((1, 1)), "address_id": None},
        make_basket((1, 2), (99, 1), (2, 1)),
        make_basket((99, 1)),
        make_basket((1, 1), (1, 0)),
        make_basket((1, 1), (1, 1)),
        make_basket((1, 999_999_999)),
        make_basket((2, "1")),
        {**make_basket((2, "1")), "request_id": 7},
    ]
    menu_items = [{"price": "12.50"}, {"price": "4.99"}]
    extract_dir = write_extract(
        tmp_path / "data", menu_items=menu_items, order_requests=requests
    )

    with stop_before_commit(after_commits=1):
        queries.place_orders(spark, extract_dir, target)
    assert open_tables(spark, target)["food_orders"].count() == 0
    queries.place_orders(spark, extract_dir, target)
    outcomes_df = queries.place_orders(spark, extract_dir, target)

    rejections = {
        1: "unknown_reference",
        3: "no_items",
        4: "bad_quantity",
        5: "repeated_item",
        6: "bad_total",
    }
    snapshot = open_tables(spark, target)
    assert collect_by_key(outcomes_df, "request_id", "outcome") == rejections | {
        2: "placed",
        7: "placed",
    }
    assert (
        collect_by_key(snapshot[placement.REJECTED_TABLE], "request_id", "outcome")
        == rejections
    )
    assert collect_by_key(
        snapshot["food_orders"], "order_id", "status", "order_time", *AMOUNT_COLUMNS
    ) == {
        6001: (
            "placed",
            datetime.fromisoformat(NOON),
            *decimals("29.99", "3.90", "37.88"),
        ),
        6002: (
            "placed",
            datetime.fromisoformat(NOON),
            *decimals("4.99", "0.65", "9.63"),
        ),
    }
    assert sorted(
        values(snapshot["order_items"], "order_id", "item_id", "quantity")
    ) == [
        (6001, 1, 2),
        (6001, 2, 1),
        (6002, 2, 1),
    ]
    assert collect_by_key(
        snapshot["payments"], "payment_id", "order_id", "amount", "status"
    ) == {
        9001: (6001, Decimal("37.88"), "pending"),
        9002: (6002, Decimal("9.63"), "pending"),
    }


def test_order_id_sequence_accounts_for_orders_added_by_other_jobs(
    spark, make_warehouse
):
    warehouse = make_warehouse()
    for request_id, external_order_id in ((1, 7000), (2, 5)):
        batch_df = make_table_df(
            spark, "order_requests", [{**make_basket((1, 1)), "request_id": request_id}]
        )
        with warehouse.transaction() as tx:
            placement.place_orders(tx, batch_df)
            tx.append(
                "food_orders",
                make_table_df(spark, "food_orders", [{"order_id": external_order_id}]),
            )
    outcomes_df = warehouse.snapshot()[placement.OUTCOMES_TABLE]
    assert collect_by_key(outcomes_df, "request_id", "new_order_id") == {
        1: 6001,
        2: 7001,
    }


def test_totals_reflect_inserts_and_deletes_regardless_of_batching(
    spark, make_warehouse, either_size
):
    order = {"delivery_fee": "3.99", "total": 20, "special_instructions": "kept"}
    warehouse = make_warehouse(food_orders=[order, order])
    first_line = {"item_id": 1, "line_total": 25}
    second_line = {"item_id": 2, "line_total": "4.99"}
    for batch in ([first_line, first_line], [second_line, first_line]):
        with warehouse.transaction() as tx:
            totals.insert_lines(tx, make_table_df(spark, "order_items", batch))
    snapshot = warehouse.snapshot()
    assert snapshot["order_items"].count() == 2
    assert values(audits.find_totals_drift(snapshot)) == []
    assert collect_by_key(
        snapshot["food_orders"], "order_id", *AMOUNT_COLUMNS, "special_instructions"
    ) == {
        1: (*decimals("29.99", "3.90", "37.88"), "kept"),
        2: (1, 1, 20, "kept"),
    }

    with warehouse.transaction() as tx:
        totals.delete_lines(tx, make_df(spark, "order_id long", [1, 2]))
    snapshot = warehouse.snapshot()
    assert snapshot["order_items"].count() == 0
    assert collect_by_key(snapshot["food_orders"], "order_id", *AMOUNT_COLUMNS) == {
        1: decimals("0", "0", "3.99"),
        2: (1, 1, 20),
    }


def test_insert_rows_fills_defaults_and_validates_against_existing_rows(
    spark, make_warehouse, either_size
):
    # These accounts are synthetic test data.
    warehouse = make_warehouse(users=[{"user_id": 5, "email": "zoë@example.org"}])
    accounts = [
        (1, "Ada", "ZOE@example.org", "customer"),
        (5, "Bo", "bo@example.org", "customer"),
        (6, "Cy", "cy@example.org", "chef"),
        (7, "Di", "di@example.org", "COURIER"),
        (7, "Di", "di@example.org", "COURIER"),
    ]
    batch_df = make_df(
        spark, "user_id long, full_name string, email string, role string", accounts
    )
    now = datetime(2025, 7, 1, 9)
    with warehouse.transaction() as tx:
        inserts.insert_rows(tx, "users", batch_df, now)
    snapshot = warehouse.snapshot()
    assert collect_by_key(snapshot["users"], "user_id", "role", "created_at") == {
        5: ("customer", datetime.fromisoformat(NOON)),
        7: ("courier", now),
    }
    assert collect_by_key(snapshot[QUARANTINE_TABLE], "row_key", "reason") == {
        "1": "check_unique:email",
        "5": "check_primary_keys:user_id",
        "6": "check_enums:role",
    }


def test_insert_rows_excludes_rejected_lines_from_totals(spark, make_warehouse):
    warehouse = make_warehouse(food_orders=[{}])
    lines_df = make_table_df(
        spark, "order_items", [{"line_total": 10}, {"line_total": 99}]
    )
    with warehouse.transaction() as tx:
        inserts.insert_rows(tx, "order_items", lines_df)
    assert values(warehouse.snapshot()["food_orders"], "subtotal") == [10]


def test_delete_orders_cascades_unless_blocked_by_payments_or_deliveries(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        food_orders=[{}] * 4,
        order_items=[{"order_id": order_id, "item_id": 1} for order_id in (1, 1, 2, 4)],
        reviews=[{"order_id": 1}, {"order_id": 3}],
        payments=[{"order_id": 2}],
        deliveries=[{"order_id": 3}],
    )
    with warehouse.transaction() as tx:
        outcomes_df = edits.delete_orders(
            tx, make_df(spark, "order_id long", [1, 2, 3])
        )
    expected = [(1, "deleted", 1, 1), (2, "blocked", 0, 0), (3, "blocked", 0, 0)]
    assert sorted(values(outcomes_df)) == expected
    snapshot = warehouse.snapshot()
    remaining = {"food_orders": [2, 3, 4], "order_items": [2, 4], "reviews": [3]}
    assert {
        name: sorted(values(snapshot[name], "order_id")) for name in remaining
    } == remaining
    assert values(checks.find_violations(snapshot, [checks.FOREIGN_KEYS])) == []


def test_ratings_include_existing_and_new_reviews_and_exclude_deleted(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        restaurants=[{}, {"rating_avg": "2.22"}],
        food_orders=[{}, {}],
        reviews=[{"rating": 5, "order_id": 2}, {"rating": 1, "restaurant_id": 2}],
    )

    def insert_and_get_ratings(*reviews: tuple) -> dict:
        batch_df = make_table_df(
            spark, "reviews", [{"review_id": n, "rating": r} for n, r in reviews]
        )
        with warehouse.transaction() as tx:
            ratings.insert_reviews(tx, batch_df)
        return collect_by_key(
            warehouse.snapshot()["restaurants"], "restaurant_id", "rating_avg"
        )

    expected = {1: Decimal("4.33"), 2: Decimal("2.22")}
    assert insert_and_get_ratings((3, 4), (4, 4), (5, 9)) == expected
    with warehouse.transaction() as tx:
        edits.delete_orders(tx, make_df(spark, "order_id long", [2]))
    assert insert_and_get_ratings((3, 4)) == expected
    assert insert_and_get_ratings((6, 1))[1] == 3


def test_kpi_refresh_counts_repeat_customers_across_batches_and_is_idempotent(
    spark, tmp_path, target
):
    early_order = {"order_time": "2025-01-01 00:00"}
    orders = [
        early_order,
        {},
        {"customer_id": 2},
        {**early_order, "restaurant_id": 2},
        {"restaurant_id": 3},
    ]
    extract_dir = write_extract(tmp_path / "data", food_orders=orders)
    with stop_before_commit(after_commits=1):
        queries.refresh_restaurant_kpis(spark, extract_dir, target)
    assert sorted(
        values(queries.refresh_restaurant_kpis(spark, extract_dir, target))
    ) == [
        (1, 3, 3, 2, 1, Decimal("0.5"), "updated"),
        (2, 1, 1, 1, 0, 0, "unchanged"),
        (3, 1, 1, 1, 0, 0, "inserted"),
    ]
    queries.refresh_restaurant_kpis(spark, extract_dir, target)
    kpis_df = open_tables(spark, target)[summaries.RESTAURANT_KPIS_TABLE]
    assert collect_by_key(kpis_df, "restaurant_id", "orders_count") == {
        1: 3,
        2: 1,
        3: 1,
    }


def test_summary_includes_all_orders_for_late_arriving_customer(spark, make_warehouse):
    warehouse = make_warehouse(users=[{}] * 3)
    with warehouse.transaction() as tx:
        early_orders = [{"total": 1}, {"customer_id": 2, "total": 10}]
        summaries.add_to_customer_summary(
            tx, make_table_df(spark, "food_orders", early_orders)
        )
        tx.append(
            "customers",
            make_table_df(spark, "customers", [{"customer_id": n} for n in (2, 3)]),
        )
    for total in (20, 30):
        with warehouse.transaction() as tx:
            new_orders_df = make_table_df(
                spark, "food_orders", [{"customer_id": 2, "total": total}]
            )
            summaries.add_to_customer_summary(tx, new_orders_df)
    summary_df = warehouse.snapshot()[summaries.CUSTOMER_SUMMARY_TABLE]
    expected = {1: (1, 1), 2: (3, 20), 3: (0, None)}
    assert (
        collect_by_key(summary_df, "customer_id", "total_orders", "avg_order_value")
        == expected
    )


def test_checked_delivery_insert_is_idempotent(spark, tmp_path, target):
    deliveries = [{}, {"pickup_time": NOON}, {"order_id": 2, "pickup_time": NOON}]
    extract_dir = write_extract(
        tmp_path / "data", food_orders=[{}, {}], deliveries=deliveries
    )
    for _ in range(2):
        outcomes_df = queries.checked_delivery_insert(spark, extract_dir, target)
        assert collect_by_key(outcomes_df, "delivery_id", "reason") == {
            2: "check_unique:order_id",
            3: None,
        }
        assert open_tables(spark, target).version == 2


def test_parent_rows_are_deleted_only_when_unreferenced(spark, tmp_path, target):
    extract_dir = write_extract(
        tmp_path / "data",
        users=[{}] * 5,
        customers=[{}] * 3,
        addresses=[{"customer_id": n} for n in (1, 2, 3)],
        restaurants=[{}, {"owner_user_id": 4}],
        menu_items=[{"menu_is_active": 0}, {"menu_is_active": 0, "restaurant_id": 2}],
        couriers=[{"is_active": 0}, {"user_id": 5, "is_active": None}],
        food_orders=[
            {},
            {"customer_id": 2, "address_id": 2, "order_time": "2025-05-01 23:59"},
        ],
        order_items=[{"item_id": 1}] * 2,
    )
    outcomes_df = queries.delete_parents_guarded(spark, extract_dir, target)
    assert sorted(values(outcomes_df)) == [
        ("addresses", 2, "blocked", 1),
        ("addresses", 3, "deleted", 0),
        ("couriers", 1, "deleted", 0),
        ("customers", 2, "blocked", 2),
        ("customers", 3, "deleted", 0),
        ("menu_items", 1, "blocked", 1),
        ("menu_items", 2, "deleted", 0),
        ("restaurants", 2, "deleted", 0),
        ("users", 1, "blocked", 2),
        ("users", 2, "blocked", 1),
        ("users", 3, "deleted", 0),
        ("users", 4, "deleted", 0),
    ]
    snapshot = open_tables(spark, target)
    assert sorted(values(snapshot["users"], "user_id")) == [1, 2, 5]
    rerun_df = queries.delete_parents_guarded(spark, extract_dir, target)
    assert set(values(rerun_df, "outcome")) == {"blocked"}


def test_restart_does_not_duplicate_label_notes(spark, tmp_path, target):
    note = "<note>Leave at door</note>"
    extract_dir = write_extract(
        tmp_path / "data",
        food_orders=[{"special_instructions": "Back DOOR"}],
        deliveries=[{"shipping_label_xml": f"</carrier>{note}"}],
    )
    with stop_before_commit(after_commits=1):
        queries.annotate_labels(spark, extract_dir, target)
    for expected_added in (1, 0):
        labels_df = queries.annotate_labels(spark, extract_dir, target)
        assert values(labels_df) == [(1, f"</carrier>{note}{note}", expected_added)]


def test_set_json_preference_updates_only_valid_objects_for_selected_customers(
    spark, tmp_path, target
):
    documents = [
        '{"spicy":false,"kids":{"spicy":false}}',
        "{}",
        "[]",
        '{"cut',
        None,
        '{"a": 1}',
    ]
    extract_dir = write_extract(
        tmp_path / "data",
        customers=[{"preferences_json": document} for document in documents],
        menu_items=[
            {"allergens_json": f'{{"spice_level":"{level}"}}'}
            for level in ("hot", "Hot")
        ],
        food_orders=[{"customer_id": n} for n in range(1, 7)],
        order_items=[
            {"order_id": n, "item_id": 1 if n < 6 else 2} for n in range(1, 7)
        ],
    )
    for _ in range(2):
        assert sorted(
            values(queries.set_json_preference(spark, extract_dir, target))
        ) == [
            (1, True, '{"kids":{"spicy":false},"spicy":true}', 2),
            (2, True, '{"spicy":true}', 1),
            (3, False, "[]", None),
            (4, False, '{"cut', None),
            (5, False, None, None),
            (6, False, '{"a": 1}', 1),
        ]


@pytest.mark.parametrize(
    ("job", "flag"),
    [
        (queries.append_customers_with_defaults, "inserted"),
        (queries.update_order_status, "changed"),
    ],
)
def test_job_is_idempotent(spark, tmp_path, target, job, flag):
    completed_deliveries = [{"status": "delivered"}] * 2
    extract_dir = write_extract(
        tmp_path / "data",
        users=[{}, {}],
        food_orders=[{}],
        deliveries=completed_deliveries,
    )
    assert [sum(values(job(spark, extract_dir, target), flag)) for _ in range(2)] == [
        1,
        0,
    ]
