"""Multi-batch streaming tests covering out-of-order data, duplicates, failures and replays."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from mealmart.equivalent_sql import load_equivalent_sql
from mealmart.maintenance import totals
from mealmart.schema import ORDER_ITEMS
from mealmart.sources.files import CommitLog
from mealmart.sources.tables import (
    get_extract_path,
    open_tables,
    warehouse_over_extract,
)
from mealmart.streaming import queries
from mealmart.streaming.feeds import start_feed_query, read_feed
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_by_key,
    make_df,
    stop_before_commit,
    values,
    write_extract,
)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def make_order_line(
    order_id: int, item_id: int, line_total=1, quantity: int = 1
) -> dict:
    return {
        "order_id": order_id,
        "item_id": item_id,
        "line_total": line_total,
        "quantity": quantity,
    }


def test_totals_are_updated_after_every_batch(spark, tmp_path, target):
    data_dir = write_extract(
        tmp_path / "data", food_orders=[{}, {}], order_items=[make_order_line(1, 1, 10)]
    )
    add_file(
        data_dir,
        "order_items",
        [make_order_line(1, 2, 5), make_order_line(9, 1), make_order_line(1, 1, 10)],
    )
    warehouse = warehouse_over_extract(
        spark, data_dir, target, ["food_orders"], ["order_items"]
    )
    feed_path = get_extract_path(data_dir, "order_items")
    feed = read_feed(spark, feed_path, ORDER_ITEMS.schema, files_per_batch=1)
    start_feed_query(feed, warehouse, "lines", totals.insert_lines).awaitTermination()

    history = [
        collect_by_key(warehouse.snapshot(v)["food_orders"], "order_id", "subtotal")
        for v in (2, 3)
    ]
    assert history[0][1] in (10, 15)
    assert history[1] == {1: 15, 2: 1}


def test_replaying_committed_batch_is_idempotent(spark, tmp_path, target):
    orders = [{"total": 10, "status": "Delivered"}, {"customer_id": 9}]
    data_dir = write_extract(
        tmp_path / "data", users=[{}, {}], customers=[{}, {}], food_orders=orders
    )
    queries.stream_customer_order_summary(spark, data_dir, target)
    add_file(data_dir, "food_orders", [{"order_id": 3, "total": "0.01"}])
    original_commit = CommitLog.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("simulated stop")

    with patch.object(CommitLog, "commit", commit_then_fail), pytest.raises(
        Exception, match="stop"
    ):
        queries.stream_customer_order_summary(spark, data_dir, target)
    summary = queries.stream_customer_order_summary(spark, data_dir, target)
    assert_matches_sql(summary, data_dir, load_equivalent_sql("customer_order_summary"))


def test_uncommitted_batch_is_reprocessed_on_restart(spark, tmp_path, target):
    def make_delivery(delivery_id: int, day: str, minutes: int) -> dict:
        times = {"pickup_time": f"{day} 10:00", "dropoff_time": f"{day} 10:{minutes}"}
        return {"delivery_id": delivery_id, **times}

    deliveries = [
        make_delivery(1, "2024-01-01", 10),
        make_delivery(2, "2025-06-30", 30),
    ]
    data_dir = write_extract(tmp_path / "data", deliveries=deliveries)
    queries.stream_courier_daily_performance(spark, data_dir, target)
    add_file(
        data_dir, "deliveries", [make_delivery(3, "2024-01-01", 15), {"delivery_id": 4}]
    )
    with stop_before_commit():
        queries.stream_courier_daily_performance(spark, data_dir, target)
    daily_performance = queries.stream_courier_daily_performance(
        spark, data_dir, target
    )
    assert collect_by_key(
        daily_performance, "pickup_date", "deliveries", "avg_minutes"
    ) == {
        date(2024, 1, 1): (2, Decimal("12.5")),
        date(2025, 6, 30): (1, 30),
    }


def test_delete_supersedes_late_insert_with_lower_sequence(
    spark, tmp_path, target, large_tables
):
    def make_change(
        order_id: int, item_id: int, amount: int, operation: str, sequence: int
    ) -> tuple:
        return (order_id, item_id, 1, amount, amount, operation, sequence)

    batches = [
        [
            make_change(1, 1, 10, "delete", 2),
            make_change(2, 1, 7, "insert", 1),
            make_change(3, 1, 2, "delete", 2),
        ],
        [
            make_change(1, 1, 10, "insert", 1),
            make_change(1, 2, 5, "insert", 1),
            make_change(3, 1, 4, "insert", 3),
        ],
        [
            make_change(2, 1, 7, "delete", 2),
            make_change(1, 2, 5, "insert", 1),
            make_change(9, 1, 1, "insert", 1),
        ],
    ]
    data_dir = write_extract(tmp_path / "data", food_orders=[{}] * 4)
    feed_path = str(tmp_path / "feed")
    for batch in batches:
        make_df(spark, totals.LINE_CHANGE_SCHEMA, batch).write.mode("append").parquet(
            feed_path
        )
        feed = read_feed(spark, feed_path, totals.LINE_CHANGE_SCHEMA)
        result = queries.stream_line_changes(feed, data_dir, target)
    expected = {1: (5, True), 2: (0, True), 3: (4, True), 4: (1, False)}
    assert collect_by_key(result, "order_id", "subtotal", "touched") == expected
    lines = open_tables(spark, target)["order_items"]
    assert collect_by_key(lines, "order_id", "item_id", "line_total") == {
        1: (2, 5),
        3: (1, 4),
        9: (1, 1),
    }


def test_retried_requests_keep_ids_and_new_requests_get_next_ids(
    spark, tmp_path, target
):
    def make_request(request_id: int, qty: int = 1) -> dict:
        return {
            "request_id": request_id,
            "items_json": f'[{{"item_id":1,"qty":{qty}}}]',
        }

    first_batch = [make_request(5), make_request(6, 0)]
    data_dir = write_extract(
        tmp_path / "data", food_orders=[{"order_id": 40}], order_requests=first_batch
    )
    queries.stream_place_orders(spark, data_dir, target)
    add_file(
        data_dir,
        "order_requests",
        [make_request(5), make_request(6, 0), make_request(2, 3), make_request(2, 3)],
    )
    outcomes = queries.stream_place_orders(spark, data_dir, target)
    assert collect_by_key(
        outcomes, "request_id", "outcome", "new_order_id", "payment_id", "subtotal"
    ) == {
        5: ("placed", 41, 9001, 1),
        6: ("bad_quantity", None, None, None),
        2: ("placed", 42, 9002, 3),
    }
    tables = open_tables(spark, target)
    for name in ("order_items", "payments"):
        assert sorted(values(tables[name], "order_id")) == [41, 42]


def test_single_micro_batch_of_edge_case_requests_matches_batch_job(
    spark, awkward_extract
):
    outcomes = queries.stream_place_orders(spark, awkward_extract)
    assert_matches_sql(outcomes, awkward_extract, load_equivalent_sql("place_orders"))


def test_each_line_is_accepted_or_quarantined_once(spark, tmp_path, target):
    lines = [
        make_order_line(1, 1),
        make_order_line(9, 9),
        make_order_line(1, 9),
        make_order_line(2, 1, quantity=0),
    ]
    data_dir = write_extract(
        tmp_path / "data", food_orders=[{}, {}], order_items=lines[:2]
    )
    queries.stream_validated_lines(spark, data_dir, target)
    add_file(data_dir, "order_items", lines)
    outcomes = queries.stream_validated_lines(spark, data_dir, target)
    assert_matches_sql(
        outcomes, data_dir, load_equivalent_sql("stream_validated_lines")
    )
    assert values(open_tables(spark, target)["order_items"], "order_id", "item_id") == [
        (1, 1)
    ]


def test_totals_include_only_accepted_lines_after_restart(spark, tmp_path, target):
    first_batch = [make_order_line(1, 1, 10), make_order_line(2, 1, 99, quantity=0)]
    data_dir = write_extract(
        tmp_path / "data",
        menu_items=[{}, {}],
        food_orders=[{}, {}],
        order_items=first_batch,
    )
    queries.stream_checked_order_totals(spark, data_dir, target)
    add_file(
        data_dir,
        "order_items",
        [
            *first_batch,
            make_order_line(1, 2, 5),
            make_order_line(1, 9, 99),
            make_order_line(9, 1),
        ],
    )
    with stop_before_commit():
        queries.stream_checked_order_totals(spark, data_dir, target)
    assert sorted(
        values(queries.stream_checked_order_totals(spark, data_dir, target))
    ) == [
        (1, 2, 1, 15, Decimal("1.95"), 1, Decimal("17.95")),
        (2, 0, 1, 1, 1, 1, 1),
        (9, 0, 1, None, None, None, None),
    ]


def test_ratings_handle_late_and_duplicate_reviews(spark, tmp_path, target):
    data_dir = write_extract(tmp_path / "data", reviews=[{"rating": 5}])
    queries.stream_restaurant_ratings(spark, data_dir, target)
    add_file(
        data_dir,
        "reviews",
        [{"rating": 5}, {"rating": 2, "created_at": "2019-01-01 00:00"}],
    )
    ratings = queries.stream_restaurant_ratings(spark, data_dir, target)
    assert values(ratings) == [(1, Decimal("3.5"), 2)]
