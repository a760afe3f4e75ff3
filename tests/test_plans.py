"""End-to-end tests for the load, publish and view registration jobs."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mealmart.analytics.queries import restaurant_kpi_dataset
from mealmart.equivalent_sql import load_equivalent_sql
from mealmart.operators.frames import MissingInputError
from mealmart.plans import queries
from mealmart.plans.load import REJECTED_RECORDS_TABLE, load_csv_folder, load_records
from mealmart.plans.publish import get_output_warehouse
from mealmart.policy import REPORTING_DATE
from mealmart.quality import checks
from mealmart.quality.gate import IntegrityError
from mealmart.quality.screening import QUARANTINE_TABLE
from mealmart.schema import EXTRACT_TABLES
from mealmart.sources.csv_files import write_csv
from mealmart.sources.tables import open_tables
from mealmart.sources.warehouse import Warehouse
from tests.support import (
    add_file,
    assert_same_rows,
    collect_by_key,
    run_sql,
    stop_before_commit,
    values,
    write_extract,
)

TIMESTAMP = "2025-06-15 12:00:00"
# Synthetic CSV records for the twelve normalized tables, some intentionally invalid.
CSV_FILES = {
    "users": [
        f'1,"Ada",a@example.org,NULL,CUSTOMER,{TIMESTAMP}',
        f'2,"Bo",A@example.org,NULL,customer,{TIMESTAMP}',
        f'three,"Cy",c@example.org,NULL,customer,{TIMESTAMP}',
    ],
    "customers": ['1,gold,"{""spicy"":true}"', "2,Bronze,NULL"],
    "addresses": ['1,1,"1 Main St,\nrear",Town,ON,A1,CA,NULL,NULL,1'],
    "restaurants": [
        "1,1,Deli,Greek,NULL,NULL,1.00,NULL",
        "2,1,Wok,Thai,NULL,NULL,2.50,NULL",
    ],
    "menus": [f"1,1,Lunch,1,{TIMESTAMP}", f"2,9,Dinner,1,{TIMESTAMP}"],
    "menu_items": ["1,1,Soup,NULL,5.00,NULL,0,NULL", "2,2,Stew,NULL,5.00,NULL,0,NULL"],
    "couriers": ["1,1,bike,L1,2024-01-01,1"],
    "orders": [
        f"{ids},1,1,{TIMESTAMP},placed,9,9,3.99,20,NULL"
        for ids in ("1,1", "2,1", "3,2")
    ],
    "order_items": ["1,1,2,5,10", "1,1,2,5,10", "1,2,0,5,0", "3,1,1,5,5"],
    "payments": ["1,1,card,20,paid,NULL", "1,1,card,21,paid,NULL"],
    "deliveries": [],
    "reviews": [
        f"{n},1,1,1,{rating},NULL,{TIMESTAMP},NULL"
        for n, rating in enumerate("5446", 1)
    ],
}


@pytest.fixture
def csv_folder(tmp_path) -> str:
    for name, records in CSV_FILES.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *records]) + "\n")
    return str(tmp_path)


def test_load_cascades_rejections_and_recomputes_aggregates(
    spark, csv_folder, tmp_path
):
    target = str(tmp_path / "warehouse")
    report = load_csv_folder(spark, csv_folder, target)
    counts = collect_by_key(report, *report.columns)
    assert counts["users"] == (3, 0, 2, 1, None)
    assert counts["order_items"] == (4, 1, 2, 1, None)
    assert counts["deliveries"] == (0, 0, 0, 0, None)
    assert counts["food_orders"] == (3, 0, 1, 2, Decimal("15.29") + 20)
    assert counts["restaurants"] == (2, 0, 0, 2, Decimal("4.33") + Decimal("2.50"))

    tables = open_tables(spark, target)
    assert sorted(
        values(tables[QUARANTINE_TABLE], "table_name", "row_key", "reason")
    ) == [
        ("customers", "2", "check_foreign_keys:customer_id"),
        ("food_orders", "3", "check_foreign_keys:customer_id"),
        ("menu_items", "2", "check_foreign_keys:menu_id"),
        ("menus", "2", "check_foreign_keys:restaurant_id"),
        ("order_items", "1:2", "check_ranges:quantity check_foreign_keys:item_id"),
        ("order_items", "3:1", "check_foreign_keys:order_id"),
        ("payments", "1", "check_primary_keys:payment_id"),
        ("payments", "1", "check_primary_keys:payment_id"),
        ("reviews", "4", "check_ranges:rating"),
        ("users", "", "malformed_record"),
        ("users", "2", "check_unique:email"),
    ]
    (review,) = values(
        tables[QUARANTINE_TABLE].filter("table_name = 'reviews'"), "record"
    )
    assert json.loads(review)["rating"] == 6
    assert values(tables["customers"]) == [(1, "Gold", '{"spicy":true}')]
    assert values(checks.find_violations(tables, [checks.FOREIGN_KEYS])) == []
    kpis = restaurant_kpi_dataset(spark, target)
    assert sorted(values(kpis, "revenue", "menu_items_count")) == [
        (0, 0),
        (Decimal("35.29"), 1),
    ]


def test_load_records_preserves_raw_text_and_keeps_first_record_per_key(
    spark, csv_folder, tmp_path
):
    report = load_records(spark, csv_folder, str(tmp_path / "warehouse"))
    counts = collect_by_key(report, *report.columns)
    assert counts["orders"] == (3, 0, 1, 2, Decimal("35.29"))
    assert (counts["payments"], counts["order_items"]) == (
        (2, 0, 1, 1, None),
        (4, 1, 2, 1, None),
    )

    tables = open_tables(spark, str(tmp_path / "warehouse"))
    expected = [
        ("users", 1, ["unique:email"]),
        ("users", 2, ["malformed"]),
        ("customers", 1, ["foreign_keys:customer_id"]),
        ("menus", 1, ["foreign_keys:restaurant_id"]),
        ("menu_items", 1, ["foreign_keys:menu_id"]),
        ("orders", 2, ["foreign_keys:customer_id"]),
        ("order_items", 2, ["foreign_keys:item_id", "ranges:quantity"]),
        ("order_items", 3, ["foreign_keys:order_id"]),
        ("payments", 1, ["primary_key"]),
        ("reviews", 3, ["ranges:rating"]),
    ]
    assert values(
        tables[REJECTED_RECORDS_TABLE].orderBy("record_id").drop("record_id")
    ) == [
        (f"{name}.csv", CSV_FILES[name][index], reasons)
        for name, index, reasons in expected
    ]
    assert values(tables["addresses"], "address_line") == ["1 Main St,\nrear"]
    assert values(tables["customers"]) == [(1, "Gold", '{"spicy":true}')]


def test_load_and_report_resumes_and_reprocesses_changed_input(spark, tmp_path):
    def write_csv_records(files: dict) -> None:
        rows = [
            (f"{name}.csv", record)
            for name, file_records in files.items()
            for record in file_records
        ]
        columns = [range(len(rows)), *map(list, zip(*rows))]
        records = pa.table(columns, ["record_id", "file_name", "record"])
        pq.write_table(records, tmp_path / "csv_records.parquet")

    def run_job() -> dict:
        report = queries.load_and_report(spark, str(tmp_path), str(tmp_path / "target"))
        return collect_by_key(report, *report.columns)

    write_csv_records(CSV_FILES | {"notes": ["not a table"]})
    with stop_before_commit(after_commits=10):
        run_job()
    resumed_report = run_job()
    assert (
        Warehouse(spark, str(tmp_path / "target" / "warehouse")).snapshot().version == 2
    )
    assert resumed_report["customer_order_summary"] == (1, Decimal("35.29"))
    assert resumed_report["restaurant_performance"] == (2, 3 * Decimal("35.29"))
    assert len(resumed_report) == 9 and resumed_report["courier_performance"] == (0, 0)
    write_csv_records(CSV_FILES | {"order_items": []})
    assert run_job()["restaurant_kpi_dataset"] == (2, 40)


def test_strict_load_of_invalid_files_publishes_nothing(spark, csv_folder, tmp_path):
    with pytest.raises(IntegrityError, match="'users': 2"):
        load_csv_folder(spark, csv_folder, str(tmp_path / "warehouse"), strict=True)
    assert not Warehouse(spark, str(tmp_path / "warehouse")).exists()


def test_interrupted_load_can_be_rerun_and_normalizes_menus(spark, tmp_path):
    menu_item = {"menu_id": 4, "menu_title": "Lunch"}
    tables = open_tables(
        spark, write_extract(tmp_path / "data", menu_items=[menu_item, menu_item])
    )
    csv_dir = str(tmp_path / "csv")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name in EXTRACT_TABLES:
        write_csv(tables[name], f"{csv_dir}/{name}.csv")
    with warehouse.transaction() as tx:
        tx.replace("menus", spark.range(7), ["id"])

    with stop_before_commit():
        load_csv_folder(spark, csv_dir, warehouse.root)
    assert (list(warehouse.snapshot()), warehouse.snapshot()["menus"].count()) == (
        ["menus"],
        7,
    )
    load_csv_folder(spark, csv_dir, warehouse.root, strict=True)
    assert values(warehouse.snapshot()["menus"], "menu_id", "title") == [(4, "Lunch")]
    assert "menu_title" not in warehouse.snapshot()["menu_items"].columns
    denormalized = open_tables(spark, warehouse.root)["menu_items"]
    assert sorted(values(denormalized)) == values(tables["menu_items"])


def test_load_error_names_missing_file(spark, tmp_path):
    with pytest.raises(MissingInputError, match="users.csv"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "warehouse"))


def test_resumed_publish_writes_only_missing_outputs(spark, small_extract, tmp_path):
    warehouse = get_output_warehouse(spark, str(tmp_path), REPORTING_DATE)
    with stop_before_commit(after_commits=6):
        queries.publish_analytics(spark, small_extract, str(tmp_path))
    committed_files = {
        name: warehouse.snapshot()[name].inputFiles() for name in warehouse.snapshot()
    }
    assert len(committed_files) == 6

    for _ in range(2):
        queries.publish_analytics(spark, small_extract, str(tmp_path))
    snapshot = warehouse.snapshot()
    assert snapshot.version == 9
    assert {
        name: snapshot[name].inputFiles() for name in committed_files
    } == committed_files
    for name in snapshot:
        assert_same_rows(
            values(snapshot[name]), run_sql(small_extract, load_equivalent_sql(name))[1]
        )


def test_publish_discards_stale_outputs_when_input_changes(spark, tmp_path):
    target = str(tmp_path / "reports")
    data_dir = write_extract(tmp_path / "data", users=[{}, {}])
    queries.publish_analytics(spark, data_dir, target)
    add_file(data_dir, "customers", [{"customer_id": 2}])
    counts = collect_by_key(
        queries.publish_analytics(spark, data_dir, target), "output_name", "row_count"
    )
    assert counts["customer_order_summary"] == 2
    assert (
        len(list(get_output_warehouse(spark, target, REPORTING_DATE).snapshot(10))) == 1
    )


def test_publish_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="table users is missing"):
        queries.publish_analytics(spark, str(tmp_path))
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(MissingInputError, match="users lacks .* full_name"):
        queries.publish_analytics(spark, str(tmp_path))


def test_register_views_replaces_existing_views(spark, tmp_path):
    data_dir = write_extract(tmp_path)
    for as_of, expected_days in ((date(2025, 6, 16), 1), (date(2025, 6, 25), 10)):
        queries.register_views(spark, data_dir, as_of)
        assert values(
            spark.sql("SELECT days_as_customer FROM customer_retention_dataset")
        ) == [expected_days]
