from __future__ import annotations

import pytest

from mealmart.operators import skew
from mealmart.quality import checks, queries
from mealmart.quality.gate import VIOLATIONS_TABLE, IntegrityError
from mealmart.sources.tables import open_tables
from mealmart.sources.warehouse import Warehouse
from tests.support import values, write_extract


def test_clean_extract_passes_strict_gate(spark, tmp_path):
    data_dir = write_extract(
        tmp_path, food_orders=[{"status": "PLACED", "total": 0}], payments=[{}]
    )
    assert (
        values(queries.integrity_gate(spark, data_dir, strict=True), "passed")
        == [True] * 77
    )


def test_strict_gate_fails_and_persists_every_violation(spark, tmp_path):
    # The addresses and malformed JSON are synthetic test data.
    data_dir = write_extract(
        tmp_path / "data",
        users=[
            {"email": "Zoë@example.org"},
            {"email": "zoe@example.org", "full_name": None},
        ],
        customers=[{"preferences_json": "{} {}"}],
        addresses=[{"province": "🙏" * 10}, {"province": "x" * 11}],
        couriers=[{"vehicle_type": "Bike "}],
        food_orders=[{}],
        order_items=[{"item_id": 7, "quantity": 0}] * 2,
    )
    violations_dir = str(tmp_path / "evidence")
    with pytest.raises(IntegrityError, match="8 violation"):
        queries.integrity_gate(spark, data_dir, violations_dir, strict=True)
    assert set(
        values(Warehouse(spark, violations_dir).snapshot()[VIOLATIONS_TABLE])
    ) == {
        ("users", "check_not_null", "full_name", "2", None),
        ("users", "check_unique", "email", "2", "1"),
        ("customers", "check_types", "preferences_json", "1", "bad_json"),
        ("addresses", "check_types", "province", "2", "too_long"),
        ("couriers", "check_enums", "vehicle_type", "1", "Bike "),
        ("order_items", "check_primary_keys", "order_id,item_id", "1:7", "2"),
        ("order_items", "check_foreign_keys", "item_id", "1:7", "7"),
        ("order_items", "check_ranges", "quantity", "1:7", "0"),
    }


@pytest.mark.parametrize("listed_ids", [skew.MAX_LISTED_IDS, 0])
def test_foreign_keys_are_checked_per_parent_table(
    spark, tmp_path, large_tables, monkeypatch, listed_ids
):
    monkeypatch.setattr(skew, "MAX_LISTED_IDS", listed_ids)
    lines = [{"order_id": 7, "item_id": 7}] * 500
    data_dir = write_extract(tmp_path, food_orders=[{"order_id": 7}], order_items=lines)
    violations = checks.find_violations(
        open_tables(spark, data_dir), [checks.FOREIGN_KEYS]
    )
    assert values(violations) == [
        ("order_items", "check_foreign_keys", "item_id", "7:7", "7")
    ]
