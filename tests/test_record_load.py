"""Compare the raw record load with a row-by-row reference implementation."""

from __future__ import annotations

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from mealmart.plans import queries
from mealmart.plans.load import FILE_NAMES
from mealmart.schema import NORMALIZED_TABLES, Field, Table
from mealmart.sources.warehouse import Warehouse
from tests.support import collect_by_key, values

TIME_FORMATS = {DateType(): "%Y-%m-%d", TimestampNTZType(): "%Y-%m-%d %H:%M:%S"}
INTEGER_BITS = {IntegerType(): 31, LongType(): 63}


def parse_value(text: str, data_type: DataType):
    if text == "NULL" or data_type == StringType():
        return None if text == "NULL" else text
    if data_type in TIME_FORMATS:
        return datetime.strptime(text, TIME_FORMATS[data_type])
    if data_type in INTEGER_BITS:
        if (
            re.fullmatch("-?[0-9]+", text)
            and int(text).bit_length() <= INTEGER_BITS[data_type]
        ):
            return int(text)
    elif re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        unscaled_value = Decimal(text).scaleb(data_type.scale)
        if abs(unscaled_value) < 10**data_type.precision and unscaled_value % 1 == 0:
            return Decimal(text)
    raise ValueError(text)


def normalize_text(value) -> str:
    decomposed = unicodedata.normalize("NFD", str(value).lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def get_rule_violations(
    value, field: Field, seen_values: set, loaded_tables: dict
) -> list[str]:
    if value is None:
        return [f"not_null:{field.name}"] * field.required
    violation_flags = {
        "unique": field.unique and normalize_text(value) in seen_values,
        "ranges": field.minimum is not None
        and not field.minimum <= value <= (field.maximum or value),
        "enums": field.values and value.lower() not in map(str.lower, field.values),
        "types": (field.max_chars and len(value) > field.max_chars)
        or (field.max_bytes and len(value.encode()) > field.max_bytes)
        or (field.is_json and not is_json(value)),
        "foreign_keys": field.parent and (value,) not in loaded_tables[field.parent],
    }
    if field.unique:
        seen_values.add(normalize_text(value))
    return [
        f"{rule}:{field.name}"
        for rule, is_violated in violation_flags.items()
        if is_violated
    ]


def load_table(
    table: Table, records: dict[str, int], loaded_tables: dict, rejection_reasons: dict
) -> dict:
    records_by_key = {}
    seen_values = set()
    valid_rows = {}
    for text, record_id in records.items():
        try:
            (raw_values,) = csv.reader(io.StringIO(text, newline=""), strict=True)
            row = [
                parse_value(raw, field.type)
                for raw, field in zip(raw_values, table.fields, strict=True)
            ]
        except (ValueError, csv.Error):
            rejection_reasons[record_id] = ["malformed"]
            continue
        if None in (key := tuple(row[: table.key_size])) or key in records_by_key:
            rejection_reasons[record_id] = ["primary_key"]
        else:
            records_by_key[key] = record_id, row
    for key, (record_id, row) in sorted(records_by_key.items()):
        violations = [
            v
            for pair in zip(row, table.fields)
            for v in get_rule_violations(*pair, seen_values, loaded_tables)
        ]
        if violations:
            rejection_reasons[record_id] = sorted(violations)
        else:
            valid_rows[key] = dict(zip(table.columns, row))
    return valid_rows


def test_sample_load_matches_reference_implementation(spark, medium_extract, tmp_path):
    records_by_file = defaultdict(dict)
    loaded_tables = {}
    rejection_reasons = {}
    records = pq.read_table(f"{medium_extract}/csv_records.parquet").sort_by(
        "record_id"
    )
    for row in records.to_pylist():
        records_by_file[row["file_name"]].setdefault(row["record"], row["record_id"])
    for name, table in NORMALIZED_TABLES.items():
        file_records = records_by_file[f"{FILE_NAMES.get(name, name)}.csv"]
        loaded_tables[name] = load_table(
            table, file_records, loaded_tables, rejection_reasons
        )

    quarantine = queries.load_quarantine(spark, medium_extract, str(tmp_path))
    assert collect_by_key(quarantine, "record_id", "reasons") == rejection_reasons
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    for name, table in NORMALIZED_TABLES.items():
        assert sorted(snapshot[name].select(*table.key).collect()) == sorted(
            loaded_tables[name]
        )

    subtotals = defaultdict(Decimal)
    for line in loaded_tables["order_items"].values():
        subtotals[line["order_id"]] += line["line_total"]
    for order_id, fee, total in values(
        snapshot["food_orders"], "order_id", "delivery_fee", "total"
    ):
        expected = loaded_tables["food_orders"][order_id,]["total"]
        if order_id in subtotals:
            expected = subtotals[order_id] * Decimal("1.13") + fee
        assert total == expected.quantize(Decimal("0.01"), ROUND_HALF_UP)
