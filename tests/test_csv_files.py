from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from mealmart.sources.csv_files import (
    MalformedCsvError,
    export_csv,
    parse_csv,
    read_csv,
    write_csv,
)
from mealmart.sources.records import parse_records, read_records
from tests.support import collect_by_key, make_df, values

CSV_SCHEMA = "id long, note string, amount decimal(10,2), at timestamp_ntz"


def test_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "é🙏",
        "a",
        "null",
        "\\N",
    ]
    texts = [None, "", "x" * 90_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(2000)]
    df = make_df(
        spark, "a string, id long, z string", [(t, n, t) for n, t in enumerate(texts)]
    )
    write_csv(df, str(tmp_path / "out"))
    result_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert collect_by_key(result_df, "id", "a", "z") == {
        n: (t, t) for n, t in enumerate(texts)
    }


def test_round_trip_preserves_numbers_and_ntz_timestamps(spark, tmp_path):
    records = [
        (2**63 - 1, None, "-99999999.99", "2025-03-09 02:30:00.000001"),
        (-1, "x", None, None),
    ]
    df = make_df(spark, CSV_SCHEMA, records)
    write_csv(df, str(tmp_path / "out"))
    assert set(values(read_csv(spark, str(tmp_path / "out"), df.schema))) == set(
        values(df)
    )


def test_fields_map_to_schema_by_position(spark, tmp_path):
    path = tmp_path / "notes.csv"
    lines = [
        "at,id,note,amount",
        '1,"a ""b"", c\\",2.50,2025-01-02 03:04:05',
        "2,NULL,NULL,NULL",
    ]
    path.write_text("\n".join(lines))
    assert sorted(
        values(read_csv(spark, str(path), StructType.fromDDL(CSV_SCHEMA)))
    ) == [
        (1, 'a "b", c\\', Decimal("2.50"), datetime(2025, 1, 2, 3, 4, 5)),
        (2, None, None, None),
    ]


def test_malformed_records_raise_or_are_quarantined(spark, tmp_path):
    # Deliberately malformed records: a bad ID, too few fields, too many, an overflow, a bad date.
    malformed_records = [
        "x,a,1,NULL",
        "2,a",
        "3,a,1,NULL,more",
        "4,a,123456789,NULL",
        "5,a,1,2025-02-30",
    ]
    path = tmp_path / "notes.csv"
    path.write_text("\n".join(["header", "1,fine,1,NULL", *malformed_records]) + "\n")
    schema = StructType.fromDDL(CSV_SCHEMA)
    with pytest.raises(MalformedCsvError, match="5 record"):
        read_csv(spark, str(path), schema)

    quarantine_path = str(tmp_path / "misfits")
    assert values(
        read_csv(spark, str(path), schema, misfits_to=quarantine_path), "note"
    ) == ["fine"]
    assert {
        record.strip() for record in values(spark.read.parquet(quarantine_path))
    } == set(malformed_records)


def test_export_overwrites_previous_output(spark, tmp_path):
    schema = "id long, share decimal(5,4)"
    output_dir = str(tmp_path)
    export_csv(make_df(spark, schema, [(1, "0.5"), (2, "0.25")]), output_dir)
    assert values(
        export_csv(make_df(spark, schema, [(3, None)]).coalesce(1), output_dir)
    ) == [(3, None)]
    assert values(
        spark.read.csv(output_dir, header=True, recursiveFileLookup=True)
    ) == [("3", None)]
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == ["id,share\n3,\n"]


def test_single_line_mode_splits_file_into_partitions(spark, tmp_path, small_blocks):
    path = tmp_path / "notes.csv"
    schema = StructType.fromDDL(CSV_SCHEMA)
    path.write_text("\n".join(["header", *(f'{n},"a, b",1,NULL' for n in range(500))]))
    assert (
        parse_csv(spark, str(path), schema, single_line=True).rdd.getNumPartitions() > 5
    )
    result_df = read_csv(spark, str(path), schema, single_line=True)
    assert collect_by_key(result_df, "id", "note") == dict.fromkeys(range(500), "a, b")


def test_parallel_read_handles_multiline_records_across_blocks(
    spark, tmp_path, small_blocks
):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(['""', "\n", ",", "é", "\r\n"], k=n % 9))
        for n in range(600)
    ]
    records = [
        f'{n},"{text}","{text}"' for n, text in enumerate(["long\n" * 900, *texts])
    ]
    (tmp_path / "a.csv").write_text("\n".join(["header", *records[:400]]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(["header", *records[400:]]))
    result_df = read_records(spark, str(tmp_path), "notes.csv")
    assert values(result_df.orderBy("record_id"), "record") == records


def test_parse_records_enforces_schema_strictly(spark):
    valid = ['"-07","a ""b"",\n\\","1.500","2024-02-29 23:59:59"', '1,"",NULL,"NULL"']
    # Deliberately malformed records.
    malformed = [
        "1,a,1",
        "1,a,1,NULL,",
        '1,"a"b,1,NULL',
        '1,a"b,1,NULL',
        "",
        None,
        ",a,1,NULL",
    ]
    malformed += [f"{key},a,1,NULL" for key in ("+1", " 1", "1.0", "9" * 19)]
    malformed += [
        f"1,a,{amount},NULL" for amount in ("1.005", "1e2", "123456789", ".", "-", "")
    ]
    malformed += [
        f"1,a,1,{ts}"
        for ts in ("2025-02-29 00:00:00", "2025-01-01 24:00:00", "2025-01-01")
    ]
    rows = [
        (record_id, "notes.csv", record)
        for record_id, record in enumerate(valid + malformed)
    ]
    records_df = make_df(spark, "record_id long, file_name string, record string", rows)
    parsed_df = parse_records(records_df, StructType.fromDDL(CSV_SCHEMA))
    assert values(
        parsed_df.filter("malformed_record IS NULL"), "id", "note", "amount", "at"
    ) == [
        (-7, 'a "b",\n\\', Decimal("1.5"), datetime(2024, 2, 29, 23, 59, 59)),
        (1, "", None, None),
    ]
