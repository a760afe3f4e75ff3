from __future__ import annotations

import hashlib
import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import expr, lit

from mealmart.functions import documents, labels, numbers, text, times
from tests.support import collect_by_key, decimals, make_df, values


def evaluate(spark, schema: str, rows: list, expression) -> list:
    return values(make_df(spark, schema, rows).select(expression.alias("result")))


def evaluate_on_documents(spark, json_strings: list, expression) -> list:
    parsed_df = documents.with_parsed_json(
        make_df(spark, "t string", json_strings), "t", "doc"
    )
    return values(parsed_df.select(expression.alias("result")))


def test_minutes_between_truncates_toward_zero_and_ignores_dst(spark):
    intervals = [
        ("2025-01-01 10:00:50", "2025-01-01 10:02:10"),
        ("2025-01-01 10:02:10", "2025-01-01 10:00:50"),
        ("2025-01-01 10:00:00", None),
        ("2025-03-09 01:30:00", "2025-03-09 02:30:00"),
        ("2025-11-02 00:30:00", "2025-11-02 02:30:00"),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, schema, intervals, times.minutes_between("a", "b")) == [
        1,
        -1,
        None,
        60,
        120,
    ]


def test_time_slot_features_on_sunday(spark):
    times_of_day = ["10:59", "11:00", "14:59", "15:00", "21:59", "22:00"]
    orders_df = make_df(
        spark, "t timestamp_ntz", [f"2025-06-01 {time}" for time in times_of_day]
    )
    features_df = orders_df.withColumns(times.time_slot_features("t"))
    assert values(features_df, "is_peak") == [0, 1, 1, 0, 1, 0]
    assert set(values(features_df, "order_dow", "is_weekend")) == {(1, 1)}


def test_recency_window_starts_at_midnight_and_has_no_upper_bound(spark):
    timestamps = ["2025-05-31 23:59:59", "2025-06-01 00:00:00", "2025-07-09 00:00:00"]
    is_recent = times.is_recent("t", date(2025, 7, 1), 30)
    assert evaluate(spark, "t timestamp_ntz", timestamps, is_recent) == [
        False,
        True,
        True,
    ]


def test_mean_matches_exact_half_up_rounding(spark):
    rng = random.Random(3)
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice([32, 160, 800, 7]))
        for _ in range(2000)
    ]
    expected = [
        (Decimal(s) / n).quantize(Decimal("0.0001"), ROUND_HALF_UP) for s, n in pairs
    ]
    means = evaluate(spark, "s long, n long", [*pairs, (5, 0)], numbers.mean("s", "n"))
    assert means == [*expected, None]


def test_order_amounts(spark):
    orders_df = make_df(spark, "s decimal(10,2)", ["29.99", "0.50"])
    amounts_df = orders_df.withColumns(
        numbers.compute_order_amounts("s", lit(Decimal("3.99")))
    )
    assert values(amounts_df, "tax", "total") == [
        decimals("3.90", "37.88"),
        decimals("0.07", "4.56"),
    ]


def test_normalize_text_lowercases_and_strips_accents_but_preserves_spaces(spark):
    names = ["ÉVREUX ", "Évreux", "İzmir", "Việt", "Ἀθῆναι", "한국", "Ærø", None]
    expected = ["evreux ", "evreux", "izmir", "viet", "αθηναι", "한국", "ærø", None]
    assert evaluate(spark, "t string", names, text.normalize_text("t")) == expected


def test_extract_terms_returns_alphanumeric_tokens(spark):
    texts = ["Chef's JALAPEÑO-dip 2go🌶辣", "crêpe", "--"]
    expected = [["chef", "s", "jalapeno", "dip", "2go", "辣"], ["crepe"], []]
    assert evaluate(spark, "t string", texts, text.extract_terms("t")) == expected


def test_clean_label(spark):
    raw_labels = [None, "\tbike ", "CAR", "e-bike", "cargo  \nbike", "4x4", "", " "]
    expected = ["Unknown", "Bike", "Car", "E-Bike", "Cargo Bike", "4X4", "", ""]
    assert evaluate(spark, "t string", raw_labels, text.clean_label("t")) == expected


def test_tracking_flag_ignores_case_but_extraction_does_not(spark):
    xml_labels = [
        None,
        "<trackingNumber></trackingNumber>",
        "<TRACKINGNUMBER>T0</TRACKINGNUMBER>",
        '<trackingNumber a="b">T0</trackingNumber><trackingNumber> T\n1</trackingNumber>',
    ]
    assert evaluate(spark, "t string", xml_labels, labels.is_tracked("t")) == [
        False,
        False,
        True,
        True,
    ]
    assert evaluate(
        spark, "t string", xml_labels, labels.extract_tracking_number("t")
    ) == [None] * 3 + [" T\n1"]


def test_add_note_escapes_xml(spark):
    annotated = evaluate(
        spark, "t string", ["</carrier>"], labels.add_note("t", "a < b & $1")
    )
    assert annotated == ["</carrier><note>a &lt; b &amp; $1</note>"]


def _generate_corrupted_documents() -> list[str]:
    """Generate fuzz inputs by applying one or two random edits to synthetic transaction JSON."""
    rng = random.Random(5)
    seed_documents = [
        '{"method":"card","ref":"R1"}',
        '{"ref":"é","method":"cash","method":"upi"}',
        '{"retry": {"method": "card"}, "method": null}',
        '{"method":"a\\"b"}',
    ]
    corpus = set(seed_documents)
    for _ in range(4000):
        document = rng.choice(seed_documents)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(document) + 1)
            fragment = rng.choice(
                ['"', ",", "}", "{", "]", ":", " ", "\n", "\\", "x", "", ',"":""']
            )
            document = (
                document[:offset] + fragment + document[offset + rng.randint(0, 1) :]
            )
        corpus.add(document)
    return [*sorted(corpus), "{" + ",".join(f'"k{n}":"v"' for n in range(20000)) + "}"]


def test_json_validation_and_field_extraction_match_strict_parser(spark):
    def get_expected(document: str) -> tuple:
        try:
            parsed = json.loads(document)
        except ValueError:
            return False, None
        if not isinstance(parsed, dict) or "method" not in parsed:
            return True, None
        return True, "null" if parsed["method"] is None else parsed["method"]

    json_strings = _generate_corrupted_documents()
    df = make_df(spark, "t string", json_strings).withColumn(
        "valid", expr(documents.is_json_sql("t"))
    )
    result_df = documents.with_json_field_text(df, "t", "method", "method")
    assert collect_by_key(result_df, "t", "valid", "method") == {
        t: get_expected(t) for t in json_strings
    }


def test_json_field_length_and_flag(spark):
    json_values = ["[1,null]", '{"a":1}', '"[1]"', "null", "true", "false", "1"]
    json_strings = [f'{{"k":{value}}}' for value in json_values] + ["{}", "[]", None]
    lengths = evaluate_on_documents(
        spark, json_strings, documents.get_json_field_length("doc", "k")
    )
    flags = evaluate_on_documents(
        spark, json_strings, documents.get_json_field_flag("doc", "k")
    )
    assert lengths == [2, 1, 1, 1, 1, 1, 1, None, None, None]
    assert flags == [None] * 4 + [1, 0] + [None] * 4


def test_json_field_integer_accepts_only_integers_and_integer_strings(spark):
    json_values = [
        "7",
        '"-07"',
        "7.0",
        "7e0",
        '"7 "',
        '"7\\n"',
        '"+7"',
        "true",
        "[7]",
        "2147483648",
    ]
    json_strings = [f'{{"k":{value}}}' for value in json_values]
    integers = evaluate_on_documents(
        spark, json_strings, documents.get_json_field_integer("doc", "k", "int")
    )
    assert integers == [7, -7] + [None] * 8


def test_set_json_field_preserves_other_fields(spark):
    objects = [
        {},
        {"spicy": False, "a": None, "b": {"spicy": 1}, "c": [12.5, '"é🙏'], "d": 2**70},
    ]
    json_strings = [*map(json.dumps, objects), "[]", "{", None]
    updated = evaluate(
        spark, "t string", json_strings, documents.set_json_field("t", "spicy", True)
    )
    assert list(map(json.loads, updated[:2])) == [
        {**original, "spicy": True} for original in objects
    ]
    assert updated[2:] == [None] * 3


def test_set_json_field_preserves_edge_case_values_verbatim(spark):
    edge_cases = [
        "1e999",
        "12" * 21,
        "-0.10",
        '[1E-400,{"7":2}]',
        r'"\ud800 \\ud800 \"5\\"',
        "false",
    ]
    json_strings = [f'{{"a": {value}, "spicy": 3}}' for value in edge_cases] + [
        '{"a":01}',
        '{"a":1} 2',
    ]
    updated = evaluate(
        spark, "t string", json_strings, documents.set_json_field("t", "spicy", True)
    )
    assert updated == [f'{{"a":{value},"spicy":true}}' for value in edge_cases] + [
        None,
        None,
    ]


def test_json_validation_rejects_spoofed_end_sentinel(spark):
    # These inputs are crafted to close the wrapper array used to parse each document.
    json_strings = [
        '1,"mealmart:end"] junk',
        f'1,"{hashlib.md5(b"1").hexdigest()}"] junk',
        None,
    ]
    assert (
        evaluate(spark, "t string", json_strings, expr(documents.is_json_sql("t")))
        == [False] * 3
    )
