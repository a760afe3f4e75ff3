"""Parse and update JSON documents stored in string columns.

Documents are parsed as variants, which enforce strict syntax and distinguish a JSON null from a
missing key. A string that is not exactly one JSON value parses to null.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    map_keys,
    md5,
    parse_json,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from mealmart.functions import ColumnOrName, as_column

# Match the next unquoted number and the start of a surrogate escape; variants can alter both.
_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.0-9eE]++)'
_SURROGATE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\(u[dD][89a-fA-F])"

# Most records are compact objects of unescaped strings, such as {"method":"card","ref":"R1"}. A regex
# fast path handles these at about half the parser's cost; other input falls back to the parser.
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
_UNESCAPED_FIELD_PATTERN = f'"{_UNESCAPED_TEXT_PATTERN}":"{_UNESCAPED_TEXT_PATTERN}"'


def _build_object_pattern(field_pattern: str) -> str:
    return rf'\A\{{(?:(?:{field_pattern})(?:,(?=")|(?=\}})))++\}}\z'


def _parse_json_sql(column: str) -> str:
    """Build SQL that parses a document as the JSON array [document, sentinel].

    Spark's parser ignores trailing text after the first value, so a document is valid only if the
    sentinel is the second element. The sentinel is the document's MD5, which it cannot contain.
    """
    return f"""try_parse_json(concat('[', `{column}`, ',"', md5(`{column}`), '"]'))"""


def _ends_with_sentinel_sql(parsed_sql: str, column: str) -> str:
    return f"((try_variant_get({parsed_sql}, '$[1]', 'string') = md5(`{column}`)) <=> true)"


def is_json_sql(column: str) -> str:
    """Build a SQL predicate for exactly one valid JSON value of any type; false for null."""
    is_simple_object = f"ifnull(`{column}` RLIKE r'{_build_object_pattern(_UNESCAPED_FIELD_PATTERN)}', false)"
    return f"({is_simple_object} OR {_ends_with_sentinel_sql(_parse_json_sql(column), column)})"


def with_parsed_json(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the variant column ``output_col``, parsing each row once for all later field lookups."""
    parsed = df.withColumn("_parsed", expr(_parse_json_sql(column)))
    document = try_variant_get("_parsed", "$[0]", "variant")
    is_valid = expr(_ends_with_sentinel_sql("_parsed", column))
    return parsed.withColumn(output_col, when(is_valid, document)).drop("_parsed")


def with_json_field_text(
    df: DataFrame, column: str, key: str, output_col: str
) -> DataFrame:
    """Add a key's ``get_json_field_text`` as ``output_col``, parsing only on a fast-path miss."""
    key_pattern = f'"{re.escape(key)}"'
    pattern = _build_object_pattern(
        f'{key_pattern}:"({_UNESCAPED_TEXT_PATTERN})"|(?!{key_pattern}){_UNESCAPED_FIELD_PATTERN}'
    )
    extracted = df.withColumn(output_col, regexp_extract(column, pattern, 1))
    needs_parsing = col(output_col) == ""
    parser_input = extracted.withColumn("_unread", when(needs_parsing, col(column)))
    text = when(needs_parsing, get_json_field_text("_unread", key)).otherwise(
        col(output_col)
    )
    return (
        with_parsed_json(parser_input, "_unread", "_unread")
        .withColumn(output_col, text)
        .drop("_unread")
    )


def get_json_field(document: ColumnOrName, key: str) -> Column:
    """Return a top-level field as a variant."""
    return try_variant_get(document, f'$["{key}"]', "variant")


def get_json_field_text(document: ColumnOrName, key: str) -> Column:
    """Return a field as an unquoted string: ``"null"`` for JSON null, null for a missing key."""
    value = get_json_field(document, key)
    return when(is_variant_null(value), "null").otherwise(value.cast("string"))


def get_json_field_flag(document: ColumnOrName, key: str) -> Column:
    """Return 1 for JSON true, 0 for JSON false and null for anything else."""
    value = get_json_field(document, key)
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("int"))


def get_json_field_integer(document: ColumnOrName, key: str, data_type: str) -> Column:
    """Cast a JSON integer or integer string to ``data_type``; null for other values or overflow."""
    value = get_json_field(document, key)
    digits = regexp_extract(value.cast("string"), r"\A-?[0-9]+\z", 0)
    return when(
        schema_of_variant(value).isin("BIGINT", "STRING"), digits.try_cast(data_type)
    )


def get_json_field_length(document: ColumnOrName, key: str) -> Column:
    """Return an array's length, an object's key count or 1 for a scalar; null for a missing key."""
    value = get_json_field(document, key)
    return coalesce(
        array_size(get_json_array_elements(value)),
        count_json_keys(value),
        when(value.isNotNull(), 1),
    )


def get_json_array_elements(document: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return as_column(document).try_cast("array<variant>")


def _json_object_to_map(document: ColumnOrName) -> Column:
    return as_column(document).try_cast("map<string,variant>")


def count_json_keys(document: ColumnOrName) -> Column:
    """Return the number of top-level keys in a JSON object, or null for any other type."""
    return array_size(map_keys(_json_object_to_map(document)))


def set_json_field(column: str, key: str, value: object) -> Column:
    """Add or replace a top-level field in a JSON string; null if it is not a valid JSON object.

    Numbers and surrogate escapes are masked with placeholders so that parsing preserves their text.
    """

    def build_placeholder(prefix: str, suffix: str) -> Column:
        return concat(lit(f"{prefix}m"), md5(column), lit(suffix))

    masked = regexp_replace(column, _NUMBER_PATTERN, build_placeholder('$1"', 'n$2"'))
    masked = regexp_replace(masked, _SURROGATE_PATTERN, build_placeholder("$1", "$2"))
    other_fields = map_filter(
        _json_object_to_map(try_parse_json(masked)), lambda name, _: name != key
    )
    new_field = create_map(lit(key), parse_json(lit(json.dumps(value))))
    updated = regexp_replace(
        to_json(map_concat(other_fields, new_field)),
        build_placeholder('"', 'n([^"]*)"'),
        "$1",
    )
    return when(
        expr(is_json_sql(column)),
        replace(updated, build_placeholder("", ""), lit("\\")),
    )
