"""The seven integrity checks, driven by the table definitions in ``mealmart.schema``.

Every check returns violations in the same format: the violating row's key columns, then the
``VIOLATION_COLUMNS``, where ``detail`` describes the violation. Row-level checks are SQL
predicates evaluated in a single scan of their table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType

from mealmart.functions.documents import is_json_sql
from mealmart.functions.text import normalize_text
from mealmart.operators.frames import union_all
from mealmart.operators.merge import prune_by_batch_keys
from mealmart.operators.skew import skew_join, find_duplicate_keys, filter_by_ids
from mealmart.schema import EXTRACT_TABLES, NORMALIZED_TABLES, Field, Table
from mealmart.session import is_small, materialize, run_concurrently
from mealmart.sources.tables import Tables

NOT_NULL = "check_not_null"
PRIMARY_KEYS = "check_primary_keys"
UNIQUE = "check_unique"
FOREIGN_KEYS = "check_foreign_keys"
RANGES = "check_ranges"
ENUMS = "check_enums"
TYPES = "check_types"
ALL_CHECKS = (NOT_NULL, PRIMARY_KEYS, UNIQUE, FOREIGN_KEYS, RANGES, ENUMS, TYPES)

VIOLATION_COLUMNS = ["table_name", "check_name", "column_name", "row_key", "detail"]
# Foreign keys identify their parent table by number rather than name to reduce shuffle size.
_TABLE_NUMBERS = {name: number for number, name in enumerate(NORMALIZED_TABLES)}


@dataclass(frozen=True)
class RowRule:
    """A row-level rule on one column. ``broken`` is the violation predicate; null means pass."""

    check: str
    column: str
    broken: str
    detail: str


def _range_sql(field: Field) -> str:
    upper_bound = (
        "" if field.maximum is None else f" AND {field.name} <= {field.maximum}"
    )
    return f"({field.name} >= {field.minimum}{upper_bound})"


def in_range(field: Field) -> Column:
    return expr(_range_sql(field))


def build_row_rules(table: Table) -> Iterator[RowRule]:
    for field in table.fields:
        name = field.name
        if field.required:
            yield RowRule(NOT_NULL, name, f"{name} IS NULL", "NULL")
        if field.minimum is not None:
            yield RowRule(RANGES, name, f"NOT {_range_sql(field)}", name)
        if field.values:
            allowed = ", ".join(f"'{value.lower()}'" for value in field.values)
            yield RowRule(ENUMS, name, f"lower({name}) NOT IN ({allowed})", name)
        if field.max_chars:
            yield RowRule(
                TYPES, name, f"length({name}) > {field.max_chars}", "'too_long'"
            )
        if field.max_bytes:
            yield RowRule(
                TYPES, name, f"octet_length({name}) > {field.max_bytes}", "'too_long'"
            )
        if field.is_json:
            is_invalid_json = f"{name} IS NOT NULL AND NOT {is_json_sql(name)}"
            yield RowRule(TYPES, name, is_invalid_json, "'bad_json'")


def row_key_sql(table: Table) -> str:
    """Return SQL that formats a row's primary key as a colon-separated string."""
    return f"concat_ws(':', {', '.join(table.key)})"


def _violation_exprs(check: str, column: str, detail: str) -> list[str]:
    return [
        f"'{check}' AS check_name",
        f"'{column}' AS column_name",
        f"string({detail}) AS detail",
    ]


def _select_violations(
    df: DataFrame, table: Table, violation_exprs: list[str]
) -> DataFrame:
    location_exprs = [
        f"'{table.name}' AS table_name",
        f"{row_key_sql(table)} AS row_key",
    ]
    return df.selectExpr(*table.key, *location_exprs, *violation_exprs)


def _find_rule_violations(
    df: DataFrame, table: Table, rules: list[RowRule]
) -> DataFrame:
    violation_structs = ", ".join(
        f"IF({r.broken}, struct({', '.join(_violation_exprs(r.check, r.column, r.detail))}), NULL)"
        for r in rules
    )
    invalid_df = df.filter(" OR ".join(rule.broken for rule in rules))
    return _select_violations(
        invalid_df, table, [f"inline(array({violation_structs}))"]
    ).filter("check_name IS NOT NULL")


def _find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find duplicate primary keys. ``detail`` is the number of rows with the key."""
    duplicate_keys_df = find_duplicate_keys(df, table.key)
    return _select_violations(
        duplicate_keys_df,
        table,
        _violation_exprs(PRIMARY_KEYS, ",".join(table.key), "count"),
    )


def _select_normalized_values(df: DataFrame, table: Table, field: Field) -> DataFrame:
    """Select the key and non-null ``value`` of a unique column, normalized for comparison."""
    value = (
        normalize_text(field.name)
        if isinstance(field.type, StringType)
        else col(field.name)
    )
    return df.filter(f"{field.name} IS NOT NULL").select(
        *table.key, value.alias("value")
    )


def _find_unique_violations(df: DataFrame, table: Table, field: Field) -> DataFrame:
    """Find rows that duplicate a lower-keyed row's unique value. ``detail`` is the lowest key."""
    (key,) = table.key
    values_df = _select_normalized_values(df, table, field)
    duplicate_values_df = (
        values_df.groupBy("value")
        .agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
        .filter("lowest < highest")
    )
    duplicates_df = skew_join(
        values_df,
        duplicate_values_df,
        "value",
        spread_by=[key],
        merge_copies=table.resent,
    )
    return _select_violations(
        duplicates_df.filter(f"{key} > lowest"),
        table,
        _violation_exprs(UNIQUE, field.name, "lowest"),
    )


def _parent_key_exprs(parent: str, column: str) -> list[str]:
    return [f"{_TABLE_NUMBERS[parent]} AS parent", f"{column} AS parent_id"]


def _extract_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot all foreign keys in one scan into ``column_name``, ``parent`` and ``parent_id``."""
    foreign_key_structs = ", ".join(
        f"struct('{column}' AS column_name, {', '.join(_parent_key_exprs(parent, column))})"
        for column, parent in table.pointers.items()
    )
    return _select_violations(
        df, table, [f"inline(array({foreign_key_structs}))"]
    ).filter("parent_id IS NOT NULL")


def _find_orphans(
    foreign_keys_df: DataFrame, tables: Tables, parents: Iterable[str]
) -> DataFrame:
    """Find foreign keys missing from their parent's first column. ``detail`` is the missing id.

    If the parents are too large to broadcast, deduplicate the foreign keys first to avoid skew.
    """
    join_keys = ["parent", "parent_id"]
    parent_keys_df = union_all(
        tables[p].selectExpr(*_parent_key_exprs(p, tables[p].columns[0]))
        for p in parents
    )
    if is_small(parent_keys_df):
        orphans_df = foreign_keys_df.join(parent_keys_df, join_keys, "anti")
    else:
        missing_keys_df = materialize(
            foreign_keys_df.select(join_keys)
            .distinct()
            .join(parent_keys_df, join_keys, "anti")
        )
        missing_ids_df = missing_keys_df.select("parent_id").distinct()
        candidates_df = filter_by_ids(
            foreign_keys_df,
            missing_ids_df,
            "parent_id",
            spread_by=["row_key"],
            merge_copies=True,
        )
        orphans_df = candidates_df.join(missing_keys_df, join_keys)
    violation_columns = {
        "check_name": lit(FOREIGN_KEYS),
        "detail": col("parent_id").cast("string"),
    }
    return orphans_df.withColumns(violation_columns).drop(*join_keys)


def find_conflicts_with_stored(
    batch_df: DataFrame, table: Table, stored_df: DataFrame
) -> list[DataFrame]:
    """Return violations for incoming rows whose primary key or unique value is already stored."""
    stored_keys_df = prune_by_batch_keys(
        stored_df.select(*table.key), batch_df, table.key[0]
    ).distinct()
    violation_exprs = _violation_exprs(PRIMARY_KEYS, ",".join(table.key), "NULL")
    violation_dfs = [
        _select_violations(
            batch_df.join(stored_keys_df, table.key, "semi"), table, violation_exprs
        )
    ]
    for field in table.fields:
        if field.unique:
            batch_values_df = _select_normalized_values(batch_df, table, field)
            stored_values_df = (
                prune_by_batch_keys(
                    _select_normalized_values(stored_df, table, field),
                    batch_values_df,
                    "value",
                )
                .select("value")
                .distinct()
            )
            conflicts_df = skew_join(
                batch_values_df, stored_values_df, "value", "semi", spread_by=table.key
            )
            violation_dfs.append(
                _select_violations(
                    conflicts_df, table, _violation_exprs(UNIQUE, field.name, "NULL")
                )
            )
    return violation_dfs


def find_table_violations(
    tables: Tables, table: Table, checks: Collection[str]
) -> list[DataFrame]:
    """Return a table's violations, one DataFrame per scan. Duplicate rows may appear repeatedly."""
    violation_dfs = []
    if rules := [rule for rule in build_row_rules(table) if rule.check in checks]:
        violation_dfs.append(_find_rule_violations(tables[table.name], table, rules))
    if PRIMARY_KEYS in checks:
        violation_dfs.append(_find_primary_key_violations(tables[table.name], table))
    for field in table.fields:
        if UNIQUE in checks and field.unique:
            violation_dfs.append(
                _find_unique_violations(tables[table.name], table, field)
            )
    if FOREIGN_KEYS in checks and table.pointers:
        violation_dfs.append(
            _find_orphans(
                _extract_foreign_keys(tables[table.name], table), tables, table.parents
            )
        )
    return violation_dfs


def _find_all_orphans(tables: Tables) -> DataFrame:
    """Find orphans across all tables together, so that a shared parent is read only once."""
    children = [table for table in EXTRACT_TABLES.values() if table.pointers]
    foreign_key_dfs = run_concurrently(
        lambda t: _extract_foreign_keys(tables[t.name], t).drop(*t.key), children
    )
    parents = sorted({parent for table in children for parent in table.parents})
    return _find_orphans(union_all(foreign_key_dfs), tables, parents)


def find_violations(tables: Tables, checks: Collection[str] = ALL_CHECKS) -> DataFrame:
    """Return the distinct violations of ``checks`` across all tables. Checks run independently."""

    def check_table(table: Table) -> list[DataFrame]:
        violation_dfs = find_table_violations(
            tables, table, set(checks) - {FOREIGN_KEYS}
        )
        return [df.selectExpr(*VIOLATION_COLUMNS) for df in violation_dfs]

    violation_dfs = list(chain(*run_concurrently(check_table, EXTRACT_TABLES.values())))
    if FOREIGN_KEYS in checks:
        violation_dfs.append(_find_all_orphans(tables).selectExpr(*VIOLATION_COLUMNS))
    return union_all(violation_dfs).distinct()
