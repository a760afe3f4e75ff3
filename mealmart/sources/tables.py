"""Access to marketplace tables by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from mealmart.operators.frames import (
    MissingInputError,
    conform_to_schema,
    require_columns,
)
from mealmart.operators.skew import deduplicate_partitioned_by, skew_join
from mealmart.schema import (
    EXTRACT_TABLES,
    INPUT_TABLES,
    MENU_COLUMNS_ON_DISH,
    MENU_ITEMS,
    NORMALIZED_TABLES,
    stored_schema,
)
from mealmart.session import run_concurrently, new_work_dir
from mealmart.sources import files
from mealmart.sources.warehouse import Transaction, Warehouse


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a dict, snapshot or transaction."""

    def __getitem__(self, name: str) -> DataFrame: ...


class LazyTables(dict):
    """Opens each table on first use, so that a job needs only the tables it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


def get_extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_extract_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory), conformed to the declared schema."""
    table = INPUT_TABLES[name]
    location = get_extract_path(data_dir, name)
    if not files.exists(spark, location):
        raise MissingInputError(
            f"The input table {name} is missing: there is no {location}"
        )
    df = spark.read.parquet(location)
    require_columns(df, table.columns, f"The input table {name}")
    return conform_to_schema(df, table.schema)


def derive_menus(dishes: DataFrame) -> DataFrame:
    """Return one row per menu, resolving conflicts between its dishes deterministically."""
    menu = struct(
        *[
            col(dish_col).alias(menu_col)
            for menu_col, dish_col in MENU_COLUMNS_ON_DISH.items()
        ]
    )
    return (
        dishes.groupBy("menu_id")
        .agg(F.max(menu).alias("menu"))
        .select("menu_id", "menu.*")
    )


def with_menus_joined(normalized: Tables) -> Tables:
    """Return the tables with menu columns denormalized onto each dish, as the reports expect."""

    def open_table(name: str) -> DataFrame:
        if name != MENU_ITEMS.name:
            return normalized[name]
        menus = normalized["menus"].withColumnsRenamed(MENU_COLUMNS_ON_DISH)
        dishes = skew_join(normalized[name], menus, "menu_id", spread_by=["item_id"])
        return dishes.select(*MENU_ITEMS.columns)

    return LazyTables(open_table)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables of a warehouse, or of an extract with one Parquet dataset per table."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        return LazyTables(lambda name: read_extract_table(spark, data_dir, name))
    snapshot = warehouse.snapshot()
    return with_menus_joined(snapshot) if "menus" in snapshot else snapshot


def input_version(spark: SparkSession, data_dir: str) -> int:
    """Return a fingerprint that changes whenever the files read by ``open_tables`` change."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return files.fingerprint_files(spark, warehouse.snapshot().folders())
    return files.fingerprint_files(
        spark, [get_extract_path(data_dir, name) for name in EXTRACT_TABLES]
    )


def open_all(tables: Tables) -> dict[str, DataFrame]:
    """Open all extract tables concurrently, failing fast if any is missing."""
    return dict(
        zip(EXTRACT_TABLES, run_concurrently(tables.__getitem__, EXTRACT_TABLES))
    )


def create_tables(tx: Transaction) -> None:
    """Replace all warehouse tables with the twelve empty normalized tables."""
    tx.clear()
    for table in NORMALIZED_TABLES.values():
        tx.create(table.name, stored_schema(table), table.key)


def warehouse_over_extract(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    attached: Sequence[str] = (),
    empty: Sequence[str] = (),
) -> Warehouse:
    """Return a warehouse with ``attached`` tables initialized from an extract without copying.

    Changes are written to ``root``, which defaults to a new directory under the shared working
    directory. The extract is read-only, and existing warehouse tables are left unchanged.
    """
    warehouse = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    run_concurrently(lambda name: read_extract_table(spark, data_dir, name), attached)
    with warehouse.transaction() as tx:
        for name in [name for name in (*attached, *empty) if name not in tx]:
            tx.create(name, stored_schema(INPUT_TABLES[name]), INPUT_TABLES[name].key)
            if name in attached:
                tx.attach(name, get_extract_path(data_dir, name))
    return warehouse


def read_deduplicated(tables: Tables, name: str, *columns: str) -> DataFrame:
    """Select a table's primary key and ``columns``, dropping duplicate rows."""
    return tables[name].select(*INPUT_TABLES[name].key, *columns).distinct()


def read_deduplicated_by_order(tables: Tables, name: str, *columns: str) -> DataFrame:
    """Like ``read_deduplicated``, but optimized for a later group-by or join on ``order_id``."""
    return deduplicate_partitioned_by(
        tables[name].select(*INPUT_TABLES[name].key, *columns), "order_id"
    )


def read_rows_by_ids(
    tables: Tables, name: str, ids: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join a table to the distinct ``ids`` on ``join_key``. Some duplicates may be dropped."""
    table = INPUT_TABLES[name]
    keys_df = ids.select(join_key)
    return skew_join(
        tables[name],
        keys_df,
        join_key,
        "semi",
        spread_by=table.key,
        merge_copies=table.resent,
    )
