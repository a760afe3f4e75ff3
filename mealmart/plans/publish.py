"""Reporting job that publishes five datasets and four reports as SQL views or stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from mealmart.analytics import customers, deliveries, restaurants
from mealmart.operators.frames import union_all
from mealmart.session import run_concurrently, short_lived_intermediates
from mealmart.sources.tables import (
    Tables,
    input_version,
    derive_menus,
    open_all,
    open_tables,
)
from mealmart.sources.warehouse import Warehouse

# Metadata key under which a warehouse records the input version it was built from.
INPUT_VERSION_MARKER = "input"

Outputs = dict[str, Callable[[], DataFrame]]


def get_dataset_builders(tables: Tables, as_of: date) -> Outputs:
    return {
        "customer_order_summary": lambda: customers.build_order_summary(tables),
        "restaurant_performance": lambda: restaurants.compute_performance(tables),
        "customer_retention_dataset": lambda: customers.build_retention_dataset(
            tables, as_of
        ),
        "delivery_performance_dataset": lambda: deliveries.build_performance_dataset(
            tables, as_of
        ),
        "restaurant_kpi_dataset": lambda: restaurants.build_kpi_dataset(tables, as_of),
    }


def get_report_builders(tables: Tables) -> Outputs:
    return {
        "customer_spice_ranking": lambda: customers.rank_spice_preferences(tables),
        "courier_performance": lambda: deliveries.courier_performance(tables),
        "city_spend_ranking": lambda: customers.rank_customers_by_city_spend(tables),
        "restaurant_scorecard": lambda: restaurants.build_scorecard(tables),
    }


def create_table_views(tables: Tables) -> None:
    """Create or replace a temporary view for each of the twelve tables."""
    for name, df in open_all(tables).items():
        df.createOrReplaceTempView(name)
    derive_menus(tables["menu_items"]).createOrReplaceTempView("menus")


def create_views(tables: Tables, as_of: date) -> None:
    """Create or replace a temporary view for each dataset, so that SQL can query it by name."""
    for name, build in get_dataset_builders(tables, as_of).items():
        build().createOrReplaceTempView(name)


def get_output_warehouse(spark: SparkSession, target: str, as_of: date) -> Warehouse:
    """Return the warehouse that stores the outputs for ``as_of``."""
    return Warehouse(spark, f"{target}/{as_of.isoformat()}")


@short_lived_intermediates()
def publish(spark: SparkSession, data_dir: str, target: str, as_of: date) -> DataFrame:
    """Write all nine outputs for a date; return each stored output's row and column counts.

    Inputs are validated before anything is written. Outputs are computed concurrently and each is
    committed on completion, so a restart computes only those that are still missing. If the input
    has changed, all outputs for the date are rebuilt so that input versions are never mixed.
    """
    tables = open_all(open_tables(spark, data_dir))
    builders = get_report_builders(tables) | get_dataset_builders(tables, as_of)
    warehouse = get_output_warehouse(spark, target, as_of)
    version = input_version(spark, data_dir)
    commit_lock = threading.Lock()

    def write_output(name: str) -> None:
        df = builders[name]()
        folder = warehouse.stage(name, df)
        with commit_lock, warehouse.transaction() as tx:
            if tx.marks.get(INPUT_VERSION_MARKER) != version:
                tx.clear()
                tx.marks[INPUT_VERSION_MARKER] = version
            tx.create(name, df.schema, df.columns[:1])
            tx.attach(name, folder)

    previous = warehouse.snapshot()
    completed = (
        set(previous) if previous.marks.get(INPUT_VERSION_MARKER) == version else set()
    )
    run_concurrently(write_output, [name for name in builders if name not in completed])

    snapshot = warehouse.snapshot()
    return union_all(
        snapshot[name].agg(
            lit(name).alias("output_name"),
            lit(as_of.isoformat()).cast("date").alias("as_of"),
            count("*").alias("row_count"),
            lit(len(snapshot[name].columns)).alias("column_count"),
        )
        for name in builders
    )
