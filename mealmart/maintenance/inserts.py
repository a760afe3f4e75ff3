"""Insert rows into any table of a loaded warehouse, with the same validation as the load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from mealmart.maintenance.ratings import insert_reviews
from mealmart.maintenance.totals import insert_lines
from mealmart.operators.merge import prune_by_batch_keys, with_defaults
from mealmart.quality import screening
from mealmart.schema import NORMALIZED_TABLES, ORDER_ITEMS, REVIEWS, Table
from mealmart.session import materialize
from mealmart.sources.warehouse import Transaction

# Handlers for tables whose inserts must also update an aggregate in another table.
INSERT_HANDLERS = {ORDER_ITEMS.name: insert_lines, REVIEWS.name: insert_reviews}


def _read_parents_for_batch(
    tx: Transaction, table: Table, batch: DataFrame
) -> dict[str, DataFrame]:
    parents = {}
    for column, parent in table.pointers.items():
        (key,) = NORMALIZED_TABLES[parent].key
        parents[parent] = prune_by_batch_keys(
            tx[parent].select(key), batch.select(column).toDF(key), key
        )
    return parents


def insert_rows(
    tx: Transaction, table_name: str, df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Insert the rows that satisfy all constraints and quarantine the rest.

    Omitted columns take their defaults. Returns each distinct row with its rejection ``reason``,
    which is empty for accepted rows.
    """
    table = NORMALIZED_TABLES[table_name]
    batch = screening.stage(with_defaults(df, table, now), table)
    validation = screening.validate_records(
        batch, table, _read_parents_for_batch(tx, table, batch), stored=tx[table_name]
    )
    validated = materialize(screening.deduplicate_records(validation.records()))

    accepted = screening.get_accepted_records(validated, table)
    rejected = screening.get_rejected_records(validated, table)
    if table_name in INSERT_HANDLERS:
        INSERT_HANDLERS[table_name](tx, accepted)
    else:
        tx.append(table_name, accepted)
    if screening.QUARANTINE_TABLE not in tx:
        tx.create(screening.QUARANTINE_TABLE, rejected.schema, screening.QUARANTINE_KEY)
    tx.append(screening.QUARANTINE_TABLE, rejected)
    return validated
