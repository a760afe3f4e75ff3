"""Apply changes to order lines and keep order amounts consistent with them.

Amounts are recomputed from the stored lines of the affected orders rather than adjusted by a
delta. The result is therefore idempotent and independent of batching, and unaffected orders keep
their existing amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from mealmart.functions.numbers import coalesce_zero, compute_order_amounts
from mealmart.operators.frames import union_all
from mealmart.operators.merge import prune_by_batch_keys, with_parent_exists_flags
from mealmart.operators.skew import deduplicate_partitioned_by
from mealmart.quality.checks import in_range
from mealmart.schema import MONEY, ORDER_ITEMS, ORDERS
from mealmart.session import materialize, run_concurrently
from mealmart.sources.warehouse import Snapshot, Transaction

QUARANTINE_TABLE = "quarantined_lines"
SEQUENCES_TABLE = "line_sequences"
# CDC record: an order line, its operation ("insert" or "delete") and a per-line sequence number.
LINE_CHANGE_SCHEMA = ORDER_ITEMS.schema.add("operation", "string").add(
    "sequence", "long"
)


def _recompute_order_totals(
    tx: Transaction, changed: DataFrame, unchanged: DataFrame
) -> DataFrame:
    """Recompute each order with a ``changed`` line from its distinct lines in both DataFrames."""
    flagged_lines = union_all(
        lines.select(*ORDER_ITEMS.key, "line_total", lit(is_changed).alias("touched"))
        for lines, is_changed in ((changed, True), (unchanged, False))
    )
    subtotals = materialize(
        deduplicate_partitioned_by(
            flagged_lines, "order_id", sample_from=tx[ORDER_ITEMS.name]
        )
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("line_sum"), F.max("touched").alias("touched"))
        .filter("touched")
        .drop("touched")
    )
    tx.update(ORDERS.name, subtotals, compute_order_amounts("line_sum", "delivery_fee"))
    return subtotals.select("order_id")


def _prune_stored_lines(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return prune_by_batch_keys(
        stored.select(*ORDER_ITEMS.key, "line_total"), batch, "order_id"
    )


def insert_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Insert the lines that do not exist yet; return the affected order ids."""
    existing_lines = tx[ORDER_ITEMS.name]
    inserted = tx.append(ORDER_ITEMS.name, tx.unseen(lines, ORDER_ITEMS.name))
    return _recompute_order_totals(
        tx, inserted, _prune_stored_lines(existing_lines, inserted)
    )


def delete_lines(tx: Transaction, keys: DataFrame) -> DataFrame:
    """Delete the lines that match a row of ``keys``; return the affected order ids.

    ``keys`` has ``order_id``, ``item_id`` or both.
    """
    deleted = tx.delete(ORDER_ITEMS.name, materialize(keys.distinct()))
    remaining = _prune_stored_lines(tx[ORDER_ITEMS.name], deleted)
    # Zeroed deleted lines still flag their order as changed, so an order with no lines sums to 0.
    return _recompute_order_totals(
        tx, deleted.withColumn("line_total", lit(0).cast(MONEY)), remaining
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    value_columns = [
        name for name in changes.columns if name not in (*ORDER_ITEMS.key, "sequence")
    ]
    latest = F.max(struct("sequence", *value_columns)).alias("latest")
    return (
        changes.groupBy(*ORDER_ITEMS.key)
        .agg(latest)
        .select(*ORDER_ITEMS.key, "latest.*")
    )


def apply_line_changes(tx: Transaction, changes: DataFrame) -> DataFrame:
    """Apply inserts and deletes that may arrive out of order; return the affected order ids.

    The last sequence number is stored for each line, including deleted ones. A change is applied
    only if its sequence number is higher, so an insert arriving after its own delete is ignored.
    """
    key = ORDER_ITEMS.key
    if SEQUENCES_TABLE not in tx:
        tx.create(SEQUENCES_TABLE, changes.select(*key, "sequence").schema, key)
    last_sequences = prune_by_batch_keys(
        tx[SEQUENCES_TABLE], changes, "order_id"
    ).withColumnRenamed("sequence", "last")
    new_changes = materialize(
        _get_latest_changes(changes)
        .join(last_sequences, key, "left")
        .filter("last IS NULL OR sequence > last")
    )
    keys = new_changes.select(*key)
    is_insert = col("operation") == "insert"
    unchanged = (
        _prune_stored_lines(tx[ORDER_ITEMS.name], keys)
        .distinct()
        .join(keys, key, "anti")
    )

    replacements = {
        SEQUENCES_TABLE: new_changes,
        ORDER_ITEMS.name: new_changes.filter(is_insert),
    }
    for table_name, df in replacements.items():
        tx.delete(table_name, keys)
        tx.append(table_name, df)
    line_total = coalesce_zero(when(is_insert, col("line_total")), MONEY)
    return _recompute_order_totals(
        tx, new_changes.withColumn("line_total", line_total), unchanged
    )


def screen_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Insert new lines that satisfy the table's constraints and quarantine the rest with a reason.

    Returns the accepted lines. Order amounts are not updated.
    """
    if QUARANTINE_TABLE not in tx:
        tx.create(
            QUARANTINE_TABLE,
            ORDER_ITEMS.schema.add("outcome", "string"),
            ORDER_ITEMS.key,
        )
    new_lines = materialize(tx.unseen(lines, ORDER_ITEMS.name, QUARANTINE_TABLE))
    outcome = (
        when(~col("known_order_id"), "unknown_order")
        .when(~col("known_item_id"), "unknown_item")
        .when(in_range(ORDER_ITEMS.field("quantity")), "accepted")
        .otherwise("bad_quantity")
    )
    flagged = with_parent_exists_flags(new_lines, ORDER_ITEMS, tx)
    validated = materialize(
        flagged.select(*ORDER_ITEMS.columns, outcome.alias("outcome"))
    )

    is_accepted = col("outcome") == "accepted"
    filters = {ORDER_ITEMS.name: is_accepted, QUARANTINE_TABLE: ~is_accepted}
    accepted, _ = run_concurrently(
        lambda name: tx.append(name, validated.filter(filters[name])), filters
    )
    return accepted


def insert_checked_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Validate and insert new lines, then recompute amounts; return the affected order ids."""
    existing_lines = tx[ORDER_ITEMS.name]
    accepted = screen_lines(tx, lines)
    return _recompute_order_totals(
        tx, accepted, _prune_stored_lines(existing_lines, accepted)
    )


def build_validation_report(snapshot: Snapshot) -> DataFrame:
    """Return accepted and rejected line counts and amounts per order, including unknown orders."""
    count_sources = {
        "accepted_lines": ORDER_ITEMS.name,
        "rejected_lines": QUARANTINE_TABLE,
    }
    lines = union_all(
        snapshot[table].select("order_id", lit(name).alias("counts_as"))
        for name, table in count_sources.items()
    )
    counts = [count_if(col("counts_as") == name).alias(name) for name in count_sources]
    return (
        snapshot[ORDERS.name]
        .join(lines.groupBy("order_id").agg(*counts), "order_id", "full")
        .select("order_id", *count_sources, "subtotal", "tax", "delivery_fee", "total")
        .fillna(0, list(count_sources))
    )


def build_amounts_report(orders: DataFrame, affected_ids: DataFrame) -> DataFrame:
    """Return every order's amounts, with a ``touched`` flag for those in ``affected_ids``."""
    flags = affected_ids.select("order_id", lit(True).alias("touched")).distinct()
    amounts = orders.select("order_id", "subtotal", "tax", "delivery_fee", "total")
    return amounts.join(flags, "order_id", "left").fillna(False)
