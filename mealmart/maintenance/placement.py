"""Order placement: each request creates an order with lines and a payment, or is fully rejected."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, to_json, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mealmart.functions.numbers import compute_tax
from mealmart.maintenance.baskets import basket_entries, price_entries
from mealmart.operators.frames import conform_to_schema
from mealmart.operators.merge import with_defaults, with_parent_exists_flags
from mealmart.operators.ranking import with_row_number
from mealmart.policy import DELIVERY_FEE, ORDER_ID_BASE, PAYMENT_ID_BASE
from mealmart.schema import (
    MONEY,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENTS,
    Table,
)
from mealmart.session import materialize, run_concurrently, short_lived_intermediates
from mealmart.sources.tables import Tables
from mealmart.sources.warehouse import Transaction

MAX_ORDER_TOTAL = Decimal("99999999.99")
# Identifies this job to downstream systems in each new payment's transaction JSON.
PAYMENT_CREATOR = "sp_place_order"

TABLES_READ = (
    "menu_items",
    "customers",
    "restaurants",
    "addresses",
    "food_orders",
    "payments",
)
OUTCOMES_TABLE = "request_outcomes"
REJECTED_TABLE = "rejected_requests"
REJECTED_SCHEMA = ORDER_REQUESTS.schema.add("outcome", "string")
AMOUNT_COLUMNS = ["subtotal", "tax", "delivery_fee", "total"]
OUTCOMES_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("outcome", StringType()),
        StructField("new_order_id", LongType()),
        StructField("payment_id", LongType()),
        *[StructField(name, MONEY) for name in AMOUNT_COLUMNS],
    ]
)


def validate_requests(
    requests: DataFrame, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Add each request's amounts and ``outcome``: ``placed`` or the first rejection reason.

    ``requests`` must be deduplicated, and ``lines`` holds their priced basket entries. Does not
    check that the menu items belong to the restaurant or that the address belongs to the customer.
    """
    basket_stats = (
        lines.groupBy("request_id", "item_id")
        .agg(
            F.count("*").alias("mentions"),
            F.min(coalesce("qty", lit(0))).alias("least_qty"),
            F.sum("line_total").alias("subtotal"),
        )
        .groupBy("request_id")
        .agg(
            F.max("mentions").alias("mentions"),
            F.min("least_qty").alias("least_qty"),
            F.sum("subtotal").try_cast(MONEY_SUM).alias("subtotal"),
        )
    )
    flagged = with_parent_exists_flags(requests, ORDER_REQUESTS, tables)
    all_parents_exist = least(
        *[f"known_{column}" for column in ORDER_REQUESTS.pointers]
    )
    tax = compute_tax("subtotal")
    fee = lit(DELIVERY_FEE)
    total = col("subtotal") + tax + fee
    outcome = (
        when(~all_parents_exist, "unknown_reference")
        .when(col("mentions").isNull(), "no_items")
        .when(col("least_qty") < ORDER_ITEMS.field("quantity").minimum, "bad_quantity")
        .when(col("mentions") > 1, "repeated_item")
        .when(total.between(0, MAX_ORDER_TOTAL), "placed")
        .otherwise("bad_total")
    )
    amounts = {"tax": tax, "delivery_fee": fee, "total": total}
    priced = flagged.join(basket_stats, "request_id", "left").withColumns(amounts)
    return priced.select(*requests.columns, outcome.alias("outcome"), *AMOUNT_COLUMNS)


def get_max_id(
    tables: Tables, table: Table, base: int, high_water_mark: int | None = None
) -> int:
    """Return the table's maximum id, falling back to ``high_water_mark`` and then ``base``.

    ``high_water_mark`` is an id known to have been assigned. If given, only higher ids are read,
    and ids up to it are not reused even if their rows have since been deleted.
    """
    (key,) = table.key
    df = (
        tables[table.name]
        if high_water_mark is None
        else tables[table.name].filter(col(key) > high_water_mark)
    )
    return df.agg(coalesce(F.max(key), lit(high_water_mark), lit(base))).first()[0]


def assign_order_and_payment_ids(
    validated: DataFrame, last_order_id: int, last_payment_id: int
) -> DataFrame:
    """Return the placed requests with consecutive order and payment ids in ``request_id`` order."""
    placed = validated.filter(col("outcome") == "placed")
    position = col("position")
    id_columns = {
        "new_order_id": position + last_order_id,
        "payment_id": position + last_payment_id,
    }
    return (
        with_row_number(placed, "request_id", "position")
        .withColumns(id_columns)
        .drop("position")
    )


def build_orders(placed: DataFrame) -> DataFrame:
    headers = placed.select(
        col("new_order_id").alias("order_id"),
        "customer_id",
        "restaurant_id",
        "address_id",
        col("requested_at").alias("order_time"),
        lit("placed").alias("status"),
        *AMOUNT_COLUMNS,
    )
    return with_defaults(headers, ORDERS)


def build_order_lines(placed: DataFrame, lines: DataFrame) -> DataFrame:
    order_ids = placed.select("request_id", col("new_order_id").alias("order_id"))
    order_lines = lines.join(order_ids, "request_id").withColumnRenamed(
        "qty", "quantity"
    )
    return conform_to_schema(order_lines, ORDER_ITEMS.schema)


def build_payments(placed: DataFrame) -> DataFrame:
    """Build a pending card payment for each new order's total."""
    payments = placed.select(
        "payment_id",
        col("new_order_id").alias("order_id"),
        lit("card").alias("method"),
        col("total").alias("amount"),
        lit("pending").alias("status"),
        to_json(struct(lit(PAYMENT_CREATOR).alias("created_by"))).alias(
            "transaction_json"
        ),
    )
    return conform_to_schema(payments, PAYMENTS.schema)


@short_lived_intermediates()
def place_orders(tx: Transaction, requests: DataFrame) -> None:
    """Validate unprocessed requests and write their orders, lines, payments and rejections.

    Outcomes are committed atomically with the orders, so retrying a request or rerunning the batch
    is idempotent: requests that already have an outcome are skipped.
    """
    if OUTCOMES_TABLE not in tx:
        tx.create(OUTCOMES_TABLE, OUTCOMES_SCHEMA, ORDER_REQUESTS.key)
        tx.create(REJECTED_TABLE, REJECTED_SCHEMA, ORDER_REQUESTS.key)

    new_requests = materialize(tx.unseen(requests, OUTCOMES_TABLE))
    lines = materialize(price_entries(basket_entries(new_requests), tx["menu_items"]))
    validated = materialize(validate_requests(new_requests, lines, tx))
    rejected = validated.filter(col("outcome") != "placed").drop(*AMOUNT_COLUMNS)

    last_order_id = get_max_id(tx, ORDERS, ORDER_ID_BASE, tx.marks.get("last_order_id"))
    last_payment_id = get_max_id(
        tx, PAYMENTS, PAYMENT_ID_BASE, tx.marks.get("last_payment_id")
    )
    placed = materialize(
        assign_order_and_payment_ids(validated, last_order_id, last_payment_id)
    )
    count = placed.count()
    tx.marks.update(
        last_order_id=last_order_id + count, last_payment_id=last_payment_id + count
    )

    rows_by_table = {
        ORDERS.name: build_orders(placed),
        ORDER_ITEMS.name: build_order_lines(placed, lines),
        PAYMENTS.name: build_payments(placed),
        REJECTED_TABLE: rejected,
        OUTCOMES_TABLE: placed.unionByName(rejected, allowMissingColumns=True),
    }
    run_concurrently(lambda name: tx.append(name, rows_by_table[name]), rows_by_table)
