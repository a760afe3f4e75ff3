"""Parse the JSON baskets of order requests into priced line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from mealmart.functions.documents import (
    get_json_array_elements,
    get_json_field_integer,
    with_parsed_json,
)
from mealmart.operators.merge import prune_by_batch_keys
from mealmart.operators.skew import skew_join
from mealmart.schema import MONEY_SUM
from mealmart.session import is_small, materialize


def basket_entries(requests: DataFrame) -> DataFrame:
    """Explode each basket into one row per entry, skipping baskets that are not JSON arrays.

    A missing or non-integer field becomes null without affecting the other field.
    """
    parsed = with_parsed_json(requests, "items_json", "basket")
    entries = parsed.select(
        "request_id",
        posexplode(get_json_array_elements("basket")).alias("index", "entry"),
    )
    return entries.select(
        "request_id",
        (col("index") + 1).alias("entry_no"),
        get_json_field_integer("entry", "item_id", "bigint").alias("item_id"),
        get_json_field_integer("entry", "qty", "int").alias("qty"),
    )


def price_entries(entries: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add list prices and line totals. Unknown items are dropped; quantities are not validated."""
    prices = menu_items.select("item_id", col("price").alias("unit_price"))
    if not is_small(prices):
        # A large menu needs an extra scan of the entries, so materialize to parse the JSON once.
        entries = materialize(entries)
        prices = prune_by_batch_keys(prices, entries, "item_id")
    return skew_join(
        entries, prices, "item_id", spread_by=["request_id", "entry_no"]
    ).select(
        *entries.columns,
        "unit_price",
        (col("unit_price") * col("qty")).cast(MONEY_SUM).alias("line_total"),
    )
