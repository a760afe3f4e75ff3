"""Menu item spice levels, and keyword search over item names and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit

from mealmart.functions.documents import get_json_field_text, with_parsed_json
from mealmart.functions.text import extract_terms
from mealmart.operators.ranking import with_rank
from mealmart.session import materialize
from mealmart.sources.warehouse import Transaction

INDEX_TABLE = "menu_term_index"


def extract_spice_levels(menu_items: DataFrame) -> DataFrame:
    """Extract each menu item's raw spice level from its allergens JSON, or null if missing."""
    parsed = with_parsed_json(menu_items, "allergens_json", "allergens")
    return parsed.select(
        "item_id", get_json_field_text("allergens", "spice_level").alias("spice_level")
    )


def build_term_index(menu_items: DataFrame) -> DataFrame:
    """Build an inverted index of item names and descriptions with term frequencies (``tf``)."""
    item_text = menu_items.select(
        "item_id", concat_ws(" ", "name", "description").alias("text")
    )
    occurrences = item_text.select(
        explode(extract_terms("text")).alias("term"), "item_id"
    )
    return occurrences.groupBy("term", "item_id").agg(count("*").alias("tf"))


def write_term_index(tx: Transaction, menu_items: DataFrame) -> DataFrame:
    """Write the index with each file sorted by term, so searches can skip most data pages."""
    key = ["term", "item_id"]
    return tx.replace(
        INDEX_TABLE, build_term_index(menu_items).sortWithinPartitions(*key), key
    )


def search(
    index: DataFrame, menu_items: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return menu items matching any keyword as a whole term, ranked by total term frequency."""
    query_terms = index.sparkSession.range(1, numPartitions=1).select(
        extract_terms(lit(" ".join(keywords)))
    )
    hits = materialize(
        index.filter(col("term").isin(query_terms.first()[0]))
        .groupBy("item_id")
        .agg(count("*").cast("int").alias("matched_terms"), F.sum("tf").alias("score"))
        .join(menu_items.select("item_id", "name"), "item_id")
    )
    ranked = with_rank(hits, col("score"), "score_rank", key="item_id")
    return ranked.select("item_id", "name", "matched_terms", "score", "score_rank")
