"""Insert reviews and incrementally maintain each restaurant's average rating.

A state table holds the rating sum and count per restaurant, so the cost of a batch does not depend
on how many reviews its restaurants already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from mealmart.analytics.restaurants import aggregate_ratings, stored_avg_rating
from mealmart.quality.checks import in_range
from mealmart.schema import RESTAURANTS, REVIEWS
from mealmart.session import materialize
from mealmart.sources.warehouse import Transaction

TALLIES_TABLE = "rating_tallies"


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with an in-range rating. The rest are rejected and never aggregated."""
    return reviews.filter(in_range(REVIEWS.field("rating")))


def _aggregate_stored_reviews(reviews: DataFrame) -> DataFrame:
    return aggregate_ratings(
        filter_valid_reviews(reviews)
        .select("review_id", "restaurant_id", "rating")
        .distinct()
    )


def insert_reviews(tx: Transaction, reviews: DataFrame) -> DataFrame:
    """Insert new, valid reviews and update their restaurants' average ratings.

    Returns the rating aggregates of the inserted reviews. Other restaurants are left unchanged.
    """
    if TALLIES_TABLE not in tx:
        tx.replace(
            TALLIES_TABLE, _aggregate_stored_reviews(tx[REVIEWS.name]), RESTAURANTS.key
        )
    inserted = tx.append(
        REVIEWS.name, tx.unseen(filter_valid_reviews(reviews), REVIEWS.name)
    )
    deltas = materialize(aggregate_ratings(inserted))
    tx.accumulate(TALLIES_TABLE, deltas)

    updated_aggregates = tx[TALLIES_TABLE].join(deltas, "restaurant_id", "semi")
    tx.update(RESTAURANTS.name, updated_aggregates, {"rating_avg": stored_avg_rating()})
    return deltas


def subtract_deleted_reviews(tx: Transaction, deleted: DataFrame) -> None:
    """Subtract deleted reviews from the aggregates. ``rating_avg`` updates on the next review."""
    if TALLIES_TABLE in tx:
        negated = {name: -col(name) for name in ("rating_sum", "review_count")}
        tx.accumulate(
            TALLIES_TABLE,
            materialize(_aggregate_stored_reviews(deleted).withColumns(negated)),
        )


def build_ratings_report(
    restaurants: DataFrame, aggregates: DataFrame, count_alias: str
) -> DataFrame:
    """Return each restaurant's stored rating with its review count from ``aggregates``."""
    return restaurants.join(aggregates, "restaurant_id", "left").select(
        "restaurant_id",
        "rating_avg",
        coalesce("review_count", lit(0)).alias(count_alias),
    )
