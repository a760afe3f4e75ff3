"""Predict which customers will order again.

The model is trained on features as of sixty days ago and labeled by who has ordered since, which
prevents label leakage. Scoring the current dataset predicts retention over the next sixty days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from mealmart.analytics.customers import build_retention_dataset
from mealmart.functions.times import on_or_after
from mealmart.ml import SEED
from mealmart.ml.forest import fit_trees
from mealmart.ml.metrics import ranking_report
from mealmart.ml.splits import with_test_flag
from mealmart.ml.training import Trained, chance_of_one, predict
from mealmart.policy import ACTIVE_DAYS
from mealmart.session import materialize
from mealmart.sources.tables import LazyTables, Tables

TEST_FRACTION = 0.25
TREES, DEPTH, MIN_LEAF = 50, 6, 10
# Event-time column per table. Payments and deliveries are filtered indirectly through their order.
_TIMESTAMP_COLUMNS = {"food_orders": "order_time", "reviews": "created_at"}


def _filter_tables_before(tables: Tables, cutoff: date) -> Tables:
    def open_table(name: str) -> DataFrame:
        df = tables[name]
        return (
            df.filter(~on_or_after(_TIMESTAMP_COLUMNS[name], cutoff))
            if name in _TIMESTAMP_COLUMNS
            else df
        )

    return LazyTables(open_table)


def _predict_probabilities(
    model: PipelineModel, df: DataFrame, output_column: str, *extra_columns
) -> DataFrame:
    probability = chance_of_one("probability").alias(output_column)
    return predict(model, df).select("customer_id", *extra_columns, probability)


def train(tables: Tables, as_of: date, seed: int = SEED) -> Trained:
    """Fit a random forest on a stratified 75/25 split and report ROC AUC on the test set."""
    cutoff = as_of - timedelta(days=ACTIVE_DAYS)
    past_features = build_retention_dataset(
        _filter_tables_before(tables, cutoff), cutoff
    )
    current_features = materialize(build_retention_dataset(tables, as_of))
    labels = current_features.select(
        "customer_id", col("is_active_recent_60d").alias("retained")
    )
    examples = materialize(past_features.join(labels, "customer_id"))
    split = with_test_flag(examples, "customer_id", TEST_FRACTION, "retained", seed)

    classifier = RandomForestClassifier(
        labelCol="retained",
        numTrees=TREES,
        maxDepth=DEPTH,
        minInstancesPerNode=MIN_LEAF,
        seed=seed,
    )
    model = fit_trees(
        classifier,
        split.filter(~col("is_test")),
        "customer_id",
        past_features.columns[1:],
    )
    past_orders = zeroifnull("total_orders").alias("past_orders")
    past_predictions = materialize(
        _predict_probabilities(
            model, split, "past_probability", past_orders, "retained", "is_test"
        )
    )
    report = ranking_report(
        past_predictions.filter("is_test"), "retained", "past_probability"
    )
    future_predictions = _predict_probabilities(
        model, current_features, "next_probability"
    )
    return Trained(
        model, past_predictions.join(future_predictions, "customer_id"), report
    )
