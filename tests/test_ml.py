"""Test preprocessing against hand-computed values and models against brute force or holdout data."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit
from mealmart.ml import segments
from tests.support import make_df, values

CUSTOMERS_SCHEMA = (
    "customer_id long, total_orders long, avg_order_value decimal(14,6), inactive int"
)


def held_out(split_df) -> set:
    return set(values(split_df.filter("is_test"), split_df.columns[0]))


def _penalised_loss(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    return (
        np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
        + weights[1:] @ weights[1:] / 2
    )


def _minimize_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum L2-regularized logistic loss using Newton's method with line search."""
    weights, ridge = np.zeros(3), np.diag([0.0, 1, 1])
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -x @ weights))
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (probabilities - y) + ridge @ weights)
        candidates = [weights - step / 2**halvings for halvings in range(12)]
        weights = min(candidates, key=lambda w: _penalised_loss(w, x, y))
    return _penalised_loss(weights, x, y)


@pytest.fixture
def many_deliveries(spark):
    """Generate more than 20,000 synthetic training rows with a known signal and some noise."""
    return spark.range(26_000).selectExpr(
        "id AS delivery_id",
        "id % 10 AS x",
        "3 * (id % 10) + id % 7 AS minutes_to_deliver",
        "int(id % 10 = 9 AND id % 7 > 1 OR id % 101 = 0) AS failed_flag",
    )


def get_test_predictions(training_result):
    _, forest = training_result.model.stages
    assert (forest.getNumTrees, forest.getSeed(), forest.getSubsamplingRate()) == (
        300,
        42,
        1,
    )
    return training_result.predictions.filter("is_test")


@pytest.mark.parametrize(
    ("revenues", "sizes"),
    [([5] * 3, [3]), ([9, 5, 5], [2, 1]), ([10**9, 1] + [0] * 50, [50, 1, 1])],
)
def test_creates_one_segment_per_distinct_point_up_to_three(spark, revenues, sizes):
    revenue_df = make_df(
        spark, "restaurant_id long, revenue long", list(enumerate(revenues))
    )
    kpis_df = revenue_df.withColumns(
        {name: lit(Decimal("0.3")) for name in segments.FEATURE_COLUMNS[1:]}
    )
    assert values(segments.train(kpis_df).report, "restaurants") == sizes
