"""Restaurant segmentation using k-means on scaled business metrics."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from mealmart.ml import SEED
from mealmart.ml.features import FeatureEncoder
from mealmart.ml.training import Trained, training_rows
from mealmart.operators.frames import require_columns
from mealmart.session import materialize

FEATURE_COLUMNS = [
    "revenue",
    "orders_count",
    "avg_rating",
    "avg_delivery_minutes",
    "fail_rate",
    "reorder_rate",
    "menu_items_count",
]
NUM_SEGMENTS = 3
MAX_ITERATIONS = 300
MAX_INIT_ATTEMPTS = 10
# An extreme outlier consumes a whole k-means|| step, so the default two may find too few centroids.
INIT_STEPS = 5


def _select_features(kpis: DataFrame) -> DataFrame:
    require_columns(kpis, ["restaurant_id", *FEATURE_COLUMNS], "The restaurant dataset")
    return materialize(kpis.select("restaurant_id", *FEATURE_COLUMNS))


def scale_features(kpis: DataFrame) -> DataFrame:
    """Return the clustering features, each divided by its standard deviation across restaurants."""
    features = _select_features(kpis)
    scaled = FeatureEncoder(FEATURE_COLUMNS).fit(features).transform(features)
    return scaled.select("restaurant_id", *[f"x_{name}" for name in FEATURE_COLUMNS])


def _fit_clusters(points: DataFrame, num_segments: int, seed: int) -> Transformer:
    """Fit k-means with k capped at the distinct point count, reseeding if a cluster is empty."""
    k = points.select("features").distinct().limit(num_segments).count()
    if k <= 1:
        return SQLTransformer(statement="SELECT *, 0 AS prediction FROM __THIS__")
    for attempt in range(MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, maxIter=MAX_ITERATIONS, initSteps=INIT_STEPS, seed=seed + attempt
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            break
    return model


def train(
    kpis: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> Trained:
    """Assign each restaurant a ``segment``, numbered from 0 by ascending mean revenue.

    The report contains each segment's size and unscaled feature means.
    """
    features = _select_features(kpis)
    encoder = FeatureEncoder(FEATURE_COLUMNS).fit(features)
    points = encoder.transform(features).select("restaurant_id", "revenue", "features")
    with training_rows(points, "restaurant_id") as (df, _):
        cluster_model = _fit_clusters(df, num_segments, seed)
        revenues = dict(
            cluster_model.transform(df).groupBy("prediction").avg("revenue").collect()
        )

    by_revenue = sorted(revenues, key=lambda cluster: (revenues[cluster], cluster)) or [
        0
    ]
    position = f"array_position(array({', '.join(map(str, by_revenue))}), prediction)"
    labeler = SQLTransformer(
        statement=f"SELECT *, INT({position} - 1) AS segment FROM __THIS__"
    )
    model = PipelineModel([encoder, cluster_model, labeler])

    segmented = model.transform(features).select(*features.columns, "segment")
    means = [
        avg(col(name).cast("double")).alias(f"mean_{name}") for name in FEATURE_COLUMNS
    ]
    profiles = segmented.groupBy("segment").agg(count("*").alias("restaurants"), *means)
    return Trained(model, segmented, profiles.orderBy("segment"))
