"""Customer segmentation by shopping behavior, using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.modeling.training_sets import imputed_feature_columns
from basketlab.operators.customers import compute_order_habits, compute_purchase_volume
from basketlab.plans.sizing import TRAINING_PARTITIONS, arranged_for_learning
from basketlab.plans.staging import materialize

SEGMENTATION_FEATURES = (
    "total_orders",
    "avg_days_between_orders",
    "avg_order_hour",
    "avg_basket_size_prior",
    "user_reorder_rate_prior",
)

# Training stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def build_segmentation_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the :data:`SEGMENTATION_FEATURES` for each customer, filling nulls with 0."""
    profile = compute_order_habits(orders).join(
        compute_purchase_volume(lines, orders), "user_id", "left"
    )
    return profile.select("user_id", *SEGMENTATION_FEATURES).fillna(0)


def segment_customers(
    features: DataFrame,
    num_segments: int = 6,
    max_iter: int = 50,
    seed: int = DEFAULT_SEED,
    num_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Add a zero-based ``segment`` column. Features are standardized to give them equal weight.

    Uses fewer than ``num_segments`` segments only if there are fewer distinct feature vectors.
    """
    features = materialize(features)
    scaled_features = _standardize_features(features)
    k = features.select(scaled_features).distinct().limit(num_segments).count()
    if k < 2:
        return features.withColumn("segment", F.lit(0))
    # MLlib fails unless initialization finds k centroids. Each init step adds at least one.
    kmeans = KMeans(
        k=k, initSteps=k, maxIter=max_iter, tol=_CONVERGENCE_TOLERANCE, seed=seed
    )
    points = features.withColumn("features", array_to_vector(scaled_features))
    with arranged_for_learning(points, ["user_id"], num_partitions) as training_df:
        model = kmeans.fit(training_df)
    return model.transform(points).select(
        *features.columns, F.col("prediction").alias("segment")
    )


def _standardize_features(features: DataFrame) -> Column:
    values = imputed_feature_columns(features, SEGMENTATION_FEATURES)
    moments = features.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in values]
    )
    return F.array(
        [
            (value - mean) / stddev if stddev else F.lit(0.0)
            for value, (mean, stddev) in zip(values, moments.first())
        ]
    )
