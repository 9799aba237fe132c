"""Test training sets, the classifier, its metrics and customer segmentation."""

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlab.functions.draws import uniform
from basketlab.modeling import segments, training_sets
from basketlab.operators.features import LAST_ORDER_NUMBER_COL, REORDER_COUNT_COL
from basketlab.plans.staging import materialize
from basketlab.queries.customers import customer_segments
from basketlab.queries.modeling import train_validation_split, training_set_full
from basketlab.schemas import USER_FEATURES
from tests.compare import to_sorted_rows

SCORED_SCHEMA = "reordered int, probability double"
FEATURES = [REORDER_COUNT_COL, LAST_ORDER_NUMBER_COL, *USER_FEATURES.names[1:]]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, 0.9), (0, 0.7), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.2), (0, 0.1)]
    return spark.createDataFrame(rows, SCORED_SCHEMA)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic pairs labelled positive when reorder count >= 2, with 5% of labels flipped."""
    row_id = F.col("id")
    label = (row_id % 5 >= 2) != (uniform("flip", [row_id], 1) < 0.05)
    columns = {
        "user_id": row_id,
        "product_id": row_id % 7,
        **{name: uniform(name, [row_id], 1) for name in FEATURES},
        REORDER_COUNT_COL: row_id % 5,
        "user_total_orders": F.lit(3),
        "user_last_order_days_ago": F.when(row_id % 3 == 0, math.nan).when(
            row_id % 3 == 1, math.inf
        ),
        "reordered": label.cast("int"),
    }
    return materialize(spark.range(3000).withColumns(columns).drop("id"))


def test_rejects_history_without_label_column(planted):
    with pytest.raises(ValueError, match="reordered"):
        training_sets.build_holdout_training_set(
            planted.drop("reordered"), planted.select("user_id")
        )


@pytest.mark.parametrize("name", ["user_product_last_order", LAST_ORDER_NUMBER_COL])
def test_align_features_accepts_either_last_order_column_name(spark, name):
    schema = f"user_id long, product_id long, {name} int, extra int, {REORDER_COUNT_COL} long"
    feature_cols = [REORDER_COUNT_COL, LAST_ORDER_NUMBER_COL, "product_reorder_rate"]
    df = spark.createDataFrame([(1, 2, 9, 5, None)], schema)
    aligned = training_sets.align_features(df, feature_cols)
    assert aligned.dtypes[2:] == [(feature, "double") for feature in feature_cols]
    assert to_sorted_rows(aligned) == [(1, 2, 0.0, 9.0, 0.0)]


def test_split_is_deterministic_and_holds_out_exactly_twenty_percent(
    spark, small_folder
):
    split_df = train_validation_split(spark, small_folder)
    rows = to_sorted_rows(split_df)
    assert rows == to_sorted_rows(
        training_sets.train_validation_split(split_df.drop("split").repartition(5))
    )
    validation_counts = Counter(
        user_id for user_id, _, split in rows if split == "validation"
    )
    assert validation_counts.total() == -(-len(rows) // 5)
    for user_id, pair_count in Counter(row[0] for row in rows).most_common(5):
        assert abs(validation_counts[user_id] - pair_count / 5) <= 2 * math.sqrt(
            pair_count
        )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_folder
):
    result = customer_segments(spark, medium_folder).toPandas()
    features = result[list(segments.SEGMENTATION_FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = np.square(
        standardized.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.55 * standardized.size
    )


@pytest.mark.parametrize("shop, customers", [("empty", 0), ("tiny", 3), ("odd", 44)])
def test_every_customer_is_assigned_a_segment(spark, request, shop, customers):
    rows = to_sorted_rows(
        customer_segments(spark, request.getfixturevalue(f"{shop}_folder"))
    )
    assert len(rows) == customers
    assert all(None not in row and 0 <= row[-1] <= 5 for row in rows)
