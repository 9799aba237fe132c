"""Test that the full-size models outperform simple baselines on the sample tables."""

import numpy as np
import pytest

from basketlab.plans.concurrent import map_concurrently
from basketlab.queries import modeling
from basketlab.schemas import PAIR_KEYS

QUERIES = (
    modeling.train_full_model,
    modeling.train_and_evaluate_holdout,
    modeling.train_and_score_added_features,
)


@pytest.fixture(scope="module")
def scored(spark, medium_folder):
    """Return each query's scored, labelled pairs. Fits run concurrently, as each waits on short stages."""
    pairs = modeling.training_set_full(spark, medium_folder).toPandas()
    results = map_concurrently(
        spark, lambda query: query(spark, medium_folder).toPandas(), QUERIES
    )
    merged = [result.merge(pairs, on=[*PAIR_KEYS, "reordered"]) for result in results]
    assert [len(result) for result in merged] == [len(pairs)] * len(QUERIES)
    return merged


def compute_auc(pairs, score_col):
    is_positive = pairs.reordered == 1
    u_statistic = (
        pairs[score_col].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def log_loss(pairs, probability):
    return -np.log(np.where(pairs.reordered == 1, probability, 1 - probability)).mean()


def test_models_outperform_reorder_count_and_base_rate_baselines(scored):
    full, holdout, extended = scored
    for pairs in (full, holdout[holdout.split == "validation"], extended):
        assert compute_auc(pairs, "probability") > compute_auc(
            pairs, "user_product_reorder_count"
        )
        assert log_loss(pairs, pairs.probability) < log_loss(
            pairs, pairs.reordered.mean()
        )
        assert (pairs.prediction == (pairs.probability > 0.5)).all()


def test_added_features_reduce_log_loss(scored):
    full, _, extended = scored
    assert set(extended.feature_count) == {12}
    assert log_loss(extended, extended.probability) < log_loss(full, full.probability)
