"""Train, evaluate, compare and apply reorder models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.jobs.features import export_model_features
from basketlab.modeling import metrics, training_sets
from basketlab.modeling.classifier import FULL, HOLDOUT, Recipe, ReorderModel
from basketlab.operators.features import REORDER_COUNT_COL
from basketlab.operators.orders import TEST, get_users_in_eval_sets
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.joins import join_summary
from basketlab.plans.sizing import estimate_cache_capacity
from basketlab.plans.staging import materialize
from basketlab.schemas import LABEL, PAIR_KEYS
from basketlab.sources.feature_store import FeatureStore
from basketlab.sources.tables import GroceryTables, store_table

logger = logging.getLogger(__name__)

# Approximate memory MLlib caches per user-product pair when fitting gradient-boosted trees.
_CACHED_BYTES_PER_PAIR = 200

_PREDICTION_COLUMNS = ["probability", "prediction"]
_COMPARISON_SCHEMA = """
    recipe string, train_rows long, validation_rows long, validation_positives long,
    roc_auc double, log_loss double, chosen boolean
"""


class _TrialResult(NamedTuple):
    recipe: str
    model: ReorderModel
    roc_auc: float | None
    log_loss: float | None


def labelled_history(tables: GroceryTables, store: FeatureStore) -> DataFrame:
    """Return the stored history, deriving labels from the train orders if it has none."""
    history = store.read("user_product_history")
    if LABEL in history.columns:
        return history
    return training_sets.label_history(history, tables.orders, tables.train_lines)


def assemble_training_set(tables: GroceryTables, store: FeatureStore) -> DataFrame:
    """Join the labelled user-product pairs with all stored features."""
    return training_sets.build_full_training_set(
        labelled_history(tables, store),
        store.read("user_features"),
        store.read("product_reorder_rate"),
    )


def train_model(
    training_df: DataFrame, model_path: str, recipe: Recipe = FULL
) -> DataFrame:
    """Fit a model on all labelled pairs, save it and return its predictions for those pairs."""
    training_df = materialize(training_df)
    ReorderModel.fit(training_df, recipe, model_path)
    saved_model = ReorderModel(training_df.sparkSession, model_path)
    return saved_model.predict(training_df).select(
        *PAIR_KEYS, LABEL, *_PREDICTION_COLUMNS
    )


def prepare_scoring_artifacts(
    tables: GroceryTables,
    output_folder: str,
    recipe: Recipe = FULL,
    extended: bool = False,
) -> tuple[FeatureStore, str]:
    """Write the feature tables and a trained model; return the feature store and model path."""
    store = FeatureStore(tables.spark, f"{output_folder}/features", "parquet")
    model_path = f"{output_folder}/model"
    export_model_features(tables, store, extended)
    ReorderModel.fit(
        materialize(assemble_training_set(tables, store)), recipe, model_path
    )
    return store, model_path


def train_and_evaluate(
    history: DataFrame,
    user_features: DataFrame,
    output_folder: str,
    recipe: Recipe = HOLDOUT,
) -> dict[str, DataFrame]:
    """Train on 80% of the labelled ``history`` and evaluate on the remaining 20%.

    Writes the ``model`` and five tables, and returns the tables by name: ``predictions``
    (both splits), ``key_counts``, ``class_report``, ``roc_auc`` and ``feature_importance``.
    """
    labelled = training_sets.build_holdout_training_set(history, user_features)
    pairs = training_sets.train_validation_split(labelled, seed=recipe.seed)
    is_holdout = F.col("split") == training_sets.VALIDATION_SPLIT
    model = ReorderModel.fit(
        pairs.filter(~is_holdout), recipe, f"{output_folder}/model"
    )

    scored = model.predict(pairs).select(
        *PAIR_KEYS, LABEL, "split", *_PREDICTION_COLUMNS
    )
    predictions = store_table(scored, f"{output_folder}/predictions")
    factories = {
        "roc_auc": lambda: metrics.roc_auc(predictions.filter(is_holdout)),
        "class_report": lambda: metrics.class_report(predictions.filter(is_holdout)),
        "key_counts": lambda: training_sets.count_training_keys(predictions),
        "feature_importance": model.feature_importance,
    }

    def write_report(name: str) -> DataFrame:
        return store_table(factories[name](), f"{output_folder}/{name}")

    reports = dict(
        zip(factories, map_concurrently(model.spark, write_report, factories))
    )
    logger.info("labelled pairs: %s", reports["key_counts"].first().asDict())
    logger.info("validation: %s", reports["roc_auc"].first().asDict())
    return {"predictions": predictions, **reports}


def compare_training_configs(
    training_df: DataFrame,
    output_folder: str,
    recipes: Sequence[Recipe] = (FULL, HOLDOUT),
    holdout_modulus: int = 5,
) -> DataFrame:
    """Evaluate recipes on the same holdout set; write the ``comparison`` and the best ``model``.

    Customers whose id is a multiple of ``holdout_modulus`` are used for validation, and the rest
    for training. The model with the highest ROC AUC is selected; ties go to the earlier recipe.
    """
    spark = training_df.sparkSession
    training_df = materialize(training_df)
    is_holdout = F.col("user_id") % holdout_modulus == 0
    counts = training_df.agg(
        F.count_if(~is_holdout),
        F.count_if(is_holdout),
        F.count_if(is_holdout & (F.col(LABEL) == 1)),
    ).first()

    def run_trial(recipe: Recipe) -> _TrialResult:
        path = f"{output_folder}/candidates/{recipe.name}"
        model = ReorderModel.fit(training_df.filter(~is_holdout), recipe, path)
        scored = materialize(
            model.predict(training_df.filter(is_holdout)).select(LABEL, "probability")
        )
        auc_row = metrics.roc_auc(scored).first()
        loss_row = metrics.log_loss(scored).first()
        return _TrialResult(recipe.name, model, auc_row.roc_auc, loss_row.log_loss)

    if len(recipes) * counts[0] * _CACHED_BYTES_PER_PAIR > estimate_cache_capacity(
        spark
    ):
        # Run sequentially: concurrent fits would evict each other's cached data to disk.
        trials = [run_trial(recipe) for recipe in recipes]
    else:
        trials = map_concurrently(spark, run_trial, recipes)
    best = max(trials, key=lambda trial: trial.roc_auc or 0.0)
    best.model.save(f"{output_folder}/model")
    rows = [(t.recipe, *counts, t.roc_auc, t.log_loss, t is best) for t in trials]
    comparison = spark.createDataFrame(rows, _COMPARISON_SCHEMA).coalesce(1)
    return store_table(comparison, f"{output_folder}/comparison")


def predict_withheld_orders(
    orders: DataFrame, store: FeatureStore, model_path: str, output_path: str
) -> DataFrame:
    """Write reorder probabilities for the previously purchased products of each test-set user."""
    test_users = get_users_in_eval_sets(orders, TEST)
    history = join_summary(
        store.read("user_product_history"), test_users, "user_id", "left_semi"
    )
    scored = score_history(history, store, ReorderModel(store.spark, model_path))
    return store_table(
        scored.select(*PAIR_KEYS, REORDER_COUNT_COL, *_PREDICTION_COLUMNS), output_path
    )


def score_history(
    history: DataFrame, store: FeatureStore, model: ReorderModel
) -> DataFrame:
    """Join ``history`` with the stored user and product features and add model predictions."""
    users = store.read("user_features")
    rates = store.read("product_reorder_rate")
    return model.predict(training_sets.join_pair_features(history, users, rates))
