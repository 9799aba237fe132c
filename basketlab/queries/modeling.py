"""Queries for training sets, reorder models and evaluation metrics.

The label indicates whether a previously purchased product appears in the user's train order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.jobs import training
from basketlab.jobs.features import build_model_features
from basketlab.modeling import metrics, shift, training_sets
from basketlab.modeling.baseline import RecencyBaseline
from basketlab.modeling.classifier import ReorderModel
from basketlab.operators.features import (
    user_features,
    user_order_counts,
    user_product_history,
)
from basketlab.operators.orders import (
    TRAIN,
    filter_orders_by_users,
    get_users_in_eval_sets,
)
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.staging import materialize, new_work_folder
from basketlab.queries.sql_parts import (
    LABELLED_HISTORY_CTE,
    PRODUCT_RATES_CTE,
    USER_FEATURES_CTE,
)
from basketlab.schemas import LABEL, PAIR_KEYS
from basketlab.sources.tables import GroceryTables

_BASELINE_SCORES_CTE = f"""{LABELLED_HISTORY_CTE}, {USER_FEATURES_CTE}, scored AS (
    SELECT reordered, user_product_last_order_number::BIGINT AS last_number,
        user_total_orders::BIGINT + 1 AS next_number,
        coalesce(last_number / nullif(next_number, 0), 0) AS score
    FROM labelled_history JOIN user_features USING (user_id)
    WHERE reordered IS NOT NULL
)"""


def label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the label to the full purchase history; it is null for users without a train order."""
    return _build_labelled_history(GroceryTables(spark, folder))


LABEL_HISTORY_SQL = f"WITH {LABELLED_HISTORY_CTE} SELECT * FROM labelled_history"


def training_set_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled pairs with eight history, user and product features, preserving nulls."""
    tables = GroceryTables(spark, folder)
    history, users, product_rates = build_model_features(tables).values()
    labelled = training_sets.label_history(history, tables.orders, tables.train_lines)
    return training_sets.build_full_training_set(labelled, users, product_rates)


TRAINING_SET_FULL_SQL = f"""
WITH {LABELLED_HISTORY_CTE}, {USER_FEATURES_CTE}, {PRODUCT_RATES_CTE}
SELECT * EXCLUDE (reordered), reordered
FROM labelled_history
LEFT JOIN user_features USING (user_id)
LEFT JOIN product_rates USING (product_id)
WHERE reordered IS NOT NULL
"""


def training_set_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled pairs with seven history and user features, filling missing values with 0."""
    tables = GroceryTables(spark, folder)
    users = user_features(tables.orders)
    return training_sets.build_holdout_training_set(
        _build_labelled_history(tables), users
    )


TRAINING_SET_HOLDOUT_SQL = f"""
SELECT coalesce(COLUMNS(* EXCLUDE (product_reorder_rate)), 0) FROM ({TRAINING_SET_FULL_SQL})
"""


def training_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct users, products and user-product pairs in the training set."""
    return training_sets.count_training_keys(
        _build_labelled_pairs(GroceryTables(spark, folder))
    )


TRAINING_KEY_COUNTS_SQL = f"""
WITH {LABELLED_HISTORY_CTE}
SELECT count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count,
    count(*) AS pair_count
FROM labelled_history WHERE reordered IS NOT NULL
"""


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled pairs deterministically into 80% training and 20% validation."""
    return training_sets.train_validation_split(
        _build_labelled_pairs(GroceryTables(spark, folder))
    )


def reorder_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy for the recency baseline."""
    return metrics.class_report(_score_with_baseline(spark, folder))


REORDER_CLASS_REPORT_SQL = f"""
WITH {_BASELINE_SCORES_CTE}, tallies AS (
    SELECT class,
        (SELECT count(*) FROM scored WHERE reordered = class AND (score > 0.5) = class) AS correct,
        (SELECT count(*) FROM scored WHERE (score > 0.5) = class) AS predicted,
        (SELECT count(*) FROM scored WHERE reordered = class) AS n
    FROM (VALUES (0), (1)) classes(class)
), classes AS (
    SELECT class::VARCHAR AS report_row, if(predicted = 0, 0, correct / predicted) AS p,
        if(n = 0, 0, correct / n) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n
    FROM tallies
), report AS (
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
        sum(f * n) / greatest(sum(n), 1), sum(n)
    FROM classes
)
SELECT report_row, p AS precision_score, r AS recall_score, f AS f1_score, n::BIGINT AS support,
    (SELECT sum(correct) / greatest(sum(n), 1) FROM tallies) AS accuracy
FROM report
"""


def reorder_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the recency baseline."""
    return metrics.roc_auc(_score_with_baseline(spark, folder))


REORDER_ROC_AUC_SQL = f"""
WITH {_BASELINE_SCORES_CTE}, ranked AS (
    SELECT reordered,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT count(*) FILTER (reordered = 1) AS positives, count(*) FILTER (reordered = 0) AS negatives,
    (sum(mid_rank * reordered) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc
FROM ranked
"""


def decision_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recency baseline's precision, recall and F1 at each threshold from 0% to 100%."""
    return metrics.threshold_curve(_score_with_baseline(spark, folder))


DECISION_THRESHOLD_CURVE_SQL = f"""
WITH {_BASELINE_SCORES_CTE}, counts AS (
    SELECT pct::INT AS threshold_pct, count(*) FILTER (reordered = 1) AS true_positives,
        count(*) FILTER (reordered = 0) AS false_positives
    FROM range(101) cutoffs(pct) LEFT JOIN scored ON 100 * last_number > pct * next_number
    GROUP BY pct
)
SELECT *, true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
    true_positives / (SELECT greatest(sum(reordered), 1) FROM scored) AS recall_score,
    2 * true_positives / greatest(
        true_positives + false_positives + (SELECT count(*) FROM scored WHERE reordered = 1), 1
    ) AS f1_score
FROM counts
"""


def train_full_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on all labelled pairs, save it and return the pairs with predictions."""
    return training.train_model(
        training_set_full(spark, folder), new_work_folder(spark, "model")
    )


def train_and_evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on 80% of the labelled pairs, save the holdout metrics and return all predictions."""
    return _run_evaluation(spark, folder)["predictions"]


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the evaluated model's features by the number of tree splits that use them."""
    return _run_evaluation(spark, folder)["feature_importance"]


def compare_model_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both training configs on the same held-out customers and save the better model."""
    output_folder = new_work_folder(spark, "comparison")
    return training.compare_training_configs(
        training_set_full(spark, folder), output_folder
    )


def predict_test_user_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which previously purchased products each test user will reorder."""
    tables = GroceryTables(spark, folder)
    store, model_path = training.prepare_scoring_artifacts(
        tables, new_work_folder(spark, "scoring")
    )
    output_path = new_work_folder(spark, "predictions")
    return training.predict_withheld_orders(
        tables.orders, store, model_path, output_path
    )


def train_and_score_added_features(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model with four additional features and score the full purchase history."""
    tables = GroceryTables(spark, folder)
    work_folder = new_work_folder(spark, "scoring")
    store, model_path = training.prepare_scoring_artifacts(
        tables, work_folder, extended=True
    )
    model = ReorderModel(spark, model_path)
    scored = training.score_history(
        training.labelled_history(tables, store), store, model
    )
    added_features = [
        "avg_basket_size_prior",
        "user_reorder_rate_prior",
        "aisle_reorder_rate",
        "department_reorder_rate",
    ]
    return scored.select(
        *PAIR_KEYS,
        *training_sets.imputed_feature_columns(scored, added_features),
        F.lit(len(model.features)).alias("feature_count"),
        LABEL,
        "probability",
        "prediction",
    )


def feature_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's shift between the training set and the user-product cross join."""
    tables = GroceryTables(spark, folder)
    history, users, product_rates = map_concurrently(
        spark, materialize, build_model_features(tables).values()
    )
    labelled = training_sets.label_history(history, tables.orders, tables.train_lines)
    training_pairs = materialize(
        training_sets.build_full_training_set(labelled, users, product_rates)
    )
    catalog = tables.products.select("product_id").join(
        product_rates, "product_id", "left"
    )
    return shift.compute_feature_shift(training_pairs, users, history, catalog)


FEATURE_SHIFT_REPORT_SQL = f"""
WITH {LABELLED_HISTORY_CTE}, {USER_FEATURES_CTE}, {PRODUCT_RATES_CTE}, sides AS (
    SELECT 1 AS seen, * EXCLUDE (reordered) FROM ({TRAINING_SET_FULL_SQL})
    UNION ALL BY NAME
    SELECT 0 AS seen, *
    FROM (
        SELECT *, unnest((SELECT list(product_id) FROM products)) AS product_id FROM user_features
    )
    LEFT JOIN history USING (user_id, product_id)
    LEFT JOIN product_rates USING (product_id)
), features AS (
    SELECT seen, COLUMNS(* EXCLUDE (seen, user_id, product_id))::DOUBLE FROM sides
), cells AS (
    SELECT seen, feature, if(isfinite(raw), raw, 0) AS x
    FROM features UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (seen))))
), compared AS (
    SELECT *,
        sum(seen) OVER below / nullif(sum(seen) OVER whole, 0)
            - sum(1 - seen) OVER below / nullif(sum(1 - seen) OVER whole, 0) AS gap,
        x NOT BETWEEN min(x) FILTER (seen = 1) OVER whole AND max(x) FILTER (seen = 1) OVER whole
            AS outside
    FROM cells WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (seen = 1) AS training_rows,
    count(*) FILTER (seen = 0) AS scoring_rows, avg(x) FILTER (seen = 1) AS training_mean,
    avg(x) FILTER (seen = 0) AS scoring_mean, avg(outside::INT) FILTER (seen = 0) AS outside_share,
    max(abs(gap)) AS distance
FROM (SELECT column_name AS feature FROM (DESCRIBE {TRAINING_SET_FULL_SQL}))
LEFT JOIN compared USING (feature)
WHERE feature NOT IN ('user_id', 'product_id', 'reordered') GROUP BY feature
"""


def _build_labelled_history(tables: GroceryTables) -> DataFrame:
    history = user_product_history(tables.prior_lines, tables.orders)
    return training_sets.label_history(history, tables.orders, tables.train_lines)


def _build_labelled_pairs(tables: GroceryTables) -> DataFrame:
    train_user_orders = filter_orders_by_users(
        get_users_in_eval_sets(tables.orders, TRAIN), tables.orders
    )
    return user_product_history(tables.prior_lines, train_user_orders).select(PAIR_KEYS)


def _score_with_baseline(spark: SparkSession, folder: str) -> DataFrame:
    tables = GroceryTables(spark, folder)
    order_counts = user_order_counts(tables.orders)
    pairs = training_sets.build_holdout_training_set(
        _build_labelled_history(tables), order_counts
    )
    return RecencyBaseline().predict(pairs)


def _run_evaluation(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = GroceryTables(spark, folder)
    return training.train_and_evaluate(
        _build_labelled_history(tables),
        user_features(tables.orders),
        new_work_folder(spark, "evaluation"),
    )
