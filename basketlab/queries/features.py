"""Feature table queries. Each export writes its table as CSV and returns the rows read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.jobs import features as feature_jobs
from basketlab.jobs.history import IncrementalHistoryTable
from basketlab.operators import features, products
from basketlab.plans.staging import new_work_folder
from basketlab.queries.sql_parts import (
    HISTORY_CTE,
    PRODUCT_RATES_CTE,
    USER_FEATURES_CTE,
)
from basketlab.sources.feature_store import FeatureStore
from basketlab.sources.tables import GroceryTables


def user_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's max order number and order count, which differ if orders are missing."""
    return features.user_order_counts(GroceryTables(spark, folder).orders)


USER_ORDER_COUNTS_SQL = f"""
WITH {USER_FEATURES_CTE} SELECT user_id, user_total_orders, user_avg_basket_size FROM user_features
"""


def user_features_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each user's order count and recency features."""
    return feature_jobs.export_user_features(
        GroceryTables(spark, folder), _create_feature_store(spark)
    )


USER_FEATURES_EXPORT_SQL = f"WITH {USER_FEATURES_CTE} SELECT * FROM user_features"


def user_product_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reorder count and last order number for each user-product pair."""
    return feature_jobs.export_user_product_history(
        GroceryTables(spark, folder), _create_feature_store(spark)
    )


USER_PRODUCT_HISTORY_EXPORT_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"


def product_reorder_rate_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each product's reorder rate (reorders / order lines), the model's product feature."""
    return feature_jobs.export_product_reorder_rate(
        GroceryTables(spark, folder), _create_feature_store(spark)
    )


PRODUCT_REORDER_RATE_EXPORT_SQL = (
    f"WITH {PRODUCT_RATES_CTE} SELECT * FROM product_rates"
)


def product_stats_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each product's purchase count, reorder count and reorder probability."""
    sales = products.aggregate_product_sales(GroceryTables(spark, folder).prior_lines)
    return _create_feature_store(spark).write(
        "product_stats", products.product_stats(sales)
    )


PRODUCT_STATS_EXPORT_SQL = """
SELECT product_id, count(reordered) AS product_total_orders,
    coalesce(sum(reordered), 0)::BIGINT AS product_reorders, avg(reordered) AS product_reorder_prob
FROM prior_lines WHERE product_id IS NOT NULL GROUP BY ALL
"""


def department_reorder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reorder rate of each department."""
    tables = GroceryTables(spark, folder)
    sales = products.aggregate_product_sales(tables.prior_lines)
    rates = products.department_reorder_rate(sales, tables.products)
    return _create_feature_store(spark).write("department_reorder", rates)


DEPARTMENT_REORDER_EXPORT_SQL = """
SELECT department_id, avg(reordered) AS department_reorder_rate
FROM prior_lines JOIN products USING (product_id) WHERE department_id IS NOT NULL GROUP BY ALL
"""


def aisle_reorder_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reorder rate of each aisle."""
    tables = GroceryTables(spark, folder)
    sales = products.aggregate_product_sales(tables.prior_lines)
    rates = products.aisle_reorder_rate(sales, tables.products)
    return _create_feature_store(spark).write("aisle_reorder", rates)


AISLE_REORDER_EXPORT_SQL = """
SELECT aisle_id, avg(reordered) AS aisle_reorder_rate
FROM prior_lines JOIN products USING (product_id) WHERE aisle_id IS NOT NULL GROUP BY ALL
"""


def feature_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full feature export job and return control totals for its six CSV outputs."""
    return feature_jobs.export_features(
        spark, folder, new_work_folder(spark, "features")
    )


FEATURE_EXPORT_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, count(*) AS row_count,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {statement})) AS header,
        coalesce(sum({last_column}), 0)::DOUBLE AS last_column_sum
    FROM ({statement})
    """
    for name, statement, last_column in (
        (
            "department_reorder",
            DEPARTMENT_REORDER_EXPORT_SQL,
            "department_reorder_rate",
        ),
        ("aisle_reorder", AISLE_REORDER_EXPORT_SQL, "aisle_reorder_rate"),
        (
            "user_product_history",
            USER_PRODUCT_HISTORY_EXPORT_SQL,
            features.LAST_ORDER_NUMBER_COL,
        ),
        (
            "user_product_stats",
            USER_PRODUCT_HISTORY_EXPORT_SQL,
            features.LAST_ORDER_NUMBER_COL,
        ),
        ("user_features", USER_FEATURES_EXPORT_SQL, "user_last_order_days_ago"),
        ("product_stats", PRODUCT_STATS_EXPORT_SQL, "product_reorder_prob"),
    )
)


def refresh_history_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table from the prior lines, upsert the train lines and return the result.

    The batch is merged twice to simulate a scheduler retry. The merge is idempotent, so the
    second attempt is a no-op.
    """
    tables = GroceryTables(spark, folder)
    history = IncrementalHistoryTable(spark, new_work_folder(spark, "history"))
    history.start_from(features.user_product_history(tables.prior_lines, tables.orders))
    for _ in range(2):
        history.merge(tables.train_lines, tables.orders, "train_lines")
    return history.read()


REFRESH_HISTORY_INCREMENTALLY_SQL = """
WITH all_lines AS (
    SELECT *, false AS is_new FROM prior_lines UNION ALL SELECT *, true FROM train_lines
)
SELECT user_id, product_id, coalesce(sum(reordered), 0)::BIGINT AS user_product_reorder_count,
    max(order_number) AS user_product_last_order_number,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS change
FROM all_lines JOIN grocery_orders USING (order_id) WHERE product_id IS NOT NULL GROUP BY ALL
"""


def _create_feature_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, new_work_folder(spark, "features"))
