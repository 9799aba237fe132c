"""Queries that run the exploration job end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.jobs.exploration import SamplingConfig, run_exploration
from basketlab.plans.staging import new_work_folder
from basketlab.queries import baskets, customers, orders, products, quality

# Reference SQL for each report that the job writes.
REPORT_STATEMENTS = {
    "missing_value_counts": quality.MISSING_VALUE_COUNTS_SQL,
    "first_order_gap_check": quality.FIRST_ORDER_GAP_CHECK_SQL,
    "products_per_department": products.PRODUCTS_PER_DEPARTMENT_SQL,
    "order_totals": orders.ORDER_TOTALS_SQL,
    "orders_by_weekday": orders.ORDERS_BY_WEEKDAY_SQL,
    "orders_by_hour": orders.ORDERS_BY_HOUR_SQL,
    "order_gap_histogram": orders.ORDER_GAP_HISTOGRAM_SQL,
    "gap_by_order_number": orders.GAP_BY_ORDER_NUMBER_SQL,
    "customer_profile": customers.CUSTOMER_PROFILE_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "department_popularity": products.DEPARTMENT_POPULARITY_SQL,
    "top_reordered_products": products.TOP_REORDERED_PRODUCTS_SQL,
    "basket_size_histogram": baskets.BASKET_SIZE_HISTOGRAM_SQL,
    "basket_size_density": baskets.BASKET_SIZE_DENSITY_SQL,
    "top_product_pairs": baskets.TOP_PRODUCT_PAIRS_SQL,
}


def exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all 15 reports from the full tables and return their row and column counts."""
    return run_exploration(spark, folder, new_work_folder(spark, "exploration"))


EXPLORATION_RUN_SQL = " UNION ALL ".join(f"""
    SELECT '{report}' AS report, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {statement}))::INT AS column_count
    FROM ({statement})
    """ for report, statement in REPORT_STATEMENTS.items())


def sampled_exploration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all reports from a 5% sample of order lines, using up to 50,000 baskets for pairs."""
    return run_exploration(
        spark, folder, new_work_folder(spark, "exploration"), SamplingConfig()
    )
