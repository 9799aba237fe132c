"""Queries for order timing and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import orders
from basketlab.queries.sql_parts import CLEAN_ORDERS_CTE
from basketlab.sources.tables import GroceryTables


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of orders and customers."""
    return orders.order_totals(GroceryTables(spark, folder).orders)


ORDER_TOTALS_SQL = """
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS total_customers
FROM grocery_orders
"""


def known_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prior and train orders, which may be used to build model features."""
    return orders.filter_known_orders(GroceryTables(spark, folder).orders)


KNOWN_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders WHERE eval_set IN ('prior', 'train')
"""


def mark_first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Add an order gap column that uses -1 to distinguish first orders from same-day orders."""
    return orders.mark_first_orders(GroceryTables(spark, folder).orders)


MARK_FIRST_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT *, coalesce(days_since_prior_order, -1) AS days_since_prior_order_filled FROM clean_orders
"""


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by day of week."""
    return orders.orders_by_weekday(GroceryTables(spark, folder).orders)


ORDERS_BY_WEEKDAY_SQL = """
SELECT order_dow,
    CASE WHEN order_dow BETWEEN 0 AND 6
        THEN ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][order_dow + 1] END AS day_name,
    count(*) AS order_count
FROM grocery_orders WHERE order_dow IS NOT NULL GROUP BY ALL
"""


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by hour of day."""
    return orders.orders_by_hour(GroceryTables(spark, folder).orders)


ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS order_count
FROM grocery_orders WHERE order_hour_of_day IS NOT NULL GROUP BY ALL
"""


def order_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of days between orders in 30 equal-width bins, with the overall mean."""
    return orders.order_gap_histogram(GroceryTables(spark, folder).orders)


ORDER_GAP_HISTOGRAM_SQL = """
WITH gaps AS (
    SELECT days_since_prior_order AS x FROM grocery_orders WHERE isfinite(days_since_prior_order)
), bins AS (
    SELECT unnest(range(30))::INT AS bin, avg(x) AS mean_gap,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM gaps HAVING count(*) > 0
)
SELECT bin, lo + bin * (hi - lo) / 30 AS bin_start, lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
    (SELECT count(*) FROM gaps WHERE least(floor((x - lo) * 30 / (hi - lo)), 29) = bin)
        AS order_count,
    mean_gap
FROM bins
"""


def gap_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean days since the prior order for each order number after the first."""
    return orders.gap_by_order_number(GroceryTables(spark, folder).orders)


GAP_BY_ORDER_NUMBER_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_number, avg(days_since_prior_order) AS avg_gap
FROM clean_orders WHERE order_number > 1 GROUP BY ALL
"""
