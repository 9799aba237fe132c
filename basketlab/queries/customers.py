"""Customer-level metrics, profiles and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.modeling import segments
from basketlab.operators import customers
from basketlab.plans.staging import new_work_folder
from basketlab.queries.sql_parts import CLEAN_ORDERS_CTE, PURCHASES_CTE
from basketlab.sources.tables import GroceryTables


def customer_order_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, days between orders, and most frequent day and hour."""
    return customers.compute_order_habits(GroceryTables(spark, folder).orders)


CUSTOMER_ORDER_HABITS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, counted AS (
    SELECT *, count(order_dow) OVER (PARTITION BY user_id, order_dow) AS same_day,
        count(order_hour_of_day) OVER (PARTITION BY user_id, order_hour_of_day) AS same_hour
    FROM clean_orders
)
SELECT user_id, max(order_number) AS total_orders,
    avg(days_since_prior_order) AS avg_days_between_orders,
    median(days_since_prior_order) AS median_days_between_orders,
    avg(order_dow) AS avg_order_dow, avg(order_hour_of_day) AS avg_order_hour,
    coalesce(first(order_dow ORDER BY same_day DESC, order_dow), -1) AS most_frequent_dow,
    coalesce(first(order_hour_of_day ORDER BY same_hour DESC, order_hour_of_day), -1)
        AS most_frequent_hour
FROM counted GROUP BY user_id
"""


def customer_purchase_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item count, mean basket size and reorder rate of each customer with purchases."""
    tables = GroceryTables(spark, folder)
    return customers.compute_purchase_volume(tables.prior_lines, tables.orders)


CUSTOMER_PURCHASE_VOLUME_SQL = f"""
WITH {PURCHASES_CTE}
SELECT user_id, count(*) AS total_items_purchased_prior,
    count(*) / count(DISTINCT order_id) AS avg_basket_size_prior,
    avg(reordered) AS user_reorder_rate_prior
FROM purchases GROUP BY ALL
"""


def customer_purchase_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Return the favorite department and distinct product count of each customer with purchases."""
    tables = GroceryTables(spark, folder)
    return customers.compute_purchase_variety(
        tables.prior_lines, tables.orders, tables.products, tables.departments
    )


CUSTOMER_PURCHASE_VARIETY_SQL = f"""
WITH {PURCHASES_CTE}, counted AS (
    SELECT *, count(department) OVER (PARTITION BY user_id, department) AS same_department
    FROM purchases LEFT JOIN products USING (product_id) LEFT JOIN departments USING (department_id)
)
SELECT user_id,
    first(department ORDER BY same_department DESC, department) AS favorite_department_prior,
    count(DISTINCT product_id) AS total_unique_products_prior
FROM counted GROUP BY user_id
"""


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order habits, favorite department, volume and reorder rate."""
    tables = GroceryTables(spark, folder)
    return customers.customer_profile(
        tables.prior_lines, tables.orders, tables.products, tables.departments
    )


CUSTOMER_PROFILE_SQL = f"""
SELECT habits.*,
    coalesce(favorite_department_prior, 'Unknown') AS favorite_department_prior,
    coalesce(total_items_purchased_prior, 0) AS total_items_purchased_prior,
    coalesce(total_unique_products_prior, 0) AS total_unique_products_prior,
    coalesce(avg_basket_size_prior, 0) AS avg_basket_size_prior,
    coalesce(user_reorder_rate_prior, 0) AS user_reorder_rate_prior
FROM ({CUSTOMER_ORDER_HABITS_SQL}) habits
LEFT JOIN ({CUSTOMER_PURCHASE_VARIETY_SQL}) USING (user_id)
LEFT JOIN ({CUSTOMER_PURCHASE_VOLUME_SQL}) USING (user_id)
"""


def customer_profile_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer profile produced when orders are available but order lines are not."""
    tables = GroceryTables(
        spark, folder, optional=["prior_lines", "products", "departments"]
    )
    tables.locations["prior_lines"] = (
        f"{new_work_folder(spark, 'undelivered')}/prior_lines.parquet"
    )
    return customers.customer_profile(
        tables.prior_lines, tables.orders, tables.products, tables.departments
    )


CUSTOMER_PROFILE_WITHOUT_LINES_SQL = f"""
SELECT *, 'Unknown' AS favorite_department_prior,
    0::BIGINT AS total_items_purchased_prior, 0::BIGINT AS total_unique_products_prior,
    0::DOUBLE AS avg_basket_size_prior, 0::DOUBLE AS user_reorder_rate_prior
FROM ({CUSTOMER_ORDER_HABITS_SQL})
"""


def customer_favorite_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top three aisles and their share of the customer's purchases."""
    tables = GroceryTables(spark, folder)
    return customers.get_favorite_aisles(
        tables.prior_lines, tables.orders, tables.products, tables.aisles
    )


CUSTOMER_FAVORITE_AISLES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, aisle_id)::INT AS position,
    aisle_id, aisle, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM purchases JOIN products USING (product_id) LEFT JOIN aisles USING (aisle_id)
WHERE aisle_id IS NOT NULL GROUP BY user_id, aisle_id, aisle QUALIFY position <= 3
"""


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments and return each one's five features and segment."""
    tables = GroceryTables(spark, folder)
    return segments.segment_customers(
        segments.build_segmentation_features(tables.prior_lines, tables.orders)
    )
