"""Queries for the product catalog, sales and reorder rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import products, purchases, repurchase
from basketlab.queries.sql_parts import CLEAN_ORDERS_CTE, PURCHASES_CTE
from basketlab.sources.tables import GroceryTables


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product with its aisle and department names."""
    tables = GroceryTables(spark, folder)
    return purchases.build_product_catalog(
        tables.products, tables.aisles, tables.departments
    )


PRODUCT_CATALOG_SQL = """
SELECT products.*, aisle, department
FROM products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
"""


def purchase_details(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich prior order lines with customer, timing, product and category columns."""
    tables = GroceryTables(spark, folder)
    catalog = purchases.build_product_catalog(
        tables.products, tables.aisles, tables.departments
    )
    return purchases.build_purchase_details(tables.prior_lines, tables.orders, catalog)


PURCHASE_DETAILS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT *
FROM clean_orders
JOIN prior_lines USING (order_id)
LEFT JOIN ({PRODUCT_CATALOG_SQL}) USING (product_id)
"""


def products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalog products per department, ranked in descending order."""
    tables = GroceryTables(spark, folder)
    return products.products_per_department(tables.products, tables.departments)


PRODUCTS_PER_DEPARTMENT_SQL = """
SELECT department, count(*) AS product_count,
    row_number() OVER (ORDER BY count(*) DESC, department)::INT AS position
FROM products JOIN departments USING (department_id)
WHERE department IS NOT NULL GROUP BY department
"""


def department_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank departments by order line count."""
    tables = GroceryTables(spark, folder)
    sales = products.aggregate_product_sales(tables.prior_lines)
    return products.department_popularity(sales, tables.products, tables.departments)


DEPARTMENT_POPULARITY_SQL = """
SELECT department, count(*) AS line_count,
    row_number() OVER (ORDER BY count(*) DESC, department)::INT AS position
FROM prior_lines JOIN products USING (product_id) JOIN departments USING (department_id)
WHERE department IS NOT NULL GROUP BY department
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 product names by order line count."""
    tables = GroceryTables(spark, folder)
    return products.top_products(
        products.aggregate_product_sales(tables.prior_lines), tables.products
    )


TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_name)::INT AS position,
    product_name, count(*) AS line_count
FROM prior_lines JOIN products USING (product_id)
WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY 1 LIMIT 15
"""


def product_reorder_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reorder count, purchase count and reorder ratio for each product sold."""
    sales = products.aggregate_product_sales(GroceryTables(spark, folder).prior_lines)
    return products.product_reorder_ratio(sales)


PRODUCT_REORDER_RATIO_SQL = """
SELECT product_id, coalesce(sum(reordered), 0)::BIGINT AS reorder_count,
    count(reordered) AS purchase_count, sum(reordered) / count(reordered) AS reorder_ratio
FROM prior_lines WHERE product_id IS NOT NULL GROUP BY ALL
"""


def top_reordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 products by reorder ratio among those with more than 10 purchases."""
    tables = GroceryTables(spark, folder)
    sales = products.aggregate_product_sales(tables.prior_lines)
    return products.top_reordered_products(sales, tables.products, tables.departments)


TOP_REORDERED_PRODUCTS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY reorder_ratio DESC, product_id)::INT AS position
    FROM ({PRODUCT_REORDER_RATIO_SQL}) WHERE purchase_count > 10
)
SELECT position, product_id, product_name, department, reorder_ratio, purchase_count
FROM ranked JOIN products USING (product_id) LEFT JOIN departments USING (department_id)
WHERE position <= 15
"""


def category_reorder_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, distinct buyers and reorder rate by product, aisle, department and total."""
    tables = GroceryTables(spark, folder)
    return products.category_reorder_rollup(
        tables.prior_lines, tables.orders, tables.products
    )


CATEGORY_REORDER_ROLLUP_SQL = f"""
WITH {PURCHASES_CTE}
SELECT CASE grouping(department_id, aisle_id, product_id)
        WHEN 0 THEN 'product' WHEN 1 THEN 'aisle' WHEN 3 THEN 'department' ELSE 'total'
    END AS level,
    department_id, aisle_id, product_id, count(*) AS line_count,
    count(DISTINCT user_id) AS buyer_count, avg(reordered) AS reorder_rate
FROM purchases JOIN products USING (product_id)
GROUP BY ROLLUP (department_id, aisle_id, product_id) HAVING count(*) > 0
"""


def department_demand_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate department sales by day of week and hour, for staffing and restocking."""
    tables = GroceryTables(spark, folder)
    return products.department_demand_by_time(
        tables.prior_lines, tables.orders, tables.products
    )


DEPARTMENT_DEMAND_BY_TIME_SQL = f"""
WITH {PURCHASES_CTE}
SELECT department_id, order_dow, order_hour_of_day, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS department_share
FROM purchases JOIN products USING (product_id)
WHERE department_id IS NOT NULL AND order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
GROUP BY department_id, order_dow, order_hour_of_day
"""


def reorder_rate_by_cart_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reorder rate for each add-to-cart position."""
    return products.reorder_rate_by_cart_position(
        GroceryTables(spark, folder).prior_lines
    )


REORDER_RATE_BY_CART_POSITION_SQL = """
SELECT add_to_cart_order, count(*) AS line_count, avg(reordered) AS reorder_rate
FROM prior_lines WHERE add_to_cart_order IS NOT NULL GROUP BY ALL
"""


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days between consecutive purchases of each product by the same customer."""
    tables = GroceryTables(spark, folder)
    return repurchase.compute_repurchase_intervals(tables.prior_lines, tables.orders)


REPURCHASE_INTERVALS_SQL = """
WITH dated AS (
    SELECT *, sum(if(isfinite(days_since_prior_order), days_since_prior_order, 0))
        OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS order_day
    FROM grocery_orders
), intervals AS (
    SELECT user_id, product_id, order_day - lag(order_day)
        OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS waited
    FROM (SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IS NOT NULL)
    JOIN dated USING (order_id)
)
SELECT product_id, count(*) AS interval_count, count(DISTINCT user_id) AS repeat_buyers,
    avg(waited) AS avg_days, median(waited) AS median_days
FROM intervals WHERE waited IS NOT NULL GROUP BY ALL
"""
