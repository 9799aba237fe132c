"""Sales and reorder metrics by product, aisle and department.

Most reports build on :func:`aggregate_product_sales`. It pre-aggregates lines to one row per
product before any shuffle or join, so best sellers cause no skew and the reports can share a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.numeric import sum_or_zero
from basketlab.operators.purchases import (
    partition_lines_by_user,
    join_lines_with_products,
)
from basketlab.plans.ranking import add_row_numbers, get_top_k

REPORT_ROW_LIMIT = 15

# Category rollup levels, indexed by the number of id columns rolled up.
ROLLUP_LEVELS = ("product", "aisle", "department", "total")


def line_count_aggregates() -> list[Column]:
    """Return additive aggregates that count lines, non-null ``reordered`` flags and reorders."""
    return [
        F.count("*").alias("line_count"),
        F.count("reordered").alias("flag_count"),
        sum_or_zero("reordered").alias("reorder_count"),
    ]


def pooled_reorder_rate() -> Column:
    """Aggregate :func:`line_count_aggregates` into a reorder rate, or null if all flags are null."""
    return F.try_divide(F.sum("reorder_count"), F.sum("flag_count"))


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Compute :func:`line_count_aggregates` per purchased product, even if not in the catalog."""
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*line_count_aggregates())
    )


def product_reorder_ratio(sales: DataFrame) -> DataFrame:
    """Return each product's reorder count, count of purchases with a non-null flag, and their ratio."""
    return sales.select(
        "product_id",
        "reorder_count",
        F.col("flag_count").alias("purchase_count"),
        F.try_divide("reorder_count", "flag_count").alias("reorder_ratio"),
    )


def product_stats(sales: DataFrame) -> DataFrame:
    """Return :func:`product_reorder_ratio` with columns renamed to the feature table schema."""
    return product_reorder_ratio(sales).select(
        "product_id",
        F.col("purchase_count").alias("product_total_orders"),
        F.col("reorder_count").alias("product_reorders"),
        F.col("reorder_ratio").alias("product_reorder_prob"),
    )


def product_reorder_rate(sales: DataFrame) -> DataFrame:
    """Compute the model's product feature: reorders divided by all lines, including null flags."""
    rate = F.col("reorder_count") / F.col("line_count")
    return sales.select("product_id", rate.alias("product_reorder_rate"))


def department_reorder_rate(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each department's reorder rate over its lines, not as a mean of product rates."""
    return _compute_category_reorder_rate(sales, products, "department")


def aisle_reorder_rate(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each aisle's reorder rate over its lines, not as a mean of product rates."""
    return _compute_category_reorder_rate(sales, products, "aisle")


def join_department_names(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``department`` for products with a non-null department name."""
    named_departments = departments.filter(F.col("department").isNotNull())
    return products.join(named_departments, "department_id").select(
        "product_id", "department"
    )


def products_per_department(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Count catalog products per department name, ranked by descending count."""
    counts = (
        join_department_names(products, departments)
        .groupBy("department")
        .agg(F.count("*").alias("product_count"))
    )
    return add_row_numbers(counts, [F.desc("product_count"), "department"])


def department_popularity(
    sales: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count lines sold per department name, ranked by descending count."""
    counts = (
        sales.join(join_department_names(products, departments), "product_id")
        .groupBy("department")
        .agg(F.sum("line_count").alias("line_count"))
    )
    return add_row_numbers(counts, [F.desc("line_count"), "department"])


def top_products(
    sales: DataFrame, products: DataFrame, k: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the top ``k`` product names by line count, combining products that share a name."""
    sales_by_name = (
        sales.join(products.filter(F.col("product_name").isNotNull()), "product_id")
        .groupBy("product_name")
        .agg(F.sum("line_count").alias("line_count"))
    )
    top_k = get_top_k(sales_by_name, [F.desc("line_count"), "product_name"], k)
    return top_k.select("position", "product_name", "line_count")


def top_reordered_products(
    sales: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    purchase_threshold: int = 10,
    k: int = REPORT_ROW_LIMIT,
) -> DataFrame:
    """Return the top ``k`` products by reorder ratio with over ``purchase_threshold`` purchases.

    Products missing from the catalog are dropped after ranking, leaving gaps in ``position``.
    """
    eligible_products = product_reorder_ratio(sales).filter(
        F.col("purchase_count") > purchase_threshold
    )
    top_k = get_top_k(eligible_products, [F.desc("reorder_ratio"), "product_id"], k)
    enriched = top_k.join(products, "product_id").join(
        departments, "department_id", "left"
    )
    return enriched.select(
        "position",
        "product_id",
        "product_name",
        "department",
        "reorder_ratio",
        "purchase_count",
    )


def category_reorder_rollup(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up line count, exact buyer count and reorder rate by product, aisle, department and total."""
    rollup_cols = ["department_id", "aisle_id", "product_id"]
    user_product_counts = (
        partition_lines_by_user(lines, orders)
        .groupBy("user_id", "product_id")
        .agg(*line_count_aggregates())
    )
    level = F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id()))
    return (
        user_product_counts.join(products.select(rollup_cols), "product_id")
        .rollup(*[F.col(name) for name in rollup_cols])
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            pooled_reorder_rate().alias("reorder_rate"),
        )
        .select("level", *rollup_cols, "line_count", "buyer_count", "reorder_rate")
    )


def department_demand_by_time(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count lines and orders per department and hour of the week, with each hour's share of lines."""
    hour_of_week_cols = ["order_dow", "order_hour_of_day"]
    counts_by_order = (
        join_lines_with_products(lines, products, "department_id")
        .filter(F.col("department_id").isNotNull())
        .groupBy("order_id", "department_id")
        .count()
    )
    valid_orders = orders.filter(
        F.col("order_dow").isNotNull() & F.col("order_hour_of_day").isNotNull()
    )
    counts_by_hour = (
        counts_by_order.join(valid_orders, "order_id")
        .groupBy("department_id", *hour_of_week_cols)
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("order_count"))
    )
    # Each window partition has at most one row per hour of the week, regardless of line volume.
    department_total = F.sum("line_count").over(Window.partitionBy("department_id"))
    return counts_by_hour.withColumn(
        "department_share", F.col("line_count") / department_total
    )


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    """Compute the line count and reorder rate for each add-to-cart position."""
    return (
        lines.filter(F.col("add_to_cart_order").isNotNull())
        .groupBy("add_to_cart_order")
        .agg(F.count("*").alias("line_count"), F.avg("reordered").alias("reorder_rate"))
    )


def _compute_category_reorder_rate(
    sales: DataFrame, products: DataFrame, category: str
) -> DataFrame:
    group_key = f"{category}_id"
    return (
        sales.join(products.filter(F.col(group_key).isNotNull()), "product_id")
        .groupBy(group_key)
        .agg(pooled_reorder_rate().alias(f"{category}_reorder_rate"))
    )
