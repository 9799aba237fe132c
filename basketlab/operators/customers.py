"""Customer profiles: order frequency, purchase volume, and favorite departments and aisles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.orders import GAP_COL, gap_days
from basketlab.operators.products import (
    line_count_aggregates,
    join_department_names,
    pooled_reorder_rate,
)
from basketlab.operators.purchases import (
    partition_lines_by_user,
    join_lines_with_products,
)
from basketlab.plans.joins import join_lookup
from basketlab.plans.medians import aggregate_with_median
from basketlab.plans.ranking import get_top_k_per_group
from basketlab.plans.staging import materialize

MISSING_MODE_VALUE = -1

# Default profile values for customers with no order lines.
PROFILE_DEFAULTS = {
    "favorite_department_prior": "Unknown",
    "total_items_purchased_prior": 0,
    "total_unique_products_prior": 0,
    "avg_basket_size_prior": 0.0,
    "user_reorder_rate_prior": 0.0,
}


def compute_order_habits(orders: DataFrame) -> DataFrame:
    """Aggregate all orders per customer: count, days between orders, and typical day and hour."""
    habits = aggregate_with_median(
        orders.withColumn(GAP_COL, gap_days()),
        "user_id",
        GAP_COL,
        "median_days_between_orders",
        F.max("order_number").alias("total_orders"),
        F.avg(GAP_COL).alias("avg_days_between_orders"),
        F.avg("order_dow").alias("avg_order_dow"),
        F.avg("order_hour_of_day").alias("avg_order_hour"),
        _deterministic_mode("order_dow").alias("most_frequent_dow"),
        _deterministic_mode("order_hour_of_day").alias("most_frequent_hour"),
    )
    return habits.select(
        "user_id",
        "total_orders",
        "avg_days_between_orders",
        "median_days_between_orders",
        "avg_order_dow",
        "avg_order_hour",
        "most_frequent_dow",
        "most_frequent_hour",
    )


def compute_purchase_volume(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's line count, average basket size and reorder rate.

    Customers and orders without lines are excluded.
    """
    return _aggregate_volume(
        lines.groupBy("order_id").agg(*line_count_aggregates()).join(orders, "order_id")
    )


def compute_purchase_variety(
    lines: DataFrame, orders: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the top department and distinct product count for each customer with lines.

    Departments are ranked by line count, with ties broken by name. Lines without a department
    name are excluded from the ranking.
    """
    return _aggregate_variety(
        partition_lines_by_user(lines, orders), products, departments
    )


def customer_profile(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    order_totals: DataFrame | None = None,
) -> DataFrame:
    """Combine habits, variety and volume per customer, with defaults for those without lines.

    The per-order line totals, optionally precomputed as ``order_totals``, are joined to the orders
    once. The result provides the volume metrics, as well as the user ids and skewed order keys
    needed by the only other scan of the lines.
    """
    if order_totals is None:
        order_totals = lines.groupBy("order_id").agg(*line_count_aggregates())
    user_order_totals = materialize(
        order_totals.join(orders.select("order_id", "user_id"), "order_id")
    )
    order_users = user_order_totals.select("order_id", "user_id")
    purchases = join_lookup(
        lines, order_users, "order_id", "inner", user_order_totals, gather_by="user_id"
    )
    habits = compute_order_habits(orders)
    return (
        habits.join(
            _aggregate_variety(purchases, products, departments), "user_id", "left"
        )
        .join(_aggregate_volume(user_order_totals), "user_id", "left")
        .fillna(PROFILE_DEFAULTS)
        .select(*habits.columns, *PROFILE_DEFAULTS)
    )


def get_favorite_aisles(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return each customer's top ``k`` aisles, with their share of the customer's lines."""
    aisle_lines = join_lines_with_products(lines, products, "aisle_id").filter(
        F.col("aisle_id").isNotNull()
    )
    # Each window partition holds one row per aisle, regardless of the customer's line count.
    user_line_count = F.sum("line_count").over(Window.partitionBy("user_id"))
    aisle_counts = (
        partition_lines_by_user(aisle_lines, orders)
        .groupBy("user_id", "aisle_id")
        .agg(F.count("*").alias("line_count"))
        .withColumn("share", F.col("line_count") / user_line_count)
    )
    top_aisles = get_top_k_per_group(
        aisle_counts, ["user_id"], [F.desc("line_count"), "aisle_id"], k
    )
    return top_aisles.join(aisles, "aisle_id", "left").select(
        "user_id", "position", "aisle_id", "aisle", "line_count", "share"
    )


def _aggregate_volume(user_order_totals: DataFrame) -> DataFrame:
    return user_order_totals.groupBy("user_id").agg(
        F.sum("line_count").alias("total_items_purchased_prior"),
        F.avg("line_count").alias("avg_basket_size_prior"),
        pooled_reorder_rate().alias("user_reorder_rate_prior"),
    )


def _aggregate_variety(
    purchases: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    department_counts = (
        purchases.groupBy("user_id", "product_id")
        .count()
        .join(join_department_names(products, departments), "product_id", "left")
        .groupBy("user_id", "department")
        .agg(F.sum("count").alias("lines"), F.count("product_id").alias("products"))
    )
    sort_key = F.when(
        F.col("department").isNotNull(), F.struct(-F.col("lines"), "department")
    )
    return department_counts.groupBy("user_id").agg(
        F.min(sort_key)["department"].alias("favorite_department_prior"),
        F.sum("products").alias("total_unique_products_prior"),
    )


def _deterministic_mode(column: str) -> Column:
    """Aggregate to the mode, taking the smallest value on ties. Keeps one counter per value."""
    return F.coalesce(F.mode(column, deterministic=True), F.lit(MISSING_MODE_VALUE))
