"""User and user-product features for the reorder model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import sum_or_zero
from basketlab.operators.orders import GAP_COL, filter_known_orders
from basketlab.operators.purchases import partition_lines_by_user
from basketlab.plans.medians import aggregate_with_median
from basketlab.schemas import PAIR_KEYS, USER_FEATURES

REORDER_COUNT_COL = "user_product_reorder_count"
LAST_ORDER_NUMBER_COL = "user_product_last_order_number"
MEDIAN_GAP_COL = "user_median_days_since_order"


def user_product_history(
    lines: DataFrame, orders: DataFrame, order_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the reorder count and latest order number per user and purchased product.

    ``lines`` may be a streaming DataFrame. For ``order_counts`` see :func:`join_lines_with_users`.
    """
    valid_lines = lines.filter(F.col("product_id").isNotNull())
    return (
        partition_lines_by_user(valid_lines, orders, order_counts)
        .groupBy(*PAIR_KEYS)
        .agg(
            sum_or_zero("reordered").alias(REORDER_COUNT_COL),
            F.max("order_number").alias(LAST_ORDER_NUMBER_COL),
        )
    )


def user_features(orders: DataFrame) -> DataFrame:
    """Compute order count and recency features per user from prior and train orders."""
    features = aggregate_with_median(
        filter_known_orders(orders),
        "user_id",
        GAP_COL,
        MEDIAN_GAP_COL,
        *user_aggregates(),
    )
    return features.select(USER_FEATURES.names)


def user_order_counts(orders: DataFrame) -> DataFrame:
    """Compute only the two count columns of :func:`user_features`, which is cheaper."""
    features = filter_known_orders(orders).groupBy("user_id").agg(*user_aggregates())
    return features.select("user_id", "user_total_orders", "user_avg_basket_size")


def user_aggregates() -> list[Column]:
    """Return the aggregate expressions for :func:`user_features`, excluding the median.

    Two misleading column names are kept for compatibility with existing feature files:
    ``user_avg_basket_size`` counts orders, and ``user_last_order_days_ago`` is the most recent
    non-null gap between orders. Ties on order number are broken by the smallest order id.
    """
    recency_key = F.struct("order_number", F.bitwise_not("order_id"))
    return [
        F.max("order_number").alias("user_total_orders"),
        F.count("*").alias("user_avg_basket_size"),
        F.avg(GAP_COL).alias("user_avg_days_since_order"),
        F.max_by(GAP_COL, F.when(F.col(GAP_COL).isNotNull(), recency_key)).alias(
            "user_last_order_days_ago"
        ),
    ]
