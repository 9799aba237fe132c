"""Order volume, timing and frequency metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import finite_or_null, nan_to_null
from basketlab.operators.distributions import Distribution
from basketlab.plans.joins import join_lookup
from basketlab.plans.staging import materialize

GAP_COL = "days_since_prior_order"
MISSING_GAP_VALUE = -1.0

# Labels for order_dow values 0 to 6.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# eval_set values: a past order, a final order with known lines, a final order with unknown lines.
PRIOR, TRAIN, TEST = "prior", "train", "test"


def gap_days() -> Column:
    """Return the days since the customer's previous order, or null if missing. 0 is a valid gap."""
    return nan_to_null(GAP_COL)


def filter_known_orders(orders: DataFrame) -> DataFrame:
    """Filter to prior and train orders, whose lines are known and may be used in model features."""
    return orders.filter(F.col("eval_set").isin(PRIOR, TRAIN)).withColumn(
        GAP_COL, gap_days()
    )


def get_users_in_eval_sets(orders: DataFrame, *eval_sets: str) -> DataFrame:
    """Return the distinct users with an order in any of ``eval_sets``."""
    return (
        orders.filter(F.col("eval_set").isin(*eval_sets)).select("user_id").distinct()
    )


def filter_orders_by_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all orders placed by the users in ``users``."""
    user_ids = materialize(users.select("user_id").distinct())
    return join_lookup(orders, user_ids, "user_id", "left_semi")


def mark_first_orders(orders: DataFrame) -> DataFrame:
    """Add a copy of the gap column with missing values (expected on first orders) filled with -1."""
    filled_gap = F.coalesce(gap_days(), F.lit(MISSING_GAP_VALUE))
    return orders.withColumns({GAP_COL: gap_days(), f"{GAP_COL}_filled": filled_gap})


def order_totals(orders: DataFrame) -> DataFrame:
    """Return exact order and customer counts. ``order_id`` is unique, so each row is one order."""
    return orders.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("user_id").alias("total_customers"),
    )


def aggregate_order_counts(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` by weekday, by hour, and by order number and gap in a single scan.

    Reports on those columns accept this small pre-aggregated table in place of the raw orders.
    """
    grouping_sets = [["order_dow"], ["order_hour_of_day"], ["order_number", GAP_COL]]
    columns = [name for grouping_set in grouping_sets for name in grouping_set]
    return orders.groupingSets(grouping_sets, *columns).agg(
        F.count("*").alias("order_count")
    )


def order_row_weight(orders: DataFrame) -> Column:
    """Return the row weight: ``order_count`` for :func:`aggregate_order_counts` output, else 1."""
    return F.col("order_count") if "order_count" in orders.columns else F.lit(1)


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Count orders per day of the week. Days outside 0 to 6 are kept with a null ``day_name``."""
    day_name = F.get(F.lit(list(DAY_NAMES)), F.col("order_dow"))
    counts = _count_orders_by(orders, "order_dow")
    return counts.select("order_dow", day_name.alias("day_name"), "order_count")


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Count orders per hour of the day."""
    return _count_orders_by(orders, "order_hour_of_day")


def order_gap_histogram(orders: DataFrame, bins: int = 30) -> DataFrame:
    """Compute the histogram and mean of the days between orders."""
    distribution = Distribution.of(
        orders, finite_or_null(F.col(GAP_COL)), order_row_weight(orders)
    )
    return distribution.histogram(bins).withColumnsRenamed(
        {"count": "order_count", "mean": "mean_gap"}
    )


def gap_by_order_number(orders: DataFrame) -> DataFrame:
    """Compute the mean days since the previous order per order number, excluding first orders."""
    repeat_orders = orders.filter(F.col("order_number") > 1)
    weight = order_row_weight(orders)
    avg_gap = F.sum(gap_days() * weight) / F.sum(F.when(gap_days().isNotNull(), weight))
    return repeat_orders.groupBy("order_number").agg(avg_gap.alias("avg_gap"))


def _count_orders_by(orders: DataFrame, column: str) -> DataFrame:
    valid_orders = orders.filter(F.col(column).isNotNull())
    return valid_orders.groupBy(column).agg(
        F.sum(order_row_weight(orders)).alias("order_count")
    )
