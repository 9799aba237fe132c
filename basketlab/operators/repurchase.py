"""Time intervals between a customer's repeat purchases of a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.numeric import finite_or_null
from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.orders import GAP_COL
from basketlab.plans.joins import join_lookup
from basketlab.plans.medians import aggregate_with_median
from basketlab.plans.ordered import with_running_totals
from basketlab.plans.staging import materialize
from basketlab.schemas import PAIR_KEYS

ORDERS_PER_CHUNK = 4096


def compute_order_days(orders: DataFrame) -> DataFrame:
    """Compute each order's sequence number (``place``) and day offset (``day``) per customer.

    The day offset is the running total of the gaps between orders. Missing gaps count as 0.
    """
    sort_cols = ["order_number", "order_id"]
    increments = orders.select(
        "user_id",
        *sort_cols,
        F.lit(1).alias("place"),
        finite_or_null(F.col(GAP_COL)).alias("day"),
    )
    return with_running_totals(
        increments, ["user_id"], sort_cols, ["place", "day"]
    ).drop("order_number")


def compute_repurchase_intervals(
    lines: DataFrame, orders: DataFrame, orders_per_chunk: int = ORDERS_PER_CHUNK
) -> DataFrame:
    """Summarize, per product, the days between consecutive purchases by the same customer."""
    interval_counts = materialize(
        _compute_intervals(lines, orders, orders_per_chunk)
        .groupBy("product_id", "days")
        .agg(F.count("*").alias("times"), F.count_if("is_first").alias("buyers"))
    )
    return aggregate_with_median(
        interval_counts,
        "product_id",
        "days",
        "median_days",
        F.sum("times").alias("interval_count"),
        F.sum("buyers").alias("repeat_buyers"),
        (F.sum(F.col("days") * F.col("times")) / F.sum("times")).alias("avg_days"),
        weight="times",
    )


def _compute_intervals(
    lines: DataFrame, orders: DataFrame, orders_per_chunk: int
) -> DataFrame:
    """Return one row per repurchase with ``product_id``, ``days`` and ``is_first``.

    ``is_first`` marks a customer's first repurchase of the product. Purchase days are collected
    per chunk of a customer's orders, which bounds the array size regardless of order count. The
    first interval in each chunk is measured from the last purchase day of the previous chunk.
    """
    chunk_id = F.floor(F.col("place") / orders_per_chunk).alias("stretch")
    purchase_days = F.sort_array(F.collect_set(F.struct("place", "day")))["day"]
    chunk_window = Window.partitionBy(*PAIR_KEYS).orderBy("stretch")
    previous_chunk_last_day = F.lag(F.element_at("bought_on", -1)).over(chunk_window)
    prior_purchase_count = F.sum(F.size("bought_on")).over(chunk_window) - F.size(
        "bought_on"
    )
    previous_day = F.coalesce(F.get("bought_on", F.col("index") - 1), "carried")
    purchase_index = F.col("before") + F.col("index")
    return (
        join_lookup(
            select_basket_lines(lines),
            materialize(compute_order_days(orders)),
            "order_id",
        )
        .groupBy(*PAIR_KEYS, chunk_id)
        .agg(purchase_days.alias("bought_on"))
        .withColumns(
            {"carried": previous_chunk_last_day, "before": prior_purchase_count}
        )
        .select("*", F.posexplode("bought_on").alias("index", "day"))
        .filter(purchase_index > 0)
        .select(
            "product_id",
            (F.col("day") - previous_day).alias("days"),
            (purchase_index == 1).alias("is_first"),
        )
    )
