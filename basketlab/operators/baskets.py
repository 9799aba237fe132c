"""Basket sizes and contents, aggregated from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.distributions import Distribution
from basketlab.plans.joins import join_lookup
from basketlab.plans.staging import materialize

MAX_SIZE_BINS = 50

# Maximum number of lines per order to collect into an array without pre-aggregation.
MAX_BLOCK_SIZE = 512


def select_basket_lines(lines: DataFrame) -> DataFrame:
    """Select ``order_id`` and ``product_id`` from lines with a non-null ``product_id``."""
    return lines.filter(F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    )


def compute_basket_sizes(lines: DataFrame) -> DataFrame:
    """Count each order's lines with a non-null ``product_id``, including duplicates."""
    return lines.groupBy("order_id").agg(F.count("product_id").alias("basket_size"))


def basket_size_distribution(lines: DataFrame) -> Distribution:
    """Return the frequency distribution of basket sizes."""
    return Distribution.of(compute_basket_sizes(lines), F.col("basket_size"))


def basket_size_histogram(
    sizes: Distribution, max_bins: int = MAX_SIZE_BINS
) -> DataFrame:
    """Return a basket size histogram. The bin count is the largest size, capped at ``max_bins``."""
    histogram = sizes.histogram(_bin_count(sizes, max_bins))
    return histogram.withColumnsRenamed({"count": "order_count", "mean": "mean_size"})


def basket_size_density(
    sizes: Distribution, max_bins: int = MAX_SIZE_BINS, num_points: int = 200
) -> DataFrame:
    """Return the kernel density estimate to overlay on :func:`basket_size_histogram`."""
    return sizes.density(_bin_count(sizes, max_bins), num_points)


def split_by_basket_size(
    lines: DataFrame, max_lines: int, sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split lines into baskets of up to ``max_lines`` lines and larger ones (``None`` if absent).

    To save a scan, pass the result of :func:`compute_basket_sizes`, or upper bounds, as ``sizes``.
    """
    sizes = compute_basket_sizes(lines) if sizes is None else sizes
    large_orders = materialize(
        sizes.filter(F.col("basket_size") > max_lines).select("order_id")
    )
    if large_orders.isEmpty():
        return lines, None
    return (
        join_lookup(lines, large_orders, "order_id", "left_anti"),
        join_lookup(lines, large_orders, "order_id", "left_semi"),
    )


def filter_multi_item_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines of orders that have at least two lines."""
    single_line_orders = (
        lines.groupBy("order_id").count().filter(F.col("count") == 1).select("order_id")
    )
    return join_lookup(lines, materialize(single_line_orders), "order_id", "left_anti")


def build_multi_item_baskets(
    lines: DataFrame, min_items: int = 2, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Collect sorted product ids, keeping duplicates, for orders with at least ``min_items`` items.

    Duplicates in large orders are shuffled as counts and expanded only in the output row. That
    row grows with the basket size, so no other operator builds on this one.
    """
    small_order_lines, large_order_lines = split_by_basket_size(
        select_basket_lines(lines), max_block
    )
    baskets = small_order_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids")
    )
    if large_order_lines is not None:
        repeated_ids = F.transform(
            F.sort_array(F.collect_list(F.struct("product_id", "count"))),
            lambda item: F.array_repeat(item["product_id"], item["count"].cast("int")),
        )
        quantities = large_order_lines.groupBy("order_id", "product_id").count()
        large_baskets = quantities.groupBy("order_id").agg(
            F.flatten(repeated_ids).alias("product_ids")
        )
        baskets = baskets.unionByName(large_baskets)
    return baskets.filter(F.size("product_ids") >= min_items)


def _bin_count(sizes: Distribution, max_bins: int) -> int:
    return min(max(int(sizes.highest), 1), max_bins)
