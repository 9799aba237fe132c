"""Approximate alternatives to aggregations whose exact results require a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.customers import compute_purchase_volume
from basketlab.operators.pairs import PAIR_COLUMNS, count_shared_baskets
from basketlab.operators.products import pooled_reorder_rate, aggregate_product_sales
from basketlab.operators.purchases import join_lines_with_users
from basketlab.operators.sampling import LINE_SAMPLE_RATE, sample_lines
from basketlab.operators.summaries import LineSummary

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Maps each reported metric to its source column in the output of compute_purchase_volume.
_CUSTOMER_METRICS = {
    "total_items": "total_items_purchased_prior",
    "avg_basket_size": "avg_basket_size_prior",
    "reorder_rate": "user_reorder_rate_prior",
}


def approx_buyers_per_product(
    lines: DataFrame, orders: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Return the exact line count and approximate distinct buyer count per product.

    Shuffles HyperLogLog sketches instead of user ids. The default standard error is 1.2%.
    """
    approx_buyers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision_bits))
    return (
        join_lines_with_users(lines.filter(F.col("product_id").isNotNull()), orders)
        .groupBy("product_id")
        .agg(F.count("*").alias("line_count"), approx_buyers.alias("approx_buyers"))
    )


def approx_customer_quantiles(
    lines: DataFrame,
    orders: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of customer volume, basket size and reorder rate using quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_metric(metric: str, column: str) -> Column:
        quantiles = F.percentile_approx(
            F.col(column).cast("double"), probabilities, int(1 / relative_error)
        )
        return F.struct(
            F.lit(metric).alias("measure"),
            F.count(column).alias("user_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )

    summaries = F.array(
        [summarize_metric(*entry) for entry in _CUSTOMER_METRICS.items()]
    )
    return (
        compute_purchase_volume(lines, orders)
        .agg(summaries.alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "measure",
            "user_count",
            F.explode("values").alias("percentile", "approx_value"),
        )
        .select("measure", "percentile", "user_count", "approx_value")
    )


def approx_frequent_pairs(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Count the product pairs that occur in at least a ``min_support`` fraction of baskets.

    Products below the support threshold are pruned before pairs are generated, which keeps the
    cost low. All baskets are counted, so ``approx_count`` is in fact exact.
    """
    summary = LineSummary.of(select_basket_lines(lines))
    min_baskets = max(
        1, math.ceil(Fraction(str(min_support)) * summary.count_baskets())
    )
    return (
        count_shared_baskets(lines, min_baskets, summary=summary)
        .filter(F.col("product_a") != F.col("product_b"))
        .select(*PAIR_COLUMNS, F.col("baskets").alias("approx_count"))
    )


def sampled_department_estimates(
    lines: DataFrame,
    products: DataFrame,
    rate: float = LINE_SAMPLE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each department's line count and reorder rate from a sample of the lines."""
    sampled_line_count = F.sum("line_count")
    return (
        aggregate_product_sales(sample_lines(lines, rate, seed))
        .join(products.filter(F.col("department_id").isNotNull()), "product_id")
        .groupBy("department_id")
        .agg(
            sampled_line_count.alias("sampled_lines"),
            F.rint(sampled_line_count / rate).cast("long").alias("estimated_lines"),
            pooled_reorder_rate().alias("estimated_reorder_rate"),
        )
    )
