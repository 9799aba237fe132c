"""Order line aggregates shared by several reports, computed in a single scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.products import line_count_aggregates
from basketlab.plans.joins import KEY_SAMPLE_RATE
from basketlab.plans.staging import materialize


@dataclass(frozen=True)
class LineSummary:
    """Materialized order line aggregates per order and per product.

    Both have ``line_count``, plus the other :func:`line_count_aggregates` if the input has a
    ``reordered`` column. ``per_order`` also has ``basket_size``, the number of lines with a
    non-null ``product_id``.
    """

    per_order: DataFrame
    per_product: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> LineSummary:
        """Build a summary from order lines with ``order_id`` and ``product_id`` columns."""
        aggregates = (
            line_count_aggregates()
            if "reordered" in lines.columns
            else line_count_aggregates()[:1]
        )
        aggregated_df = materialize(
            lines.groupingSets(
                [["order_id"], ["product_id"]], "order_id", "product_id"
            ).agg(
                *aggregates,
                F.count_if(lines["product_id"].isNotNull()).alias("basket_size"),
            )
        )
        return cls(
            aggregated_df.filter(F.col("order_id").isNotNull()).drop("product_id"),
            aggregated_df.filter(F.col("product_id").isNotNull()).drop(
                "order_id", "basket_size"
            ),
        )

    def count_baskets(self) -> int:
        """Return the number of orders with at least one product."""
        return self.per_order.filter(F.col("basket_size") > 0).count()

    def common_products(self, min_count: int) -> DataFrame:
        """Return the products whose ``line_count`` is at least ``min_count``.

        No other product can appear in ``min_count`` or more baskets.
        """
        frequent_df = self.per_product.filter(F.col("line_count") >= min_count)
        return materialize(frequent_df.select("product_id", "line_count"))


def compute_sales_and_order_estimates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact totals per product and a sample-based ``line_count`` estimate per order.

    A small sample is enough to detect hot order keys for a later join without shuffling all orders.
    """
    sampled_order_id = F.when(F.rand(0) < KEY_SAMPLE_RATE, F.col("order_id"))
    partial_counts = materialize(
        lines.withColumn("order_id", sampled_order_id)
        .groupBy("order_id", "product_id")
        .agg(*line_count_aggregates())
    )
    aggregates = [F.sum(name).alias(name) for name in partial_counts.columns[2:]]
    per_product, per_order = (
        partial_counts.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)
        for key in ("product_id", "order_id")
    )
    estimated_count = (F.col("line_count") / KEY_SAMPLE_RATE).alias("line_count")
    return per_product, per_order.select("order_id", estimated_count)
