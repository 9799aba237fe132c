"""Sampling and approximate queries that trade accuracy for lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import baskets, estimates, sampling
from basketlab.sources.tables import GroceryTables


def sample_prior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% sample of the prior order lines."""
    return sampling.sample_lines(GroceryTables(spark, folder).prior_lines)


def cap_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample up to 50,000 complete multi-item baskets.

    Each basket is returned as a sorted array of product IDs.
    """
    sampled_lines = sampling.sample_baskets(GroceryTables(spark, folder).prior_lines)
    return baskets.build_multi_item_baskets(sampled_lines)


def sampled_department_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each department's sales and reorder rate from a 5% sample of the order lines."""
    tables = GroceryTables(spark, folder)
    return estimates.sampled_department_estimates(tables.prior_lines, tables.products)


def approx_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers who bought each product."""
    tables = GroceryTables(spark, folder)
    return estimates.approx_buyers_per_product(tables.prior_lines, tables.orders)


def approx_customer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of customer purchase volume, basket size and reorder rate."""
    tables = GroceryTables(spark, folder)
    return estimates.approx_customer_quantiles(tables.prior_lines, tables.orders)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs with at least 0.2% support, with estimated counts."""
    return estimates.approx_frequent_pairs(GroceryTables(spark, folder).prior_lines)
