"""Run data quality checks and write the order, customer, product and basket reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.operators import (
    baskets,
    customers,
    orders,
    pairs,
    products,
    quality,
    sampling,
)
from basketlab.operators.distributions import Distribution
from basketlab.operators.summaries import LineSummary
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.staging import materialize, scratch_scope
from basketlab.sources.tables import GroceryTables, store_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SamplingConfig:
    """Order line sampling settings for a cheaper exploration run."""

    line_rate: float = sampling.LINE_SAMPLE_RATE
    baskets_for_pairs: int = sampling.MAX_SAMPLED_BASKETS
    seed: int = DEFAULT_SEED


def run_exploration(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sample: SamplingConfig | None = None,
) -> DataFrame:
    """Write each report as Parquet, overwriting existing output; return row and column counts.

    If the prior order lines are missing, the customer profile uses default values and line-based
    reports are empty. If ``sample`` is set, the profile, product, basket and pair reports are
    computed on sampled lines, so baskets are incomplete. Data quality checks always run on the
    full tables.
    """
    tables = GroceryTables(spark, input_folder, optional=["prior_lines"])
    tables.sources()
    with scratch_scope(spark):
        factories = _build_report_factories(tables, sample)

        def write_report(name: str) -> DataFrame:
            return store_table(factories[name](), f"{output_folder}/{name}")

        reports = dict(zip(factories, map_concurrently(spark, write_report, factories)))
    gap_check = reports["first_order_gap_check"].first()
    if not gap_check.consistent:
        logger.warning(
            "missing gaps do not coincide with first orders: %s", gap_check.asDict()
        )
    return quality.profile_tables(reports).select(
        F.col("table_name").alias("report"), "row_count", "column_count"
    )


def _build_report_factories(
    tables: GroceryTables, sample: SamplingConfig | None
) -> dict[str, Callable[[], DataFrame]]:
    """Return report factories by name, slowest first. Shared aggregates are computed once."""
    lines = pair_lines = tables.prior_lines
    if sample:
        lines = materialize(sampling.sample_lines(lines, sample.line_rate, sample.seed))
        pair_lines = sampling.sample_baskets(
            lines, sample.baskets_for_pairs, sample.seed
        )
    summary = LineSummary.of(lines)
    sales = summary.per_product
    per_order = summary.per_order
    size_distribution = Distribution.of(per_order, F.col("basket_size"))
    order_counts = materialize(orders.aggregate_order_counts(tables.orders))
    dim_tables = (tables.products, tables.departments)
    return {
        "customer_profile": lambda: customers.customer_profile(
            lines, tables.orders, *dim_tables, per_order
        ),
        "top_product_pairs": lambda: pairs.top_product_pairs(
            pair_lines, tables.products, sizes=per_order
        ),
        "missing_value_counts": lambda: quality.missing_value_counts(tables.sources()),
        "order_totals": lambda: orders.order_totals(tables.orders),
        "first_order_gap_check": lambda: quality.first_order_gap_check(order_counts),
        "order_gap_histogram": lambda: orders.order_gap_histogram(order_counts),
        "orders_by_weekday": lambda: orders.orders_by_weekday(order_counts),
        "orders_by_hour": lambda: orders.orders_by_hour(order_counts),
        "gap_by_order_number": lambda: orders.gap_by_order_number(order_counts),
        "products_per_department": lambda: products.products_per_department(
            *dim_tables
        ),
        "top_products": lambda: products.top_products(sales, tables.products),
        "department_popularity": lambda: products.department_popularity(
            sales, *dim_tables
        ),
        "top_reordered_products": lambda: products.top_reordered_products(
            sales, *dim_tables
        ),
        "basket_size_histogram": lambda: baskets.basket_size_histogram(
            size_distribution
        ),
        "basket_size_density": lambda: baskets.basket_size_density(size_distribution),
    }
