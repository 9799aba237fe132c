"""Joins that enrich order lines with user, order and product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlab.operators.orders import GAP_COL, gap_days
from basketlab.plans.joins import join_lookup, estimate_key_counts
from basketlab.plans.staging import materialize
from basketlab.schemas import ORDER_LINES, ORDERS, PRODUCTS

CATALOG_COLUMNS = [*PRODUCTS.names, "aisle", "department"]


def build_product_catalog(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return all products with their aisle and department names (null if unmatched)."""
    catalog = products.join(aisles, "aisle_id", "left").join(
        departments, "department_id", "left"
    )
    return catalog.select(CATALOG_COLUMNS)


def join_lines_with_users(
    lines: DataFrame,
    orders: DataFrame,
    how: str = "inner",
    order_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_id`` and ``order_number``. Use ``how="left"`` to keep lines with no matching order.

    Pass ``order_counts``, the exact or estimated ``line_count`` per order, to avoid the scan that
    detects skewed join keys.
    """
    order_users = orders.select("order_id", "user_id", "order_number")
    return join_lookup(lines, order_users, "order_id", how, order_counts)


def partition_lines_by_user(
    lines: DataFrame, orders: DataFrame, order_counts: DataFrame | None = None
) -> DataFrame:
    """Return :func:`join_lines_with_users` rows, partitioned for a grouping that includes ``user_id``."""
    order_users = orders.select("order_id", "user_id", "order_number")
    return join_lookup(
        lines, order_users, "order_id", "inner", order_counts, gather_by="user_id"
    )


def join_lines_with_products(
    lines: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Keep the lines with a match in ``products`` and add the requested product ``columns``."""
    how = "inner" if columns else "left_semi"
    return join_lookup(
        lines, products.select("product_id", *columns), "product_id", how
    )


def build_purchase_details(
    lines: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Denormalize lines with an inner join to ``orders`` and a left join to ``catalog``."""
    lines_with_orders = join_lookup(
        lines, orders.withColumn(GAP_COL, gap_days()), "order_id"
    )
    product_counts = estimate_key_counts(lines, "product_id")
    details = join_lookup(
        lines_with_orders, materialize(catalog), "product_id", "left", product_counts
    )
    return details.select(
        *dict.fromkeys([*ORDERS.names, *ORDER_LINES.names, *CATALOG_COLUMNS])
    )
