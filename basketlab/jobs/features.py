"""Build the feature tables and write them for training and scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.numeric import sum_or_zero
from basketlab.operators import customers, products
from basketlab.operators.features import user_features, user_product_history
from basketlab.operators.summaries import compute_sales_and_order_estimates
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.joins import union_all
from basketlab.plans.staging import materialize, scratch_scope
from basketlab.sources.feature_store import FeatureStore
from basketlab.sources.tables import GroceryTables

MODEL_TABLES = ("user_product_history", "user_features", "product_reorder_rate")


def export_features(
    spark: SparkSession, input_folder: str, output_folder: str, file_format: str = "csv"
) -> DataFrame:
    """Write the category, product, user and user-product tables, overwriting existing output.

    Returns one row of control totals per table, computed by reading back the written files.
    """
    tables = GroceryTables(spark, input_folder)
    tables.require("products", "grocery_orders", "prior_lines")
    store = FeatureStore(spark, output_folder, file_format)
    with scratch_scope(spark):
        sales, order_counts = compute_sales_and_order_estimates(tables.prior_lines)
        history = materialize(
            user_product_history(tables.prior_lines, tables.orders, order_counts)
        )
        outputs = {
            "user_product_history": history,
            "user_product_stats": history,
            "user_features": user_features(tables.orders),
            "product_stats": products.product_stats(sales),
            "department_reorder": products.department_reorder_rate(
                sales, tables.products
            ),
            "aisle_reorder": products.aisle_reorder_rate(sales, tables.products),
        }
        written_dfs = map_concurrently(
            spark, lambda output: store.write(*output), outputs.items()
        )
    return _compute_control_totals(dict(zip(outputs, written_dfs)))


def export_user_features(tables: GroceryTables, store: FeatureStore) -> DataFrame:
    """Write ``user_features`` and return the written rows."""
    return store.write("user_features", user_features(tables.orders))


def export_user_product_history(
    tables: GroceryTables, store: FeatureStore
) -> DataFrame:
    """Write ``user_product_history`` and return the written rows."""
    history = user_product_history(tables.prior_lines, tables.orders)
    return store.write("user_product_history", history)


def export_product_reorder_rate(
    tables: GroceryTables, store: FeatureStore
) -> DataFrame:
    """Write ``product_reorder_rate`` and return the written rows."""
    rates = products.product_reorder_rate(
        products.aggregate_product_sales(tables.prior_lines)
    )
    return store.write("product_reorder_rate", rates)


def build_model_features(
    tables: GroceryTables, extended: bool = False
) -> dict[str, DataFrame]:
    """Return the three model feature tables by name, built from two scans of the order lines.

    If ``extended`` is set, also include each user's mean basket size and reorder rate, and the
    reorder rates of each product's aisle and department.
    """
    lines, orders = tables.prior_lines, tables.orders
    sales, order_counts = compute_sales_and_order_estimates(lines)
    users = user_features(orders)
    rates = products.product_reorder_rate(sales)
    if extended:
        volume = customers.compute_purchase_volume(lines, orders).drop(
            "total_items_purchased_prior"
        )
        users = users.join(volume, "user_id", "left")
        category_rates = (
            tables.products.drop("product_name")
            .join(
                products.aisle_reorder_rate(sales, tables.products), "aisle_id", "left"
            )
            .join(
                products.department_reorder_rate(sales, tables.products),
                "department_id",
                "left",
            )
        )
        rates = rates.join(
            category_rates.drop("aisle_id", "department_id"), "product_id", "left"
        )
    history = user_product_history(lines, orders, order_counts)
    return dict(zip(MODEL_TABLES, (history, users, rates)))


def export_model_features(
    tables: GroceryTables, store: FeatureStore, extended: bool = False
) -> None:
    """Write the tables returned by :func:`build_model_features`."""
    with scratch_scope(store.spark):
        outputs = build_model_features(tables, extended)
        map_concurrently(
            store.spark, lambda output: store.write(*output), outputs.items()
        )


def _compute_control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("header"),
            sum_or_zero(df.columns[-1]).cast("double").alias("last_column_sum"),
        )
        for name, df in outputs.items()
    )
