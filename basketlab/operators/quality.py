"""Data quality checks: table profiles, missing values, referential integrity and flag consistency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from basketlab.functions.numeric import sum_or_zero
from basketlab.operators.orders import gap_days, order_row_weight
from basketlab.operators.purchases import join_lines_with_users
from basketlab.plans.joins import join_lookup, union_all
from basketlab.plans.staging import materialize
from basketlab.schemas import PAIR_KEYS

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("prior_lines", "order_id", "grocery_orders"),
    ("train_lines", "order_id", "grocery_orders"),
    ("prior_lines", "product_id", "products"),
    ("train_lines", "product_id", "products"),
    ("products", "aisle_id", "aisles"),
    ("products", "department_id", "departments"),
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns, missing values and string characters in one scan per table."""
    return union_all(_profile_table(name, table) for name, table in tables.items())


def missing_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null or NaN values in every column in one scan per table."""
    return union_all(
        _count_missing_by_column(name, table) for name, table in tables.items()
    )


def first_order_gap_check(orders: DataFrame) -> DataFrame:
    """Return a one-row report on whether the gap is missing for all first orders and no others."""
    is_gap_missing = gap_days().isNull()
    is_first_order = F.col("order_number") == 1
    conditions = {
        "missing_gaps": is_gap_missing,
        "first_orders": is_first_order,
        "first_with_gap": is_first_order & ~is_gap_missing,
        "later_without_gap": ~is_first_order & is_gap_missing,
    }
    weight = order_row_weight(orders)
    counts = orders.filter(F.col("order_number").isNotNull()).agg(
        *[
            sum_or_zero(F.when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    violation_count = F.col("first_with_gap") + F.col("later_without_gap")
    return counts.withColumn("consistent", violation_count == 0)


def count_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null or unmatched key for each entry in :data:`FOREIGN_KEYS`."""
    return union_all(
        _check_foreign_key(child_name, tables[child_name], column, tables[parent_name])
        for child_name, column, parent_name in FOREIGN_KEYS
    )


def audit_reorder_flags(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return lines whose ``reordered`` flag is null or contradicts the customer's order history."""
    valid_lines = lines.filter(F.col("product_id").isNotNull()).drop(
        "add_to_cart_order"
    )
    purchases = materialize(join_lines_with_users(valid_lines, orders))
    first_purchases = purchases.groupBy(*PAIR_KEYS).agg(
        F.min("order_number").alias("first_number")
    )
    expected_flag = (F.col("order_number") > F.col("first_number")).cast("int")
    return (
        join_lookup(purchases, first_purchases, PAIR_KEYS)
        .withColumn("expected_flag", expected_flag)
        .filter(~F.col("reordered").eqNullSafe(F.col("expected_flag")))
        .select(
            "order_id",
            "user_id",
            "order_number",
            "product_id",
            "reordered",
            "expected_flag",
        )
    )


def _count_missing(field: StructField) -> Column:
    is_missing = F.col(field.name).isNull()
    if isinstance(field.dataType, (FloatType, DoubleType)):
        is_missing |= F.isnan(field.name)
    return F.count_if(is_missing)


def _profile_table(table_name: str, table: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    string_columns = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    return table.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.columns)).alias("column_count"),
        sum((_count_missing(field) for field in table.schema), zero).alias(
            "null_cells"
        ),
        sum((sum_or_zero(F.length(column)) for column in string_columns), zero).alias(
            "text_length"
        ),
    )


def _count_missing_by_column(table_name: str, table: DataFrame) -> DataFrame:
    missing_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _count_missing(field).alias("missing_count"),
        )
        for field in table.schema
    ]
    totals = table.agg(
        F.array(missing_counts).alias("per_column"), F.count("*").alias("row_count")
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), F.inline("per_column"), "row_count"
    )


def _check_foreign_key(
    table_name: str, child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    parent_keys = parent.select(column, F.lit(True).alias("known"))
    key_counts = child.groupBy(column).count().join(parent_keys, column, "left")
    is_null = F.col(column).isNull()
    row_count = F.col("count")
    is_unmatched = ~is_null & F.col("known").isNull()
    return key_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(F.when(is_null, row_count)).alias("null_rows"),
        sum_or_zero(F.when(is_unmatched, row_count)).alias("unmatched_rows"),
        F.count_if(is_unmatched).alias("unmatched_ids"),
    )
