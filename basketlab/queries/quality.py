"""Data quality checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import quality
from basketlab.queries.sql_parts import CLEAN_ORDERS_CTE, PURCHASES_CTE
from basketlab.schemas import SOURCE_TABLES
from basketlab.sources.tables import GroceryTables

_COLUMN_STATS_CTE = "cells AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
            count(*) - count({field.name}) AS missing_count, count(*) AS row_count,
            sum(length({field.name}::VARCHAR)) FILTER (typeof({field.name}) = 'VARCHAR') AS letters
        FROM {"clean_orders" if table == "grocery_orders" else table}"""
        for table, schema in SOURCE_TABLES.items()
        for field in schema
    )
)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the six source tables: row, column and null counts, and total string length."""
    return quality.profile_tables(GroceryTables(spark, folder).sources())


TABLE_SHAPES_SQL = f"""
WITH {CLEAN_ORDERS_CTE}, {_COLUMN_STATS_CTE}
SELECT table_name, row_count, count(*)::INT AS column_count,
    sum(missing_count)::BIGINT AS null_cells, coalesce(sum(letters), 0)::BIGINT AS text_length
FROM cells GROUP BY ALL
"""


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null or NaN values in every column of the six source tables."""
    return quality.missing_value_counts(GroceryTables(spark, folder).sources())


MISSING_VALUE_COUNTS_SQL = f"WITH {CLEAN_ORDERS_CTE}, {_COLUMN_STATS_CTE} SELECT * EXCLUDE (letters) FROM cells"


def first_order_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that ``days_since_prior_order`` is missing on all first orders and no others."""
    return quality.first_order_gap_check(GroceryTables(spark, folder).orders)


FIRST_ORDER_GAP_CHECK_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT count(*) FILTER (no_gap) AS missing_gaps,
    count(*) FILTER (order_number = 1) AS first_orders,
    count(*) FILTER (order_number = 1 AND NOT no_gap) AS first_with_gap,
    count(*) FILTER (order_number <> 1 AND no_gap) AS later_without_gap,
    first_with_gap = 0 AND later_without_gap = 0 AS consistent
FROM (SELECT order_number, days_since_prior_order IS NULL AS no_gap FROM clean_orders)
"""


def dangling_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose foreign key references a missing order, product, aisle or department."""
    return quality.count_foreign_key_violations(GroceryTables(spark, folder).sources())


DANGLING_ID_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(s.{column}) AS null_rows,
        count(s.{column}) - count(t.{column}) AS unmatched_rows,
        count(DISTINCT s.{column}) - count(DISTINCT t.{column}) AS unmatched_ids
    FROM {table} s LEFT JOIN {target} t ON s.{column} = t.{column}
    """ for table, column, target in quality.FOREIGN_KEYS)


def reorder_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior lines whose reorder flag is null or contradicts the customer's history."""
    tables = GroceryTables(spark, folder)
    return quality.audit_reorder_flags(tables.prior_lines, tables.orders)


REORDER_FLAG_AUDIT_SQL = f"""
WITH {PURCHASES_CTE}
SELECT order_id, user_id, order_number, product_id, reordered,
    (order_number > min(order_number) OVER (PARTITION BY user_id, product_id))::INT AS expected_flag
FROM purchases
WHERE product_id IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected_flag
"""
