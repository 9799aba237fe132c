"""Schemas of the source tables and of the feature tables derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AISLES = build_schema(aisle_id=LongType(), aisle=StringType())
DEPARTMENTS = build_schema(department_id=LongType(), department=StringType())
PRODUCTS = build_schema(
    product_id=LongType(),
    product_name=StringType(),
    aisle_id=LongType(),
    department_id=LongType(),
)
ORDERS = build_schema(
    order_id=LongType(),
    user_id=LongType(),
    eval_set=StringType(),
    order_number=IntegerType(),
    order_dow=IntegerType(),
    order_hour_of_day=IntegerType(),
    days_since_prior_order=DoubleType(),
)
ORDER_LINES = build_schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)
ORDER_FILE_LINES = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)
REQUESTS = build_schema(
    request_id=LongType(), user_id=LongType(), requested_at=TimestampNTZType()
)
TILL_LINES = build_schema(receipt_id=LongType(), product_id=LongType())

# The six tables exported by the upstream shop system.
SOURCE_TABLES = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "grocery_orders": ORDERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
}
INPUT_TABLES = {
    **SOURCE_TABLES,
    "order_files": ORDER_FILE_LINES,
    "recommendation_requests": REQUESTS,
    "till_lines": TILL_LINES,
}

USER_PRODUCT_HISTORY = build_schema(
    user_id=LongType(),
    product_id=LongType(),
    user_product_reorder_count=LongType(),
    user_product_last_order_number=IntegerType(),
)
USER_FEATURES = build_schema(
    user_id=LongType(),
    user_total_orders=IntegerType(),
    user_avg_basket_size=LongType(),
    user_avg_days_since_order=DoubleType(),
    user_median_days_since_order=DoubleType(),
    user_last_order_days_ago=DoubleType(),
)
PRODUCT_STATS = build_schema(
    product_id=LongType(),
    product_total_orders=LongType(),
    product_reorders=LongType(),
    product_reorder_prob=DoubleType(),
)
FEATURE_TABLES = {
    "department_reorder": build_schema(
        department_id=LongType(), department_reorder_rate=DoubleType()
    ),
    "aisle_reorder": build_schema(aisle_id=LongType(), aisle_reorder_rate=DoubleType()),
    "user_product_history": USER_PRODUCT_HISTORY,
    "user_product_stats": USER_PRODUCT_HISTORY,
    "user_features": USER_FEATURES,
    "product_stats": PRODUCT_STATS,
    "product_reorder_rate": build_schema(
        product_id=LongType(), product_reorder_rate=DoubleType()
    ),
}

# Maps legacy feature column names to their current names.
RENAMED_COLUMNS = {"user_product_last_order": "user_product_last_order_number"}

PAIR_KEYS = ["user_id", "product_id"]
LABEL = "reordered"


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` if ``df`` is missing a required column. Does not trigger a Spark job."""
    actual_columns = df.columns
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the column(s) {missing_columns}; it has {actual_columns}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    require_columns(df, schema.names, source_name)
    if df.schema == schema:
        return df
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
