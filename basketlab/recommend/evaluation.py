"""Evaluate recommendations against users' actual next purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import sum_or_zero
from basketlab.schemas import PAIR_KEYS


def flag_matching_pairs(df: DataFrame, pairs: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's user-product pair is in ``pairs``.

    ``pairs`` must be unique by user and product.
    """
    joined = df.join(
        pairs.select(*PAIR_KEYS, F.lit(True).alias(flag_col)), PAIR_KEYS, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def best_sellers(sales: DataFrame, products: DataFrame, k: int) -> list[int]:
    """Return the IDs of the top ``k`` catalog products by order line count."""
    catalog = products.select("product_id").join(sales, "product_id", "left")
    ranked = catalog.orderBy(F.desc_nulls_last("line_count"), "product_id")
    return [row.product_id for row in ranked.take(k)]


def compute_metrics_at_k(
    recommendations: DataFrame, baseline_ids: list[int], purchases: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and hit rate at ``k`` for recommendations and a global baseline.

    Only users with at least one row in ``purchases`` are evaluated.
    """
    per_user = (
        flag_matching_pairs(purchases, recommendations, "recommended")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("bought"),
            F.count_if("recommended").alias("personal"),
            F.count_if(F.col("product_id").isin(baseline_ids)).alias("best_sellers"),
        )
    )
    summaries = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("user_count"),
            sum_or_zero(method).alias("hits"),
            (F.avg(method) / k).alias(f"precision_at_{k}"),
            F.avg(F.col(method) / F.col("bought")).alias(f"recall_at_{k}"),
            F.avg((F.col(method) > 0).cast("int")).alias("hit_rate"),
        )
        for method in ("personal", "best_sellers")
    ]
    return per_user.agg(F.array(summaries).alias("summaries")).select(
        F.inline("summaries")
    )
