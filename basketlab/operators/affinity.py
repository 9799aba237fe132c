"""Product affinity and association rules: co-occurrence adjusted for product popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.pairs import symmetrize_pairs, count_shared_baskets
from basketlab.operators.purchases import join_lines_with_products
from basketlab.operators.summaries import LineSummary
from basketlab.plans.ranking import get_top_k_per_group
from basketlab.plans.staging import materialize

# Product pairs that co-occur in this many baskets or fewer are treated as noise.
NOISE_BASKET_THRESHOLD = 10
STRONG_LINK_DENOMINATOR = 10


def compute_product_affinities(
    lines: DataFrame,
    more_than: int = NOISE_BASKET_THRESHOLD,
    summary: LineSummary | None = None,
) -> DataFrame:
    """Return product pairs that co-occur in over ``more_than`` baskets, in both directions.

    Columns: ``product_id``, ``other_id``, their co-occurrence count ``baskets``, and their
    individual basket counts ``product_baskets`` and ``other_baskets``.
    """
    pair_counts = materialize(
        count_shared_baskets(lines, more_than + 1, summary=summary)
    )
    product_counts = pair_counts.filter(
        F.col("product_a") == F.col("product_b")
    ).select("product_a", "baskets")
    return (
        symmetrize_pairs(pair_counts)
        .join(product_counts.toDF("product_id", "product_baskets"), "product_id")
        .join(product_counts.toDF("other_id", "other_baskets"), "other_id")
    )


def is_strongly_linked(
    more_than: int = NOISE_BASKET_THRESHOLD, denominator: int = STRONG_LINK_DENOMINATOR
) -> Column:
    """Return a predicate for pairs in :func:`compute_product_affinities` often bought together.

    A pair must co-occur in over ``more_than`` baskets and have a Jaccard similarity of at least
    ``1 / denominator``.
    """
    shared_baskets = F.col("baskets")
    return (shared_baskets > more_than) & (
        shared_baskets * denominator >= _basket_union_count()
    )


def mine_association_rules(
    lines: DataFrame, more_than: int = NOISE_BASKET_THRESHOLD
) -> DataFrame:
    """Mine pairwise rules (antecedent -> consequent) with support, confidence and lift."""
    summary = LineSummary.of(select_basket_lines(lines))
    total_baskets = summary.count_baskets()
    confidence = F.col("baskets") / F.col("product_baskets")
    return compute_product_affinities(lines, more_than, summary).select(
        F.col("product_id").alias("antecedent"),
        F.col("other_id").alias("consequent"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_baskets") / total_baskets)).alias("lift"),
    )


def build_bought_together_lists(
    lines: DataFrame,
    products: DataFrame,
    k: int = 5,
    more_than: int = NOISE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each catalog product's top ``k`` co-purchased products by Jaccard similarity."""
    similarities = compute_product_affinities(
        join_lines_with_products(lines, products), more_than
    ).select(
        "product_id",
        F.col("other_id").alias("companion_id"),
        F.col("baskets").alias("shared_baskets"),
        (F.col("baskets") / _basket_union_count()).alias("similarity"),
    )
    order_by = [F.desc("similarity"), "companion_id"]
    product_names = products.select("product_id", "product_name").toDF(
        "companion_id", "companion_name"
    )
    top_k = get_top_k_per_group(similarities, ["product_id"], order_by, k).join(
        product_names, "companion_id"
    )
    return top_k.select(
        "product_id",
        "position",
        "companion_id",
        "companion_name",
        "shared_baskets",
        "similarity",
    )


def _basket_union_count() -> Column:
    return F.col("product_baskets") + F.col("other_baskets") - F.col("baskets")
