"""Frequent itemset mining over order baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.affinity import NOISE_BASKET_THRESHOLD
from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.summaries import LineSummary
from basketlab.plans.joins import join_lookup, join_summary, union_all
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize

_LONG_SUFFIX_THRESHOLD = 128


def mine_frequent_itemsets(
    lines: DataFrame, one_in: int = 1000, more_than: int = NOISE_BASKET_THRESHOLD
) -> DataFrame:
    """Find all itemsets in over ``more_than`` baskets with support of at least ``1 / one_in``.

    Itemsets grow by one product per iteration. Each basket is projected onto every frequent
    ``prefix`` it contains, with a suffix (``tail``) limited to the products known to extend that
    prefix. Every iteration is an aggregation that can spill to disk, whereas ``FPGrowth`` must
    fit a product's baskets in one task.
    """
    summary = LineSummary.of(select_basket_lines(lines))
    min_baskets = max(more_than + 1, -(-summary.count_baskets() // one_in))
    projected_baskets = _build_frequent_item_baskets(
        lines, summary.common_products(min_baskets)
    )
    itemsets_by_size = []
    while True:
        frequent_itemsets = materialize(
            _find_frequent_extensions(projected_baskets, min_baskets)
        )
        itemsets_by_size.append(frequent_itemsets)
        extendable_prefixes = (
            frequent_itemsets.groupBy("prefix")
            .agg(F.collect_list("product_id").alias("extensions"))
            .filter(F.size("extensions") >= 2)
        )
        if extendable_prefixes.isEmpty():
            break
        if len(itemsets_by_size) > 1:
            projected_baskets = materialize(
                _prune_suffixes(projected_baskets, extendable_prefixes)
            )
        # Long suffixes fan out the most, so repartition their extensions before the next iteration.
        is_long = F.size("tail") > _LONG_SUFFIX_THRESHOLD
        long_rows, short_rows = (
            _extend_prefixes(projected_baskets.filter(c)) for c in (is_long, ~is_long)
        )
        projected_baskets = short_rows.union(
            repartition_by_keys(long_rows, "prefix", "tail")
        )
    product_ids = F.sort_array(F.array_append("prefix", F.col("product_id")))
    return union_all(itemsets_by_size).select(
        product_ids.alias("product_ids"),
        (F.size("prefix") + 1).alias("set_size"),
        "basket_count",
    )


def _build_frequent_item_baskets(
    lines: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    """Build one row per basket with an empty prefix and a suffix sorted by ascending frequency.

    Regardless of order size, a suffix has at most ``total lines / min_baskets`` products, which
    is at most ``one_in`` times the mean basket size.
    """
    sorted_products = F.sort_array(F.collect_set(F.struct("line_count", "product_id")))[
        "product_id"
    ]
    return materialize(
        join_lookup(select_basket_lines(lines), frequent_products, "product_id")
        .groupBy("order_id")
        .agg(sorted_products.alias("tail"))
        .select(
            F.array().cast("array<bigint>").alias("prefix"),
            "tail",
            F.lit(1).alias("baskets"),
        )
    )


def _find_frequent_extensions(
    projected_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    return (
        projected_baskets.select(
            "prefix", F.explode("tail").alias("product_id"), "baskets"
        )
        .groupBy("prefix", "product_id")
        .agg(F.sum("baskets").alias("basket_count"))
        .filter(F.col("basket_count") >= min_baskets)
    )


def _prune_suffixes(
    projected_baskets: DataFrame, extendable_prefixes: DataFrame
) -> DataFrame:
    """Drop infrequent extensions from each suffix and sum the basket counts of identical rows."""
    return (
        join_summary(projected_baskets, extendable_prefixes, "prefix")
        .groupBy("prefix", F.array_intersect("tail", "extensions").alias("tail"))
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    return (
        projected_baskets.select("*", F.posexplode("tail").alias("index", "product_id"))
        .filter(F.col("index") + 1 < F.size("tail"))
        .select(
            F.array_append("prefix", F.col("product_id")).alias("prefix"),
            F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
            "baskets",
        )
    )
