"""Recommend products that a customer has not purchased before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.modeling.factors import top_k_by_dot_product, factorize
from basketlab.operators.pairs import symmetrize_pairs, count_shared_baskets
from basketlab.operators.purchases import (
    partition_lines_by_user,
    join_lines_with_products,
)
from basketlab.plans.ranking import get_top_k_per_group
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize
from basketlab.schemas import PAIR_KEYS


def recommend_cross_sells(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    k: int = 5,
    num_neighbors: int = 20,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by co-occurrence with their purchases.

    Each purchased product adds its shared basket counts to the scores of its ``num_neighbors``
    most frequently co-purchased products.
    """
    catalog_lines = join_lines_with_products(lines, products)
    top_neighbors = get_top_k_per_group(
        symmetrize_pairs(count_shared_baskets(catalog_lines, at_least=1)),
        ["product_id"],
        [F.desc("baskets"), "other_id"],
        num_neighbors,
    ).drop("position")
    # Self-pairs with a null count flag purchased products, avoiding an anti join on all candidates.
    self_pairs = products.select("product_id", F.col("product_id").alias("other_id"))
    neighbor_weights = materialize(
        top_neighbors.unionByName(self_pairs, allowMissingColumns=True)
    )

    # Purchases per user are bounded by catalog size, so sum scores in-partition without a shuffle.
    purchases = (
        partition_lines_by_user(catalog_lines, orders).select(PAIR_KEYS).distinct()
    )
    candidates = (
        repartition_by_keys(purchases, "user_id")
        .sortWithinPartitions("user_id")
        .join(neighbor_weights, "product_id")
        .groupBy("user_id", F.col("other_id").alias("product_id"))
        .agg(
            F.sum("baskets").alias("score"),
            F.bool_or(F.col("baskets").isNull()).alias("owned"),
        )
        .filter(~F.col("owned"))
    )
    recommendations = get_top_k_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], k
    )
    return recommendations.select("user_id", "position", "product_id", "score")


def recommend_by_latent_factors(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    k: int = 5,
    rank: int = 8,
    num_iterations: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products using matrix factorization.

    Interactions are binary, so frequently repurchased staples do not dominate. This weighting and
    the default hyperparameters performed best at predicting each customer's last prior order from
    their earlier ones. Products with no purchases score 0 for every customer.
    """
    interactions = (
        partition_lines_by_user(join_lines_with_products(lines, products), orders)
        .select(*PAIR_KEYS, F.lit(1.0).alias("strength"))
        .distinct()
    )
    purchases = materialize(
        repartition_by_keys(interactions, "user_id").sortWithinPartitions("user_id")
    )
    user_factors, item_factors = factorize(purchases, rank, num_iterations, seed)
    vector_or_zeros = F.coalesce("vector", F.array_repeat(F.lit(0.0), rank))
    catalog = products.join(item_factors, "product_id", "left").withColumn(
        "vector", vector_or_zeros
    )
    global_pool = F.lit(0).alias("pool")
    query_id = F.col("user_id").alias("seeker_id")
    candidate_id = F.col("product_id").alias("offer_id")
    matches = top_k_by_dot_product(
        user_factors.select(global_pool, query_id, "vector"),
        catalog.select(global_pool, candidate_id, "vector"),
        purchases.select(global_pool, query_id, candidate_id),
        k,
    )
    return matches.select(
        F.col("seeker_id").alias("user_id"),
        "position",
        F.col("offer_id").alias("product_id"),
        "score",
    )
