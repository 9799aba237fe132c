"""Recommend substitutes for out-of-stock products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.functions.numeric import dot_product, zero_if_null
from basketlab.modeling.factors import RANK, top_k_by_dot_product, factorize
from basketlab.operators.affinity import compute_product_affinities, is_strongly_linked
from basketlab.operators.purchases import join_lines_with_products
from basketlab.plans.joins import join_summary, union_all
from basketlab.plans.staging import materialize


def find_substitute_products(
    lines: DataFrame,
    products: DataFrame,
    k: int = 5,
    rank: int = RANK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the top ``k`` same-department substitutes for each catalog product.

    Embeddings are learned from the PPMI matrix, which holds the pairs that co-occur in baskets
    more often than by chance. ``similarity`` is the cosine similarity between embeddings. Products
    bought together, even occasionally, also have similar embeddings, but are complements rather
    than substitutes. A pair is therefore excluded if it co-occurs more often than expected by
    chance or from its department's baseline rate. Products with no department, no positive PMI
    pairs or no remaining candidates are omitted.
    """
    affinities = materialize(
        compute_product_affinities(
            join_lines_with_products(lines, products), more_than=0
        )
    )
    ppmi = materialize(_compute_ppmi(affinities))
    embeddings, _ = factorize(ppmi, rank, seed=seed)
    l2_norm = F.sqrt(dot_product("vector", "vector"))
    product_pools = products.select(
        "product_id", F.col("department_id").alias("pool")
    ).dropna()
    unit_vectors = materialize(
        embeddings.withColumn("length", l2_norm)
        .filter(F.col("length") > 0)
        .select(
            "product_id",
            F.transform("vector", lambda x: x / F.col("length")).alias("vector"),
        )
        .join(product_pools, "product_id")
    )
    self_pairs = products.select("product_id", F.col("product_id").alias("other_id"))
    exclusion_dfs = (self_pairs, ppmi, _find_complements(affinities, product_pools))
    excluded_pairs = union_all(
        pairs.select(self_pairs.columns) for pairs in exclusion_dfs
    )
    matches = top_k_by_dot_product(
        unit_vectors.withColumnRenamed("product_id", "seeker_id"),
        unit_vectors.withColumnRenamed("product_id", "offer_id"),
        excluded_pairs.join(product_pools, "product_id").toDF(
            "seeker_id", "offer_id", "pool"
        ),
        k,
    ).withColumnsRenamed({"seeker_id": "product_id", "offer_id": "other_id"})

    product_names = products.select("product_id", "product_name")
    return (
        matches.join(affinities, ["product_id", "other_id"], "left")
        .join(product_names, "product_id")
        .join(product_names.toDF("other_id", "substitute_name"), "other_id")
        .select(
            "product_id",
            "product_name",
            "position",
            F.col("other_id").alias("substitute_id"),
            "substitute_name",
            F.col("score").alias("similarity"),
            zero_if_null("baskets").alias("shared_baskets"),
        )
        .filter(F.col("similarity") > 0)
    )


def _find_complements(affinities: DataFrame, product_pools: DataFrame) -> DataFrame:
    """Return same-pool (department) pairs that co-occur more than expected or are strongly linked.

    The expected count is the product of the two basket counts times the pool's baseline rate.
    That rate is the pool's total co-occurrences divided by the sum of those products over all its
    pairs. The denominator is computed as ``sum(n) ** 2 - sum(n ** 2)`` to avoid a self-join.
    """
    basket_count = F.col("product_baskets").cast("double")
    pool_denominators = (
        affinities.select("product_id", "product_baskets")
        .distinct()
        .join(product_pools, "product_id")
        .groupBy("pool")
        .agg((F.sum(basket_count) ** 2 - F.sum(basket_count**2)).alias("chances"))
    )
    same_pool_pairs = affinities.join(product_pools, "product_id").join(
        product_pools.toDF("other_id", "pool"), ["other_id", "pool"], "left_semi"
    )
    pool_totals = (
        same_pool_pairs.groupBy("pool")
        .agg(F.sum("baskets").alias("meetings"))
        .join(pool_denominators, "pool")
    )
    expected_count = (
        F.try_divide("meetings", "chances") * basket_count * F.col("other_baskets")
    )
    return join_summary(same_pool_pairs, pool_totals, "pool").filter(
        (F.col("baskets") > expected_count) | is_strongly_linked()
    )


def _compute_ppmi(affinities: DataFrame) -> DataFrame:
    """Compute positive pointwise mutual information, add-one smoothed to down-weight rare pairs."""
    marginals = materialize(
        affinities.groupBy("product_id").agg(F.sum("baskets").alias("own"))
    )
    total_cooccurrences = marginals.agg(F.sum("own")).first()[0] or 1
    expected_count = F.col("own") / total_cooccurrences * F.col("others")
    pmi = F.log((F.col("baskets") + 1) / (expected_count + 1))
    return (
        affinities.join(marginals, "product_id")
        .join(marginals.toDF("other_id", "others"), "other_id")
        .select("product_id", "other_id", pmi.alias("strength"))
        .filter(F.col("strength") > 0)
    )
