"""Co-purchase graph algorithms, with products as nodes and shared basket counts as edge weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.affinity import (
    NOISE_BASKET_THRESHOLD,
    STRONG_LINK_DENOMINATOR,
    compute_product_affinities,
    is_strongly_linked,
)
from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.pairs import symmetrize_pairs, count_shared_baskets
from basketlab.plans.joins import join_summary
from basketlab.plans.staging import materialize

_CHECKPOINT_INTERVAL = 5


def find_copurchase_groups(
    lines: DataFrame,
    basket_threshold: int = NOISE_BASKET_THRESHOLD,
    jaccard_denominator: int = STRONG_LINK_DENOMINATOR,
) -> DataFrame:
    """Group products into the connected components formed by strong co-purchase links.

    Two products are linked if they share more than ``basket_threshold`` baskets and their Jaccard
    similarity is at least ``1 / jaccard_denominator``. The group id is the smallest product id in
    the group. An isolated product forms its own group.
    """
    edges = compute_product_affinities(lines, basket_threshold).filter(
        is_strongly_linked(basket_threshold, jaccard_denominator)
    )
    components = connected_components(edges.select("product_id", "other_id")).toDF(
        "product_id", "root"
    )
    product_groups = (
        select_basket_lines(lines)
        .select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .select("product_id", F.coalesce("root", "product_id").alias("group_id"))
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    return join_summary(product_groups, non_root_counts, "group_id", "left").select(
        "product_id",
        "group_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("group_size"),
    )


def compute_copurchase_pagerank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's weighted degree and weighted PageRank after exactly ``iterations`` updates."""
    edges = materialize(symmetrize_pairs(count_shared_baskets(lines, at_least=1)))
    strength = F.sum("baskets").alias("strength")
    nodes = materialize(edges.groupBy("product_id").agg(strength))
    node_count = max(nodes.count(), 1)

    incoming_rank = F.sum(F.col("centrality") * F.col("baskets") / F.col("strength"))
    centrality = ((1 - damping) / node_count + damping * incoming_rank).alias(
        "centrality"
    )
    ranks = nodes.withColumn("centrality", F.lit(1 / node_count))
    for iteration in range(1, iterations + 1):
        neighbor_ranks = ranks.withColumnRenamed("product_id", "other_id")
        contributions = join_summary(
            edges, neighbor_ranks, "other_id", counted_rows=node_count
        )
        ranks = contributions.groupBy("product_id").agg(strength, centrality)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return ranks


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root ``lower``, the smallest id in its component.

    ``edges`` has two id columns. Alternates the large-star and small-star operations from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component
    is a star. For a long path, the iteration count is roughly logarithmic in its length.
    """
    id_columns = edges.columns
    directed_edges = edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("lower")
    )
    directed_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("lower")).distinct()
    )
    while not _is_star_forest(directed_edges):
        # Neither operation adds edges, so this count bounds the size of both min-neighbor tables.
        edge_count = directed_edges.count()
        directed_edges = materialize(
            _small_star(
                materialize(_large_star(directed_edges, edge_count)), edge_count
            )
        )
    return directed_edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "lower")
    joined = join_summary(
        edges, min_neighbors, "lower", "left", counted_rows=edge_count
    )
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    is_min_neighbor = F.col("lower") == F.col("lowest")
    source_node = F.when(is_min_neighbor, F.col("node")).otherwise(F.col("lower"))
    return (
        join_summary(edges, _min_neighbors(edges), "node", counted_rows=edge_count)
        .select(source_node.alias("node"), F.col("lowest").alias("lower"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("down") == 1) & (F.col("n") > 1)).isEmpty()
